"""Deterministic train/test split of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
HOLDOUT_MODULUS = 5


def data_split(is_labelled: Column, id_column: str) -> Column:
    """Assign labelled rows to train or test by id alone, so assignments stay stable as the table grows."""
    split = when(col(id_column) % HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)
    return when(is_labelled, split).otherwise(UNLABELLED).alias("data_split")
