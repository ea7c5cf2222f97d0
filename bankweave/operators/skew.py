"""Detection of hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

from bankweave.functions.columns import ColumnLike, column

HOT_KEY_ROWS_SETTING = "spark.bankweave.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Any key outside the top 1,000 holds less than 0.1% of the rows and is treated as a regular key.
MAX_HOT_KEYS = 1_000

_SAMPLES_PER_HOT_KEY = 200


def get_max_key_splits(spark: SparkSession) -> int:
    """Return the maximum number of splits per key. More than a few per shuffle partition brings no benefit."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_hash(keys: Sequence[ColumnLike]) -> Column:
    return xxhash64(*map(column, keys))


def find_hot_keys(df: DataFrame, keys: Sequence[ColumnLike]) -> dict[int, int]:
    """Map each hot key's hash to its number of splits. The counts are estimates and affect only performance."""
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    sample_threshold = min(threshold, _SAMPLES_PER_HOT_KEY)
    key_counts = (
        df.sample(sample_threshold / threshold, seed=0).groupBy(key_hash(keys)).count()
    )
    hot_keys = (
        key_counts.filter(col("count") > sample_threshold)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    max_splits = get_max_key_splits(spark)
    return {
        key: min(ceil(count / sample_threshold), max_splits) for key, count in hot_keys
    }
