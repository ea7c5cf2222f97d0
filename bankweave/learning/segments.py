"""Impute the segment (size class) of registry banks from their client and complaint counts."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    get,
    lit,
    log1p,
    when,
)

from bankweave.domain import COMPLAINTS_LAYOUT, SEGMENTS, clean_reported_name
from bankweave.learning.splits import TRAIN, data_split
from bankweave.operators.joins import join_lookup
from bankweave.plans.names import deduplicate_registry_by_name
from bankweave.sources.tables import read_table
from bankweave.workspace import store

SIZE_COLUMNS = ["clientes_total", "qtd_total"]

# Sentinel below any log count, so the tree can split off banks that have no complaint data.
_UNKNOWN_SIZE = -1.0


def compute_bank_sizes(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Compute ``sizes``, each bank's mean log client and complaint counts. Join on name, falling back to CNPJ."""

    def mean_log_counts_by(key: Column, output_col: str) -> DataFrame:
        means = (
            F.round(avg(log1p(COMPLAINTS_LAYOUT.typed(size_col))), 6)
            for size_col in SIZE_COLUMNS
        )
        return complaints.groupBy(key).agg(array(*means).alias(output_col))

    sizes_by_name = mean_log_counts_by(
        clean_reported_name().alias("bank_name"), "by_name"
    )
    joined_by_name = deduplicate_registry_by_name(banks).join(
        sizes_by_name, "bank_name", "left"
    )
    joined = join_lookup(
        joined_by_name,
        mean_log_counts_by(
            COMPLAINTS_LAYOUT.typed("cnpj_if").alias("cnpj"), "by_number"
        ),
        ["cnpj"],
        "left",
    )
    sizes = (
        coalesce(joined.by_name[i], joined.by_number[i], lit(_UNKNOWN_SIZE))
        for i in range(len(SIZE_COLUMNS))
    )
    return joined.select(
        "bank_name", "line_id", "segmento", array(*sizes).alias("sizes")
    )


def impute_segments(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Return each bank's known and predicted segment, using a decision tree fitted on the training split only."""
    known_segment = when(col("segmento").isin(SEGMENTS), col("segmento"))
    split = data_split(known_segment.isNotNull(), "line_id")
    is_training = col("data_split") == TRAIN
    bank_sizes = compute_bank_sizes(banks, complaints).select(
        "bank_name", known_segment.alias("known_segment"), split, "sizes"
    )
    stored = store(bank_sizes, examples=count_if(is_training))
    if not stored.measures["examples"]:
        return stored.table.drop("sizes").withColumn(
            "predicted_segment", lit(None).cast("string")
        )

    label = array_position(lit(SEGMENTS), col("known_segment")) - 1
    features_df = stored.table.withColumn("features", array_to_vector("sizes"))
    model = DecisionTreeClassifier(maxDepth=4, maxBins=100, seed=0).fit(
        features_df.filter(is_training).withColumn("label", label)
    )
    predicted_segment = get(lit(SEGMENTS), col("prediction").cast("int")).alias(
        "predicted_segment"
    )
    return model.transform(features_df).select(
        "bank_name", "known_segment", "data_split", predicted_segment
    )


def segment_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the segment of every registry bank from its complaint data, to impute missing segments."""
    return impute_segments(
        read_table(spark, data_dir, "banks"), read_table(spark, data_dir, "complaints")
    )
