"""A classifier, trained on labelled pairs, that predicts whether two names refer to the same bank.

The fixed threshold fails on case differences, missing accents, reordered words, abbreviations and truncated names. The
model uses similarity features that cover each of these cases, and learns from the labels how to combine them.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    rint,
    size,
    sort_array,
    split,
    when,
)

from bankweave.domain import MATCH_THRESHOLD, clean_registry_name, clean_reported_name
from bankweave.functions.similarity import indel_ratio
from bankweave.functions.text import normalize_name
from bankweave.learning.splits import TRAIN, data_split
from bankweave.sources.tables import read_table
from bankweave.workspace import new_scratch_path, store


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add ``evidence``, an array of numeric features computed from ``reported_name`` and ``registry_name``.

    The first feature is the similarity score of the clean names. The array is null if either clean name is null.
    """
    reported = clean_reported_name("reported_name")
    registry = clean_registry_name("registry_name")

    def sort_tokens(name_col: str) -> Column:
        return array_join(sort_array(split(name_col, " ")), " ")

    scored = pairs.withColumns(
        {"left": normalize_name(reported), "right": normalize_name(registry)}
    ).withColumns(
        {
            "clean_score": indel_ratio(reported, registry),
            "folded_score": indel_ratio("left", "right"),
            "any_order_score": indel_ratio(sort_tokens("left"), sort_tokens("right")),
        }
    )
    lengths = length("left"), length("right")
    tokens = split("left", " "), split("right", " ")
    best_score = greatest("folded_score", "any_order_score")
    lcs_length = rint(best_score * sum(lengths) / 200)
    features = array(
        "clean_score",
        "folded_score",
        best_score,
        # Unmatched characters in the shorter name: zero if it only abbreviates or truncates the longer one.
        least(*lengths) - lcs_length,
        lcs_length / greatest(least(*lengths), lit(1)),
        lengths[0] - lengths[1],
        size(array_except(*tokens)),
        size(array_except(*reversed(tokens))),
    )
    return scored.select(
        *pairs.columns, when(col("clean_score").isNotNull(), features).alias("evidence")
    )


def train_matcher(reviews: DataFrame, model_path: str) -> DataFrame:
    """Train and save the model, then score all pairs. Fall back to the fixed threshold without training pairs."""
    labelled = reviews.select("*", data_split(col("same_bank").isin(0, 1), "pair_id"))
    is_training = (col("data_split") == TRAIN) & col("evidence").isNotNull()
    pairs = store(
        with_pair_features(labelled).drop("reported_name", "registry_name"),
        examples=count_if(is_training),
    )
    model = None
    if num_examples := pairs.measures["examples"]:
        tree = DecisionTreeClassifier(
            labelCol="same_bank",
            maxDepth=6,
            minInstancesPerNode=1 + num_examples // 400,
            seed=0,
        )
        model = tree.fit(
            pairs.table.filter(is_training).withColumn(
                "features", array_to_vector("evidence")
            )
        )
        model.write().overwrite().save(model_path)
    return _with_prediction(pairs.table, model).select(
        "pair_id", "data_split", "probability", "predicted"
    )


def score_pairs(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add ``probability`` and ``predicted`` to new pairs of ``reported_name`` and ``registry_name``."""
    model = DecisionTreeClassificationModel.load(model_path)
    return _with_prediction(with_pair_features(pairs), model).select(
        *pairs.columns, "probability", "predicted"
    )


def _with_prediction(
    pairs: DataFrame, model: DecisionTreeClassificationModel | None
) -> DataFrame:
    if model is None:
        raw_probability = (col("evidence")[0] >= MATCH_THRESHOLD).cast("double")
    else:
        features = array_to_vector(
            coalesce("evidence", array_repeat(lit(0.0), model.numFeatures))
        )
        pairs = model.transform(pairs.withColumn("features", features))
        raw_probability = get(vector_to_array("probability"), 1)
    probability = coalesce(when(col("evidence").isNotNull(), raw_probability), lit(0.0))
    return pairs.withColumns(
        {"probability": probability, "predicted": (probability >= 0.5).cast("int")}
    )


def learned_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bank name matcher on the labelled pairs, save the model and score every pair."""
    return train_matcher(
        read_table(spark, data_dir, "name_reviews"),
        new_scratch_path(spark, "name-matcher"),
    )
