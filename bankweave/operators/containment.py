"""Set containment join for matching short names to longer names that contain all their tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, count, explode, size

from bankweave.functions.columns import column
from bankweave.operators.joins import join_lookup
from bankweave.operators.ranking import first_per_key


def containment_join(
    subsets: DataFrame, supersets: DataFrame, subset_col: str, superset_col: str
) -> DataFrame:
    """Join each distinct non-empty array in ``subset_col`` to the rows of ``supersets`` that contain all its elements.

    Any superset must contain the subset's rarest element, so only that element is used as the join key. Arrays must
    not contain duplicates.
    """
    postings = supersets.withColumn("_element", explode(column(superset_col)))
    frequencies = postings.groupBy("_element").agg(count("*").alias("_frequency"))
    elements = (
        subsets.select(column(subset_col))
        .distinct()
        .withColumn("_element", explode(column(subset_col)))
    )
    # An element missing from every superset has a null frequency and sorts first, which prunes its subset early.
    with_frequency = join_lookup(elements, frequencies, ["_element"], "left")
    rarest_elements = first_per_key(
        with_frequency, [subset_col], ["_frequency", "_element"]
    ).drop("_frequency")
    candidates = join_lookup(postings, rarest_elements, ["_element"])
    return candidates.filter(
        size(array_except(column(subset_col), column(superset_col))) == 0
    ).drop("_element")
