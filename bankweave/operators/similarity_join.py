"""Exact similarity joins between two sets of names, without scoring every pair.

Both sides are deduplicated and converted to signature keys. An equi-join on those keys, with letter-count bounds in
its condition, produces a small candidate set, and only the candidates are scored. No pair that reaches the threshold
is lost. Below ``CHEAP_THRESHOLD`` there are too many candidates to shuffle, so a tiled join is used instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    first,
    lit,
    struct,
    when,
    xxhash64,
)

from bankweave.functions.similarity import score_batch
from bankweave.operators import signatures
from bankweave.operators.fields import computed_once
from bankweave.operators.neighbours import compute_score_lower_bounds
from bankweave.operators.ranking import top_n_per_key, build_window
from bankweave.operators.tiled_join import PAIR_SCHEMA, partition_names, tiled_pairs
from bankweave.workspace import BatchCache, materialize, store, choose_partition_count

# Below this score, signature keys no longer distinguish names that share long legal forms, and a search costs far
# more. Unless only a probe's top few pairs are needed, it is faster to first resolve the probes that reach this score.
CHEAP_THRESHOLD = 90
LARGE_NAME_COUNT_SETTING = "spark.bankweave.manyNames"
DEFAULT_LARGE_NAME_COUNT = 25_000

MIN_NAMES_PER_PARTITION = 2_500
MOST_NAMES_PER_PART = 200_000

_NAME_SAMPLE_SIZE = 2_000
_MAX_SAMPLED_NAME_LENGTH = 1_000


class NameSearch:
    """The distinct names of two single-column DataFrames, materialized once and reused across searches.

    ``names`` holds each ``name``, its hash ``id``, and the flags ``probing`` and ``indexed``. Null and empty names
    are dropped. A hash collision only adds candidates, which are then scored on their actual text.
    """

    def __init__(self, probes: DataFrame, names: DataFrame):
        spark = probes.sparkSession
        sides = [
            side.toDF("name").withColumn("indexed", lit(bool(i)))
            for i, side in enumerate([probes, names])
        ]
        distinct_names = (
            computed_once(sides[0].union(sides[1]), ["name"])
            .filter("name <> ''")
            .groupBy("name")
            .agg(
                F.max(~col("indexed")).alias("probing"),
                F.max("indexed").alias("indexed"),
            )
        )
        counts = {side: count_if(side) for side in ("probing", "indexed")}
        digest = bit_xor(when(col("indexed"), col("id")))
        stored = store(
            distinct_names.withColumn("id", xxhash64("name")), digest=digest, **counts
        )
        self.names = stored.table
        self.name_count = stored.row_count
        self.probe_count, self.indexed_count = (
            stored.measures[side] for side in counts
        )
        self.indexed, self.inexact = self.names.filter("indexed"), self.names.filter(
            "NOT indexed"
        )
        self._index_version = "name keys", self.indexed_count, stored.measures["digest"]
        # Names cost far more to process than their size in bytes suggests, so size partitions by row count.
        self._tasks = choose_partition_count(
            spark, self.name_count, fewest_rows=2_500, most_rows=200_000
        )
        self._is_large = self.name_count >= int(
            spark.conf.get(LARGE_NAME_COUNT_SETTING, str(DEFAULT_LARGE_NAME_COUNT))
        )

    def equal_pairs(self) -> DataFrame:
        return self.indexed.filter("probing").selectExpr(
            "name AS probe", "name", "100D AS score"
        )

    def similar_pairs(
        self, probes: DataFrame, threshold: float, within: bool = False
    ) -> DataFrame:
        """Return all pairs of a probe and an indexed name that reach the threshold.

        ``probes`` is a subset of ``names``. In a self-join (``within``), the longer name of each pair is the probe.
        """
        if _needs_tiled_join(threshold):
            stored = store(probes.select("id", "name"))
            pairs = tiled_pairs(
                self._tile_parts(stored.table, stored.row_count),
                self._indexed_parts,
                threshold,
            )
            probe_is_longer = "length(probe) > length(name) OR length(probe) = length(name) AND probe > name"
            return pairs.filter(probe_is_longer) if within else pairs
        profile, index_keys = self._trigram_index
        # A match that is longer than the probe can be more edits away.
        edits_per_letter = 2 * (100 - threshold) / (100 if within else threshold)
        probe_keys = self.keys(
            probes, partial(signatures.probe_keys, profile, edits_per_letter)
        )
        condition = (
            "(p.length > i.length OR p.length = i.length AND p.id > i.id)"
            if within
            else "true"
        )
        return self.scored(
            self.candidates(probe_keys, index_keys, threshold, condition), threshold
        )

    def nearest_pairs(self, threshold: float) -> DataFrame:
        """Return the pairs of probes with no exact match. A probe that reaches ``CHEAP_THRESHOLD`` gets none below it."""
        if threshold >= CHEAP_THRESHOLD:
            return self.similar_pairs(self.inexact, threshold)
        high_score_pairs = materialize(
            self.similar_pairs(self.inexact, CHEAP_THRESHOLD)
        )
        return high_score_pairs.union(
            self.similar_pairs(self.unsettled_by(high_score_pairs), threshold)
        )

    def leading_pairs(self, threshold: float, count: int) -> DataFrame:
        """Return the top ``count`` pairs of each probe with no exact match, by highest score and then smallest name.

        Each tile prunes a probe's other pairs locally, so a single pass shuffles little even if many names are similar.
        """
        if _needs_tiled_join(threshold):
            pairs = tiled_pairs(
                self._inexact_parts(threshold, count),
                self._indexed_parts,
                threshold,
                count,
            )
        else:
            pairs = self.similar_pairs(self.inexact, threshold)
        return top_n_per_key(pairs, ["probe"], _best_match_order(), count, "rank").drop(
            "rank"
        )

    def unsettled_by(self, pairs: DataFrame) -> DataFrame:
        """Return the probes that have no exact match and do not appear in ``pairs``."""
        return self.inexact.join(
            pairs.select(col("probe").alias("name")).distinct(), "name", "left_anti"
        )

    @cached_property
    def sample(self) -> list[str]:
        """A deterministic, hash-based sample of the indexed names, bounded in size and name length."""
        modulus = 1 + self.indexed_count // _NAME_SAMPLE_SIZE
        sample_df = self.indexed.filter(
            f"id % {modulus} = 0 AND length(name) <= {_MAX_SAMPLED_NAME_LENGTH}"
        )
        return [name for (name,) in sample_df.select("name").collect()]

    def keys(self, names: DataFrame, generate_keys: Callable) -> DataFrame:
        return (
            names.select("id", "name")
            .repartition(self._tasks, "id")
            .mapInArrow(generate_keys, signatures.KEY_SCHEMA)
        )

    def index_keys(self, profile: signatures.IndexProfile) -> DataFrame:
        return self.keys(self.indexed, partial(signatures.index_keys, profile))

    def candidates(
        self,
        probe_keys: DataFrame,
        index_keys: DataFrame,
        threshold: float,
        condition: str = "true",
    ) -> DataFrame:
        """Join key rows ``p`` and ``i``, returning each ``(probe_id, name_id)`` within the length and letter bounds."""
        allowed_edits = f"(p.length + i.length) * {(100 - threshold) / 100}D + 1e-6D"
        join_condition = f"""p.key = i.key
            AND bit_count(p.before ^ i.before) <= p.edits_before
            AND bit_count(p.after ^ i.after) + p.edits_before <= {allowed_edits}
            AND abs(p.length - i.length) <= {allowed_edits}
            AND {condition}"""
        probes = self._join_side(probe_keys, self.probe_count)
        index = self._join_side(index_keys, self.indexed_count)
        joined = probes.alias("p").join(index.alias("i"), expr(join_condition))
        return joined.selectExpr("p.id AS probe_id", "i.id AS name_id")

    def scored(self, candidates: DataFrame, threshold: float) -> DataFrame:
        """Score each distinct ``(probe_id, name_id)`` and keep those that reach the threshold."""

        def score_and_filter(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = score_batch(batch["probe"], batch["name"])
                yield batch.append_column("score", scores).filter(
                    pc.greater_equal(scores, threshold)
                )

        name_lookup = self.names.select("id", "name")
        if self._is_large:
            # Based on their compressed size, the planner would otherwise broadcast all names for every search.
            name_lookup = name_lookup.repartition(self._tasks, "id").hint(
                "shuffle_hash"
            )
        return (
            candidates.repartition(self._tasks, "probe_id", "name_id")
            .distinct()
            .join(name_lookup.toDF("probe_id", "probe"), "probe_id")
            .join(name_lookup.toDF("name_id", "name"), "name_id")
            .select("probe", "name")
            .mapInArrow(score_and_filter, PAIR_SCHEMA)
        )

    @cached_property
    def _trigram_index(self) -> tuple[signatures.IndexProfile, DataFrame]:
        """The index profile and keys. In a stream, they are cached across batches until the indexed names change."""
        cache = BatchCache.current()

        def build_index() -> tuple[signatures.IndexProfile, DataFrame]:
            profile = signatures.build_index_profile(self.sample, self.indexed_count)
            keys = self.index_keys(profile)
            return profile, materialize(keys) if cache else keys

        return cache.get(self._index_version, build_index) if cache else build_index()

    @cached_property
    def _indexed_parts(self) -> DataFrame:
        return materialize(self._tile_parts(self.indexed, self.indexed_count))

    def _inexact_parts(self, threshold: float, count: int) -> DataFrame:
        """Partition the probes with no exact match, adding score lower bounds for a top-1 search of a large index.

        Computing the bounds requires sorting all names, which is not worth the cost for a small lookup table.
        """
        inexact_count = self.name_count - self.indexed_count
        if count > 1 or self.indexed_count <= MOST_NAMES_PER_PART:
            return self._tile_parts(self.inexact, inexact_count)
        lower_bounds = compute_score_lower_bounds(
            self.names, self.name_count, threshold
        )
        probes = lower_bounds.select(
            xxhash64("name").alias("id"), struct("name", "floor").alias("probe")
        )
        # A probe with its lower bound takes more memory, so it counts twice towards the partition size.
        return self._tile_parts(probes, 2 * inexact_count, "probe")

    def _tile_parts(
        self, names: DataFrame, name_count: int, value_col: str = "name"
    ) -> DataFrame:
        """Partition one side so that every core gets a few tiles, adding partitions only to cap their size."""
        target_partitions = isqrt(
            2 * self.names.sparkSession.sparkContext.defaultParallelism
        )
        num_partitions = max(
            1,
            min(target_partitions, name_count // MIN_NAMES_PER_PARTITION),
            -(-name_count // MOST_NAMES_PER_PART),
        )
        return partition_names(names, num_partitions, value_col)

    def _join_side(self, keys: DataFrame, name_count: int) -> DataFrame:
        """Broadcast the keys of a small side, such as a micro-batch, if they fit, to avoid shuffling the large side."""
        if self._is_large and 0 < 8 * name_count <= self.name_count:
            stored = store(keys)
            if stored.fits_broadcast():
                return broadcast(stored.table)
            keys = stored.table
        # Force a sort-merge join: the planner assumes the keys are as small as their names and would broadcast them.
        return keys.hint("merge")


def similar_pairs(probes: DataFrame, names: DataFrame, threshold: float) -> DataFrame:
    """Return every ``(probe, name, score)`` that reaches the threshold, including exact matches.

    Each input has one string column. Duplicates are ignored, and null and empty names match nothing.
    """
    search = NameSearch(probes, names)
    return search.similar_pairs(search.names.filter("probing"), threshold)


def find_closest_pairs(
    probes: DataFrame, names: DataFrame, threshold: float, count: int | None = None
) -> DataFrame:
    """Like ``similar_pairs``, but keep only each probe's best tier: exact, at least ``CHEAP_THRESHOLD``, or the rest.

    With ``count``, keep at most that many pairs per probe, by highest score and then smallest name.
    """
    search = NameSearch(probes, names)
    if count is None:
        return search.equal_pairs().union(search.nearest_pairs(threshold))
    best_score = first("score").over(build_window(["probe"], _best_match_order()))
    top_pairs = search.leading_pairs(threshold, count).withColumn("best", best_score)
    closest_pairs = top_pairs.filter(
        f"score >= {CHEAP_THRESHOLD} OR best < {CHEAP_THRESHOLD}"
    ).drop("best")
    return search.equal_pairs().union(closest_pairs)


def best_matches(probes: DataFrame, names: DataFrame, threshold: float) -> DataFrame:
    """Return each probe's highest-scoring name, if it reaches the threshold. Ties go to the smallest name."""
    search = NameSearch(probes, names)
    return search.equal_pairs().union(search.leading_pairs(threshold, 1))


def similarity_self_join(names: DataFrame, threshold: float) -> DataFrame:
    """Return each pair of distinct names that reaches the threshold once, as ``name_a < name_b`` and ``score``."""
    search = NameSearch(names.limit(0), names)
    pairs = search.similar_pairs(search.names, threshold, within=True)
    return pairs.selectExpr(
        "least(probe, name) AS name_a", "greatest(probe, name) AS name_b", "score"
    )


def _needs_tiled_join(threshold: float) -> bool:
    if not 0 < threshold <= 100:
        raise ValueError(
            f"the threshold must be above 0 and at most 100, not {threshold}"
        )
    return threshold < CHEAP_THRESHOLD


def _best_match_order() -> list[Column]:
    return [desc("score"), col("name")]
