"""Approximate similarity join that matches most names with few blocking keys but may return a suboptimal match.

Names are joined on a sample of their character 6-grams. Sampling is hash-based, so it is consistent across names that
share an n-gram. Typos can corrupt every distinctive sampled n-gram, so unmatched probes fall back to the exact search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bankweave.operators.ranking import best_per_key
from bankweave.operators.signatures import (
    NameBatch,
    IndexProfile,
    build_index_profile,
    expand_counts,
    mix_hashes,
    build_probe_rows,
    steps,
)
from bankweave.operators.similarity_join import NameSearch
from bankweave.shipping import register_pickle_by_value
from bankweave.workspace import materialize

register_pickle_by_value(__name__)

# Target number of n-grams sampled per name, and the minimum sampling fraction for long names.
NUM_SAMPLED_GRAMS = 12
GRAM_SAMPLE_FRACTION = 0.25
# Probes skip n-grams that are frequent in the name sample, but always retain at least this many.
MIN_PROBE_GRAMS = 4
# A single typo can corrupt every 6-gram of a short name, so its trigrams are used as keys too.
SHORT_NAME_LENGTH = 16


def approximate_matches(
    probes: DataFrame, names: DataFrame, threshold: float
) -> DataFrame:
    """Return one ``(probe, name, score)`` row per matched probe. Scores are exact, and identical names always match."""
    search = NameSearch(probes, names)
    profile = build_index_profile(search.sample, search.indexed_count, _sample_grams)
    probe_keys = search.keys(search.inexact, partial(_select_rare_keys, profile))
    approx_pairs = materialize(
        search.scored(
            search.candidates(probe_keys, search.index_keys(profile), threshold),
            threshold,
        )
    )
    pairs = approx_pairs.union(
        search.similar_pairs(search.unsettled_by(approx_pairs), threshold)
    )
    return search.equal_pairs().union(best_per_key(pairs, ["probe"], "score", ["name"]))


def _sample_grams(names: NameBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sampled n-gram keys. Each offset is its name's start, so whole names are compared."""
    lengths = names.lengths[names.owner]
    grams = mix_hashes(names.trigrams << np.uint64(1), np.roll(names.trigrams, -3))
    sample_fraction = np.maximum(
        NUM_SAMPLED_GRAMS / np.maximum(lengths - 4, 1), GRAM_SAMPLE_FRACTION
    )
    is_sampled = (names.position < lengths - 4) & (
        grams.astype(np.uint16) < sample_fraction * 0x10000
    )
    in_short_name = (names.position < lengths - 2) & (lengths <= SHORT_NAME_LENGTH)
    name_indices = np.concatenate([names.owner[is_sampled], names.owner[in_short_name]])
    return names.starts[name_indices], np.concatenate(
        [grams[is_sampled], names.trigrams[in_short_name]]
    )


def _select_rare_keys(
    profile: IndexProfile, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, names in steps(batches):
        offsets, keys = _sample_grams(names)
        frequencies = profile.sightings(keys)
        rarest_first = np.lexsort([frequencies, offsets])
        _, rank = expand_counts(np.bincount(names.owner[offsets]))
        selected = rarest_first[
            (rank < MIN_PROBE_GRAMS) | (frequencies[rarest_first] <= 3)
        ]
        yield build_probe_rows(
            profile,
            ids,
            names,
            offsets[selected],
            keys[selected],
            np.zeros_like(selected),
        )
