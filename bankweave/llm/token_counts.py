"""Compute exact token counts without materializing the tokens.

Texts are split into fixed-size chunks, which each task runs through the counting transducer in one vectorized pass.
Each chunk yields a state map from every possible entry state to its exit state and emitted token count. Map composition
is associative, so a parallel prefix scan gives the exact count at the end of every chunk (Mytkowicz et al.,
"Data-parallel finite-state machines", ASPLOS 2014). One very long text is therefore as fast as many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from bankweave.llm.arrays import lengths_to_bounds, concat_ranges
from bankweave.llm.tasks import WorkerCache, apply_text_udf, to_valid_text
from bankweave.llm.transducer import FLUSH_SYMBOL, START_STATE, CountingTransducer

CHUNK_CHARACTERS = 256
LOOKBACK_CHARACTERS = 32
CHUNKS_PER_SCAN = 8_192

# These texts expose count mismatches in models that normalize, trim, split differently or lack byte fallback.
_VALIDATION_TEXTS = [
    "  Two  spaces\tand a tab \n",
    "ﬁnal Ⅻ ｗｉｄｅ é",
    "\U000e0041\U00013000",
    "unbelievably 12345 <s>",
    "x",
]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the SentencePiece BPE model on the full text.

    No BOS or EOS token is added, and special token names are treated as plain text. Null and empty texts have zero
    tokens. Null ids and duplicate rows are passed through, other columns are ignored, and empty input produces empty
    output.
    """
    transducer_cache = WorkerCache(
        docs.sparkSession, CountingTransducer, read_piece_scores(model_path)
    )
    return docs.select(
        "doc_id",
        octet_length(to_valid_text("text")).cast("long").alias("n_bytes"),
        apply_text_udf(
            lambda texts: token_counts(transducer_cache.get(), texts), "long", "text"
        ).alias("n_tokens"),
    )


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Return the merge priority of each regular piece. Raise ``ValueError`` for models the transducer would miscount."""
    model = SentencePieceProcessor(model_file=model_path)
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    transducer_counts = token_counts(
        CountingTransducer(scores), pa.array(_VALIDATION_TEXTS)
    ).to_pylist()
    if transducer_counts != [len(model.encode(text)) for text in _VALIDATION_TEXTS]:
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback that leaves text as it is"
        )
    return scores


def token_counts(
    transducer: CountingTransducer,
    texts: pa.Array,
    chunk_size: int = CHUNK_CHARACTERS,
    lookback: int = LOOKBACK_CHARACTERS,
) -> pa.Array:
    """Count the tokens in each text.

    Non-empty texts get a leading space to match the tokenizer. Each text is padded to whole chunks with ``FLUSH_SYMBOL``.
    """
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    lengths += lengths > 0
    chunk_bounds = lengths_to_bounds(lengths // chunk_size + 1)
    code_points = np.frombuffer(
        "".join(text and " " + text for text in texts.to_pylist()).encode("utf-32-le"),
        "<u4",
    )
    chunks = np.full((chunk_bounds[-1], chunk_size), FLUSH_SYMBOL, np.int32)
    chunks.ravel()[concat_ranges(chunk_size * chunk_bounds[:-1], lengths)] = (
        transducer.symbol_of[code_points]
    )

    cumulative_counts = np.zeros(len(chunks) + 1, np.int64)
    pending_text = ""
    for start in range(0, len(chunks), CHUNKS_PER_SCAN):
        symbols = np.ascontiguousarray(chunks[start : start + CHUNKS_PER_SCAN].T)
        exits, counts, final_states = _build_state_maps(
            transducer, symbols, transducer.resume(pending_text), lookback
        )
        exits, counts = prefix_scan(exits, counts)
        cumulative_counts[start + 1 : start + 1 + len(counts)] = (
            cumulative_counts[start] + counts[:, 0]
        )
        pending_text = transducer.pending(final_states[exits[-1, 0]])
    return pa.array(np.diff(cumulative_counts[chunk_bounds]))


def prefix_scan(exits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map (row) with all preceding maps in O(log n) steps (Hillis and Steele, 1986).

    From entry ``j``, map ``i`` emits ``counts[i, j]`` tokens and transitions to entry ``exits[i, j]`` of the next map.
    """
    exits = exits.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(exits):
        entries = exits[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], entries, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], entries, axis=1)
        stride *= 2
    return exits, counts


def _build_state_maps(
    transducer: CountingTransducer,
    symbols: np.ndarray,
    initial_state: int,
    lookback: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the state map of each chunk (column), and the states that the last chunk's exit indices refer to.

    An entry packs a chunk index (high 32 bits) and a state (low 32 bits) into one integer. An exit state missing from
    the next chunk's candidates is added to its entries, so the maps are complete for any ``lookback``.
    """
    chunk_count = symbols.shape[1]
    entries = frontier = np.append(
        initial_state, _candidate_entry_states(transducer, symbols[-lookback:, :-1])
    )
    transitions = []
    while len(frontier := frontier[frontier >> 32 < chunk_count]):
        states, emitted = transducer.run(
            frontier & 0xFFFFFFFF, symbols.take(frontier >> 32, axis=1)
        )
        targets = (frontier >> 32) + 1 << 32 | states
        transitions.append(np.stack([frontier, targets, emitted]))
        frontier = np.setdiff1d(targets, entries)
        entries = np.union1d(entries, frontier)

    sources, targets, emitted = np.hstack(transitions)
    chunk_offsets = np.searchsorted(entries >> 32, np.arange(chunk_count + 1))
    entry_indices, exit_indices = (
        np.searchsorted(entries, packed) - chunk_offsets[packed >> 32]
        for packed in (sources, targets)
    )
    exits, counts = np.zeros((2, chunk_count, entry_indices.max() + 1), np.int64)
    exits[sources >> 32, entry_indices], counts[sources >> 32, entry_indices] = (
        exit_indices,
        emitted,
    )
    return exits, counts, entries[chunk_offsets[-1] :] & 0xFFFFFFFF


def _candidate_entry_states(
    transducer: CountingTransducer, suffixes: np.ndarray
) -> np.ndarray:
    """Return each chunk's candidate entries, given the suffix of the previous chunk.

    A state represents the text read since some offset, so every start offset in the suffix is tried.
    """
    candidate_counts = np.where(transducer.synchronizes(suffixes), 1, len(suffixes))
    previous_chunks = np.repeat(np.arange(len(candidate_counts)), candidate_counts)
    start_offsets = concat_ranges(np.zeros_like(candidate_counts), candidate_counts)
    symbols = np.where(
        np.arange(len(suffixes))[:, None] < start_offsets,
        FLUSH_SYMBOL,
        suffixes.take(previous_chunks, axis=1),
    )
    states, _ = transducer.run(np.full(len(previous_chunks), START_STATE), symbols)
    return np.unique(previous_chunks + 1 << 32 | states)
