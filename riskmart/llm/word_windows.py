"""Word-window splitting and matching within a batch, as ``suffix_dedup`` does for byte windows.

A window spans from the first byte of its first word to the last byte of its last word. Two windows
match only if they are byte-identical, including whitespace.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskmart.llm.arrays import flatten_bytes, mix64, concat_ranges, runs, rolling_min
from riskmart.llm.jobs import Columns
from riskmart.llm.words import encode_tuples

# Rows are processed in blocks of about this many bytes so that they fit in the CPU cache.
_BLOCK_BYTES = 1 << 16

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_POSITION_MASK = np.uint64(2**32 - 1)


def _find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(in_word & is_boundary[:-1]),
        np.flatnonzero(in_word & is_boundary[1:]) + 1,
    )


def _find_window_starts(
    word_starts: np.ndarray, offsets: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the row index of each window."""
    word_offsets = np.searchsorted(word_starts, offsets)
    counts = np.maximum(np.diff(word_offsets) - words + 1, 0)
    return concat_ranges(word_offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def cut_at_words(batch: pa.RecordBatch, words: int, choices: int) -> Columns:
    """Split each text chunk into fragments: runs of windows that share an anchor.

    A window's anchor is its minimizer, the lowest-hashing of its ``choices`` candidate n-grams.
    """
    texts, bounds = flatten_bytes(batch["bytes"])
    blocks = np.append(runs(bounds[:-1] // _BLOCK_BYTES)[0], batch.num_rows)
    max_block_bytes = np.diff(bounds[blocks]).max()
    powers, inverses = (
        np.full(max_block_bytes, base, np.uint64).cumprod()
        for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    prefix_sums = np.zeros(max_block_bytes + 1, np.uint64)
    results = []
    for low, high in pairwise(blocks):
        data = texts[bounds[low] : bounds[high]]
        offsets = bounds[low : high + 1] - bounds[low]
        word_starts, word_ends = _find_word_bounds(data, offsets)
        windows, window_rows = _find_window_starts(word_starts, offsets, words)
        # Anchors use a polynomial rolling hash of their bytes, scaled to be position-independent.
        np.cumsum(data * inverses[: len(data)], out=prefix_sums[1 : len(data) + 1])
        anchor_ends = word_ends[words - choices :]
        hashes = mix64(
            (prefix_sums[anchor_ends] - prefix_sums[word_starts[: len(anchor_ends)]])
            * powers[anchor_ends - 1]
        )
        packed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = rolling_min(packed_hashes, choices)[windows]
        run_starts, run_lengths = runs(minimizers)
        rows, anchors = window_rows[run_starts], hashes[
            minimizers[run_starts] & _POSITION_MASK
        ].view(np.int64)
        # Periodic text repeats the same anchor; merge those runs into fragments of bounded size.
        first_runs, run_counts = runs(
            rows, anchors, (run_starts - np.searchsorted(window_rows, rows)) // choices
        )
        rows, starts = rows[first_runs], word_starts[windows[run_starts[first_runs]]]
        sizes = (
            word_ends[
                windows[(run_starts + run_lengths - 1)[first_runs + run_counts - 1]]
                + words
                - 1
            ]
            - starts
        )
        results.append(
            (low + rows, starts - offsets[rows], sizes, anchors[first_runs], run_counts)
        )
    rows, *values = map(np.concatenate, zip(*results))
    chunk_keys = {name: batch[name].take(rows) for name in ("doc_id", "start")}
    return chunk_keys | dict(zip(("skip", "size", "anchor", "uses"), values))


def _rank_suffixes(
    data: np.ndarray, word_starts: np.ndarray, word_ends: np.ndarray, words: int
) -> np.ndarray:
    """Rank the suffix at each word by its first ``words`` words, using prefix doubling."""

    def dense_rank(*columns: np.ndarray) -> np.ndarray:
        return np.unique(encode_tuples(list(columns)), return_inverse=True)[1]

    offsets = np.append(np.column_stack([word_starts, word_ends]), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    tokens = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    word_ids, separator_ids = (
        tokens.dictionary_encode().indices.to_numpy().reshape(-1, 2).T
    )
    ranks, prefix_len = dense_rank(word_ids[:-1], separator_ids[:-1], word_ids[1:]), 2
    while prefix_len < words:
        # Double twice per iteration. The four parts overlap so that every separator is covered.
        step = min(3 * (prefix_len - 1), words - prefix_len)
        size = max(len(ranks) - step, 0)
        ranks, prefix_len = (
            dense_rank(*(ranks[step * n // 3 :][:size] for n in range(4))),
            prefix_len + step,
        )
    return ranks


def sort_words(
    fragments: pa.Array, anchors: np.ndarray, words: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start offset and end offset of each run of duplicate windows.

    ``fragments`` must contain complete anchor groups.
    """
    texts, bounds = flatten_bytes(fragments)
    group_starts, results = runs(anchors)[0], []
    blocks = np.append(
        group_starts[runs(bounds[group_starts] // _BLOCK_BYTES)[0]], len(fragments)
    )
    for low, high in pairwise(blocks):
        data = texts[bounds[low] : bounds[high]]
        offsets = bounds[low : high + 1] - bounds[low]
        word_starts, word_ends = _find_word_bounds(data, offsets)
        windows, window_rows = _find_window_starts(word_starts, offsets, words)
        ranks = _rank_suffixes(data, word_starts, word_ends, words)[windows]
        is_duplicate = np.bincount(ranks)[ranks] > 1
        windows = windows[is_duplicate]
        window_rows = window_rows[is_duplicate]
        run_starts, run_lengths = runs(windows - np.arange(len(windows)))
        rows = window_rows[run_starts]
        last_words = windows[run_starts] + run_lengths + words - 2
        row_offsets = offsets[rows]
        results.append(
            (
                low + rows,
                word_starts[windows[run_starts]] - row_offsets,
                word_ends[last_words] - row_offsets,
            )
        )
    return tuple(map(np.concatenate, zip(*results)))
