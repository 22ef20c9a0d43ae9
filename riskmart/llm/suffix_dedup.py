"""Remove every byte covered by a long substring that occurs more than once in the corpus.

Equal substrings are adjacent in a suffix array (Lee et al., "Deduplicating training data makes
language models better", 2022). A corpus-wide array is unnecessary as long as equal *windows*
(substrings of the minimum length) end up in the same array:

1. A window's *anchor* is its minimizer, the substring with the smallest hash. Texts are split into
   *fragments*, runs of windows that share an anchor. Equal windows have equal anchors, so anchors
   that occur only once are dropped.
2. Fragments with the same anchor are suffix-sorted together, and adjacent windows are compared
   byte by byte.
3. If an anchor has too many fragments for one array, exact duplicates are counted instead of
   sorted, and distinct fragments are split again with longer anchors, up to the whole window.

The same steps find repeated passages, whose windows are measured in words instead of bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit

from riskmart.llm.arrays import (
    flatten_bytes,
    mix64,
    concat_ranges,
    runs,
    rolling_hashes,
    rolling_min,
)
from riskmart.llm.jobs import Columns, join_texts, map_batches, map_groups, staged_job
from riskmart.llm.spans import merge_spans, remove_spans, select_text_bytes
from riskmart.llm.suffix_array import build_suffix_arrays
from riskmart.llm.word_windows import cut_at_words, sort_words
from riskmart.operators.joins import skew_join
from riskmart.operators.rows import union_all
from riskmart.runtime import materialize

# Maximum number of fragments per anchor in a single suffix array.
MAX_GROUP_SIZE = 32

# Small groups are packed into arrays of about _ARRAY_BYTES bytes. Long inputs are processed in
# blocks of _BLOCK_SIZE windows, which fit in the CPU cache.
_ARRAY_BYTES = 2048
_BLOCK_SIZE = 1 << 15

_POSITION_COLUMNS = ["doc_id", "start"]
_FULL_RANGE_EXPRS = (*_POSITION_COLUMNS, "start + length(bytes) AS stop")
_DIGEST_EXPR = "unhex(sha2(bytes, 256)) AS digest"


class _Window(NamedTuple):
    """A window length in bytes or words, with functions to split and sort a batch in that unit."""

    length: int
    cut: Callable[[pa.RecordBatch, int, int], Columns]
    sort: Callable[[pa.Array, np.ndarray, int], tuple[np.ndarray, ...]]

    @property
    def choices(self) -> int:
        """The number of candidate anchors per window in the initial split."""
        return 3 * self.length // 4 + 1


def _find_anchor_changes(
    data: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, and the hash of each new anchor.

    Each window selects its anchor from ``choices`` candidate substrings.
    """
    byte_hashes = mix64(np.arange(256))
    position_mask = np.uint64((1 << (_BLOCK_SIZE + length).bit_length()) - 1)
    block_results = []
    for block_start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        block = byte_hashes[data[block_start : block_start + _BLOCK_SIZE + length - 1]]
        hashes = rolling_hashes(block, length - choices + 1)
        packed_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        minimizers = rolling_min(packed_keys, choices)
        window_starts, _ = runs(minimizers)
        positions = (minimizers[window_starts] & position_mask).astype(np.int64)
        block_results.append(
            (block_start + window_starts, block_start + positions, hashes[positions])
        )
    window_starts, positions, anchors = map(np.concatenate, zip(*block_results))
    changes, _ = runs(positions)
    return window_starts[changes], anchors[changes].view(np.int64)


def _fragment_batch(batch: pa.RecordBatch, length: int, choices: int) -> Columns:
    data, offsets = flatten_bytes(batch["bytes"])
    changes, anchors = _find_anchor_changes(data, length, choices)
    window_limits = offsets[1:] - length + 1
    boundaries = np.unique(np.concatenate([changes, offsets[:-1], window_limits]))
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    (valid_idx,) = np.nonzero(boundaries[:-1] < window_limits[rows])
    rows = rows[valid_idx]
    anchors = anchors[np.searchsorted(changes, boundaries[valid_idx], "right") - 1]
    starts = boundaries[valid_idx] - offsets[rows]
    stops = boundaries[valid_idx + 1] - offsets[rows]
    # Periodic text repeats the same anchor, so merge those occurrences into bounded-size fragments.
    run_starts, run_lengths = runs(rows, anchors, starts // choices)
    return {
        "doc_id": batch["doc_id"].take(rows[run_starts]),
        "start": batch["start"].take(rows[run_starts]),
        "skip": starts[run_starts],
        "size": stops[run_starts + run_lengths - 1] - starts[run_starts] + length - 1,
        "anchor": anchors[run_starts],
        "uses": run_lengths,
    }


def _split_into_fragments(texts: DataFrame, window: _Window, choices: int) -> DataFrame:
    """Return each fragment's source position, byte offset (``skip``), ``size`` and ``anchor``."""
    return map_batches(
        texts.select(*_POSITION_COLUMNS, "bytes"),
        lambda batch: window.cut(batch, window.length, choices),
        "doc_id long, start int, skip int, size int, anchor long, uses int",
    )


def _with_group_size(fragments: DataFrame, least_uses: int) -> DataFrame:
    group_sizes = (
        fragments.groupBy("anchor")
        .agg(expr("count(*) AS group_size"), expr("sum(uses) AS all_uses"))
        .filter(col("all_uses") >= least_uses)
        .drop("all_uses")
    )
    salt_expr = ", ".join(
        name for name in (*_POSITION_COLUMNS, "skip") if name in fragments.columns
    )
    return skew_join(fragments, materialize(group_sizes), "anchor", spread=salt_expr)


def _extract_fragment_bytes(batch: pa.RecordBatch) -> Columns:
    texts = batch["bytes"].to_pylist()
    rows = batch["wanted"].value_parent_indices().to_numpy()
    candidates = batch["wanted"].flatten()
    offsets = candidates.field("skip").to_numpy()
    sizes = candidates.field("size").to_numpy()
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": batch["start"].to_numpy()[rows] + offsets,
        "anchor": candidates.field("anchor"),
        "group_size": candidates.field("group_size"),
        "bytes": [
            texts[row][offset : offset + size]
            for row, offset, size in zip(rows, offsets, sizes)
        ],
    }


def _find_candidate_fragments(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return position, ``anchor``, ``group_size`` and ``bytes`` for repeated-anchor fragments."""
    candidates = (
        _with_group_size(materialize(fragments), least_uses=2)
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            expr(
                "sort_array(collect_list(struct(skip, size, anchor, group_size))) AS wanted"
            )
        )
    )
    schema = "doc_id long, start int, anchor long, group_size long, bytes binary"
    return materialize(
        map_batches(
            join_texts(texts, candidates, _POSITION_COLUMNS),
            _extract_fragment_bytes,
            schema,
        )
    )


def mark_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, array_sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions that start a window repeated within its suffix array.

    ``offsets`` are the fragment boundaries, which no window crosses. ``array_sizes`` partitions the
    same bytes into ranges that each get their own suffix array.
    """
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
    ] = True
    order = build_suffix_arrays(data, array_sizes)
    order = order[is_window_start[order]]
    is_repeated = np.zeros(len(data), bool)
    for block_start in range(0, len(order) - 1, _BLOCK_SIZE):
        positions = order[block_start : block_start + _BLOCK_SIZE + 1]
        windows = sliding_window_view(data, length)[positions]
        is_equal = (windows[1:] == windows[:-1]).all(axis=1)
        is_repeated[positions[1:][is_equal]] = is_repeated[positions[:-1][is_equal]] = (
            True
        )
    return is_repeated


def _find_byte_repeats(
    fragments: pa.Array, anchors: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the rows, starts and stops of repeated ranges, given complete anchor groups."""
    data, offsets = flatten_bytes(fragments)
    group_starts = offsets[runs(anchors)[0]]
    array_starts = group_starts[runs(group_starts // _ARRAY_BYTES)[0]]
    is_repeated = mark_repeated_windows(
        data, offsets, np.diff(array_starts, append=len(data)), length
    )
    (window_starts,) = np.nonzero(is_repeated)
    rows = np.searchsorted(offsets, window_starts, "right") - 1
    run_starts, run_lengths = runs(rows, window_starts - np.arange(len(window_starts)))
    starts = window_starts[run_starts] - offsets[rows[run_starts]]
    return rows[run_starts], starts, starts + run_lengths + length - 1


def _find_batch_repeated_ranges(batch: pa.RecordBatch, window: _Window) -> Columns:
    """Find repeated ranges in complete anchor groups, deduplicating fragments before sorting."""
    codes = batch["bytes"].dictionary_encode().indices.to_numpy()
    _, unique_idx, counts = np.unique(codes, return_index=True, return_counts=True)
    (rows,) = np.nonzero(counts[codes] > 1)
    starts = np.zeros_like(rows)
    stops = pc.binary_length(batch["bytes"]).to_numpy()[rows]

    anchors = batch["anchor"].to_numpy()[unique_idx]
    needs_sort = np.isin(anchors, anchors[counts == 1])
    if needs_sort.any():
        unique_idx = unique_idx[needs_sort]
        fragments = batch["bytes"].take(unique_idx)
        match_rows, match_starts, match_stops = window.sort(
            fragments, anchors[needs_sort], window.length
        )
        rows = np.concatenate([rows, unique_idx[match_rows]])
        starts = np.concatenate([starts, match_starts])
        stops = np.concatenate([stops, match_stops])
    base_offsets = batch["start"].to_numpy()[rows]
    doc_ids = batch["doc_id"].take(rows)
    return {
        "doc_id": doc_ids,
        "start": base_offsets + starts,
        "stop": base_offsets + stops,
    }


def _get_first_occurrences(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the first position and occurrence count (``uses``) of each distinct key."""
    return materialize(
        df.groupBy(*key_columns)
        .agg(expr("min(struct(doc_id, start)) AS first"), expr("count(*) AS uses"))
        .select("first.*", "uses", *key_columns)
    )


def _filter_duplicated(df: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    return df.join(first_occurrences.filter("uses = 1"), _POSITION_COLUMNS, "left_anti")


def _find_repeated_ranges(
    fragments: DataFrame, texts: DataFrame, window: _Window, max_group: int
) -> DataFrame:
    """Find the ranges of repeated windows in ``fragments``, which were split from ``texts``."""
    remaining_choices = [isqrt(window.choices), 1]
    duplicate_ranges, sort_inputs = [], []
    within_limit = col("group_size") <= max_group
    while True:
        candidates = _find_candidate_fragments(fragments, texts).filter(
            F.length("bytes") >= window.length
        )
        sort_inputs.append(candidates.filter(within_limit))
        if (oversized := candidates.filter(~within_limit)).isEmpty():
            break
        first_occurrences = _get_first_occurrences(oversized, "anchor", "bytes")
        duplicate_ranges.append(
            _filter_duplicated(
                oversized.selectExpr(*_FULL_RANGE_EXPRS), first_occurrences
            )
        )
        deduplicated = materialize(
            _with_group_size(first_occurrences, least_uses=1).drop("uses")
        )
        if (
            not remaining_choices
            or (texts := deduplicated.filter(~within_limit)).isEmpty()
        ):
            sort_inputs.append(deduplicated)
            break
        sort_inputs.append(deduplicated.filter(within_limit))
        fragments = _split_into_fragments(texts, window, remaining_choices.pop(0))
    suffix_ranges = map_groups(
        union_all(sort_inputs),
        "anchor",
        lambda batch: _find_batch_repeated_ranges(batch, window),
        "doc_id long, start int, stop int",
        order=["group_size"],
    )
    return union_all([suffix_ranges, *duplicate_ranges])


def _prepare_texts(docs: DataFrame, min_bytes: int) -> DataFrame:
    return (
        select_text_bytes(docs)
        .filter(f"doc_id IS NOT NULL AND length(bytes) >= {min_bytes}")
        .withColumn("start", lit(0))
    )


def find_repeated_spans(
    docs: DataFrame, length: int = 400, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` covered by repeated ``length``-byte substrings."""
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    window = _Window(length, _fragment_batch, _find_byte_repeats)
    texts = _prepare_texts(docs, length)
    with staged_job(docs.sparkSession) as persist_result:
        digests = materialize(texts.selectExpr(*_FULL_RANGE_EXPRS, _DIGEST_EXPR))
        first_occurrences = _get_first_occurrences(digests, "digest")
        fragments = _split_into_fragments(texts, window, window.choices).join(
            first_occurrences, _POSITION_COLUMNS, "left_semi"
        )
        repeated_ranges = _find_repeated_ranges(fragments, texts, window, max_group)
        return persist_result(
            merge_spans(
                union_all(
                    [
                        repeated_ranges,
                        _filter_duplicated(digests.drop("digest"), first_occurrences),
                    ]
                )
            )
        )


def find_repeated_word_spans(
    docs: DataFrame, words: int = 50, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` covered by repeated n-grams of ``words`` words.

    Words are split on ASCII whitespace. N-grams are compared bytewise, with no minimum byte length.
    """
    if words < 2:
        raise ValueError(f"words must be at least 2, not {words}")
    window = _Window(words, cut_at_words, sort_words)
    texts = _prepare_texts(docs, 2 * words - 1)
    with staged_job(docs.sparkSession) as persist_result:
        first_occurrences = _get_first_occurrences(
            texts.selectExpr(*_POSITION_COLUMNS, _DIGEST_EXPR), "digest"
        )
        fragments = materialize(_split_into_fragments(texts, window, window.choices))
        duplicate_ranges = _filter_duplicated(fragments, first_occurrences).selectExpr(
            "doc_id", "skip AS start", "skip + size AS stop"
        )
        repeated_ranges = _find_repeated_ranges(
            fragments.join(first_occurrences, _POSITION_COLUMNS, "left_semi"),
            texts,
            window,
            max_group,
        )
        return persist_result(
            merge_spans(union_all([repeated_ranges, duplicate_ranges]))
        )


def _extract_short_passages(batch: pa.RecordBatch, words: int, length: int) -> Columns:
    """Extract ``words``-word n-grams under ``length`` bytes after stripping outer punctuation."""
    rows = []
    starts = []
    passages = []
    punctuation_bytes = punctuation.encode()
    for row, text in enumerate(batch["bytes"].to_pylist()):
        data = np.frombuffer(b" " + text + b" ", np.uint8)
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        word_starts, word_stops = (
            np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
        )
        last_word_starts = word_starts[words - 1 :]
        for first_word in np.flatnonzero(
            last_word_starts - word_stops[: len(last_word_starts)] < length
        ):
            stop = word_stops[first_word + words - 1]
            left_stripped = text[word_starts[first_word] : stop].lstrip(
                punctuation_bytes
            )
            if 0 < len(passage := left_stripped.rstrip(punctuation_bytes)) < length:
                rows.append(row)
                starts.append(stop - len(left_stripped))
                passages.append(passage)
    return {
        "doc_id": batch["doc_id"].to_numpy()[rows],
        "start": starts,
        "bytes": passages,
    }


def find_repeated_passages(docs: DataFrame, length: int, words: int) -> DataFrame:
    """Extend ``find_repeated_spans`` with repeated ``words``-word n-grams under ``length`` bytes.

    Words are split on whitespace. These short n-grams are compared by SHA-256 digest.
    """
    with staged_job(docs.sparkSession) as persist_result:
        long_ranges = find_repeated_spans(docs, length).selectExpr(
            "doc_id", "inline(spans)"
        )
        short_passages = materialize(
            map_batches(
                select_text_bytes(docs).filter("doc_id IS NOT NULL"),
                lambda batch: _extract_short_passages(batch, words, length),
                "doc_id long, start int, bytes binary",
            ).selectExpr(*_FULL_RANGE_EXPRS, _DIGEST_EXPR)
        )
        duplicate_ranges = _filter_duplicated(
            short_passages.drop("digest"),
            _get_first_occurrences(short_passages, "digest"),
        )
        return persist_result(merge_spans(union_all([long_ranges, duplicate_ranges])))


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    whole_characters: bool = True,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings from rows of ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Null text is treated as empty, duplicate rows count as
    repeats, and rows with a null ID are neither compared nor modified. See ``remove_spans`` for
    ``whole_characters``.

    ``passage_words`` adds a ``passages`` column from running ``find_repeated_word_spans`` on the
    input with that word count. It includes repeats too short to be removed and does not affect
    ``kept``.
    """
    deduplicated = remove_spans(
        docs, find_repeated_spans(docs, length), whole_characters
    )
    if passage_words is None:
        return deduplicated
    passages = find_repeated_word_spans(docs, passage_words).withColumnRenamed(
        "spans", "passages"
    )
    return join_texts(deduplicated, passages, "doc_id", "left").withColumn(
        "passages", coalesce("passages", array())
    )
