"""Word shingle sets, their pigeonhole signatures, and exact comparison within small groups."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskmart.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from riskmart.llm.words import split_words, encode_tuples

# Number of shingles per chunk when computing set intersections.
_CHUNK_SIZE = 4096


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in a batch.

    ``codes`` are collision-free but local to the batch; ``hashes`` are stable across batches.
    """

    sizes: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build ASCII-lowercased ``width``-word shingles. A shorter text yields a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(words.counts)
    window_counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    rows = np.arange(len(texts)).repeat(window_counts)
    starts = concat_ranges(offsets[:-1], window_counts)
    stops = offsets[1:].repeat(window_counts)
    # Word ID 0 is reserved for padding short texts.
    word_ids = np.concatenate([words.ids + 1, np.zeros(width, np.int32)])
    columns = [word_ids[starts + k] * (starts + k < stops) for k in range(width)]
    codes = encode_tuples(columns, below=2**63 // max(len(texts), 1))
    _, unique_idx = np.unique(encode_tuples([rows, codes]), return_index=True)

    vocabulary = [b"", *words.vocabulary.cast(pa.binary()).to_pylist()]
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes = np.zeros(len(unique_idx), np.uint64)
    for column in columns:
        hashes = mix64(hashes ^ word_hashes[column[unique_idx]])
    return ShingleSets(
        np.bincount(rows[unique_idx], minlength=len(texts)), codes[unique_idx], hashes
    )


class Segments(NamedTuple):
    """The segments of each set in one size band, with a shingle-to-segment mapping."""

    counts: np.ndarray
    keys: np.ndarray
    of_shingle: np.ndarray
    shingle_hashes: np.ndarray

    @property
    def deletion_keys(self) -> np.ndarray:
        """For each shingle, the key of its segment with that shingle removed."""
        return self.keys[self.of_shingle] - self.shingle_hashes


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Sets are bucketed by size into bands wide enough that similar sets fall in the same or adjacent
    bands. Each band hash-partitions the shingles into more segments than the maximum symmetric
    difference between one of its sets and a similar set. A pair is matched in the band of its
    smaller set.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        is_valid_threshold = (
            isinstance(self.threshold, Fraction) and 0 < self.threshold <= 1
        )
        if self.width < 1 or not is_valid_threshold:
            raise ValueError(
                "width must be positive, and threshold a Fraction above 0 and up to 1"
            )

    def _band_floors(self) -> np.ndarray:
        lower_bounds = [1]
        growth_factor = max(Fraction(3, 2), 1 / self.threshold)
        while lower_bounds[-1] < 2**32:
            lower_bounds.append(ceil(lower_bounds[-1] * growth_factor))
        return np.array(lower_bounds)

    def _band_tops(self, sizes: np.ndarray, own: bool) -> np.ndarray:
        """Return the upper bound of each set's band if ``own``, otherwise of the previous band.

        The result is 0 where all sets in that band are too small to be similar.
        """
        lower_bounds = self._band_floors()
        next_band = np.searchsorted(lower_bounds, sizes, "right")
        upper_bounds = (
            lower_bounds[next_band if own else np.maximum(next_band - 1, 0)] - 1
        )
        return upper_bounds * self.reached(upper_bounds, sizes)

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between each set and a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (denominator - numerator) * sizes // numerator

    def most_differences_from_smaller(self, sizes: np.ndarray, own: bool) -> np.ndarray:
        """Like ``most_differences``, but only for equal-size or smaller sets in the given band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        other_sizes = np.minimum(sizes, self._band_tops(sizes, own))
        return (
            (denominator - numerator)
            * (sizes + other_sizes)
            // (denominator + numerator)
        )

    def segments(self, sets: ShingleSets, own: bool) -> Segments:
        """Partition each set into segments.

        A segment's key is the sum of its shingle hashes and a hash of its band and index.
        """
        upper_bounds = self._band_tops(sets.sizes, own)
        counts = (self.most_differences(upper_bounds) + 1) * (upper_bounds > 0)
        keys = mix64(
            mix64(upper_bounds).repeat(counts)
            + concat_ranges(0 * counts, counts).astype(np.uint64)
        )
        hashes = sets.hashes[(upper_bounds > 0).repeat(sets.sizes)]
        sizes = sets.sizes * (upper_bounds > 0)
        local_idx = (hashes >> np.uint64(33)).astype(np.int64) * counts.repeat(
            sizes
        ) >> 31
        segment_idx = lengths_to_offsets(counts)[:-1].repeat(sizes) + local_idx
        np.add.at(keys, segment_idx, hashes)
        return Segments(counts, keys.view(np.int64), segment_idx, hashes.view(np.int64))


def compute_intersection_sizes(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes for a bounded number of shingle sets."""
    order = codes.argsort()
    codes = codes[order]
    rows = np.arange(len(sizes)).repeat(sizes)[order]
    equals_previous = np.concatenate([[False], codes[1:] == codes[:-1], [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = rows[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for chunk_start in range(0, columns.max(initial=-1) + 1, _CHUNK_SIZE):
        chunk = slice(
            *np.searchsorted(columns, [chunk_start, chunk_start + _CHUNK_SIZE])
        )
        incidence = np.zeros(
            (len(sizes), columns[chunk][-1] - chunk_start + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - chunk_start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def find_component_roots(
    adjacency: np.ndarray, priority_order: np.ndarray
) -> np.ndarray:
    """Return the root of each node's connected component, given a symmetric adjacency matrix.

    The root is the component's first node in ``priority_order``.
    """
    roots = np.full(len(adjacency), -1)
    for root in priority_order:
        if roots[root] < 0:
            roots[root], frontier = root, [root]
            while len(frontier):
                (frontier,) = np.nonzero(adjacency[frontier].any(axis=0) & (roots < 0))
                roots[frontier] = root
    return roots
