"""Tokenization of text batches into integer word ids for exact n-gram comparison."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedBatch(NamedTuple):
    """All words of a batch in order. ``ids`` index ``vocabulary``; ``rows`` index the texts."""

    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize on ASCII whitespace (space and codes 9 to 13). Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
    rows = tokens.value_parent_indices().to_numpy()[is_word]
    return TokenizedBatch(
        ids[is_word], rows, np.bincount(rows, minlength=len(texts)), encoded.dictionary
    )


def encode_tuples(columns: list[np.ndarray], below: int = 2**63) -> np.ndarray:
    """Encode rows of non-negative ``columns`` as order-preserving integers less than ``below``."""
    codes = np.zeros(len(columns[0]), np.int64)
    limit = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if limit * radix > below:
            distinct, codes = np.unique(codes, return_inverse=True)
            limit = len(distinct)
        codes = codes * radix + column
        limit = limit * radix
    return codes
