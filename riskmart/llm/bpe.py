"""Byte-level BPE using tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from riskmart.llm.arrays import to_list_array
from riskmart.llm.jobs import Columns, map_batches

# The pre-tokenizer pattern used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN never matches or looks behind across a transition from non-whitespace to
# whitespace, so splitting the text there does not change its tokens.
SAFE_SPLIT_PATTERN = regex.compile(r"(?<=\S)[ \t\r\n]", regex.REVERSE)


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Load a token-to-rank mapping from a file with one base64 token and its rank per line."""
    fields = Path(rank_file).read_bytes().split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }


class Tokenizer:
    """BPE tokenizer without special tokens. Ranks are loaded on the driver and sent to tasks."""

    def __init__(self, rank_file: str | Path, piece_chars: int = 65536) -> None:
        self.ranks = read_ranks(rank_file)
        self.piece_chars = piece_chars

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoded_pieces(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        while len(text) - start > self.piece_chars:
            limit = start + self.piece_chars
            if boundary := SAFE_SPLIT_PATTERN.search(text, start + 1, limit):
                yield self._ids(self._splitting, text[start : boundary.start()])
                start = boundary.start()
                continue
            # A single match may be too long for tiktoken's regex engine, so split in Python.
            for match in regex.compile(SPLIT_PATTERN).finditer(text, start):
                yield self._ids(self._unsplit, match[0])
                if (start := match.end()) >= limit:
                    break
        yield self._ids(self._splitting, text[start:])

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, chunk: str) -> np.ndarray:
        return encoding.encode_to_numpy(chunk, disallowed_special=()).astype(np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Encode text of any length to token ids, passing it to tiktoken in chunks."""
        return np.concatenate(list(self._encoded_pieces(text)))

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes (possibly invalid UTF-8); return None if any id is unknown."""
        try:
            return self._splitting.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None


def _decode_batch(tokenizer: Tokenizer, ids: pa.ListArray) -> list[bytes | None]:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    return [tokenizer.decode(row) for row in np.split(flat_ids, end_offsets[:-1])]


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Encode each row's ``text`` without a shuffle, returning ``doc_id`` and token ``ids``.

    ``round_trip`` also decodes the ids into a binary ``decoded`` column in the same pass. Null or
    empty text yields no ids, special tokens are encoded as plain text, and invalid UTF-8 is
    replaced with U+FFFD. Duplicate rows and rows with a null id are encoded normally.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["bytes"].fill_null(b"").to_pylist()
        encoded_rows = [
            tokenizer.encode(text.decode(errors="replace")) for text in texts
        ]
        ids = to_list_array(
            np.concatenate(encoded_rows), [len(row) for row in encoded_rows]
        )
        round_trip_columns = (
            {"decoded": _decode_batch(tokenizer, ids)} if round_trip else {}
        )
        return {"doc_id": batch["doc_id"], "ids": ids, **round_trip_columns}

    return map_batches(
        docs.selectExpr("CAST(doc_id AS long)", "CAST(text AS binary) AS bytes"),
        encode_batch,
        "doc_id long, ids array<int>" + (", decoded binary" if round_trip else ""),
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the raw ``decoded`` bytes.

    The result is binary because a slice of ids may start or end mid-character. A null or empty
    list decodes to empty bytes, and a list containing a null or unknown id decodes to null.
    """
    return map_batches(
        encoded_docs.selectExpr("CAST(doc_id AS long)", "CAST(ids AS array<int>)"),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "decoded": _decode_batch(tokenizer, batch["ids"]),
        },
        "doc_id long, decoded binary",
    )
