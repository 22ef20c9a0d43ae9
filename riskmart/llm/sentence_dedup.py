"""Deduplicate sentence spans across the corpus, keeping the first occurrence of each."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.llm.jobs import Columns, map_batches, staged_job
from riskmart.llm.spans import merge_spans, remove_spans, select_text_bytes
from riskmart.operators.joins import skew_join
from riskmart.runtime import materialize

# A sentence ends at a line break, at terminal punctuation followed by whitespace, or at CJK
# terminal punctuation. Trailing whitespace is part of the sentence.
SENTENCE_END = re.compile(r"""(?:[.!?]["')\]]*\s|\n|。|！|？)\s*""".encode())


@dataclass(frozen=True)
class SpanRule:
    """Defines spans as a sliding window of ``sentences`` consecutive sentences.

    A span is extended until it has ``min_words``, because very short sentences recur by chance. It
    ends early at ``enough_words``, so that one or two long sentences can also form a span.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 40

    def spans(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield each span's byte range and its digest, normalizing whitespace and ASCII case."""
        text_start = len(text) - len(text.lstrip())
        bounds = [
            text_start,
            *(match.end() for match in SENTENCE_END.finditer(text, text_start)),
        ]
        if bounds[-1] < len(text):
            bounds.append(len(text))
        lowercased = text.lower()
        sentence_words = [
            lowercased[start:stop].split() for start, stop in pairwise(bounds)
        ]
        sentences = [b" ".join(words) for words in sentence_words]
        word_offsets = list(
            accumulate(map(_count_words, sentence_words, sentences), initial=0)
        )
        for index in range(len(sentences)):
            min_end = bisect_left(
                word_offsets, word_offsets[index] + self.min_words, index + 1
            )
            max_end = bisect_left(
                word_offsets, word_offsets[index] + self.enough_words, min_end
            )
            end = max(min_end, min(index + self.sentences, max_end))
            if end > len(sentences):
                return
            digest = xxhash.xxh3_128_digest(b" ".join(sentences[index:end]))
            yield bounds[index], bounds[end], digest


def _count_words(words: list[bytes], sentence: bytes) -> int:
    """Count words, with at least one per 12 bytes (four ideographs) for scripts without spaces."""
    return max(len(words), len(sentence) // 12)


def _hash_spans(batch: pa.RecordBatch, rule: SpanRule) -> Columns:
    rows = []
    starts = []
    stops = []
    digests = []
    repeated_in_doc = []
    for row, text in enumerate(batch["bytes"].to_pylist()):
        first_offsets = {}
        for start, stop, digest in rule.spans(text):
            rows.append(row)
            starts.append(start)
            stops.append(stop)
            digests.append(digest)
            repeated_in_doc.append(first_offsets.setdefault(digest, start) < start)
    digest_halves = np.frombuffer(b"".join(digests), np.int64)
    return {
        "doc_id": batch["doc_id"].to_numpy()[rows],
        "start": starts,
        "stop": stops,
        "high": digest_halves[::2],
        "low": digest_halves[1::2],
        "again": repeated_in_doc,
    }


def find_repeated_sentences(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``doc_id`` and the duplicate ``spans``, as byte ranges, for documents that have any.

    The first occurrence of a span, by ``doc_id`` and then position, is not a duplicate. Spans are
    compared by 128-bit digest. First occurrences are found by aggregation and the join back is
    salted, so even a span that appears in a third of all documents causes no task skew.
    """
    with staged_job(docs.sparkSession) as keep:
        spans = materialize(
            map_batches(
                select_text_bytes(docs).filter("doc_id IS NOT NULL"),
                lambda batch: _hash_spans(batch, rule),
                "doc_id long, start int, stop int, high long, low long, again boolean",
            )
        )
        first_in_doc = spans.filter("NOT again")
        shared_digests = materialize(
            first_in_doc.groupBy("high", "low")
            .agg(expr("min(doc_id) AS first_doc"), expr("count(*) AS holders"))
            .filter("holders > 1")
            .drop("holders")
        )
        cross_doc_duplicates = skew_join(
            first_in_doc, shared_digests, ["high", "low"], spread="doc_id, start"
        ).filter("doc_id > first_doc")
        span_cols = ("doc_id", "start", "stop")
        return keep(
            merge_spans(
                cross_doc_duplicates.select(*span_cols).union(
                    spans.filter("again").select(*span_cols)
                )
            )
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_removed`` and removed ``spans``.

    ``n_removed`` counts bytes. A null text is returned as empty. Rows that share an id are treated
    as one document and get one result. A row with a null id cannot be ordered and is left intact.
    """
    return remove_spans(docs, find_repeated_sentences(docs, rule)).selectExpr(
        "doc_id",
        "CAST(kept AS string) AS text",
        "n_bytes - length(kept) AS n_removed",
        "spans",
    )
