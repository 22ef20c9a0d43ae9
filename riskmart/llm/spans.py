"""Remove byte ranges from texts, the final step of both substring deduplication methods."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    when,
)

from riskmart.llm.jobs import join_texts, use_small_batches


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as UTF-8 ``bytes``, treating null text as empty."""
    return docs.selectExpr(
        "CAST(doc_id AS long)", "CAST(coalesce(text, '') AS binary) AS bytes"
    )


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` ranges into sorted ``spans`` per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", coalesce(col("start") > prev_max_stop, lit(True)))
        .withColumn(
            "span_start", F.max(when(col("opens"), col("start"))).over(doc_window)
        )
        .groupBy("doc_id", "span_start")
        .agg(expr("max(stop) AS stop"))
        .groupBy("doc_id")
        .agg(
            expr("sort_array(collect_list(struct(span_start AS start, stop))) AS spans")
        )
    )


def _strip_spans(text: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    chunks, cursor = [], 0
    for span in spans:
        start, stop = span["start"], span["stop"]
        while (
            whole_characters
            and start < min(stop, len(text))
            and text[start] & 0xC0 == 0x80
        ):
            start += 1
        while (
            whole_characters and start < stop < len(text) and text[stop] & 0xC0 == 0x80
        ):
            stop -= 1
        chunks.append(text[cursor:start])
        cursor = stop
    return b"".join([*chunks, text[cursor:]])


def _strip_spans_column(text: Column, spans: Column, whole_characters: bool) -> Column:
    def strip_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        stripped = [
            _strip_spans(data or b"", ranges or [], whole_characters)
            for data, ranges in pairs
        ]
        return pa.array(stripped, pa.binary())

    return arrow_udf(strip_batch, "binary")(text.cast("binary"), spans)


def remove_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool = True
) -> DataFrame:
    """Remove spans, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` bytes per input row.

    With ``whole_characters``, characters only partially covered by a span are preserved, so
    ``kept`` is valid UTF-8.
    """
    use_small_batches(docs.sparkSession)
    return join_texts(select_text_bytes(docs), spans, "doc_id", "left").select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _strip_spans_column(col("bytes"), spans["spans"], whole_characters).alias(
            "kept"
        ),
    )


def with_spans_removed(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``docs`` with the characters fully covered by ``spans`` removed from ``text``."""
    use_small_batches(docs.sparkSession)
    stripped = _strip_spans_column(docs["text"], spans["spans"], whole_characters=True)
    columns = {name: docs[f"`{name}`"] for name in docs.columns}
    columns["text"] = stripped.cast("string").alias("text")
    return join_texts(docs, spans, "doc_id", "left").select(*columns.values())
