"""Corpus pipeline: quality filtering, document and passage dedup, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the source table directory. All
stages except the last preserve the input columns. Every stage treats null text as empty, passes
other nulls through and returns an empty result for empty input. Stages that drop documents key on
``doc_id``, so they also drop rows where it is null.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskmart.llm.bpe import encode_documents
from riskmart.llm.decontamination import flag_contaminated
from riskmart.llm.jaccard import cluster_similar_documents
from riskmart.llm.jobs import staged_job
from riskmart.llm.quality import apply_quality_rules
from riskmart.llm.queries import load_multilingual_tokenizer, read_table
from riskmart.llm.shingles import JaccardSimilarity
from riskmart.llm.spans import with_spans_removed
from riskmart.llm.suffix_dedup import find_repeated_passages
from riskmart.runtime import IterationCheckpointer, materialize

NEAR_DUPLICATES = JaccardSimilarity(width=5, threshold=Fraction(4, 5))

# A repeated passage is removed if it reaches either length threshold.
MIN_REPEAT_WORDS = 50
MIN_REPEAT_BYTES = 250


def _drop_rejected(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Anti-join on rejected ids, materialized so Spark can size them and broadcast if small."""
    rejected_ids = materialize(rejected_docs.select("doc_id"))
    retained_docs = docs.filter("doc_id IS NOT NULL").join(
        rejected_ids, "doc_id", "left_anti"
    )
    return retained_docs.select(*(f"`{name}`" for name in docs.columns))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail document- or source-level quality rules, including empty ones."""
    return _drop_rejected(
        docs, apply_quality_rules(docs, host="source").filter("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per cluster."""
    duplicates = cluster_similar_documents(docs, NEAR_DUPLICATES).filter(
        "doc_id != component_id"
    )
    return _drop_rejected(docs, duplicates).dropDuplicates(["doc_id"])


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute ``n_chars`` and drop empty documents."""
    deduped = with_spans_removed(
        docs, find_repeated_passages(docs, MIN_REPEAT_BYTES, MIN_REPEAT_WORDS)
    )
    return deduped.withColumn("n_chars", length("text").cast("long")).filter(
        "doc_id IS NOT NULL AND n_chars > 0"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, verbatim or paraphrased."""
    flagged = flag_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, flagged.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and the SHA-256 of the decoded bytes."""
    return encode_documents(
        docs, load_multilingual_tokenizer(), round_trip=True
    ).selectExpr(
        "doc_id",
        "ids",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with staged_job(spark):
            docs = checkpointer.save(stage(spark, docs, sf_dir))
    return docs
