"""Queries that run each corpus operator on its full input table with production settings.

``folder`` contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<table>.parquet``.
Where an operator returns full texts or token lists, its query reports their sizes and digests.
"""

from __future__ import annotations

import os
from fractions import Fraction
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, regexp_extract

from riskmart.llm.bpe import Tokenizer, encode_documents
from riskmart.llm.decontamination import flag_contaminated
from riskmart.llm.html_text import extract_main_text, load_seed_pages, train_block_tree
from riskmart.llm.jaccard import cluster_similar_documents
from riskmart.llm.quality import apply_quality_rules
from riskmart.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from riskmart.llm.sharding import assign_shards, get_shard
from riskmart.llm.shingles import JaccardSimilarity
from riskmart.llm.suffix_dedup import remove_repeated_bytes
from riskmart.llm.url_filter import RuleMiner, apply_url_list, classify_urls
from riskmart.llm.warc import WarcArchive
from riskmart.operators.joins import skew_join
from riskmart.runtime import materialize, new_scratch_path

SHARDS = 16
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Manually curated URL rules: host, path prefix and verdict.
URL_LIST = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block') AS rules (host, path, verdict)
"""


def load_reference_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, the DuckDB reference for all or part of a query's result."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_multilingual_tokenizer(tokenizer_folder: str | None = None) -> Tokenizer:
    """Load the ``RANK_FILE`` vocabulary from the given folder, by default ``$TOKENIZER_DIR``."""
    return Tokenizer(Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, and whether it and its source pass the rules."""
    return apply_quality_rules(
        read_table(spark, folder, "documents"), host="source"
    ).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *"failed_rules host host_rate host_verdict".split(),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    similarity = JaccardSimilarity(width=3, threshold=Fraction(90, 100))
    return cluster_similar_documents(read_table(spark, folder, "documents"), similarity)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    tree = train_block_tree(load_seed_pages(spark))
    extracted = extract_main_text(read_table(spark, folder, "pages"), tree)
    return extracted.withColumn("n_chars", length("text").cast("long"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    return encode_documents(
        docs, load_multilingual_tokenizer(), round_trip=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the sentence spans that occur earlier in the corpus.

    Spans are two sentences long, since a passage quoted from mid-sentence has few complete ones.
    """
    docs = read_table(spark, folder, "documents")
    return remove_repeated_sentences(docs, SpanRule(sentences=2)).selectExpr(
        "doc_id", "text", "n_removed", "CAST(size(spans) AS long) AS n_spans"
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a WARC archive with payload deduplication and read the records back."""
    archive = WarcArchive(spark, new_scratch_path(spark, "warc"))
    archive.write(read_table(spark, folder, "pages"), min_revisit_bytes=0)
    return archive.read(archive.index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or with other parameters."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page using ``URL_LIST``, falling back to rules mined from labelled URLs.

    A URL is labelled with its ``URL_LIST`` verdict if it has one. Otherwise it is labelled as
    blocked if the document whose id ends its path is toxic or low quality.
    """
    pages = read_table(spark, folder, "pages")
    curated_rules = spark.sql(URL_LIST)
    doc_id = regexp_extract("path", r"/([0-9]+)[^/]*/?$", 1).try_cast("long")
    urls = materialize(
        apply_url_list(pages, curated_rules).select(
            "url", "verdict", doc_id.alias("doc_id")
        )
    )
    labels = read_table(spark, folder, "labels").select("doc_id", "quality", "toxic")
    labelled_urls = skew_join(urls, labels, "doc_id", "left", spread="url").selectExpr(
        "url", "coalesce(verdict = 'block', toxic = 1 OR quality = 0) AS blocked"
    )
    return classify_urls(pages, curated_rules, RuleMiner().mine(labelled_urls)).drop(
        "url"
    )


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and return removal statistics per document.

    Fifty words are often shorter than 400 bytes, so ``n_passage_bytes`` counts the bytes in
    duplicated 50-word passages, whether they are removed or not.
    """
    docs = read_table(spark, folder, "documents")
    deduplicated = remove_repeated_bytes(
        docs, length=400, whole_characters=False, passage_words=50
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (n, span) -> n + span.stop - span.start) AS n_passage_bytes",
    )


def stable_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    doc_stats = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(doc_stats, SHARDS).withColumn(
        "grown_shard", get_shard(col("doc_id"), SHARDS + 1)
    )
