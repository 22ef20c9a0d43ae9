"""Compare query results on the sample tables with SQL or Python reference implementations."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from riskmart.llm import queries
from tests.llm.corpus import collect_by_id
from tests.llm.test_suffix_dedup import brute_force_dedup, brute_force_passages
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.001")


def read_column_by_id(folder, table_name, column):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.host_quality, "document_counts"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.url_verdicts, "listed_url_rules"),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
            )
        result = connection.sql(queries.load_reference_sql(statement))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, folder).select(*expected[0]), expected)


def test_main_text_matches_article_element(spark, folder):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    assert collect_tuples(
        queries.main_text(spark, folder), "page_id", "text", "n_chars"
    ) == [
        (page_id, text := extract_article_text(page), len(text))
        for page_id, page in read_column_by_id(folder, "pages", "html").items()
    ]


def test_token_digests(spark, folder):
    tokenizer = queries.load_multilingual_tokenizer()
    expected = []
    for doc_id, text in read_column_by_id(folder, "documents", "text").items():
        token_ids = tokenizer.encode(text)
        joined_ids = ",".join(map(str, token_ids))
        expected.append(
            (doc_id, len(token_ids), sha256(joined_ids.encode()), sha256(text.encode()))
        )
    assert collect_tuples(queries.token_round_trip(spark, folder)) == expected


def test_repeated_byte_removal_matches_brute_force(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    passage_bytes = {
        doc_id: sum(span["stop"] - span["start"] for span in passages)
        for doc_id, passages in zip(texts, brute_force_passages(texts.values(), 50))
    }
    assert collect_tuples(queries.repeated_byte_removal(spark, folder)) == [
        (
            doc_id,
            size := len(text.encode()),
            size - len(retained),
            n_spans,
            sha256(retained),
            passage_bytes[doc_id],
        )
        for (doc_id, text), (retained, n_spans) in zip(
            texts.items(), brute_force_dedup(texts.values(), 400)
        )
    ]


def test_removes_sentences_from_later_duplicates(spark, folder):
    rows = collect_by_id(queries.sentence_span_dedup(spark, folder))
    first_id_by_text = {}
    for doc_id, text in read_column_by_id(folder, "documents", "text").items():
        assert len(rows[doc_id]["text"].encode()) + rows[doc_id]["n_removed"] == len(
            text.encode()
        )
        if (
            first_id_by_text.setdefault(text, doc_id) != doc_id
            and len(text.split()) > 50
        ):
            assert rows[doc_id]["n_spans"] > 0


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder):
    items = read_column_by_id(folder, "benchmark", "text").values()
    assert collect_tuples(
        queries.benchmark_leaks(spark, folder), "doc_id", "contaminated"
    ) == [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_column_by_id(folder, "documents", "text").items()
    ]


def test_warc_round_trip_preserves_payload_size(spark, folder):
    sizes = [
        (page_id, len(page.encode()))
        for page_id, page in read_column_by_id(folder, "pages", "html").items()
    ]
    assert (
        collect_tuples(
            queries.warc_round_trip(spark, folder), "page_id", "payload_bytes"
        )
        == sizes
    )


def test_sharding_preserves_document_size_and_checksum(spark, folder):
    rows = collect_by_id(queries.stable_shards(spark, folder))
    for doc_id, text in read_column_by_id(folder, "documents", "text").items():
        row, data = rows[doc_id], text.encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert row["grown_shard"] in (row["shard"], queries.SHARDS)
