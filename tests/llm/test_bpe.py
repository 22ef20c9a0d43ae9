from copy import copy

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.llm.bpe import SPLIT_PATTERN, decode_documents, encode_documents
from riskmart.llm.queries import load_multilingual_tokenizer
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_by_id,
    documents,
    table,
)
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u3000'srl7.é語😀\0",
    "  ",
    "'re",
    "word",
    "\u0301",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def eager_splitter(tokenizer):
    small_chunk_tokenizer = copy(tokenizer)
    small_chunk_tokenizer.piece_chars = 4
    return small_chunk_tokenizer


@settings(deadline=None, database=None, max_examples=1000)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_chunking_preserves_tokens(eager_splitter, library, text):
    assert eager_splitter.encode(text).tolist() == library.encode_ordinary(text)


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, library):
    texts = [
        None,
        "",
        "It's <|endoftext|> 12 ",
        TextGenerator(1).text(60_000),
        "語、" * 40_000,
        "a" * 99_999,
    ]
    encoded = encode_documents(documents(spark, texts), tokenizer, round_trip=True)
    rows = collect_by_id(encoded)
    decoded = collect_by_id(decode_documents(encoded, tokenizer))
    for doc_id, text in enumerate(text or "" for text in texts):
        assert rows[doc_id]["ids"] == library.encode_ordinary(text)
        assert rows[doc_id]["decoded"] == decoded[doc_id]["decoded"] == text.encode()


def test_long_whitespace_run_round_trips(tokenizer):
    text = "x" + " " * 2_000_000 + "y"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, tokenizer):
    token_id_lists = [[tokenizer.ranks[b"\xc3"]], None, [], [10**6], [-1], [5, None]]
    encoded = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, ids array<int>"
    )
    decoded = [
        value for _, value in collect_tuples(decode_documents(encoded, tokenizer))
    ]
    assert decoded == [b"\xc3", b"", b"", None, None, None]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer):
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, "a")])
    ids = [tokenizer.ranks[b"a"]]
    assert collect_tuples(encode_documents(docs, tokenizer)) == [
        (1, ids),
        (1, ids),
        (None, ids),
    ]
    assert encode_documents(documents(spark, []), tokenizer).isEmpty()
