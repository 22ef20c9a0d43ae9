import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.llm.spans import remove_spans
from riskmart.llm.suffix_array import build_suffix_arrays
from riskmart.llm.suffix_dedup import (
    remove_repeated_bytes,
    find_repeated_spans,
    find_repeated_word_spans,
)
from riskmart.runtime import setting
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_by_id,
    documents,
    table,
)
from tests.support import collect_tuples


def brute_force_suffix_arrays(texts):
    suffix_array, offset = [], 0
    for text in texts:
        suffix_array += [
            offset + start
            for start in sorted(range(len(text)), key=lambda start: text[start:])
        ]
        offset += len(text)
    return suffix_array


def built_suffixes(texts):
    data = np.frombuffer(b"".join(texts), np.uint8)
    return build_suffix_arrays(data, np.array([len(text) for text in texts])).tolist()


def brute_force_dedup(texts, length):
    """Return the retained bytes and the number of removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        removal_mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = [True] * length
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                retained,
                sum(
                    curr > prev
                    for prev, curr in zip([False, *removal_mask], removal_mask)
                ),
            )
        )
    return results


def brute_force_passages(texts, n_words):
    """Return the merged byte spans covered by repeated word n-grams for each text."""

    def get_ngram_spans(text):
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", text))
        return [
            (first.start(), last.end())
            for first, last in zip(matches, matches[n_words - 1 :])
        ]

    texts = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        text[start:stop] for text in texts for start, stop in get_ngram_spans(text)
    )
    results = []
    for text in texts:
        results.append(spans := [])
        for start, stop in get_ngram_spans(text):
            if ngram_counts[text[start:stop]] > 1:
                overlaps_previous = spans and start <= spans[-1]["stop"]
                spans.append(
                    {
                        "start": spans.pop()["start"] if overlaps_previous else start,
                        "stop": stop,
                    }
                )
    return results


def outcome(df):
    return [
        (row["kept"], len(row["spans"])) for _, row in sorted(collect_by_id(df).items())
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40).map(bytes), min_size=1
    )
)
def test_suffix_arrays_match_brute_force(texts):
    assert built_suffixes(texts) == brute_force_suffix_arrays(texts)


def test_suffix_arrays_of_periodic_and_self_similar_texts():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [
        b"a" * 300,
        b"ab" * 200,
        b"cba" * 99,
        fibonacci,
        TextGenerator(0).text(200).encode(),
    ]
    assert built_suffixes(texts) == brute_force_suffix_arrays(texts)


def test_removal_at_default_length_matches_brute_force(spark):
    generator = TextGenerator(1)
    passage = generator.text(90)
    base = generator.text(400)
    long_text = generator.text(12_000)
    at_threshold, below_threshold = (
        "".join(generator.choices("abcdefgh", k=size)) for size in (400, 399)
    )
    text_to_split = generator.text(200)
    texts = [
        *(f"{generator.text(9)} {passage} {generator.text(30)}" for _ in range(45)),
        *(generator.edited(base, 3) for _ in range(4)),
        *[generator.text(80)] * 3,
        *["a short copy"] * 2,
        *(
            f"{marker}{shared}{marker}"
            for shared in (at_threshold, below_threshold)
            for marker in "12"
        ),
        *(text_to_split[:300], text_to_split[300:600], text_to_split),
        *("x" * 400, "y" * 401, "no " * 3000),
        *(long_text, long_text[20_000:21_000], None, ""),
    ]
    deduplicated_df = remove_repeated_bytes(
        documents(spark, texts), whole_characters=False
    )
    assert outcome(deduplicated_df) == brute_force_dedup(texts, 400)


@pytest.mark.parametrize("length", [1, 18])
def test_splitting_skewed_anchor_groups_finds_all_repeats(spark, no_broadcast, length):
    generator = TextGenerator(2)
    texts = [
        "".join(generator.choices("aab", k=generator.randint(0, 150)))
        for _ in range(60)
    ] + ["z"]
    docs_df = documents(spark, texts)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        spans_df = find_repeated_spans(docs_df, length, max_group=2)
    assert outcome(remove_spans(docs_df, spans_df)) == brute_force_dedup(texts, length)


def test_passages_too_short_to_remove_are_reported(spark):
    generator = TextGenerator(3)
    passage, short_passage = (
        " ".join(f"{prefix}{n}" for n in range(k))
        for prefix, k in [("é", 50), ("f", 49)]
    )
    base = generator.text(400)
    texts = [
        *(
            f"{generator.text(70)} <{n}\n{passage}\t{n}> {generator.text(9)}"
            for n in range(40)
        ),
        *(f"{generator.text(70)} <{n} {short_passage} {n}>" for n in range(2)),
        *(passage, f"{passage}s", passage.replace(" ", "  ", 1)),
        *(generator.edited(base, 3) for _ in range(4)),
        *[f" {generator.text(80)}\n"] * 3,
        *("x " * 50, "y " * 51, "no " * 3000, " " * 200, None, ""),
    ]
    deduplicated_df = remove_repeated_bytes(
        documents(spark, texts), 400, False, passage_words=50
    )
    rows = [row for _, row in sorted(collect_by_id(deduplicated_df).items())]
    assert all(row["passages"] and not row["spans"] for row in rows[:40])
    assert not any(row["passages"] for row in rows[40:42])
    assert [row["passages"] for row in rows] == brute_force_passages(texts, 50)
    assert outcome(deduplicated_df) == brute_force_dedup(texts, 400)


@pytest.mark.parametrize("words", [2, 9])
def test_splitting_skewed_anchor_groups_finds_all_passages(spark, no_broadcast, words):
    generator = TextGenerator(4)
    fragments = ["a ", "a ", "a ", "b ", "a\n", "b", " "]
    texts = [
        "".join(generator.choices(fragments, k=generator.randint(0, 150)))
        for _ in range(60)
    ] + ["z"]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        spans_df = find_repeated_word_spans(
            docs_df := documents(spark, texts), words, max_group=2
        )
    spans = [
        row["spans"]
        for _, row in sorted(collect_by_id(remove_spans(docs_df, spans_df)).items())
    ]
    assert any(spans) and spans == brute_force_passages(texts, words)


def test_passage_detection_handles_edge_case_rows(spark):
    rows = [
        (1, "only once"),
        *[(2, " twice over ")] * 2,
        (3, None),
        (None, "only once"),
    ]
    deduplicated_df = remove_repeated_bytes(
        table(spark, DOCUMENTS_SCHEMA, rows), passage_words=2
    )
    assert collect_tuples(
        deduplicated_df, "doc_id", "passages.start", "passages.stop"
    ) == [
        (1, [], []),
        (2, [1], [11]),
        (2, [1], [11]),
        (3, [], []),
        (None, [], []),
    ]


def test_handles_edge_case_rows_and_preserves_utf8_boundaries(spark):
    # The first two texts share the second byte of their first character and the first byte of their last.
    rows = [
        (1, "é-shared-é"),
        (2, "ĩ-shared-è"),
        *[(3, "twice over")] * 2,
        (None, "twice over"),
    ]
    deduplicated_df = remove_repeated_bytes(
        table(spark, DOCUMENTS_SCHEMA, rows), length=8
    )
    assert collect_tuples(deduplicated_df.selectExpr("doc_id", "string(kept)")) == [
        (1, "éé"),
        (2, "ĩè"),
        (3, ""),
        (3, ""),
        (None, "twice over"),
    ]


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()
