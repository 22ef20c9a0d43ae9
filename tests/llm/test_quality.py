import re
from collections import Counter

import numpy as np
import pytest

from riskmart.llm.quality import fit_beta_prior, apply_quality_rules
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_by_id,
    documents,
    table,
)
from tests.support import collect_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    covered = {
        start + k
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_match_brute_force(spark):
    generator = TextGenerator(1)
    fragments = [*"ab é😀#|\n\n\t\r\x0b\x0c\x1c\x85\xa0\u2028\0", " a ", " a b c\n"]
    texts = [
        "".join(generator.choices(fragments, k=generator.randint(0, 60)))
        for _ in range(300)
    ]
    texts += [None, "", "a a a a", "a b c", "a b c", f"{generator.text(300_000)}\n" * 2]
    rows = collect_by_id(apply_quality_rules(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(
            rows[doc_id][column] for column in COUNT_COLUMNS
        ) == brute_force_counts(text or "")


def test_text_exactly_at_base_threshold_passes(spark):
    generator = TextGenerator(2)
    repeated_phrase = generator.text(15)
    half_repeated, over_half_repeated = (
        f"{repeated_phrase} {generator.text(size)} {repeated_phrase}"
        for size in (30, 29)
    )
    texts = [generator.text(50), generator.text(49), half_repeated, over_half_repeated]
    result_df = apply_quality_rules(documents(spark, texts))
    assert collect_tuples(result_df, "doc_id", "failed_rules", "kept") == [
        (0, [], True),
        (1, ["too_short"], False),
        (2, [], True),
        (3, ["repetitive"], False),
    ]


def test_classifies_hosts_by_smoothed_failure_rate(spark):
    clean = TextGenerator(3).text(60)
    texts = {"clean": clean, "odd": clean + " #" * 9, "short": "too short"}
    counts_by_host = {
        f"usual-{n}": {"clean": 80, "short": 15, "odd": 1} for n in range(30)
    } | {
        "farm": {"clean": 10, "short": 90},
        "unlucky": {"clean": 1, "short": 2},
        "journal": {"clean": 200, "odd": 1, "short": 1},
        None: {"clean": 1, "odd": 50},
    }
    cases = [
        (host, kind)
        for host, counts in counts_by_host.items()
        for kind in Counter(counts).elements()
    ]
    rows = [(n, texts[kind], None, host) for n, (host, kind) in enumerate(cases)]
    results_by_id = collect_by_id(
        apply_quality_rules(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    verdicts = {
        cases[n]: (row["host_verdict"], row["kept"]) for n, row in results_by_id.items()
    }
    assert verdicts["farm", "clean"] == ("blocked", False)
    assert (
        verdicts["unlucky", "clean"]
        == verdicts["usual-0", "clean"]
        == ("ordinary", True)
    )
    assert verdicts["usual-0", "odd"] == ("ordinary", False)
    assert verdicts["journal", "odd"] == ("trusted", True)
    assert verdicts["journal", "short"] == ("trusted", False)
    assert (verdicts[None, "clean"], verdicts[None, "odd"]) == (
        (None, True),
        (None, False),
    )


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 80, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, 5000)).tolist())
    hosts_df = spark.createDataFrame(counts, "documents long, failures long")
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 15), rel=0.1)


def test_handles_duplicate_rows_and_null_ids(spark, no_broadcast):
    rows = [
        (doc_id, TextGenerator(5).text(50), None, "host") for doc_id in (1, 1, None)
    ]
    result_df = apply_quality_rules(table(spark, DOCUMENTS_SCHEMA, rows))
    assert collect_tuples(result_df, "doc_id", "kept") == [
        (1, True),
        (1, True),
        (None, True),
    ]


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
