import random
from collections import Counter
from itertools import combinations

import pytest

from riskmart.llm.queries import URL_LIST
from riskmart.llm.url_filter import RuleMiner, classify_urls
from tests.llm.corpus import (
    PAGES_SCHEMA,
    TextGenerator,
    table,
    with_conflicting_columns,
)
from tests.support import records, collect_tuples

LABELLED_URL_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def no_rules(spark):
    return RuleMiner().mine(spark.createDataFrame([], LABELLED_URL_SCHEMA))


def test_longest_matching_list_rule_takes_precedence(spark, no_rules):
    long_host = "a." * 50_000 + "com"
    cases = [
        (
            "https://W.Example.ORG/es/?x=/#y",
            "w.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("x?://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        (f"http://{long_host}/fr/", long_host, "/fr/", "com/fr/", "allow"),
        *((url, "", "", None, "allow") for url in ("example.org/es/", "", None)),
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, case[0]) for n, case in enumerate(cases)]
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), spark.sql(URL_LIST), no_rules
    )
    assert collect_tuples(classified_df.drop("mined_rule", "confidence")) == [
        (n, *c) for n, c in enumerate(cases)
    ]


def generate_labelled_urls(count, seed):
    """Yield (url, tokens, is_blocked): "pills" is blocked on any host, "free" only on a "bets" host."""
    rng = random.Random(seed)
    for n in range(count):
        host = rng.choice(["news", "bets", "shop", "wiki"])
        words = rng.sample(["free", "pills", "blog", "help", "cart", "map", "tips"], 2)
        tokens = {f"host:{host}", "host:test", *(f"path:{word}" for word in words)}
        is_blocked = "pills" in words or (host == "bets" and "free" in words)
        yield f"https://{host}.test/{'-'.join(words)}/{n}", tokens, is_blocked


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark, no_broadcast):
    # Add label noise by flipping every fortieth label.
    indexed_urls = enumerate(generate_labelled_urls(1500, 1))
    examples = [
        (url, tokens, is_blocked != (n % 40 == 0))
        for n, (url, tokens, is_blocked) in indexed_urls
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for _, tokens, is_blocked in examples:
        subsets = [
            frozenset(subset)
            for size in range(1, 5)
            for subset in combinations(tokens, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    candidates = [
        itemset
        for itemset, count in blocked_counts.items()
        if count >= max(10, 0.9 * total_counts[itemset])
    ]
    labels = [(url, is_blocked) for url, _, is_blocked in examples] * 2 + [
        (None, True),
        ("x", None),
    ]
    rules_df = RuleMiner().mine(spark.createDataFrame(labels, LABELLED_URL_SCHEMA))
    mined_rules = {
        frozenset(row["items"]): (row["support"], row["confidence"])
        for row in records(rules_df)
    }
    assert mined_rules == {
        itemset: (
            blocked_counts[itemset],
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in candidates
        if not any(other < itemset for other in candidates)
    }

    unseen_urls = list(generate_labelled_urls(300, 2))
    list_rules_df = spark.sql(
        "SELECT 'Wiki.test' AS host, NULL AS path, 'allow' AS verdict"
    )
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, url) for n, (url, _, _) in enumerate(unseen_urls)]
    )
    assert collect_tuples(
        classify_urls(pages_df, list_rules_df, rules_df), "page_id", "verdict"
    ) == [
        (n, "block" if is_blocked and "wiki" not in url else "allow")
        for n, (url, _, is_blocked) in enumerate(unseen_urls)
    ]


def mine_path_rules(spark, examples):
    """Mine rules from (path words, label) pairs and return sorted (items, support, confidence) tuples."""
    labels = [
        (f"file:///{'/'.join(words)}/{n}", is_blocked)
        for n, (words, is_blocked) in enumerate(examples)
    ]
    rules = records(
        RuleMiner().mine(spark.createDataFrame(labels, LABELLED_URL_SCHEMA))
    )
    return sorted(
        (sorted(row["items"]), row["support"], row["confidence"]) for row in rules
    )


def test_low_confidence_tokens_combine_into_a_rule_among_higher_confidence_tokens(
    spark,
):
    common_words = list("abcdefgh")
    examples = [(["bets", "free", *common_words], True), (common_words, False)] * 12
    examples += [(["bets"], False), (["free"], False)] * 28
    pairs = [
        ("bets", "free"),
        *((word, other) for word in ("bets", "free") for other in common_words),
    ]
    expected = [(sorted(f"path:{word}" for word in pair), 12, 1) for pair in pairs]
    assert mine_path_rules(spark, examples) == sorted(expected)


def test_rules_for_long_and_short_urls_match_brute_force(spark):
    rng, examples = random.Random(4), []
    for _ in range(300):
        words = rng.sample("abcdefghijkl", rng.randint(2, 11))
        is_blocked = {"a", "b"} <= set(words) or {"c", "d", "e", "f"} <= set(words)
        examples.append(
            (words + ["twin"] * ("a" in words), is_blocked != (rng.random() < 0.05))
        )
    total_counts = Counter()
    blocked_counts = Counter()
    for words, is_blocked in examples:
        sizes = range(1, len(words) + 1)
        subsets = [
            frozenset(subset) for size in sizes for subset in combinations(words, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    candidates = [
        itemset
        for itemset, n in blocked_counts.items()
        if n >= 10 and n / total_counts[itemset] >= 0.9
    ]
    assert mine_path_rules(spark, examples) == sorted(
        (
            sorted(f"path:{word}" for word in itemset),
            blocked_counts[itemset],
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in candidates
        if not any(other < itemset for other in candidates)
    )


def test_many_common_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(TextGenerator(3).words(200))
    hosts = enumerate(["spam", "ham"] * 20)
    labels = [(f"http://{host}.test/{path}/{n}", host == "spam") for n, host in hosts]
    rules_df = RuleMiner().mine(spark.createDataFrame(labels, LABELLED_URL_SCHEMA))
    assert collect_tuples(rules_df) == [(["host:spam"], 1, 20)]


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark, no_rules):
    url = "http://a.com/de/"
    list_rules_df = spark.sql(URL_LIST)
    pages_df = table(spark, PAGES_SCHEMA, [(1, url), (1, url), (None, url)])
    verdicts = collect_tuples(
        classify_urls(pages_df, list_rules_df, no_rules), "page_id", "verdict"
    )
    assert verdicts == [(1, "block"), (None, "block")]
    assert (
        collect_tuples(
            classify_urls(pages_df, list_rules_df.limit(0), no_rules), "verdict"
        )
        == [("allow",)] * 2
    )
    assert classify_urls(
        table(spark, PAGES_SCHEMA, []), list_rules_df, no_rules
    ).isEmpty()
