"""Test joins and order-dependent operators against brute-force results on skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from riskmart.operators import joins
from riskmart.operators.joins import skew_join
from riskmart.operators.ordered import (
    Aggregate,
    Timeline,
    aggregate_history_as_of,
    lower_median,
    number_rows,
    number_rows_by_key,
    with_preceding_aggregates,
    top_n_per_group,
)
from riskmart.operators.rows import (
    get_new_records,
    get_latest_records,
    update_matched_rows,
)
from riskmart.operators.similarity import (
    find_candidate_pairs,
    rank_items,
    find_similar_sets,
)
from tests.support import get_executed_plan, records, collect_tuples


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 4 < 2 THEN 0 WHEN id % 4 = 2 THEN id % 1001 END AS key"
    return spark.range(120_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, no_broadcast, how):
    right_df = spark.range(700).selectExpr(
        "nullif(id % 600, 5) AS key", "id AS partner"
    )
    joined_df = skew_join(skewed, right_df, "key", how, spread="id")
    assert collect_tuples(joined_df) == collect_tuples(
        skewed.join(right_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(
    spark, skewed, no_broadcast, many_slices
):
    right_df = spark.range(700).selectExpr("id AS key", "id AS partner")
    assert largest_partition_share(skewed.join(right_df, "key", "left")) > 0.5
    assert (
        largest_partition_share(skew_join(skewed, right_df, "key", "left", spread="id"))
        < 0.2
    )


def test_skew_join_broadcasts_only_small_tables(spark, skewed):
    small_df, large_df = (
        spark.range(num_rows).toDF("key") for num_rows in (1000, 3_000_000)
    )
    assert "_salt" not in get_executed_plan(
        skew_join(skewed, small_df, "key", spread="id").groupBy().count()
    )
    assert "_salt" in get_executed_plan(
        skew_join(large_df, large_df, "key", spread="key").groupBy().count()
    )


def test_skew_join_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, "key", "full", spread="id")


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, many_slices, partitions
):
    ids = [-(2**63), 2**63 - 1, *random.Random(0).sample(range(10**6), 500)]
    df = spark.createDataFrame([(n,) for n in ids], "id bigint").repartition(partitions)
    numbered_df = number_rows(df, ["id"], "number", after=10)
    assert collect_tuples(numbered_df, "number", "id") == list(
        enumerate(sorted(ids), start=11)
    )


def test_preceding_aggregates_accumulate_across_partitions(spark, many_slices):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + [f"k{n % 20}"]),
            n,
            rng.choice([None, -3, 1, n]),
        )
        for n in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, id int, v int")
    aggregates = {name: Aggregate(name, "v") for name in ("sum", "max", "min")}
    actual = records(with_preceding_aggregates(df, ["key"], [desc("id")], **aggregates))
    assert len(actual) == len(rows)
    for row in actual:
        preceding = [
            v
            for key, n, v in rows
            if key == row["key"] and n > row["id"] and v is not None
        ]
        expected = (
            sum(preceding),
            max(preceding, default=None),
            min(preceding, default=None),
        )
        assert (row["sum"], row["max"], row["min"]) == expected


def test_preceding_aggregates_distribute_hot_key(skewed, many_slices):
    ranked_df = with_preceding_aggregates(
        skewed, ["key"], ["id"], earlier=Aggregate("sum", "1")
    )
    assert largest_partition_share(ranked_df.filter("earlier >= 0")) < 0.2


@pytest.mark.parametrize("include_ties", [False, True])
def test_as_of_aggregation_respects_lookback_window_bounds(
    spark, many_slices, include_ties
):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([1, 1, 1, 2]), rng.randrange(30), rng.randint(-5, 9))
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "id bigint, key int, day int, v int").selectExpr(
        "*", "TIMESTAMP_NTZ '2024-03-01 02:30:00' + make_dt_interval(day) AS time"
    )
    timeline = Timeline(df, "time", "id")
    result_df = aggregate_history_as_of(
        timeline,
        timeline,
        ["key"],
        span=timedelta(days=3),
        recent={"recent": "v"},
        ever={"seen": Aggregate("sum", "1")},
        include_ties=include_ties,
    )
    expected = []
    for n, key, day, _ in rows:
        history = [(d, v) for _, k, d, v in rows if k == key and d < day + include_ties]
        expected.append((n, sum(v for d, v in history if d >= day - 3), len(history)))
    assert collect_tuples(result_df, "id", "recent", "seen") == expected


@pytest.mark.parametrize(("include_ties", "hot_key"), [(False, 1), (True, None)])
def test_as_of_aggregation_with_predicate_matches_filtered_timeline(
    spark, many_slices, monkeypatch, include_ties, hot_key
):
    monkeypatch.setattr(joins, "SAMPLE_ONE_IN", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    rng = random.Random(3)
    keys = [hot_key, hot_key, 1, 2, None]
    rows = [
        (
            n,
            rng.choice(keys),
            rng.choice([*range(12), None]),
            rng.choice([-5, 0, 2, 9, None]),
        )
        for n in range(400)
    ]
    time_expr = "TIMESTAMP_NTZ '2024-03-05 02:30:00' + make_dt_interval(day, 0, 0, id % 3 * 0.000001)"
    df = spark.createDataFrame(rows, "id bigint, key int, day int, v int")
    df = df.withColumn("time", expr(time_expr))

    def aggregate_history(as_of_points, events_df=df):
        return aggregate_history_as_of(
            as_of_points,
            Timeline(events_df, "time", "id"),
            ["key"],
            span=timedelta(days=3),
            recent={"recent": "v", "recent_rows": "1"},
            ever={"seen": Aggregate("sum", "1"), "top": Aggregate("max", "v")},
            include_ties=include_ties,
        )

    expected_df = aggregate_history(Timeline(df.filter("id % 5 > 0"), "time", "id"))
    assert collect_tuples(aggregate_history("id % 5 > 0")) == collect_tuples(
        expected_df
    )
    assert aggregate_history("true", df.limit(0)).isEmpty()


def test_lower_median_is_exact(spark, many_slices):
    rng = random.Random(2)
    groups = {
        0: [rng.randint(-300, 300) for _ in range(2000)],
        1: [7] * 500 + [9] * 500,
    }
    groups |= {
        key: [rng.randint(-3, 3) for _ in range(key - 1)] for key in range(2, 12)
    }
    rows = [(key, v) for key, values in groups.items() for v in [*values, None]] + [
        (99, None)
    ]
    medians_df = lower_median(
        spark.createDataFrame(rows, "key int, v int"), ["key"], "v", "median"
    )
    assert dict(collect_tuples(medians_df)) == {
        k: statistics.median_low(v) for k, v in groups.items()
    }


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], 2, "rank")
    assert collect_tuples(top_df.filter("key = 0"), "rank", "id") == [
        (1, 119_997),
        (2, 119_996),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_latest_records_keep_nulls_and_treat_null_version_as_oldest(spark):
    rows = [
        (1, None, "export"),
        (1, 2, None),
        (1, 2, None),
        (1, 1, "old"),
        (2, None, "only"),
    ]
    df = spark.createDataFrame(rows, "id int, version int, value string")
    assert collect_tuples(get_latest_records(df, ["id"], "version")) == [
        (1, 2, None),
        (2, None, "only"),
    ]


def test_existing_keys_are_skipped_on_insert_and_overwritten_on_update(spark):
    schema = "id int, name string, kept string"
    existing_df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], schema)
    incoming_df = spark.createDataFrame(
        [(2, None, "z"), (3, "c", "z")], existing_df.schema
    )
    assert collect_tuples(get_new_records(incoming_df, existing_df, "id")) == [
        (3, "c", "z")
    ]
    updated_df = update_matched_rows(existing_df, incoming_df, "id", ["name"])
    assert collect_tuples(updated_df) == [(1, "a", "x"), (2, None, "y")]


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(3, 4)])
def test_similarity_join_matches_brute_force_jaccard(spark, many_slices, threshold):
    rng = random.Random(3)
    sets = defaultdict(set)
    for set_id in range(150):
        sets[set_id] = {
            0,
            *(int(rng.paretovariate(0.6)) for _ in range(rng.randrange(1, 16))),
        }
    members = [(set_id, item) for set_id, items in sets.items() for item in items]
    pairs_df = find_similar_sets(
        spark.createDataFrame(members, "set_id int, item bigint"), threshold, 3
    )
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(
            [key for key, items in sets.items() if len(items) >= 3], 2
        )
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    assert expected
    assert Counter(collect_tuples(pairs_df, "set_a", "set_b", "shared")) == Counter(
        expected
    )


def test_similarity_join_is_exact_across_set_sizes(spark):
    rng, threshold = random.Random(5), Fraction(2, 5)
    sizes = [size for size in (1, 2, 3, 7, 15, 31, 70, 130) for _ in range(12)]
    sets = [
        set(rng.sample(range(2 * n), rng.randint(n // 2 + 1, 2 * n))) for n in sizes
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    pairs_df = find_similar_sets(
        spark.createDataFrame(members, "set_id int, item int"), threshold
    )
    assert collect_tuples(pairs_df, "set_a", "set_b") == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def test_frequent_items_do_not_inflate_candidate_pairs(spark):
    rng = random.Random(6)
    sets = [set(rng.sample(range(100), 6)) for _ in range(1500)]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    ranked_df = rank_items(spark.createDataFrame(members, "set_id int, item int"), 5)
    num_overlapping_pairs = sum(not a.isdisjoint(b) for a, b in combinations(sets, 2))
    assert (
        find_candidate_pairs(ranked_df, Fraction(2, 5), 5).count()
        < num_overlapping_pairs / 20
    )


def test_rows_are_numbered_per_key_across_partitions(spark, many_slices):
    df = spark.range(300).selectExpr("nullif(least(id % 7, 3), 1) AS key", "id")
    numbers_by_key = defaultdict(list)
    for key, _, row_number in collect_tuples(
        number_rows_by_key(df, "key", ["id"], "number")
    ):
        numbers_by_key[key].append(row_number)
    assert numbers_by_key == {
        key: list(range(n)) for key, n in {0: 43, 2: 43, 3: 171, None: 43}.items()
    }
