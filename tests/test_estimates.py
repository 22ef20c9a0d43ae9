"""Test sketch-based estimates and sampling against exact results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from riskmart.analytics import estimates, queries
from riskmart.catalog import load_reference_sql
from tests.support import get_expected_rows, query_export, records, collect_tuples


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward, samples):
    return (
        awkward.folder if request.param == "awkward" else str(samples / request.param)
    )


def group_values(rows, value_column, *group_keys):
    groups = defaultdict(list)
    for row in rows:
        if row[value_column] is not None:
            groups[tuple(row[key] for key in group_keys)].append(row[value_column])
    return groups


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_counterparties(spark, folder):
    exact = group_values(
        get_expected_rows(folder, "facts"), "counterparty_inn", "client_id"
    )
    rows = collect_tuples(queries.approx_distinct_counterparties(spark, folder))
    assert len(rows) == len(exact)
    for client_id, payment_count, estimate in rows:
        assert payment_count == len(exact[client_id,])
        assert is_within_tolerance(estimate, len(set(exact[client_id,])))


def test_rolling_active_clients(spark, folder):
    exact = query_export(
        folder,
        f"""WITH facts AS (SELECT *, transaction_date::DATE AS day FROM ({load_reference_sql("facts")}))
            SELECT days.*, count(*) AS payments, count(DISTINCT client_id) AS clients
            FROM (SELECT DISTINCT industry, day FROM facts) AS days
            JOIN facts ON facts.industry IS NOT DISTINCT FROM days.industry
                AND facts.day BETWEEN days.day - 29 AND days.day
            GROUP BY ALL""",
    )
    result_df = queries.approx_rolling_active_clients(spark, folder)
    rows = {row[:2]: row[2:] for row in collect_tuples(result_df)}
    assert len(rows) == len(exact)
    for expected in exact:
        payment_count, estimate = rows[expected["industry"], expected["day"]]
        assert payment_count == expected["payments"]
        assert is_within_tolerance(estimate, expected["clients"])


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    exact = group_values(
        get_expected_rows(folder, "facts"), "amount", "industry", "transaction_type"
    )
    rows = records(queries.approx_amount_percentiles(spark, folder))
    assert len(rows) == len(exact)
    for row in rows:
        amounts = sorted(exact[row["industry"], row["transaction_type"]])
        assert row["tx_count"] == len(amounts)
        tolerance = 0.001 * len(amounts) + 1
        for name, quantile in estimates.PERCENTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_heavy_hitter_counterparties(spark, folder):
    exact = Counter(
        row["counterparty_inn"] for row in get_expected_rows(folder, "payments")
    )
    del exact[None]
    rows = collect_tuples(queries.approx_heavy_counterparties(spark, folder))
    total = exact.total()
    assert {row[0] for row in rows} >= {
        inn for inn, n in exact.items() if n >= 0.001 * total
    }
    for inn, estimate, reported_total in rows:
        assert exact[inn] >= 0.0005 * total >= abs(estimate - exact[inn])
        assert reported_total == total


def test_sketches_stay_within_error_bounds_when_input_exceeds_capacity(spark):
    row_count = 2_000_000
    facts_df = spark.range(row_count).selectExpr(
        "1L AS client_id",
        "'IT' AS industry",
        "'INCOME' AS transaction_type",
        "CAST(id AS decimal(18,2)) AS amount",
        """CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 3000 IN (1, 2, 4) THEN 'at the limit'
                WHEN id % 2100 = 5 THEN 'below half' ELSE string(id) END AS counterparty_inn""",
    )
    heavy_hitters = dict(
        collect_tuples(
            estimates.find_frequent_counterparties(facts_df),
            "counterparty_inn",
            "payments",
        )
    )
    exact = {"hub": row_count / 3, "at the limit": row_count / 1000}
    assert heavy_hitters == pytest.approx(exact, abs=row_count / 2000)
    (percentiles,) = collect_tuples(
        estimates.estimate_amount_percentiles(facts_df), *estimates.PERCENTILES
    )
    expected = [quantile * row_count for quantile in estimates.PERCENTILES.values()]
    assert list(map(float, percentiles)) == pytest.approx(
        expected, abs=row_count / 1000
    )
    ((estimate,),) = collect_tuples(
        estimates.estimate_distinct_counterparties(facts_df), "counterparties"
    )
    assert is_within_tolerance(
        estimate, facts_df.select("counterparty_inn").distinct().count()
    )


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, folder):
    strata = group_values(
        get_expected_rows(folder, "facts"), "transaction_id", "industry", "month_start"
    )
    rows = records(queries.audit_sample(spark, folder))
    sampled_ids = group_values(rows, "transaction_id", "industry", "month_start")
    assert {k: len(set(ids)) for k, ids in sampled_ids.items()} == {
        k: min(20, len(ids)) for k, ids in strata.items()
    }
    relative_ranks = []
    for row in rows:
        ids = sorted(strata[row["industry"], row["month_start"]])
        assert row["stratum_size"] == len(ids)
        relative_ranks.append((ids.index(row["transaction_id"]) + 0.5) / len(ids))
    assert abs(statistics.fmean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_depends_on_seed_but_not_partitioning(awkward):
    facts_df = awkward.facts(client_columns=["industry"])
    sample = collect_tuples(estimates.stratified_sample(facts_df))
    assert (
        collect_tuples(estimates.stratified_sample(facts_df.repartition(5))) == sample
    )
    assert collect_tuples(estimates.stratified_sample(facts_df, seed=7)) != sample
