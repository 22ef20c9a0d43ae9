"""Sketches and samples, built per input partition and merged so no task holds a whole group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
)

from riskmart.functions.clock import month_start
from riskmart.functions.draws import SeededRandom
from riskmart.operators.joins import null_safe_join
from riskmart.operators.ordered import top_n_per_group
from riskmart.schemas import MONEY_TYPE

# 2^13 registers give distinct counts a standard error of about 1.1%.
_HLL_BITS = 13

# KLL quantile sketches of this size have a rank error of about 0.02%.
_KLL_SIZE = 16384
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_MERGE_GROUPS = 256


def estimate_distinct_counterparties(facts: DataFrame) -> DataFrame:
    """Count each client's payments with a counterparty and estimate its distinct counterparties."""
    # Hash first: the sketch ignores empty strings, but they count as a counterparty here.
    sketch_sql = f"hll_sketch_agg(xxhash64(counterparty_inn), {_HLL_BITS})"
    return (
        facts.filter("counterparty_inn IS NOT NULL")
        .groupBy("client_id")
        .agg(
            expr("count(*) AS payments"),
            expr(f"hll_sketch_estimate({sketch_sql}) AS counterparties"),
        )
    )


def estimate_rolling_active_clients(facts: DataFrame) -> DataFrame:
    """Compute rolling 30-day payment and approximate client counts per industry and active day.

    The window unions daily HLL sketches, which avoids duplicating fact rows.
    """
    rolling_window = (
        Window.partitionBy("industry")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(-29, 0)
    )
    return (
        facts.groupBy(
            "industry", expr("CAST(transaction_date AS date) AS activity_date")
        )
        .agg(
            expr("count(*) AS payments"),
            hll_sketch_agg("client_id", _HLL_BITS).alias("clients"),
        )
        .select(
            "industry",
            "activity_date",
            F.sum("payments").over(rolling_window).alias("tx_count_30d"),
            hll_sketch_estimate(hll_union_agg("clients").over(rolling_window)).alias(
                "clients_30d"
            ),
        )
    )


def estimate_amount_percentiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentile amounts per industry and direction.

    The sketch stores integer kopecks, so each estimate is an amount present in the data.
    ``percentile_approx`` uses doubles, which cannot represent every 18-digit amount.
    """
    sketch_sql = f"kll_sketch_agg_bigint(CAST(amount * 100 AS bigint), {_KLL_SIZE})"
    return (
        facts.groupBy("industry", "transaction_type")
        .agg(expr("count(*) AS tx_count"), expr(f"{sketch_sql} AS kopecks"))
        .selectExpr(
            "industry",
            "transaction_type",
            "tx_count",
            *(
                f"""CAST(kll_sketch_get_quantile_bigint(kopecks, {rank}D) * 0.01 AS {MONEY_TYPE})
                    AS {name}"""
                for name, rank in PERCENTILES.items()
            ),
        )
    )


def find_frequent_counterparties(
    payments: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find all counterparties with at least ``min_share`` of payments, and none below half that.

    Per-partition frequent-items sketches avoid shuffling all counterparties. They are sized for an
    error below a fifth of ``min_share``, and the threshold is midway between the two bounds.
    Sketches are merged in two stages, so no single task merges one from every partition.
    """
    max_items_tracked = math.ceil(16 / min_share)
    threshold = 0.75 * min_share
    merged_sketch_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        payments.filter("counterparty_inn IS NOT NULL")
        .groupBy(expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .agg(
            expr(
                f"approx_top_k_accumulate(counterparty_inn, {max_items_tracked}) AS sketch"
            ),
            expr("count(*) AS seen"),
        )
        # Grouping by a constant yields no row for empty input, where there is nothing to combine.
        .groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {math.ceil(2 / min_share)}) AS leaders"
            ),
            expr("sum(seen) AS total_payments"),
        )
        .selectExpr("inline(leaders) AS (counterparty_inn, payments)", "total_payments")
        .filter(f"payments >= {threshold} * total_payments")
    )


def stratified_sample(
    facts: DataFrame, sample_size: int = 20, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` facts per industry and month, reproducibly by seed."""
    strata = ["industry", "month_start"]
    candidates = facts.select(
        "transaction_id",
        "industry",
        month_start("transaction_date").alias("month_start"),
        "amount",
        SeededRandom(seed, "transaction_id").ticket("audit").alias("ticket"),
    )
    sampled = top_n_per_group(
        candidates, strata, ["ticket", "transaction_id"], sample_size, "draw"
    )
    stratum_sizes = candidates.groupBy(*strata).agg(expr("count(*) AS stratum_size"))
    return null_safe_join(sampled, stratum_sizes, strata).drop("ticket", "draw")
