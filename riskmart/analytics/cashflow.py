"""Cash-flow subtotals, daily balances, counterparty concentration and recurring payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from riskmart.functions.clock import month_start
from riskmart.functions.money import INCOME, OUTCOME, as_total, share, total
from riskmart.runtime import bounded_tasks, materialize
from riskmart.sources.bank import HAS_KNOWN_TYPE


def compute_cashflow_subtotals(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute a cube of cash flow and distinct client counts by industry, region and quarter.

    ``grouping_level`` is a bitmask of rolled-up dimensions: industry (4), region (2), quarter (1).
    Facts are pre-aggregated to one row per client and quarter, plus a total row per client. Each
    client has one industry and one region, so counting those rows gives exact client counts
    without a distinct aggregation.
    """
    sum_exprs = [
        total("total_income").alias("total_income"),
        total("total_outcome").alias("total_outcome"),
        expr("sum(tx_count) AS tx_count"),
    ]
    client_totals = (
        facts.selectExpr(
            "*", "trunc(CAST(transaction_date AS date), 'QUARTER') AS start"
        )
        .groupBy("client_id", "start")
        .agg(
            expr(f"sum({INCOME}) AS total_income"),
            expr(f"sum({OUTCOME}) AS total_outcome"),
            expr("count(*) AS tx_count"),
        )
        .selectExpr("*", "year(start) || '-Q' || quarter(start) AS period")
        .selectExpr("*", "explode(array(period, NULL)) AS year_quarter")
        .groupBy("client_id", "year_quarter")
        .agg(*sum_exprs)
    )
    grouping_sets = (["industry", "region"], ["industry"], ["region"], [])
    level_sql = (
        "4 * grouping(industry) + 2 * grouping(region) + IF(year_quarter IS NULL, 1, 0)"
    )
    return (
        client_totals.join(clients, "client_id")
        .groupingSets(
            [[*cols, "year_quarter"] for cols in grouping_sets],
            "industry",
            "region",
            "year_quarter",
        )
        .agg(
            expr(f"{level_sql} AS grouping_level"),
            *sum_exprs,
            expr("count(*) AS client_count"),
        )
        .selectExpr("grouping_level", "* EXCEPT (grouping_level)")
    )


def compute_daily_balances(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Reconstruct each account's end-of-day balances backwards from its current balance.

    Payments are pre-aggregated by day, so the running sum covers days rather than payments.
    """
    daily_totals = (
        payments.filter(HAS_KNOWN_TYPE)
        .groupBy("account_id", expr("CAST(transaction_date AS date) AS balance_date"))
        .agg(
            expr("count(*) AS tx_count"),
            total(f"{INCOME} - {OUTCOME}").alias("net_flow"),
        )
    )
    later_days_window = (
        Window.partitionBy("account_id")
        .orderBy(desc("balance_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_totals.join(
            accounts.select("account_id", "current_balance"), "account_id"
        )
        .withColumn("later_flow", F.sum("net_flow").over(later_days_window))
        .select(
            *daily_totals.columns,
            (col("current_balance") - as_total("later_flow")).alias("closing_balance"),
        )
    )


def compute_counterparty_concentration(facts: DataFrame) -> DataFrame:
    """Return the top counterparty, its share and the Herfindahl index per client and direction."""
    return (
        facts.filter("amount > 0 AND counterparty_inn IS NOT NULL")
        .groupBy("client_id", "transaction_type", "counterparty_inn")
        .agg(expr("sum(amount) AS traded"))
        .groupBy("client_id", "transaction_type")
        .agg(
            total("traded").alias("total_amount"),
            expr("count(*) AS counterparties"),
            expr(
                "min_by(counterparty_inn, struct(-traded, counterparty_inn)) AS top_inn"
            ),
            share("max(traded)", "sum(traded)").alias("top_share"),
            share("sum(power(traded, 2))", "power(sum(traded), 2)").alias(
                "concentration"
            ),
        )
    )


def find_recurring_payments(
    facts: DataFrame, last_month: date, min_months: int = 3
) -> DataFrame:
    """Find same-amount payments between a client and a counterparty in consecutive months.

    ``has_ended`` is true if a series stops before ``last_month``. Payments are pre-aggregated by
    month, so each window partition has at most one row per month. Most amounts occur only once, so
    groups with too few months are filtered out before the series are aggregated.
    """
    keys = ["client_id", "transaction_type", "counterparty_inn", "currency", "amount"]
    month_window = Window.partitionBy(*keys).orderBy("month")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "place": row_number().over(month_window),
        "places": count("*").over(full_window),
    }
    series = (
        facts.filter("amount > 0 AND counterparty_inn IS NOT NULL")
        .groupBy(*keys, month_start("transaction_date").alias("month"))
        .count()
        .withColumns(window_cols)
        .filter(col("places") >= min_months)
        .withColumn("series", expr("add_months(month, -place)"))
        .groupBy(*keys, "series")
        .agg(
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("int(count(*)) AS months"),
            expr("sum(count) AS payments"),
        )
        .filter(col("months") >= min_months)
        .selectExpr(
            "* EXCEPT (series)", f"last_month < DATE '{last_month}' AS has_ended"
        )
    )
    with bounded_tasks(facts.sparkSession, facts):
        return materialize(series)
