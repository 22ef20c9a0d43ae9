"""Income trend analysis. All functions take ``monthly_turnover`` rows rather than raw payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, expr, lag, lead, least

from riskmart.functions.clock import year_and_month
from riskmart.functions.money import as_total
from riskmart.functions.risk import exceeds_mean, is_risky
from riskmart.runtime import materialize
from riskmart.warehouse.turnover import (
    MOVING_AVERAGE_MONTHS,
    client_month_window,
    with_income_trend,
)


def build_income_history(monthly_totals: DataFrame) -> DataFrame:
    """Return each client's active months with moving average, previous income and trend label."""
    return with_income_trend(monthly_totals).select(
        "client_id",
        *year_and_month("month_start"),
        expr("total_income AS income_monthly"),
        "moving_avg_income_3m",
        "prev_month_income",
        "income_trend_label",
        "is_latest",
    )


def _forward_fill_months(
    monthly_totals: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Forward-fill each row to every ``calendar_month`` before the client's next active month.

    The SQL expressions ``start_month`` and ``end_month`` are inclusive bounds on the output.
    """
    next_active_month = lead("month_start").over(client_month_window())
    return (
        monthly_totals.withColumns(
            {
                "from_month": expr(f"greatest(month_start, {start_month})"),
                "to_month": least(add_months(next_active_month, -1), expr(end_month)),
            }
        )
        .filter("from_month <= to_month")
        .withColumn(
            "months_on",
            expr(
                "explode(sequence(0, CAST(months_between(to_month, from_month) AS int)))"
            ),
        )
        .withColumn("calendar_month", expr("add_months(from_month, months_on)"))
    )


def compute_calendar_trends(monthly_totals: DataFrame) -> DataFrame:
    """Compute income trends per client and calendar month, zero-filling inactive months.

    Each client's rows run from its first active month to the latest active month of any client.
    """
    monthly_totals = materialize(monthly_totals)
    (latest_month,) = monthly_totals.selectExpr("max(month_start)").first()
    is_active = "calendar_month = month_start"
    filled_months = _forward_fill_months(
        monthly_totals, "month_start", f"try_cast('{latest_month}' AS date)"
    ).selectExpr(
        "client_id",
        "calendar_month AS month_start",
        f"IF({is_active}, tx_count, 0) AS tx_count",
        f"IF({is_active}, total_income, 0) AS income",
        "months_on AS silent_months",
    )
    rolling_window = client_month_window().rowsBetween(1 - MOVING_AVERAGE_MONTHS, 0)
    return filled_months.select(
        "client_id",
        "month_start",
        "tx_count",
        "income",
        avg("income").over(rolling_window).alias("avg_income_3m"),
        lag("income", 12).over(client_month_window()).alias("income_year_ago"),
        "silent_months",
    )


def build_month_end_profiles(
    monthly_totals: DataFrame, clients: DataFrame, year: int
) -> DataFrame:
    """Build a snapshot of every client's risk profile as of each month-end in ``year``.

    Running totals over the monthly rows give all twelve snapshots from one pass over the facts.
    """
    cumulative_window = client_month_window().rowsBetween(Window.unboundedPreceding, 0)
    running_totals = with_income_trend(monthly_totals).withColumns(
        {
            "payments": F.sum("tx_count").over(cumulative_window),
            "turnover": expr("sum(total_income + total_outcome)").over(
                cumulative_window
            ),
            "largest": F.max("max_amount").over(cumulative_window),
        }
    )
    snapshots = _forward_fill_months(
        running_totals, f"make_date({year}, 1, 1)", f"make_date({year}, 12, 1)"
    )
    client_months = clients.selectExpr(
        "client_id", "explode(sequence(1, 12)) AS month_num"
    )
    date_spine = client_months.selectExpr(
        "client_id", f"make_date({year}, month_num, 1) AS calendar_month"
    )
    return (
        date_spine.join(snapshots, ["client_id", "calendar_month"], "left")
        .select(
            "client_id",
            expr("last_day(calendar_month) AS as_of"),
            expr("coalesce(payments, 0) AS total_transactions"),
            as_total("total_income").alias("last_month_income"),
            "income_trend_label",
            exceeds_mean("largest", "turnover", "payments")
            .cast("int")
            .alias("has_anomaly_tx"),
        )
        .withColumn("is_risky_client", is_risky())
    )


def count_label_transitions(monthly_totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute trend-label transition counts and probabilities per industry."""
    transitions = (
        with_income_trend(monthly_totals)
        .select(
            "client_id",
            lag("income_trend_label").over(client_month_window()).alias("from_label"),
            expr("income_trend_label AS to_label"),
        )
        .filter("from_label IS NOT NULL")
    )
    from_label_total = F.sum("transitions").over(
        Window.partitionBy("industry", "from_label")
    )
    return (
        transitions.join(clients, "client_id")
        .groupBy("industry", "from_label", "to_label")
        .agg(expr("count(*) AS transitions"))
        .withColumn("share", col("transitions") / from_label_total)
    )
