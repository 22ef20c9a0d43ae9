"""Monthly totals per client, and the trends and flags derived from them.

Facts are first aggregated to one row per client and month. The calendar range bounds the number of
rows per client, so window partitions stay small regardless of a client's payment volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr, lag, lead, lit, row_number

from riskmart.functions.clock import month_start, year_and_month
from riskmart.functions.money import INCOME, OUTCOME, as_total, total
from riskmart.functions.risk import ANOMALY_FACTOR, exceeds_mean, trend_label
from riskmart.operators.rows import build_month_filter
from riskmart.runtime import materialize, scratch_scope
from riskmart.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE, Relation
from riskmart.sources.tables import KeyedTable

MOVING_AVERAGE_MONTHS = 3

MONTHLY_TURNOVER = Relation(
    "monthly_turnover",
    {
        "client_id": "bigint",
        "month_start": "date",
        "total_income": MONEY_TOTAL_TYPE,
        "total_outcome": MONEY_TOTAL_TYPE,
        "tx_count": "bigint",
        "max_amount": MONEY_TYPE,
        "last_run_no": "int",
    },
)


def monthly_turnover(facts: DataFrame, client_key: str = "client_id") -> DataFrame:
    """Aggregate income, outflows, payment count and max amount per client and month with facts."""
    return facts.groupBy(
        client_key, month_start("transaction_date").alias("month_start")
    ).agg(
        total(INCOME).alias("total_income"),
        total(OUTCOME).alias("total_outcome"),
        expr("count(*) AS tx_count"),
        expr("max(amount) AS max_amount"),
    )


def client_month_window(client_key: str = "client_id") -> WindowSpec:
    """Return a window partitioned by client and ordered by month, oldest first."""
    return Window.partitionBy(client_key).orderBy("month_start")


def with_income_trend(monthly: DataFrame, client_key: str = "client_id") -> DataFrame:
    """Add the moving average, previous income, trend label and ``is_latest`` to monthly rows.

    The windows are row-based, so months without payments are skipped rather than treated as zero.
    """
    month_window = client_month_window(client_key)
    trailing_window = month_window.rowsBetween(1 - MOVING_AVERAGE_MONTHS, 0)
    return monthly.withColumns(
        {
            "moving_avg_income_3m": avg("total_income").over(trailing_window),
            "prev_month_income": lag("total_income").over(month_window),
            "is_latest": lead("month_start").over(month_window).isNull(),
        }
    ).withColumn("income_trend_label", trend_label("total_income", "prev_month_income"))


def compute_client_metrics(
    monthly: DataFrame, client_key: str = "client_id", factor: int = ANOMALY_FACTOR
) -> DataFrame:
    """Return the latest month's trend, lifetime totals and anomaly flag per client with facts."""
    has_anomaly = exceeds_mean(
        "max_single_tx", "total_amount", "total_transactions", factor
    )
    recency_window = Window.partitionBy(client_key).orderBy(desc("month_start"))
    is_recent = f"age <= {MOVING_AVERAGE_MONTHS}"
    return (
        monthly.withColumn("age", row_number().over(recency_window))
        .groupBy(client_key)
        .agg(
            expr("max(total_income) FILTER (WHERE age = 1) AS last_month_income"),
            expr("max(total_income) FILTER (WHERE age = 2) AS prev_month_income"),
            expr(f"avg(total_income) FILTER (WHERE {is_recent}) AS avg_income_3m"),
            expr("sum(total_income) AS total_income_all_time"),
            expr("sum(tx_count) AS total_transactions"),
            expr("sum(total_income + total_outcome) AS total_amount"),
            expr("max(max_amount) AS max_single_tx"),
        )
        .withColumn(
            "income_trend_label", trend_label("last_month_income", "prev_month_income")
        )
        .withColumn("has_anomaly_tx", has_anomaly.cast("int"))
    )


def build_cashflow_report(monthly: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the report columns: client, year, month, income, outflows, net cash flow and count."""
    return monthly.select(
        "client_id",
        *year_and_month("month_start"),
        "total_income",
        "total_outcome",
        as_total("total_income - total_outcome").alias("net_cashflow"),
        "tx_count",
        *extra_columns,
    )


def get_turnover_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the monthly turnover table, partitioned by month."""
    keys = ["client_id", "month_start"]
    return KeyedTable(spark, path, MONTHLY_TURNOVER, keys, partition_by=["month_start"])


def merge_turnover(
    table: KeyedTable, run_totals: DataFrame, run_no: int, label: str
) -> None:
    """Add one run's ``monthly_turnover`` to the stored totals, unless its label is already committed.

    Only the affected months are read, and only the changed rows are written.
    """
    if table.has(label):
        return
    merged = run_totals.withColumn("last_run_no", lit(run_no))
    with scratch_scope(table.spark):
        if table.commits():
            incoming = materialize(merged)
            month_filter = build_month_filter(incoming)
            existing = table.read(
                lambda df: df.filter(month_filter).join(
                    incoming, table.keys, "left_semi"
                )
            )
            merged = (
                existing.unionByName(incoming)
                .groupBy(*table.keys)
                .agg(
                    *(
                        F.sum(c).alias(c)
                        for c in ("total_income", "total_outcome", "tx_count")
                    ),
                    *(F.max(c).alias(c) for c in ("max_amount", "last_run_no")),
                )
            )
        table.upsert(merged, label)
