"""The three reports exposed to SQL users as views.

Each is defined once, in Spark SQL with named inputs. ``publish_reports`` binds the inputs to catalog
tables, and ``Report.over`` binds them to arbitrary DataFrames.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from riskmart.functions.money import rounded_quotient_sql
from riskmart.functions.risk import ratio_to_mean_sql
from riskmart.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE
from riskmart.warehouse.layers import Warehouse


class Report(NamedTuple):
    """A query over ``facts``, ``dim_date``, ``dim_client``, ``dim_type`` or ``profile``."""

    name: str
    description: str
    query: str

    def over(self, **inputs: DataFrame) -> DataFrame:
        """Register the report over the given DataFrames as temp view ``v_<name>`` and return it."""
        spark = next(iter(inputs.values())).sparkSession
        spark.sql(self.query, **inputs).createOrReplaceTempView(f"v_{self.name}")
        return spark.table(f"v_{self.name}")


# Aggregate facts by key first, then join names and regions to the much smaller result.
MONTHLY_CLIENT_SUMMARY = Report(
    "monthly_client_summary",
    "Income, outgoings and net flow per client and month",
    f"""
    WITH months AS (
        SELECT /*+ BROADCAST(days, types) */
            client_sk,
            year_num,
            month(actual_date) AS month_num,
            sum(IF(type_name = 'INCOME', amount_rub, 0)) AS received,
            sum(IF(type_name = 'OUTCOME', amount_rub, 0)) AS paid,
            count(*) AS tx_count
        FROM {{facts}}
        JOIN {{dim_date}} AS days USING (date_id)
        JOIN {{dim_type}} AS types USING (type_id)
        GROUP BY ALL
    )
    SELECT
        client_id_nk, company_name, industry, region, year_num, month_num,
        CAST(received AS {MONEY_TOTAL_TYPE}) AS total_income,
        CAST(paid AS {MONEY_TOTAL_TYPE}) AS total_outcome,
        CAST(received - paid AS {MONEY_TOTAL_TYPE}) AS net_cashflow,
        tx_count
    FROM months JOIN {{dim_client}} USING (client_sk)
    """,
)

_FLAGGED_PERCENT = rounded_quotient_sql("100 * sum(has_anomaly_tx)", "count(*)", 1)

INDUSTRY_RISK_SUMMARY = Report(
    "industry_risk_summary",
    "Anomaly rate and income-trend mix per industry",
    f"""
    SELECT
        clients.industry,
        count(*) AS client_count,
        sum(total_income_all_time) AS total_income,
        sum(total_transactions) AS total_tx,
        count_if(has_anomaly_tx = 1) AS anomaly_client_count,
        CAST({_FLAGGED_PERCENT} AS decimal(4,1)) AS anomaly_rate_pct,
        count_if(income_trend_label = 'GROWTH') AS clients_growth,
        count_if(income_trend_label = 'STABLE') AS clients_stable,
        count_if(income_trend_label = 'DECLINE') AS clients_decline
    FROM {{profile}} JOIN {{dim_client}} AS clients USING (client_sk)
    GROUP BY clients.industry
    ORDER BY anomaly_rate_pct DESC, industry
    """,
)

# Aggregate only the flagged clients' facts. Join on the bitwise complement of the key so that the
# aggregation does not reuse the join's partitioning and Spark can still split a skewed partition.
TOP_ANOMALY_CLIENTS = Report(
    "top_anomaly_clients",
    "Every flagged client, by how far its largest payment exceeds its mean",
    f"""
    WITH amounts AS (
        SELECT client_sk, max(amount_rub) AS largest, sum(amount_rub) AS total, count(*) AS payments
        FROM {{facts}} AS facts
        SEMI JOIN {{profile}} AS flagged
            ON ~facts.client_sk = ~flagged.client_sk AND has_anomaly_tx = 1
        GROUP BY client_sk
    )
    SELECT
        client_id_nk, company_name, industry, region,
        last_month_income, avg_income_3m, income_trend_label, total_transactions,
        largest AS max_single_tx,
        CAST({rounded_quotient_sql("total", "payments", 2)} AS {MONEY_TYPE}) AS avg_tx_amount,
        {ratio_to_mean_sql("largest", "total", "payments")} AS anomaly_ratio,
        transaction_keywords_sample
    FROM {{profile}} JOIN amounts USING (client_sk)
    WHERE has_anomaly_tx = 1
    ORDER BY anomaly_ratio DESC NULLS FIRST, client_id_nk
    """,
)

REPORTS = (MONTHLY_CLIENT_SUMMARY, INDUSTRY_RISK_SUMMARY, TOP_ANOMALY_CLIENTS)


def publish_reports(
    warehouse: Warehouse, reports: tuple[Report, ...] = REPORTS
) -> None:
    """Create the reports as permanent views, which reflect later loads and mart refreshes."""
    inputs = {
        "facts": warehouse.name(warehouse.facts),
        "dim_date": warehouse.name(warehouse.dim_date),
        "dim_client": warehouse.name(warehouse.dim_client),
        "dim_type": warehouse.name(warehouse.dim_type),
        "profile": warehouse.name(warehouse.profile),
    }
    for report in reports:
        warehouse.publish_view(
            report.name, report.description, report.query.format(**inputs)
        )
