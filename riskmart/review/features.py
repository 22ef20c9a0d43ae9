"""Risk scoring features and the per-industry portfolio summary, derived from the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, desc, expr

from riskmart.functions.money import total
from riskmart.functions.risk import is_risky, trend_score
from riskmart.warehouse.layers import Warehouse

# Russian for "no data". Shown in place of keywords for clients with no payment descriptions.
NO_KEYWORDS_PLACEHOLDER = "Нет данных"


def with_risk_features(profile: DataFrame) -> DataFrame:
    """Fill null incomes and keywords, and add ``trend_score`` and ``is_risky_client``."""
    return profile.withColumns(
        {
            "last_month_income": expr("coalesce(last_month_income, 0)"),
            "avg_income_3m": expr("coalesce(avg_income_3m, 0)"),
            "trend_score": trend_score("income_trend_label"),
            "is_risky_client": is_risky(),
        }
    ).fillna({"transaction_keywords_sample": NO_KEYWORDS_PLACEHOLDER})


def summarize_portfolio(profile: DataFrame) -> DataFrame:
    """Total lifetime income, clients and risky clients per non-null industry, highest income first."""
    return (
        profile.filter("industry IS NOT NULL")
        .groupBy("industry")
        .agg(
            total("total_income_all_time").alias("total_income_all_time"),
            expr("count(*) AS client_count"),
            count_if(is_risky()).alias("risky_count"),
        )
        .orderBy(desc("total_income_all_time"), "industry")
    )


def store_portfolio(warehouse: Warehouse) -> None:
    """Rebuild the portfolio summary from the stored mart and publish it."""
    warehouse.portfolio.replace(summarize_portfolio(warehouse.profile.read()))
    warehouse.publish(warehouse.portfolio)
