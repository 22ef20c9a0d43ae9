"""Risk rules for anomalous payments, income trends and client risk flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskmart.functions.money import rounded_quotient_sql

ANOMALY_FACTOR = 10

# Numeric score for each income trend label. Clients with no income history score lowest.
TREND_SCORES = {"GROWTH": 1, "STABLE": 0, "DECLINE": -1, "NEW": -2}


def exceeds_mean(
    amount: str, total: str, count: str, factor: int | str = ANOMALY_FACTOR
) -> Column:
    """Return whether ``amount`` is strictly greater than ``factor * total / count``; never null.

    Cross-multiplies to avoid rounding the mean.
    """
    return expr(f"coalesce(({amount}) * ({count}) > {factor} * ({total}), false)")


def ratio_to_mean_sql(amount: str, total: str, count: str) -> str:
    """Build SQL for amount / unrounded mean, to one decimal place; null if the mean is zero."""
    return f"CAST({rounded_quotient_sql(f'({amount}) * ({count})', total, 1)} AS decimal(38,1))"


def ratio_to_mean(amount: str, total: str, count: str) -> Column:
    """Return ``ratio_to_mean_sql`` as a Column."""
    return expr(ratio_to_mean_sql(amount, total, count))


def trend_label(income: str, previous_income: str) -> Column:
    """Label the trend GROWTH, DECLINE or STABLE, or NEW if the previous income is null or zero."""
    return expr(f"""IF(coalesce({previous_income}, 0) = 0, 'NEW',
               CASE signum({income} - {previous_income})
                   WHEN 1 THEN 'GROWTH' WHEN 0 THEN 'STABLE' WHEN -1 THEN 'DECLINE'
               END)""")


def trend_score(label: str) -> Column:
    """Map a trend label to its numeric score, or null if the label is unknown."""
    cases = " ".join(
        f"WHEN '{name}' THEN {score}" for name, score in TREND_SCORES.items()
    )
    return expr(f"CASE {label} {cases} END")


def is_risky(
    anomaly_flag: str = "has_anomaly_tx", label: str = "income_trend_label"
) -> Column:
    """Return whether a client has an anomalous payment and a negative trend score; never null."""
    risky_labels = ", ".join(
        f"'{name}'" for name, score in TREND_SCORES.items() if score < 0
    )
    return expr(f"coalesce({anomaly_flag} = 1 AND {label} IN ({risky_labels}), false)")
