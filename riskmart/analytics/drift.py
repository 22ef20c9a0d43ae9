"""Feature drift in the scoring mart relative to a baseline."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from riskmart.operators.ordered import number_rows
from riskmart.runtime import materialize

INCOME_BINS = 10
DISCRETE_FEATURES = ("income_trend_label", "has_anomaly_tx", "is_risky_client")


def _compute_income_bin_edges(baseline_profiles: DataFrame) -> list[Decimal]:
    """Return the exact income quantiles that define ``INCOME_BINS`` equal-frequency bins."""
    client_count = baseline_profiles.count()
    edge_ranks = [-(-k * client_count // INCOME_BINS) for k in range(1, INCOME_BINS)]
    sort_cols = ["last_month_income", "client_id"]
    ranked = number_rows(baseline_profiles.select(*sort_cols), sort_cols, "place")
    income_by_rank = dict(
        ranked.filter(col("place").isin(edge_ranks))
        .select("place", sort_cols[0])
        .collect()
    )
    return [income_by_rank[rank] for rank in edge_ranks if client_count]


def compute_psi(profiles: DataFrame, baseline: date) -> DataFrame:
    """Compute each feature's population stability index (PSI) per month-end after ``baseline``.

    ``profiles`` is the output of ``build_month_end_profiles`` for the baseline year. Only clients
    with payments are included. Additive smoothing of 0.5 per bin keeps PSI finite for empty bins.
    """
    active_profiles = materialize(
        profiles.filter(f"total_transactions > 0 AND as_of >= DATE '{baseline}'")
    )
    is_baseline = f"as_of = DATE '{baseline}'"
    above_edge_exprs = [
        f"int(last_month_income > {edge})"
        for edge in _compute_income_bin_edges(active_profiles.filter(is_baseline))
    ]
    bin_exprs = {"last_month_income": " + ".join(above_edge_exprs) or "0"} | {
        f: f for f in DISCRETE_FEATURES
    }
    stack_args = ", ".join(
        f"'{feature}', string({expr})" for feature, expr in bin_exprs.items()
    )
    months_sql = f"IF({is_baseline}, sequence(month(as_of), 12), array(month(as_of)))"
    feature_window = Window.partitionBy("month", "feature")
    return (
        active_profiles.selectExpr(
            "as_of", f"stack({len(bin_exprs)}, {stack_args}) AS (feature, bin)"
        )
        .groupBy("as_of", "feature", "bin")
        .count()
        .withColumn("month", explode(F.expr(months_sql)))
        .filter(col("month") > baseline.month)
        .groupBy("month", "feature", "bin")
        .agg(
            F.expr(f"sum(IF({is_baseline}, count, 0)) AS before"),
            F.expr(f"sum(IF({is_baseline}, 0, count)) AS after"),
        )
        .withColumns(
            {
                "p": (col("before") + 0.5)
                / F.sum(col("before") + 0.5).over(feature_window),
                "q": (col("after") + 0.5)
                / F.sum(col("after") + 0.5).over(feature_window),
            }
        )
        .groupBy(
            F.expr(f"last_day(make_date({baseline.year}, month, 1)) AS as_of"),
            "feature",
        )
        .agg(
            F.expr("sum(before) AS baseline_clients"),
            F.expr("sum(after) AS clients"),
            F.expr("int(count(*)) AS bins"),
            F.expr("sum((p - q) * ln(p / q)) AS stability_index"),
        )
        .filter("baseline_clients > 0")
    )
