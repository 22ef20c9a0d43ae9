"""Client segmentation and income forecasting from per-client aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskmart.functions.money import total
from riskmart.models.scoring import feature_vector, log1p_sql
from riskmart.runtime import materialize

_SEGMENT_FEATURES = {
    "log_count": "log1p(count(*))",
    "log_mean": "log1p(CAST(sum(abs(amount)) AS double) / count(*))",
    "log_max": "log1p(max(abs(amount)))",
    "income_share": "count_if(transaction_type = 'INCOME') / count(*)",
}
_EPSILON = 1e-12

# Lengths of the trailing windows before the target month that forecast features aggregate over.
_LOOKBACK_MONTHS = (1, 2, 3, 6, 12)

# Natural log of the largest reportable total. Capping predictions here keeps forecasts finite.
_MAX_LOG_INCOME = 82


def segment_clients(
    facts: DataFrame, num_segments: int = 6, seed: int = 42
) -> DataFrame:
    """Return four behavioural features and a k-means ``segment`` for each client in ``facts``."""
    clients = materialize(
        facts.groupBy("client_id").agg(
            *(F.expr(expr).alias(name) for name, expr in _SEGMENT_FEATURES.items())
        )
    )
    stddevs = clients.selectExpr(
        *(f"stddev_pop({name})" for name in _SEGMENT_FEATURES)
    ).first()
    scaled_features = [
        f"{name} / {stddev}D"
        for name, stddev in zip(_SEGMENT_FEATURES, stddevs)
        if (stddev or 0) > _EPSILON
    ]
    if not scaled_features:
        return clients.withColumn("segment", lit(0))
    featurized = clients.withColumn("features", feature_vector(scaled_features))
    estimator = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    )
    return estimator.fit(featurized).transform(featurized).drop("features")


def forecast_monthly_income(
    monthly: DataFrame, month: date, training_months: int = 6
) -> DataFrame:
    """Return each client's forecast, previous-month and actual income for ``month``.

    Each of the ``training_months`` before ``month`` is a training target with features from earlier
    months. One ridge regression on log income is fitted across all clients, since a single client's
    history is too short to train on. No data from ``month`` onwards is used for training.
    """
    feature_exprs = {}
    for months in _LOOKBACK_MONTHS:
        lookback_filter = f"FILTER (WHERE age BETWEEN 1 AND {months})"
        feature_exprs[f"income_{months}"] = (
            f"sum({log1p_sql('total_income')}) {lookback_filter} / {months}"
        )
        feature_exprs[f"active_{months}"] = f"count(*) {lookback_filter} / {months}"
        feature_exprs[f"payments_{months}"] = log1p_sql(
            f"sum(tx_count) {lookback_filter}"
        )

    examples = materialize(
        monthly.repartition("client_id")
        .selectExpr("*", f"explode(sequence(0, {training_months})) AS months_back")
        .selectExpr("*", f"add_months(DATE '{month:%Y-%m}-01', -months_back) AS target")
        .selectExpr("*", "months_between(target, month_start) AS age")
        .groupBy("client_id", "months_back")
        .agg(
            total("IF(age = 1, total_income, 0)").alias("previous_income"),
            total("IF(age = 0, total_income, 0)").alias("actual_income"),
            F.expr("max(age) > 0 AS has_past"),
            *(F.expr(expr).alias(name) for name, expr in feature_exprs.items()),
        )
        .filter("has_past")
    ).withColumns(
        {
            "features": feature_vector(feature_exprs),
            "label": F.expr(log1p_sql("actual_income")),
        }
    )

    training_set = examples.filter("months_back > 0")
    forecast_set = examples.filter("months_back = 0")
    if training_set.selectExpr("stddev_pop(label) > 0").first()[0]:
        predictions = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(training_set)
            .transform(forecast_set)
        )
    else:
        predictions = forecast_set.withColumn(
            "prediction", F.expr(log1p_sql("previous_income"))
        )
    return predictions.selectExpr(
        "client_id",
        "previous_income",
        "actual_income",
        f"expm1(least(greatest(prediction, 0), {_MAX_LOG_INCOME})) AS forecast_income",
    )
