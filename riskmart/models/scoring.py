"""Point-in-time classifiers that score clients using their prior payment history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from riskmart.analytics.credit import get_client_history_as_of, with_client_history
from riskmart.functions.clock import time_literal_sql
from riskmart.functions.risk import is_risky
from riskmart.operators.joins import skew_join
from riskmart.operators.ordered import Aggregate, Timeline
from riskmart.review.verdicts import parse_review_verdicts
from riskmart.runtime import materialize, self_cleaning
from riskmart.warehouse.mart import with_client_metrics


def is_watched_sql(stems: Sequence[str] = ()) -> str:
    """Return SQL for ``is_watched``: whether the description contains any of the word ``stems``.

    The models expect their input facts to have this flag instead of the much wider description.
    """
    if not all(stem.isalnum() for stem in stems):
        raise ValueError(f"a stem holds only letters and digits: {stems}")
    match_sql = (
        f"regexp_like(description, '(?iu){'|'.join(stems)}')" if stems else "false"
    )
    return f"{match_sql} AS is_watched"


def log1p_sql(value: str) -> str:
    """Return SQL for ``ln(1 + value)``, treating null and negative values as zero."""
    return f"log1p(greatest({value}, 0))"


def feature_vector(features: Sequence[str]) -> Column:
    """Build a Spark ML vector from SQL expressions, replacing nulls with zero."""
    values = ", ".join(
        f"coalesce(CAST({feature} AS double), 0)" for feature in features
    )
    return array_to_vector(expr(f"array({values})"))


_EXTRA_HISTORY_AGGREGATES = {
    "log_amounts": Aggregate("sum", log1p_sql("abs(amount)")),
    "watched_payments": Aggregate("sum", "CAST(is_watched AS int)"),
}

_BEHAVIOUR_FEATURES = (
    log1p_sql("tx_count"),
    log1p_sql("tx_count_90d"),
    log1p_sql("income_90d"),
    log1p_sql("outcome_90d"),
    log1p_sql("max_amount"),
    log1p_sql("try_divide(total_amount, tx_count)"),
    "try_divide(log_amounts, tx_count)",
    "had_anomaly",
    log1p_sql("watched_payments"),
    log1p_sql("datediff(moment, last_payment_at)"),
    log1p_sql("datediff(moment, registration_date)"),
    "last_payment_at IS NULL",
)

_REQUEST_FEATURES = (
    log1p_sql("requested_amount"),
    log1p_sql("requested_term_months"),
    "requested_amount IS NULL",
    "requested_term_months IS NULL",
    f"tanh(({log1p_sql('requested_amount')} - {log1p_sql('income_90d')}) / 3)",
)


def _with_behaviour_features(
    observations: DataFrame, id_col: str, facts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Add the ``_BEHAVIOUR_FEATURES`` input columns to rows with ``client_id`` and ``moment``."""
    registration_dates = clients.select("client_id", "registration_date")
    enriched = skew_join(
        observations, registration_dates, "client_id", "left", spread=id_col
    )
    return with_client_history(
        Timeline(enriched, "moment", id_col), facts, **_EXTRA_HISTORY_AGGREGATES
    )


def with_predicted_probability(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    train_filter: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the probability of ``label`` predicted by logistic regression.

    The model is fitted on rows matching ``train_filter`` using iteratively reweighted least
    squares (IRLS), which needs a few passes over the data where gradient methods need dozens.
    If either class is missing from the training set, every row gets the smoothed base rate.
    """
    df = materialize(df).withColumn("features", feature_vector(features))
    training = df.filter(train_filter).selectExpr(
        "features", f"CAST({label} AS double) AS label"
    )
    example_count, positive_count = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, example_count):
        return df.withColumn(
            output_col, lit((positive_count + 1) / (example_count + 2))
        ).drop("features")
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-3, predictionCol=output_col
    )
    return estimator.fit(training).transform(df).drop("features")


def predict_early_risk(
    facts: DataFrame, clients: DataFrame, cutoff: datetime, holdout_modulus: int = 5
) -> DataFrame:
    """Predict each client's probability of being labelled risky from its facts before ``cutoff``.

    Clients whose id is divisible by ``holdout_modulus`` are scored but excluded from training.
    """
    labelled = with_client_metrics(clients, facts).select(
        "client_id",
        "registration_date",
        expr(f"client_id % {holdout_modulus} = 0 AS held_out"),
        is_risky().alias("is_risky_client"),
        expr(f"{time_literal_sql(cutoff)} AS moment"),
    )
    model_input = labelled.join(
        get_client_history_as_of(cutoff, facts, **_EXTRA_HISTORY_AGGREGATES),
        "client_id",
        "left",
    )
    return with_predicted_probability(
        model_input, _BEHAVIOUR_FEATURES, "is_risky_client", "NOT held_out", "score"
    ).select("client_id", "held_out", "is_risky_client", "score")


@self_cleaning
def approval_scores(
    applications: DataFrame, facts: DataFrame, clients: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict loan approval probabilities, training on decided requests made before ``cutoff``."""
    requests = applications.selectExpr(
        "application_id",
        "client_id",
        "request_date AS moment",
        "requested_amount",
        "requested_term_months",
        "status",
        f"""IF(status IN ('APPROVED', 'REJECTED'),
               IF(request_date < {time_literal_sql(cutoff)}, 'TRAIN', 'TEST'), 'OPEN') AS split""",
    )
    model_input = _with_behaviour_features(requests, "application_id", facts, clients)
    return with_predicted_probability(
        model_input,
        _BEHAVIOUR_FEATURES + _REQUEST_FEATURES,
        "status = 'APPROVED'",
        "split = 'TRAIN'",
        "approval_score",
    ).select("application_id", "split", "status", "approval_score")


@self_cleaning
def triage_scores(
    reviews: DataFrame, facts: DataFrame, clients: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict each conclusive review's probability of YES, training on those before ``cutoff``."""
    conclusive_reviews = (
        parse_review_verdicts(reviews)
        .filter("verdict != 'UNCLEAR'")
        .selectExpr(
            "review_id",
            "client_id",
            "reviewed_at AS moment",
            f"reviewed_at >= {time_literal_sql(cutoff)} AS held_out",
            "verdict = 'YES' AS needs_documents",
        )
    )
    model_input = _with_behaviour_features(
        conclusive_reviews, "review_id", facts, clients
    )
    return with_predicted_probability(
        model_input, _BEHAVIOUR_FEATURES, "needs_documents", "NOT held_out", "score"
    ).select("review_id", "held_out", "needs_documents", "score")
