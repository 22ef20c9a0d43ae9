"""Tests for model holdout accuracy, temporal data leakage and score ranges on edge-case data."""

import sys
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskmart.catalog import load_reference_sql
from riskmart.models import clients, outliers, queries, scoring
from riskmart.warehouse.turnover import monthly_turnover
from tests.support import (
    account,
    assert_same_rows,
    make_client,
    get_expected_rows,
    make_payment,
    query_export,
    records,
    collect_tuples,
)


def run(query, spark, data_dir):
    return query(spark, str(data_dir)).toArrow().to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risky_client_model_meets_auc_threshold_at_six_month_horizon(spark, samples):
    predictions_pdf = run(queries.risky_client_model, spark, samples / "sf0.1")
    features = get_expected_rows(samples / "sf0.1", "risk_features")
    labels = {row["client_id_nk"]: row["is_risky_client"] for row in features}
    assert (
        dict(zip(predictions_pdf.client_id, predictions_pdf.is_risky_client)) == labels
    )
    assert predictions_pdf.held_out.equals(predictions_pdf.client_id % 5 == 0)
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    assert area_under_roc(holdout_pdf.score, holdout_pdf.is_risky_client) >= 0.80


def test_credit_decision_model_meets_auc_threshold(spark, samples):
    holdout_pdf = run(queries.credit_decision_model, spark, samples / "sf0.1").query(
        "split == 'TEST'"
    )
    assert (
        area_under_roc(holdout_pdf.approval_score, holdout_pdf.status == "APPROVED")
        >= 0.70
    )


def test_review_triage_model_meets_auc_threshold(spark, samples):
    holdout_pdf = run(queries.review_triage_model, spark, samples / "sf0.1").query(
        "held_out"
    )
    assert area_under_roc(holdout_pdf.score, holdout_pdf.needs_documents) >= 0.72


def test_payment_direction_model_meets_accuracy_threshold(spark, samples):
    holdout_pdf = run(queries.payment_direction_model, spark, samples / "sf0.01").query(
        "split == 'TEST'"
    )
    assert (holdout_pdf.predicted_type == holdout_pdf.transaction_type).mean() >= 0.83


def test_client_segments_have_low_within_cluster_variance(spark, samples):
    segments_pdf = run(queries.client_segments, spark, samples / "sf0.01")
    features = segments_pdf[["log_count", "log_mean", "log_max", "income_share"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean()
    assert list(centroids.index) == list(range(6))
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.45 * (features**2).to_numpy().sum()
    )


def test_income_forecast_outperforms_previous_month_baseline(spark, samples):
    forecast_pdf = run(queries.income_forecast, spark, samples / "sf0.01").set_index(
        "client_id"
    )
    log_incomes = np.log1p(forecast_pdf.astype(float).clip(lower=0))
    rmsle = np.sqrt((log_incomes.sub(log_incomes.actual_income, axis=0) ** 2).mean())
    assert rmsle.forecast_income <= 0.87 * rmsle.previous_income


FACTS_SUBQUERY = f"({load_reference_sql('facts')})"

# Per model: the prediction column, its upper bound, and reference SQL for the deterministic columns.
KNOWN_COLUMNS = {
    queries.risky_client_model: (
        "score",
        1,
        f"""SELECT client_id_nk AS client_id, client_id % 5 = 0 AS held_out, is_risky_client
            FROM ({load_reference_sql("risk_features")})""",
    ),
    queries.credit_decision_model: (
        "approval_score",
        1,
        """SELECT application_id, status,
               CASE WHEN coalesce(status, '') NOT IN ('APPROVED', 'REJECTED') THEN 'OPEN'
                    WHEN request_date < '2024-09-01' THEN 'TRAIN' ELSE 'TEST' END AS split
           FROM credit_applications""",
    ),
    queries.review_triage_model: (
        "score",
        1,
        r"""SELECT DISTINCT review_id, reviewed_at >= '2024-09-01' AS held_out,
                nullif(regexp_extract(lower(reply), '(?:^|\PL)(да|нет)(?:\PL|$)', 1), '') = 'да'
                    AS needs_documents
            FROM past_reviews WHERE needs_documents IS NOT NULL""",
    ),
    queries.payment_direction_model: (
        "income_score",
        1,
        """SELECT DISTINCT transaction_id, transaction_type,
               CASE WHEN coalesce(transaction_type, '') NOT IN ('INCOME', 'OUTCOME') THEN 'UNTYPED'
                    WHEN transaction_date < '2024-09-01' THEN 'TRAIN' ELSE 'TEST' END AS split
           FROM bank_transactions""",
    ),
    queries.client_segments: (
        "segment",
        5,
        f"""SELECT client_id, ln(1 + count(*)) AS log_count, ln(1 + avg(abs(amount))) AS log_mean,
                ln(1 + max(abs(amount))::DOUBLE) AS log_max,
                avg((transaction_type = 'INCOME')::INTEGER) AS income_share
            FROM {FACTS_SUBQUERY} GROUP BY client_id""",
    ),
    queries.income_forecast: (
        "forecast_income",
        sys.float_info.max,
        f"""SELECT client_id,
                sum(IF(month_start = '2024-11-01', income, 0)) AS previous_income,
                sum(IF(month_start = '2024-12-01', income, 0)) AS actual_income
            FROM {FACTS_SUBQUERY} GROUP BY client_id HAVING min(month_start) < '2024-12-01'""",
    ),
}


@pytest.mark.parametrize("query", KNOWN_COLUMNS)
def test_edge_case_rows_match_reference_and_have_valid_predictions(
    spark, awkward, query
):
    prediction_col, upper_bound, sql = KNOWN_COLUMNS[query]
    result_df = query(spark, awkward.folder)
    expected = query_export(awkward.folder, sql)
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert all(
        0 <= value <= upper_bound
        for (value,) in collect_tuples(result_df, prediction_col)
    )


def test_future_facts_and_decisions_do_not_leak_into_training_scores(awkward):
    cutoff = queries.TEST_PERIOD_START
    applications_df = awkward.read("credit_applications")
    facts_df = awkward.facts(scoring.is_watched_sql(["заём"]))

    def get_training_scores(applications_df, facts_df):
        scores_df = scoring.approval_scores(
            applications_df, facts_df, awkward.clients, cutoff
        )
        return dict(
            collect_tuples(
                scores_df.where("split = 'TRAIN'"), "application_id", "approval_score"
            )
        )

    pre_cutoff_scores = get_training_scores(
        applications_df.where(f"request_date < '{cutoff}'"),
        facts_df.where(f"transaction_date < '{cutoff}'"),
    )
    assert get_training_scores(applications_df, facts_df) == pytest.approx(
        pre_cutoff_scores, abs=1e-6
    )


def test_target_month_does_not_leak_into_forecast(awkward):
    month = queries.FORECAST_MONTH
    monthly_df = monthly_turnover(awkward.facts())
    full_data_forecasts, pre_cutoff_forecasts = (
        dict(
            collect_tuples(
                clients.forecast_monthly_income(df, month),
                "client_id",
                "forecast_income",
            )
        )
        for df in (monthly_df, monthly_df.where(col("month_start") < month))
    )
    assert full_data_forecasts == pytest.approx(pre_cutoff_forecasts)
    assert all(
        0 <= forecast < float("inf") for forecast in full_data_forecasts.values()
    )


def test_each_outlier_type_is_detected_with_correct_reason(spark, make_bank):
    def make_rent_payment(n, account_id=1):
        monday = datetime(2024, 1, 1, 10) + timedelta(weeks=n % 50)
        return make_payment(
            n,
            account_id,
            monday,
            1000 + n,
            description=f"Аренда {n}",
            counterparty_inn="1",
        )

    outliers_by_reason = {
        "amount": make_rent_payment(901)
        | {"amount": make_rent_payment(0)["amount"] * 8},
        "time": make_rent_payment(902) | {"transaction_date": datetime(2024, 6, 2, 3)},
        "counterparty": make_rent_payment(903) | {"counterparty_inn": None},
        "text": make_rent_payment(904) | {"description": "Выкуп векселя"},
    }
    for row in list(outliers_by_reason.values())[1:]:
        row["amount"] = make_rent_payment(100)["amount"]
    bank = make_bank(
        bank_clients=[make_client(1), make_client(2)],
        bank_accounts=[account(1, 1), account(2, 2)],
        bank_transactions=[
            *(make_rent_payment(n) for n in range(200)),
            *(
                make_rent_payment(n, 2) | {"counterparty_inn": str(n)}
                for n in range(200, 400)
            ),
            *outliers_by_reason.values(),
        ],
    )
    scores_pdf = run(queries.payment_outlier_model, spark, bank.folder)
    top_pdf = scores_pdf.nlargest(4, "score")
    assert len(scores_pdf) == 404
    assert not top_pdf.caught_by_rule.any()
    assert dict(zip(top_pdf.main_reason, top_pdf.transaction_id)) == {
        reason: row["transaction_id"] for reason, row in outliers_by_reason.items()
    }


def test_topics_separate_payment_purposes(spark, make_bank):
    purposes = [
        "Зарплата сотрудникам офиса",
        "Лизинг грузового парка",
        "Возврат срочного займа",
    ]
    templates = ["{} 15", "  {}, без НДС", "{} за май", "{}!"]
    texts = [
        template.format(purpose) for purpose in purposes for template in templates
    ] + [None, "42"]
    texts[8] = unicodedata.normalize("NFD", texts[8])
    bank = make_bank(
        bank_clients=[make_client(1)],
        bank_accounts=[account(1, 1)],
        bank_transactions=[
            make_payment(n, 1, "2024-05-01", 1, description=text)
            for n, text in enumerate(texts)
        ],
    )
    topic_counts = collect_tuples(
        queries.description_topics(spark, bank.folder), "topic_label", "payments"
    )
    actual = {
        frozenset((label or "").split()): payment_count
        for label, payment_count in topic_counts
    }
    assert actual == {frozenset(): 2} | {
        frozenset(p.lower().split()): 4 for p in purposes
    }


def test_every_payment_with_a_token_is_assigned_a_topic(spark, make_bank):
    suffixes = product("абвгдежзиклмнопрстуфхцч", repeat=3)
    rare_words = ["сл" + "".join(suffix) for suffix in suffixes]
    texts = [*rare_words, *["НДС"] * 500]
    bank = make_bank(
        bank_clients=[make_client(1)],
        bank_accounts=[account(1, 1)],
        bank_transactions=[
            make_payment(n, 1, "2024-05-01", 1, description=text)
            for n, text in enumerate(texts)
        ],
    )
    topic_counts = dict(
        collect_tuples(
            queries.description_topics(spark, bank.folder), "topic_label", "payments"
        )
    )
    assert len(rare_words) > 12_000 and None not in topic_counts
    assert topic_counts["ндс"] >= 500


def test_calibration_preserves_order_of_extreme_scores(spark):
    surprisal_df = spark.createDataFrame(
        [(1, 0.0), (2, 120.0), (3, 300.0)], "id int, nats double"
    )
    calibrated = [
        nats
        for _, nats in collect_tuples(
            outliers._calibrate_scores(surprisal_df, ["nats"])
        )
    ]
    assert calibrated == pytest.approx(np.log([1, 3 / 2, 3]))


def test_topic_distributions_cover_every_fact(spark, awkward):
    payment_counts = Counter()
    share_totals = defaultdict(float)
    for row in records(queries.description_topics(spark, awkward.folder)):
        payment_counts[row["client_id"]] += row["payments"]
        share_totals[row["client_id"]] += row["share"]
    assert payment_counts == Counter(
        fact["client_id"] for fact in get_expected_rows(awkward.folder, "facts")
    )
    assert share_totals == pytest.approx(dict.fromkeys(payment_counts, 1))
