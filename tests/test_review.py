"""Tests for prompts, model calls and stored replies. All models, replies and API keys are fake."""

import hashlib
import json
import os
import uuid
from collections import Counter
from urllib.error import HTTPError, URLError

import pytest

from riskmart.review import queries
from riskmart.review.chat import DryRunModel, HostedModel
from riskmart.review.inference import (
    flagged_clients,
    get_replies_table,
    review_flagged,
    review_shortlist,
)
from riskmart.review.verdicts import parse_model_outcomes
from riskmart.sources.files import Journal
from riskmart.warehouse.mart import build_scratch_mart
from tests.support import assert_same_rows, get_expected_rows, records, collect_tuples


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def get_flagged_client_features(data_dir):
    rows = get_expected_rows(data_dir, "risk_features")
    return {row["client_id_nk"]: row for row in rows if row["has_anomaly_tx"]}


@pytest.fixture
def logged_model(tmp_path):
    """Fake model that logs each call to a file and times out for one company while ``outage`` exists."""
    log_dir = tmp_path

    def model(messages, temperature):
        (log_dir / f"{uuid.uuid4()}.json").write_text(
            json.dumps([messages, temperature])
        )
        if "Ромашка" in messages[1]["content"] and (log_dir / "outage").exists():
            raise TimeoutError
        return "Нет, обороты ровные."

    return model, lambda: [
        json.loads(file.read_text()) for file in log_dir.glob("*.json")
    ]


def test_reviews_three_flagged_clients_with_lowest_ids(spark, awkward):
    rows = records(queries.risk_review(spark, awkward.folder))
    expected_ids = sorted(get_flagged_client_features(awkward.folder))[:3]
    assert sorted(row["client_id_nk"] for row in rows) == expected_ids
    assert all(
        row["reply"] == digest(row["prompt"]) and row["system_message"] for row in rows
    )


def test_prompt_values_are_not_truncated_and_only_oversized_prompts_fail(
    spark, samples
):
    data_dir = str(samples / "sf0.01")
    rows = records(queries.batch_review(spark, data_dir))
    features_by_client = get_flagged_client_features(data_dir)
    assert sorted(row["client_id_nk"] for row in rows) == sorted(features_by_client)
    assert {row["status"] for row in rows} == {"OK", "FAILED"}
    for row in rows:
        expected = features_by_client[row["client_id_nk"]]
        assert row["is_risky_client"] == expected["is_risky_client"]
        assert expected["transaction_keywords_sample"] in row["prompt"]
        for column in ("company_name", "industry", "income_trend_label"):
            assert (expected[column] or "") in row["prompt"]
        if len(row["prompt"]) > 4000:
            assert (row["status"], row["reply"]) == ("FAILED", None) and row["error"]
        else:
            assert (row["status"], row["error"]) == ("OK", None)
            assert row["reply"] == digest(row["prompt"])


def test_shortlist_review_calls_model_once_per_client_and_stores_portfolio(
    awkward, logged_model
):
    model, get_calls = logged_model
    warehouse = build_scratch_mart(awkward)
    replies_df = review_shortlist(warehouse, model)
    assert (
        collect_tuples(parse_model_outcomes(replies_df), "verdict", "reason")
        == [("NO", "обороты ровные.")] * 3
    )
    assert replies_df.count() == len(get_calls()) == 3
    for messages, temperature in get_calls():
        assert ([message["role"] for message in messages], temperature) == (
            ["system", "user"],
            0.3,
        )
    assert_same_rows(
        warehouse.portfolio.read(),
        get_expected_rows(awkward.folder, "portfolio_by_industry"),
    )


def test_empty_mart_makes_no_model_calls(warehouse, logged_model):
    model, get_calls = logged_model
    assert review_shortlist(warehouse, model).isEmpty()
    assert not get_calls()


def test_rerun_retries_only_failed_calls(awkward, logged_model, tmp_path):
    model, get_calls = logged_model
    warehouse = build_scratch_mart(awkward)
    review_flagged(warehouse, DryRunModel())

    (tmp_path / "outage").touch()
    first_run_counts = Counter(
        collect_tuples(
            parse_model_outcomes(review_flagged(warehouse, model)), "status", "verdict"
        )
    )
    assert set(first_run_counts) == {("OK", "NO"), ("FAILED", None)}
    (tmp_path / "outage").unlink()
    assert (
        collect_tuples(review_flagged(warehouse, model), "status")
        == [("OK",)] * first_run_counts.total()
    )
    assert (
        len(get_calls()) == first_run_counts.total() + first_run_counts["FAILED", None]
    )


def test_rerun_after_crash_repeats_only_in_flight_calls(
    awkward, logged_model, tmp_path
):
    (model, get_calls), log_dir, concurrency = logged_model, tmp_path, 2
    warehouse = build_scratch_mart(awkward)

    def crashing_model(messages, temperature):
        if (log_dir / "doomed").exists() and len(list(log_dir.glob("*.json"))) >= 6:
            os._exit(1)
        return model(messages, temperature)

    (log_dir / "doomed").touch()
    with pytest.raises(Exception, match="Python worker exited"):
        review_flagged(warehouse, crashing_model, concurrency)
    assert len(get_calls()) >= 6 and get_replies_table(warehouse).read().isEmpty()

    (log_dir / "doomed").unlink()
    client_count = flagged_clients(warehouse).count()
    outcomes_df = review_flagged(warehouse, crashing_model, concurrency)
    assert collect_tuples(outcomes_df, "status") == [("OK",)] * client_count
    assert len(get_calls()) <= client_count + concurrency


def test_truncated_journal_entry_is_treated_as_missing(tmp_path):
    journal = Journal.at(f"file:{tmp_path}")
    journal.put("abc", "Да")
    assert (journal.get("abc"), journal.get("abd")) == ("Да", None)
    (entry_file,) = tmp_path.rglob("*.json")
    entry_file.write_bytes(entry_file.read_bytes()[:-1])
    assert journal.get("abc") is None


def test_hosted_model_retries_transient_failures(monkeypatch):
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    failures = [HTTPError("", 429, "slow down", {}, None), URLError("reset")]
    requests = []

    def fake_send(request, timeout):
        requests.append(request)
        if failures:
            raise failures.pop()
        return json.dumps({"choices": [{"message": {"content": "Да"}}]}).encode()

    model = HostedModel(
        "https://model.invalid/chat", "m1", "MODEL_KEY", first_pause=0, send=fake_send
    )
    messages = [{"role": "user", "content": "?"}]
    assert model(messages, 0.3) == "Да"
    assert len(requests) == 3
    assert requests[-1].get_header("Authorization") == "Bearer made-up-key"
    body = json.loads(requests[-1].data)
    assert body == {"model": "m1", "messages": messages, "temperature": 0.3}
    assert "made-up-key" not in repr(model)


@pytest.mark.parametrize(("status", "attempts"), [(401, 1), (503, 4)])
def test_hosted_model_raises_on_non_retryable_error_or_exhausted_retries(
    status, attempts
):
    requests = []

    def fake_send(request, timeout):
        requests.append(request)
        raise HTTPError("", status, "refused", {}, None)

    with pytest.raises(HTTPError):
        HostedModel("https://model.invalid/chat", "m1", first_pause=0, send=fake_send)(
            [], 0.3
        )
    assert len(requests) == attempts
