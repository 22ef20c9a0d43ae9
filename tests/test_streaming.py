"""Streaming tests with three out-of-order batches, a mid-batch failure, a restart and compaction."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from riskmart.plans.loading import load_dimensions
from riskmart.sources.bank import Bank
from riskmart.streaming.activity import PaymentBursts, VelocityWindows
from riskmart.streaming.alerts import PaymentAlerts
from riskmart.streaming.feed import MessageQuality
from riskmart.streaming.loads import ClientUpsert, FactLoad
from riskmart.streaming.matching import TransferMatching
from riskmart.streaming.totals import MonthlyTurnover, RiskFlags
from riskmart.warehouse.deliveries import SourceBatch
from tests.support import (
    account,
    assert_same_rows,
    make_client,
    get_expected_rows,
    make_payment,
    stopped_before_writing,
    make_tax_number,
    collect_tuples,
)


class FileFeed:
    """Streaming source directory that receives a table's files one at a time."""

    def __init__(self, spark, base_dir, table="bank_transactions"):
        self.bank = Bank(spark, str(base_dir / "feed"))
        self.table = table
        self.folder = Path(self.bank.path(table))
        self.folder.mkdir(parents=True)

    def files_of(self, bank):
        return sorted(Path(bank.path(self.table)).iterdir())

    def deliver(self, source_file):
        shutil.copyfile(
            source_file, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        return self.bank.stream(self.table, maxFilesPerTrigger="1")


def run_stream_with_restart(job, feed, bank, stop_before):
    """Run three batches, interrupting the second, and return the results after the first and last."""
    job.batches_per_compaction = 2
    first_file, second_file, third_file = feed.files_of(bank)
    initial_df = job.catch_up(feed.deliver(first_file))
    with stopped_before_writing(stop_before):
        job.catch_up(feed.deliver(second_file))
    return initial_df, job.catch_up(feed.deliver(third_file))


@pytest.mark.parametrize(
    ("kind", "needs_owners", "stop_before", "result"),
    [
        (MonthlyTurnover, True, "monthly_turnover", "stream_monthly_turnover"),
        (RiskFlags, True, "risk_flags", "stream_risk_flags"),
        (TransferMatching, True, "transfer_matches", "stream_transfer_matching"),
        (PaymentAlerts, False, "payment_alerts", "stream_payment_alerts"),
        (PaymentBursts, False, "payment_runs", "stream_payment_bursts"),
        (VelocityWindows, False, "busy_windows", "stream_velocity_windows"),
    ],
)
def test_payment_streams_match_batch_result(
    spark, awkward, tmp_path, kind, needs_owners, stop_before, result
):
    owner_dfs = (awkward.accounts, awkward.clients) if needs_owners else ()
    job = kind(spark, str(tmp_path / "job"), *owner_dfs)
    _, final_df = run_stream_with_restart(
        job, FileFeed(spark, tmp_path), awkward, stop_before
    )
    assert_same_rows(final_df, get_expected_rows(awkward.folder, result))
    assert len(job.ledger.live_commits()) == len(job.ledger.unused_folders()) == 2


def test_streamed_message_counts_match_batch_result(spark, awkward, tmp_path):
    job = MessageQuality(spark, str(tmp_path / "job"))
    feed = FileFeed(spark, tmp_path, "payment_messages")
    _, final_df = run_stream_with_restart(job, feed, awkward, "message_quality")
    assert_same_rows(
        final_df, get_expected_rows(awkward.folder, "stream_message_quality")
    )


def test_streamed_facts_and_rejects_are_written_exactly_once(
    spark, awkward, warehouse, tmp_path
):
    load_dimensions(warehouse, SourceBatch.of_export(awkward))
    job = FactLoad(warehouse, str(tmp_path / "job"), awkward.accounts)
    initial_df, final_df = run_stream_with_restart(
        job, FileFeed(spark, tmp_path), awkward, "rejected_payments"
    )

    key_pairs = collect_tuples(final_df, "fact_id", "transaction_id_nk")
    expected_ids = [
        row["transaction_id"] for row in get_expected_rows(awkward.folder, "facts")
    ]
    assert sorted(natural_key for _, natural_key in key_pairs) == sorted(expected_ids)
    assert len(dict(key_pairs)) == len(key_pairs)
    assert set(collect_tuples(initial_df, "fact_id", "transaction_id_nk")) < set(
        key_pairs
    )
    rejected_df = job.quarantine.read().drop("transaction_type", "description")
    assert_same_rows(
        rejected_df, get_expected_rows(awkward.folder, "rejected_payments")
    )


def test_client_upsert_preserves_surrogate_keys(spark, awkward, tmp_path):
    job = ClientUpsert(spark, str(tmp_path / "job"))
    job.seed(awkward.clients)
    feed = FileFeed(spark, tmp_path, "client_extracts")
    initial_df, final_df = run_stream_with_restart(job, feed, awkward, "dim_client")

    assert_same_rows(
        final_df,
        get_expected_rows(awkward.folder, "stream_client_upsert"),
        ignore=["client_sk"],
    )
    key_pairs = collect_tuples(final_df, "client_sk", "client_id_nk")
    assert len(dict(key_pairs)) == len(key_pairs)
    assert set(collect_tuples(initial_df, "client_sk", "client_id_nk")) <= set(
        key_pairs
    )


@pytest.fixture
def send(spark, make_bank, tmp_path):
    """Provide a function that adds payments as a new micro-batch and returns the stream."""
    feed = FileFeed(spark, tmp_path)
    return lambda *rows: feed.deliver(
        feed.files_of(make_bank(bank_transactions=list(rows)))[0]
    )


def at(minutes):
    return datetime(2024, 1, 31, 23) + timedelta(minutes=minutes)


def test_late_payment_retracts_alert(spark, tmp_path, send):
    job = PaymentAlerts(spark, str(tmp_path / "job"))
    baseline_payments = [make_payment(n, 1, at(100 + n), 1) for n in range(3)]
    alerts_df = job.catch_up(send(*baseline_payments, make_payment(9, 1, at(200), 11)))
    assert collect_tuples(alerts_df, "transaction_id") == [(9,)]
    assert job.catch_up(send(make_payment(4, 1, at(0), 2))).isEmpty()


def test_alerts_are_preserved_for_payments_read_only_for_lookback(
    spark, tmp_path, send
):
    job = PaymentAlerts(spark, str(tmp_path / "job"))
    minutes_per_day = 24 * 60
    baseline_payments = [make_payment(n, 1, at(n), 1) for n in range(3)]
    initial_alerts = collect_tuples(
        job.catch_up(
            send(*baseline_payments, make_payment(9, 1, at(20 * minutes_per_day), 11))
        )
    )
    next_batch = [
        make_payment(10, 1, at(45 * minutes_per_day), 1),
        make_payment(11, None, at(0), 1),
        *baseline_payments,
    ]
    assert (
        len(initial_alerts) == 1
        and collect_tuples(job.catch_up(send(*next_batch))) == initial_alerts
    )
    assert collect_tuples(job.catch_up(send(*next_batch))) == initial_alerts


def test_late_payment_merges_two_sessions_into_burst(spark, tmp_path, send):
    job = PaymentBursts(spark, str(tmp_path / "job"))
    initial_payments = [
        make_payment(n, 1, at(minute), -1) for n, minute in enumerate((0, 30, 90, 120))
    ]
    assert job.catch_up(send(*initial_payments)).isEmpty()
    bursts_df = job.catch_up(send(make_payment(9, 1, at(60), 1), *initial_payments))
    assert collect_tuples(bursts_df) == [(1, at(0), at(120), 5, 5)]
    assert collect_tuples(job.catch_up(send(*initial_payments))) == collect_tuples(
        bursts_df
    )
    assert collect_tuples(job.catch_up(send(make_payment(10, 1, at(150), 1)))) == [
        (1, at(0), at(150), 6, 6)
    ]


def test_debit_is_rematched_when_earlier_credit_arrives(
    spark, make_bank, tmp_path, send
):
    bank = make_bank(
        bank_clients=[make_client(1), make_client(2)],
        bank_accounts=[account(1, 1), account(2, 2)],
    )
    job = TransferMatching(spark, str(tmp_path / "job"), bank.accounts, bank.clients)

    def make_credit(transaction_id, minutes):
        return make_payment(
            transaction_id, 2, at(minutes), 50, counterparty_inn=make_tax_number(1)
        )

    debit = make_payment(
        1, 1, at(0), 50, "OUTCOME", counterparty_inn=make_tax_number(2)
    )
    for batch, expected_credit_id in (
        ([debit, make_credit(2, -1), make_credit(3, 24 * 60 + 1)], None),
        ([make_credit(4, 24 * 60)], 4),
        ([make_credit(6, 0), make_credit(5, 0)], 5),
    ):
        assert collect_tuples(job.catch_up(send(*batch)), "debit_id", "credit_id") == [
            (1, expected_credit_id)
        ]


@pytest.mark.parametrize("kind", [MonthlyTurnover, PaymentBursts])
def test_batch_replay_is_idempotent(spark, awkward, tmp_path, kind):
    owner_dfs = (awkward.accounts, awkward.clients) if kind is MonthlyTurnover else ()
    job = kind(spark, str(tmp_path), *owner_dfs)
    job.apply(job.prepare(awkward.transactions), 0)
    initial_rows = collect_tuples(job.result())
    job.apply(job.prepare(awkward.transactions), 0)
    assert collect_tuples(job.result()) == initial_rows


def test_watermark_bounds_state_size(spark, make_bank, tmp_path):
    job = MessageQuality(spark, str(tmp_path / "job"), max_lateness="2 days")
    feed = FileFeed(spark, tmp_path, "payment_messages")
    for month in (1, 6):
        message = {"message_id": month, "received_at": datetime(2024, month, 1)}
        query = job.start(
            feed.deliver(feed.files_of(make_bank(payment_messages=[message]))[0])
        )
        query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert [operator.numRowsTotal for operator in state_operators] == [1, 1]
    assert "rocksdbGetCount" in state_operators[0].customMetrics
    assert collect_tuples(job.result(), "messages", "malformed") == [(1, 1), (1, 1)]
