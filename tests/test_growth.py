"""Test how task size and shuffle volume scale with input size. All payments are synthetic."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from hashlib import sha512

import pytest

from riskmart import catalog, runtime
from riskmart.operators import rows
from riskmart.plans.loading import compact_facts, run_loads, build_scratch_warehouse
from riskmart.runtime import setting
from riskmart.sources.bank import Bank
from riskmart.warehouse.deliveries import list_extract_batches
from riskmart.warehouse.mart import build_keyword_lists
from tests.support import (
    account,
    assert_same_rows,
    make_client,
    get_expected_rows,
    make_payment,
    write_export,
)

PAYMENT_COUNT = 6000
TEXT_BYTES = 512 * PAYMENT_COUNT


def make_numbered_payment(index, **overrides):
    """Build a payment with incompressible text; each group of five shares an account and hour."""
    group, offset = divmod(index, 5)
    timestamp = datetime(2024, 1, 1) + timedelta(hours=2 * group, minutes=offset)
    description = "".join(
        sha512(f"{index}.{part}".encode()).hexdigest() for part in range(4)
    )
    row = make_payment(
        index, group // 2 % 40, timestamp, index % 1200 + 1, counterparty_inn="1"
    )
    return row | {"description": description} | overrides


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory):
    correction = {"extracted_at": datetime(2025, 2, 1), "description": "corrected"}
    tables = {
        "bank_clients": [make_client(n) for n in range(20)],
        "bank_accounts": [account(n, n // 2) for n in range(40)],
        "bank_transactions": [
            make_numbered_payment(n) for n in (*range(PAYMENT_COUNT), 7, 7, 90)
        ],
        "transaction_extracts": [
            make_numbered_payment(n, **correction) for n in (0, 7, PAYMENT_COUNT)
        ],
    }
    return Bank(spark, write_export(tmp_path_factory.mktemp("growth"), tables, files=8))


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc, stages = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield stages
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stages.append(sc.statusStore().lastStageAttempt(stage_id))
    assert stages


@pytest.fixture
def rows_per_task(spark, bank, monkeypatch):
    """Return a function that verifies a query in a session with too few shuffle partitions.

    The function returns the highest per-stage average of shuffle records read per task.
    """

    def run_query(query_name, task_bytes):
        monkeypatch.setattr(runtime, "TASK_BYTES", task_bytes, raising=False)
        with (
            setting(spark, "spark.sql.shuffle.partitions", "1"),
            setting(
                spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
            ),
        ):
            with recorded_stages(spark) as stages:
                result_df = catalog.queries()[query_name](spark, bank.folder)
                assert_same_rows(result_df, get_expected_rows(bank.folder, query_name))
            assert (
                runtime.get_shuffle_partitions(spark) == 1 and not result_df.isEmpty()
            )
        return max(
            stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
        )

    return run_query


def test_recurring_series_task_size_is_bounded(rows_per_task):
    assert rows_per_task("recurring_payment_series", 40_000) < PAYMENT_COUNT / 2


def test_overlapping_bounded_tasks_contexts_restore_config(spark):
    key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(key)
    first = runtime.bounded_tasks(spark)
    second = runtime.bounded_tasks(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == str(runtime.TASK_BYTES)
    assert spark.conf.get(key) == original_value


def sum_shuffle_write_bytes(stages):
    return sum(stage.shuffleWriteBytes() for stage in stages)


def test_compaction_uses_one_task_per_month_without_shuffle(spark, bank, many_slices):
    warehouse = build_scratch_warehouse(bank)
    original_df = warehouse.facts.read()
    with recorded_stages(spark) as stages:
        compact_facts(warehouse)
    compacted_df = warehouse.facts.read()
    assert sum_shuffle_write_bytes(stages) == 0
    assert [stage.numTasks() for stage in stages if stage.outputRecords()] == [4]
    assert len(original_df.inputFiles()) > len(compacted_df.inputFiles()) == 4
    assert sorted(compacted_df.collect()) == sorted(original_df.collect())


def test_initial_load_shuffles_descriptions_once(spark, bank, no_broadcast):
    with recorded_stages(spark) as stages:
        warehouse = build_scratch_warehouse(bank)
    assert sum_shuffle_write_bytes(stages) < 1.5 * TEXT_BYTES
    assert warehouse.facts.read().count() == PAYMENT_COUNT


@pytest.mark.parametrize("words", [1, 1000])
def test_deduplication_removes_only_duplicates_when_key_hashes_collide(
    spark, no_broadcast, monkeypatch, words
):
    monkeypatch.setattr(rows, "_MARK_WORDS", words)
    values = [(n, "a") for n in (*range(-99, 99), *range(20), None, None)] + [(50, "b")]
    df = spark.createDataFrame(values, "id bigint, name string")
    deduplicated = [
        tuple(row) for row in rows.drop_sparse_duplicates(df, "id", "name").collect()
    ]
    assert len(deduplicated) == len(set(values)) and set(deduplicated) == set(values)
    assert rows.drop_sparse_duplicates(df, "id").count() == len(deduplicated) - 1


def test_burst_detection_task_size_is_bounded(rows_per_task):
    assert rows_per_task("stream_payment_bursts", 40_000) < PAYMENT_COUNT / 2


def test_outlier_scoring_does_not_shuffle_descriptions(spark, bank, no_broadcast):
    with recorded_stages(spark) as stages:
        scores_df = catalog.queries()["payment_outlier_model"](spark, bank.folder)
    assert sum_shuffle_write_bytes(stages) < TEXT_BYTES
    assert scores_df.count() == PAYMENT_COUNT


def test_keyword_lists_use_single_shuffle(spark, bank):
    with recorded_stages(spark) as stages:
        keyword_lists = build_keyword_lists(bank.transactions, "account_id").collect()
    assert sum(stage.shuffleWriteBytes() > 0 for stage in stages) == 1
    assert sum(len(text.split(" | ")) for _, text in keyword_lists) == PAYMENT_COUNT


def test_sliding_window_task_size_is_bounded(rows_per_task):
    assert rows_per_task("stream_velocity_windows", 40_000) < PAYMENT_COUNT / 2


def test_batch_too_large_to_broadcast_shuffles_few_existing_keys(spark, no_broadcast):
    incoming_df = spark.createDataFrame([(0,), (500,), (500,), (100_000,)], "id int")
    with recorded_stages(spark) as stages:
        assert rows.get_new_records(
            incoming_df, spark.range(100_000), "id"
        ).collect() == [(100_000,)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_stale_fact_audit_shuffles_descriptions_only_for_resent_payments(
    spark, bank, no_broadcast
):
    expected = get_expected_rows(bank.folder, "stale_fact_audit")
    with recorded_stages(spark) as stages:
        assert_same_rows(
            catalog.queries()["stale_fact_audit"](spark, bank.folder), expected
        )
    assert len(expected) == 2 and sum_shuffle_write_bytes(stages) < TEXT_BYTES / 10


def test_source_layer_load_task_size_is_bounded(rows_per_task):
    assert rows_per_task("load_source_layer", 500_000) < PAYMENT_COUNT / 2


def sum_input_records(stages):
    return sum(stage.inputRecords() for stage in stages)


def test_pending_extracts_share_one_scan_of_existing_facts(
    spark, make_bank, no_broadcast
):
    existing_count = 60_000
    bank = make_bank(
        bank_clients=[make_client(1)],
        bank_accounts=[account(1, 1)],
        bank_transactions=[
            make_payment(n, 1, "2024-05-01", 1) for n in range(existing_count)
        ],
        transaction_extracts=[
            make_payment(n, 1, "2024-05-01", 2, extracted_at=datetime(2025, month, 1))
            for month in (2, 3, 4)
            for n in (0, existing_count + month)
        ],
    )
    warehouse = build_scratch_warehouse(bank)
    with recorded_stages(spark) as stages:
        run_loads(warehouse, list_extract_batches(bank))
    # Expect two scans: one for already loaded payments and one for the maximum fact_id.
    assert sum_input_records(stages) < 2.5 * existing_count
    assert warehouse.facts.read().count() == existing_count + 3


def test_alerts_time_slice_payments_only_for_skewed_accounts(
    spark, make_bank, many_slices
):
    row_count, start = 60_000, datetime(2024, 1, 1)
    bank = make_bank(
        bank_transactions=[
            make_payment(
                n,
                n % 499 if n % 6 else -1,
                start + timedelta(minutes=n),
                1 if n % 97 else 50,
            )
            for n in range(row_count)
        ]
    )
    with recorded_stages(spark) as stages:
        alerts_df = catalog.queries()["stream_payment_alerts"](spark, bank.folder)
    assert sum_input_records(stages) < 7 * row_count
    # Time slicing writes three rows per payment of the skewed account: one event and two lookups.
    assert 3 * row_count // 6 in [stage.outputRecords() for stage in stages]
    assert_same_rows(alerts_df, get_expected_rows(bank.folder, "stream_payment_alerts"))
