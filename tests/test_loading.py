"""Tests for load idempotency, failure recovery and read consistency for SQL users."""

import shutil
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from riskmart.plans import loading
from riskmart.plans.end_to_end import build_warehouse, publish_marts, verify_star_schema
from riskmart.plans.loading import (
    compact_facts,
    read_run_facts,
    merge_new_runs,
    run_load,
    run_loads,
)
from riskmart.plans.queries import late_payment_restatements
from riskmart.quality.admission import admit, get_intake_table
from riskmart.quality.constraints import ConstraintViolation
from riskmart.schemas import TRANSACTIONS
from riskmart.sources.bank import STAGING_TABLES
from riskmart.sources.tables import AppendTable
from riskmart.warehouse.deliveries import (
    SourceBatch,
    list_source_batches,
    list_extract_batches,
)
from riskmart.warehouse.dimensions import fill_calendar, seed_payment_types
from riskmart.warehouse.history import get_history_table, merge_history
from riskmart.warehouse.key_map import PAYMENT_KEYS, extend_key_map
from riskmart.warehouse.layers import Warehouse
from riskmart.warehouse.source_layer import load_source_tables, compute_table_totals
from riskmart.warehouse.turnover import build_cashflow_report, get_turnover_table
from tests.support import (
    account,
    assert_same_rows,
    make_client,
    copy_without_unused,
    get_expected_rows,
    make_payment,
    stopped_before_writing,
    collect_tuples,
)

LATER_EXTRACT = {"extracted_at": datetime(2025, 2, 1)}
LATEST_EXTRACT = {"extracted_at": datetime(2025, 3, 1)}


@pytest.fixture
def small_bank(make_bank):
    return make_bank(
        bank_clients=[make_client(5), make_client(9)],
        bank_accounts=[account(1, 5), account(2, 7)],
        bank_transactions=[
            make_payment(10, 1, "2024-05-01", 10),
            make_payment(11, 2, "2024-05-01", 20),
        ],
        client_extracts=[
            make_client(5, company_name="Renamed", industry="Retail", region=None)
            | LATER_EXTRACT,
            make_client(7) | LATER_EXTRACT,
        ],
        transaction_extracts=[make_payment(10, 1, "2024-05-01", 99) | LATER_EXTRACT],
    )


def test_lookup_loads_insert_only_missing_rows(warehouse):
    fill_calendar(warehouse, date(2024, 3, 2), date(2024, 3, 1))
    assert warehouse.dim_date.read().isEmpty()
    fill_calendar(warehouse, date(2024, 2, 28), date(2024, 2, 29))
    fill_calendar(warehouse, date(2024, 2, 29), date(2024, 3, 1))
    assert collect_tuples(warehouse.dim_date.read(), "date_id", "day_name") == [
        (20240228, "Wednesday"),
        (20240229, "Thursday"),
        (20240301, "Friday"),
    ]
    seed_payment_types(warehouse)
    seed_payment_types(warehouse)
    assert collect_tuples(warehouse.dim_type.read()) == [(1, "INCOME"), (2, "OUTCOME")]


def test_source_layer_defaults_omitted_columns_but_keeps_nulls(
    spark, warehouse, make_bank
):
    bank = make_bank(
        bank_clients=[make_client(1)], bank_accounts=[account(1, 1, currency=None)]
    )
    inputs = {
        "clients": bank.clients.drop("is_active", "region"),
        "accounts": bank.accounts.drop("current_balance"),
    }
    warehouse.create()
    load_source_tables(warehouse, inputs)
    load_source_tables(warehouse, inputs)
    clients_df, accounts_df = (
        spark.table(f"{warehouse.prefix}oltp.{name}") for name in inputs
    )
    assert collect_tuples(clients_df, "is_active", "region") == [(True, None)]
    assert collect_tuples(accounts_df, "currency", "current_balance") == [(None, 0)]


def test_not_null_violation_fails_load_before_any_write(warehouse, make_bank):
    bank = make_bank(
        bank_clients=[make_client(1)], bank_accounts=[account(1, 1, open_date=None)]
    )
    with pytest.raises(ConstraintViolation, match="accounts"):
        load_source_tables(
            warehouse, {"clients": bank.clients, "accounts": bank.accounts}
        )
    with pytest.raises(ConstraintViolation, match="accounts"):
        build_warehouse(
            bank.spark, bank.folder, warehouse.root, prefix=warehouse.prefix
        )
    assert not any(table.commits() for table in warehouse.layer_of)


def test_create_truncates_tables_only_on_reset(warehouse, small_bank):
    inputs = {"transactions": small_bank.transactions}
    load_source_tables(warehouse, inputs)
    warehouse.create()
    initial_totals = collect_tuples(compute_table_totals(warehouse))
    assert ("oltp", "transactions", 2, 11, 30) in initial_totals

    warehouse.create(reset=True)
    assert collect_tuples(compute_table_totals(warehouse), "row_count") == [(0,)] * 8
    load_source_tables(warehouse, inputs)
    assert collect_tuples(compute_table_totals(warehouse)) == initial_totals


def test_published_views_reflect_incremental_loads(spark, warehouse, small_bank):
    run_load(warehouse, SourceBatch.of_export(small_bank))
    publish_marts(warehouse)
    industry_df = warehouse.view("industry_risk_summary")
    assert collect_tuples(industry_df, "client_count", "total_income") == [(2, 10)]

    run_loads(warehouse, list_extract_batches(small_bank))
    publish_marts(warehouse)
    # Client 5 keeps its surrogate key, industry and original payment; client 7's payment now loads.
    assert collect_tuples(
        warehouse.dim_client.read().drop("load_date", "is_active", "extracted_at")
    ) == [
        (1, 5, "Renamed", "IT", None),
        (2, 9, "Client 9", "IT", "North"),
        (3, 7, "Client 7", "IT", "North"),
    ]
    for session in (spark, spark.newSession()):
        industry_df = session.table(warehouse.view_name("industry_risk_summary"))
        assert collect_tuples(industry_df, "client_count", "total_income") == [(3, 30)]
        monthly_df = session.table(warehouse.view_name("monthly_client_summary"))
        assert collect_tuples(monthly_df, "company_name", "total_income") == [
            ("Client 7", 20),
            ("Renamed", 10),
        ]
    assert (
        "Risk mart"
        in spark.catalog.getTable(warehouse.name(warehouse.profile)).description
    )


def test_loads_recover_from_failure_before_each_write(warehouse, awkward, tmp_path):
    turnover_table = get_turnover_table(awkward.spark, str(tmp_path))
    batches = list_source_batches(awkward)
    run_load(warehouse, batches[0])
    merge_new_runs(warehouse, turnover_table)
    for table in ("dim_client", "fact_transactions", "rejected_payments", "load_runs"):
        with stopped_before_writing(table):
            run_loads(warehouse, batches)
    for _ in range(2):
        run_loads(warehouse, batches)
        merge_new_runs(warehouse, turnover_table)

    fact_ids, run_numbers = zip(
        *collect_tuples(warehouse.facts.read(), "fact_id", "run_no")
    )
    assert len(set(fact_ids)) == len(fact_ids) and list(run_numbers) == sorted(
        run_numbers
    )
    columns = ("transaction_id_nk", "amount_rub", "run_no")
    expected = get_expected_rows(awkward.folder, "warehouse_incremental_load")
    assert collect_tuples(warehouse.facts.read(), *columns) == sorted(
        tuple(row[name] for name in columns) for row in expected
    )
    clients_df = warehouse.dim_client.read().drop("extracted_at")
    assert_same_rows(clients_df, get_expected_rows(awkward.folder, "load_dim_client"))
    assert_same_rows(
        warehouse.runs.read(), get_expected_rows(awkward.folder, "load_run_log")
    )
    report_df = build_cashflow_report(
        turnover_table.read(), "last_run_no"
    ).withColumnRenamed("client_id", "client_id_nk")
    assert_same_rows(
        report_df, get_expected_rows(awkward.folder, "monthly_summary_merge")
    )


def test_full_build_is_restartable_and_idempotent(
    spark, warehouse, small_bank, tmp_path
):
    def build(**options):
        folders = (small_bank.folder, warehouse.root)
        return build_warehouse(spark, *folders, prefix=warehouse.prefix, **options)

    for table in ("dim_date", "rejected_payments", "client_financial_profile"):
        with stopped_before_writing(table):
            build()
    for build_no, options in enumerate(({}, {}, {"reset": True})):
        assert_same_rows(
            build(**options),
            get_expected_rows(small_bank.folder, "warehouse_end_to_end"),
        )
        assert collect_tuples(warehouse.runs.read().selectExpr("sum(kept_rows)")) == [
            (1,)
        ]
        turnover_table = get_turnover_table(spark, str(tmp_path / str(build_no)))
        merge_new_runs(warehouse, turnover_table)
        assert collect_tuples(turnover_table.read(), "client_id", "total_income") == [
            (5, 10)
        ]


def test_verification_detects_duplicate_keys_and_foreign_key_violations(
    warehouse, small_bank
):
    run_load(warehouse, SourceBatch.of_export(small_bank))
    warehouse.facts.append(
        warehouse.facts.read().selectExpr("* EXCEPT (type_id)", "3 AS type_id")
    )
    with pytest.raises(
        ConstraintViolation, match="type_id.*fact_id.*transaction_id_nk"
    ):
        verify_star_schema(warehouse)


def test_incremental_publish_validates_new_facts_against_existing_facts(
    warehouse, small_bank
):
    run_load(warehouse, SourceBatch.of_export(small_bank))
    publish_marts(warehouse)
    duplicates_df = warehouse.facts.read().selectExpr(
        "* EXCEPT (fact_id)", "fact_id + 1 AS fact_id"
    )
    warehouse.facts.append(duplicates_df)
    with pytest.raises(
        ConstraintViolation, match=r"^unique \w+\.transaction_id_nk: 1$"
    ):
        publish_marts(warehouse)


def test_load_backfills_partial_date_dimension(warehouse, small_bank):
    fill_calendar(warehouse, date(2024, 1, 1), date(2024, 1, 31))
    run_load(warehouse, SourceBatch.of_export(small_bank))
    assert collect_tuples(warehouse.facts.read(), "date_id") == [(20240501,)]
    assert warehouse.dim_date.read().count() == 4018


def test_late_arriving_files_load_without_overwriting_newer_data(warehouse, make_bank):
    bank = make_bank(
        bank_clients=[make_client(1)], bank_accounts=[account(1, 1), account(2, 2)]
    )

    def add_files_and_load(**tables):
        source = make_bank(**tables)
        for name in tables:
            (file,) = Path(source.path(name)).iterdir()
            shutil.copyfile(file, f"{bank.path(name)}/{uuid.uuid4()}.parquet")
        run_loads(warehouse, list_source_batches(bank))

    def make_extract_row(transaction_id, extract, account_id=1, direction="INCOME"):
        return (
            make_payment(transaction_id, account_id, "2025-01-20", 5, direction)
            | extract
        )

    add_files_and_load(
        client_extracts=[make_client(1, company_name="March") | LATEST_EXTRACT],
        transaction_extracts=[
            make_extract_row(1, LATER_EXTRACT),
            make_extract_row(2, LATEST_EXTRACT, direction=None),
            make_extract_row(3, LATEST_EXTRACT, 2),
        ],
    )
    add_files_and_load(
        client_extracts=[
            make_client(1, company_name="February") | LATER_EXTRACT,
            make_client(2) | LATER_EXTRACT,
        ],
        transaction_extracts=[
            make_extract_row(2, LATER_EXTRACT),
            make_extract_row(4, LATER_EXTRACT),
            make_extract_row(5, LATER_EXTRACT, account_id=9),
        ],
    )
    add_files_and_load()
    assert collect_tuples(warehouse.facts.read(), "transaction_id_nk", "run_no") == [
        (1, 1),
        (3, 3),
        (4, 3),
    ]
    assert collect_tuples(warehouse.rejected.read(), "transaction_id", "no_type") == [
        (2, True),
        (5, False),
    ]
    assert collect_tuples(warehouse.dim_client.read(), "company_name") == [
        ("Client 2",),
        ("March",),
    ]
    assert warehouse.runs.read().count() == 4


def test_backlog_load_matches_sequential_loads(
    spark, warehouse, make_bank, monkeypatch
):
    def make_extract_row(month, transaction_id, account_id=1, direction="INCOME"):
        extract = {"extracted_at": datetime(2025, month, 1)}
        return (
            make_payment(transaction_id, account_id, "2024-05-01", month, direction)
            | extract
        )

    bank = make_bank(
        bank_clients=[make_client(1)],
        bank_accounts=[account(1, 1), account(2, 2)],
        bank_transactions=[
            make_payment(n, n, "2024-05-01", 1) for n in (1, 1, 2, None)
        ],
        client_extracts=[make_client(2, extracted_at=datetime(2025, 4, 1))],
        transaction_extracts=[
            *(
                make_extract_row(2, 1),
                make_extract_row(2, 3),
                make_extract_row(2, 3),
                make_extract_row(2, 4, direction=None),
                make_extract_row(2, None),
            ),
            *(
                make_extract_row(3, 3),
                make_extract_row(3, 4),
                make_extract_row(3, 5, account_id=None),
                make_extract_row(3, None),
            ),
            *(
                make_extract_row(5, 2),
                make_extract_row(5, 3),
                make_extract_row(5, 6),
                make_extract_row(6, 6),
                make_extract_row(6, 7, account_id=9),
            ),
        ],
    )
    sequential_warehouse = Warehouse.scratch(spark)
    for batch in list_source_batches(bank):
        run_load(sequential_warehouse, batch)
    monkeypatch.setattr(loading, "MAX_EXTRACTS", 3)
    run_loads(warehouse, list_source_batches(bank))

    loaded_facts = collect_tuples(warehouse.facts.read(), "transaction_id_nk", "run_no")
    assert loaded_facts == [
        (1, 0),
        (2, 3),
        (3, 1),
        (4, 2),
        (6, 4),
        (None, 1),
        (None, 2),
    ]
    for table in ("facts", "rejected", "runs"):
        assert collect_tuples(getattr(warehouse, table).read()) == collect_tuples(
            getattr(sequential_warehouse, table).read()
        )


def test_turnover_merge_reads_only_files_from_each_run(
    spark, warehouse, make_bank, tmp_path
):
    bank = make_bank(
        bank_clients=[make_client(1)],
        bank_accounts=[account(1, 1)],
        bank_transactions=[make_payment(1, 1, "2024-05-01", 1)] * 2,
        client_extracts=[make_client(2, extracted_at=datetime(2025, 4, 1))],
        transaction_extracts=[
            make_payment(2, 1, "2024-05-02", 20) | LATER_EXTRACT,
            make_payment(3, None, "2024-05-02", 99) | LATER_EXTRACT,
            make_payment(2, 1, "2024-05-02", 99) | LATEST_EXTRACT,
            make_payment(4, 1, "2024-05-03", 300) | LATEST_EXTRACT,
        ],
    )
    turnover_table = get_turnover_table(spark, str(tmp_path))
    batches = list_source_batches(bank)
    income_totals = []

    def check_files_and_merge():
        run_no = len(income_totals)
        files = read_run_facts(warehouse, run_no).inputFiles()
        assert files and all(batches[run_no].label in file for file in files)
        merge_new_runs(warehouse, turnover_table)
        income_totals.extend(
            collect_tuples(turnover_table.read(), "total_income", "last_run_no")
        )

    run_loads(warehouse, batches, after_each=check_files_and_merge)
    assert income_totals == [(1, 0), (21, 1), (321, 2), (321, 2)]
    for table in (warehouse.facts, warehouse.runs):
        table.compact()
        ids_by_run = [
            collect_tuples(read_run_facts(warehouse, n), "transaction_id_nk")
            for n in range(4)
        ]
        assert ids_by_run == [[(1,)], [(2,)], [(4,)], []]


def test_restatements_include_late_arriving_clients_and_corrected_rejects(
    spark, make_bank
):
    bank = make_bank(
        bank_clients=[make_client(1)],
        bank_accounts=[account(1, 1), account(2, 2)],
        bank_transactions=[
            make_payment(1, 1, "2024-12-01", 1),
            make_payment(2, 2, "2024-12-31", 20),
            make_payment(3, 1, "2024-12-02", 300, "REFUND"),
        ],
        client_extracts=[make_client(2) | LATER_EXTRACT],
        transaction_extracts=[
            make_payment(1, 1, "2024-12-01", 9) | LATER_EXTRACT,
            make_payment(4, 1, "2025-02-01", 4000) | LATER_EXTRACT,
            make_payment(3, 1, "2024-12-02", 300, "OUTCOME") | LATEST_EXTRACT,
        ],
    )
    assert collect_tuples(late_payment_restatements(spark, bank.folder)) == [
        (datetime(2025, 2, 1), date(2024, 12, 1), 1, 1, 20, 0, 32),
        (datetime(2025, 3, 1), date(2024, 12, 1), 1, 1, 0, 300, 89),
    ]


def test_loads_stay_idempotent_after_unused_directories_are_removed(
    spark, warehouse, small_bank, tmp_path
):
    def load_and_merge(target):
        turnover_table = get_turnover_table(spark, f"{target.root}/totals")
        turnover_table.max_commits = 1
        run_loads(target, list_source_batches(small_bank))
        merge_new_runs(target, turnover_table)
        return turnover_table

    turnover_table = load_and_merge(warehouse)
    compact_facts(warehouse)
    warehouse.runs.compact()
    root = copy_without_unused(
        warehouse.root, tmp_path / "copy", turnover_table, *warehouse.layer_of
    )
    cleaned_warehouse = Warehouse(spark, root, f"cleaned_{warehouse.prefix}")
    assert collect_tuples(
        load_and_merge(cleaned_warehouse).read(), "client_id", "total_income"
    ) == [(5, 10), (7, 20)]
    assert collect_tuples(cleaned_warehouse.facts.read()) == collect_tuples(
        warehouse.facts.read()
    )
    run_load(cleaned_warehouse, SourceBatch.of_export(small_bank, datetime(2025, 6, 1)))
    assert collect_tuples(cleaned_warehouse.runs.read(), "run_no", "kept_rows") == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


def test_reads_stay_consistent_during_compaction(
    spark, warehouse, small_bank, monkeypatch
):
    run_loads(warehouse, list_source_batches(small_bank))
    snapshots, original_sql = [], spark.sql

    def run_sql_and_snapshot(statement):
        result = original_sql(statement)
        snapshots.append(
            collect_tuples(
                spark.newSession().table(warehouse.name(warehouse.facts)), "amount_rub"
            )
        )
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_snapshot)
    assert len(compact_facts(warehouse)) == 2
    assert len(snapshots) > 3 and all(
        amounts == [(10,), (20,)] for amounts in snapshots
    )


def test_create_rejects_prefix_used_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.create()
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).create()


def test_surrogate_keys_are_stable_across_incremental_batches(spark, awkward, tmp_path):
    key_map = AppendTable(spark, str(tmp_path), PAYMENT_KEYS)
    for batch_no, batch in enumerate(list_source_batches(awkward)):
        extend_key_map(key_map, {batch_no: batch.read("transactions").repartition(3)})
    extend_key_map(key_map, {0: awkward.transactions})
    assert_same_rows(
        key_map.read(), get_expected_rows(awkward.folder, "surrogate_keys")
    )


def test_scd2_merge_handles_out_of_order_and_duplicate_extracts(
    spark, make_bank, tmp_path
):
    extract_times = [datetime(2025, month, 1) for month in (1, 2, 3)]
    regions = ["North", None, "North"]
    bank = make_bank(
        bank_clients=[make_client(1)],
        client_extracts=[
            make_client(1, region=r, extracted_at=t)
            for r, t in zip(regions, extract_times)
        ],
    )
    table = get_history_table(spark, str(tmp_path))
    merge_history(table, bank.clients)
    for month in (3, 1, 2, 3):
        merge_history(
            table, bank.read("client_extracts").filter(f"month(extracted_at) = {month}")
        )
    assert collect_tuples(
        table.read(), "version_no", "region", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "North", None, extract_times[1], False),
        (2, None, extract_times[1], extract_times[2], False),
        (3, "North", extract_times[2], None, True),
    ]


def test_admission_quarantines_orphans_and_recovers_from_failure(warehouse, make_bank):
    bank = make_bank(
        staged_clients=[
            make_client(1, row_id=1),
            make_client(2, row_id=2, company_name=None),
        ],
        staged_accounts=[account(n, n, row_id=n, current_balance=None) for n in (1, 2)],
        staged_transactions=[
            make_payment(n, account_id, "2025-01-01", 0)
            | {"row_id": n, "amount": amount}
            for n, account_id, amount in (
                (1, 1, "310.005"),
                (2, 1, "-0.005"),
                (3, 2, "07"),
            )
        ],
    )
    staged_dfs = {name: bank.read(table) for name, table in STAGING_TABLES.items()}
    with stopped_before_writing("transactions"):
        admit(warehouse, staged_dfs, "monday")
    for _ in range(2):
        admit(warehouse, staged_dfs, "monday")

    stored_df = warehouse.source["transactions"].read()
    amounts = dict(collect_tuples(stored_df, "transaction_id", "amount"))
    assert stored_df.count() == 2
    assert amounts == {1: Decimal("310.01"), 2: Decimal("-0.01")}
    quarantined_df = (
        get_intake_table(warehouse, TRANSACTIONS).read().filter("quarantined")
    )
    assert collect_tuples(quarantined_df, "row_id", "amount", "verdict") == [
        (3, "07", "ORPHAN")
    ]

    resubmitted_dfs = admit(
        warehouse, {"transactions": staged_dfs["transactions"]}, "tuesday"
    )
    verdicts = collect_tuples(resubmitted_dfs["transactions"], "row_id", "verdict")
    assert verdicts == [(1, "DUPLICATE"), (2, "DUPLICATE"), (3, "ORPHAN")]

    warehouse.create(reset=True)
    assert not get_intake_table(warehouse, TRANSACTIONS).has("monday")
