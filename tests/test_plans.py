"""Tests for physical plan properties that matter only at scale and do not affect query results."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from riskmart import catalog
from riskmart.plans.loading import build_scratch_warehouse
from riskmart.runtime import new_scratch_path, setting
from tests.support import get_executed_plan

# These queries materialize no intermediate results, so a single plan covers the whole job.
SINGLE_PLAN_JOBS = [
    "account_daily_balances",
    "anomaly_threshold_sweep",
    "audit_sample",
    "cashflow_cube",
    "dormant_account_wakeups",
    "keyword_digest",
    "monthly_client_summary",
    "profile_backfill",
    "risk_features",
]


@pytest.fixture
def plan_of(spark, samples):
    return lambda name: get_executed_plan(
        catalog.queries()[name](spark, str(samples / "sf0.001"))
    )


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_avoids_unscalable_operators(plan_of, no_broadcast, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython", plan_of(name)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, plan_of):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = plan_of("monthly_income_trends")
    (scan,) = re.findall(r"FileScan parquet \[transaction_id.*", plan)
    pushed_filters = scan.partition("PushedFilters")[2]
    assert (
        "LessThan(transaction_date" in pushed_filters
        and "In(transaction_type" in pushed_filters
    )
    assert "description" not in scan and "counterparty_inn" not in scan


@pytest.mark.parametrize("name", ["risk_features", "keyword_digest", "audit_sample"])
def test_query_scans_payments_once(plan_of, name):
    assert plan_of(name).count("FileScan parquet [transaction_id") == 1


def test_facts_are_filtered_to_flagged_clients_before_aggregation(plan_of):
    plan = plan_of("top_anomaly_clients")
    assert "LeftSemi" in plan.partition("partial_max(amount_rub")[2]


@pytest.mark.parametrize(
    "name", ["pass_through_payments", "payment_outlier_model", "money_trail"]
)
def test_job_leaves_only_its_result_in_scratch_dir(spark, awkward, name):
    scratch_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.iterdir())
    result_df = catalog.queries()[name](spark, awkward.folder)
    (result_dir,) = set(scratch_dir.iterdir()) - existing_paths
    assert result_df.collect() and all(
        result_dir.name in file for file in result_df.inputFiles()
    )


def count_files_read(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_facts_are_written_once_and_month_filter_prunes_partitions(
    spark, awkward, monkeypatch
):
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        writes.append((path, writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    warehouse = build_scratch_warehouse(awkward)
    ((path, facts_df),) = [(path, df) for path, df in writes if "fact_id" in df.columns]
    assert path.startswith(
        warehouse.facts.path
    ) and "rangepartitioning" not in get_executed_plan(facts_df)

    files = warehouse.facts.read().inputFiles()
    february_file_count = sum("month_start=2024-02-01" in file for file in files)
    for table_df in (
        warehouse.facts.read(),
        spark.table(warehouse.name(warehouse.facts)),
    ):
        assert (
            0
            < count_files_read(table_df.filter("month_start = '2024-02-01'"))
            == february_file_count
            < len(files)
        )
