"""Incremental loading: one run per source batch, with dimensions loaded before facts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from riskmart.functions.clock import time_literal
from riskmart.runtime import run_concurrently, scratch_scope
from riskmart.sources.bank import Bank
from riskmart.sources.tables import KeyedTable
from riskmart.warehouse.backlog import MAX_EXTRACTS, Backlog
from riskmart.warehouse.deliveries import SourceBatch
from riskmart.warehouse.dimensions import (
    fill_calendar,
    load_clients,
    seed_payment_types,
)
from riskmart.warehouse.facts import PAYMENT_COLUMNS, append_facts, count_lookup_matches
from riskmart.warehouse.layers import Warehouse
from riskmart.warehouse.star import Dimensions
from riskmart.warehouse.turnover import merge_turnover, monthly_turnover

logger = logging.getLogger(__name__)


def load_dimensions(warehouse: Warehouse, batch: SourceBatch) -> None:
    """Upsert a batch's clients and populate the calendar and payment type dimensions."""
    steps = [partial(load_clients, warehouse, batch), partial(fill_calendar, warehouse)]
    if not warehouse.dim_type.commits():
        steps.append(partial(seed_payment_types, warehouse))
    run_concurrently(warehouse.spark, steps)


def read_run_facts(warehouse: Warehouse, run_no: int) -> DataFrame:
    """Read the facts loaded by one run, skipping the files of earlier runs."""
    run_labels = [commit.label for commit in warehouse.runs.commits()]
    # A compacted run log no longer has one commit per run, so no files can be skipped.
    earlier_labels = (
        set(run_labels[:run_no])
        if set(run_labels) == warehouse.runs.labels()
        else set()
    )
    commit_numbers = (
        commit.number
        for commit in warehouse.facts.commits()
        if commit.label in earlier_labels
    )
    return warehouse.facts.read_after(max(commit_numbers, default=0)).filter(
        f"run_no = {run_no}"
    )


def count_completed_runs(warehouse: Warehouse) -> int:
    """Return the number of logged runs, which is also the next run number."""
    return warehouse.runs.last_key("run_no") + 1 if warehouse.runs.commits() else 0


def _get_payments_to_load(
    warehouse: Warehouse, batch: SourceBatch
) -> tuple[DataFrame, str | None]:
    """Return incoming and previously rejected payments, and their version column, if any."""
    extracted_at = time_literal(batch.extracted_at)
    payments = batch.read("transactions")
    incoming = payments.select(*PAYMENT_COLUMNS, extracted_at.alias("extracted_at"))
    if not warehouse.rejected.commits():
        return incoming, None
    # An incoming version supersedes a rejected one, unless the latter came from a later extract.
    rank = when(col("extracted_at") > extracted_at, 2).otherwise(0).alias("rank")
    rejected = warehouse.rejected.read().select(*incoming.columns, rank)
    return incoming.withColumn("rank", lit(1)).unionByName(rejected), "rank"


def run_load(
    warehouse: Warehouse, batch: SourceBatch, backlog: Backlog | None = None
) -> None:
    """Load one batch and retry the payments rejected by earlier runs.

    A run reads only its batch, the rejected payments and the existing keys, never earlier
    batches. It writes the dimensions, the facts, the rejected payments and finally its run log
    entry. Until that entry exists the run can be retried safely; afterwards it is skipped. An
    extract with files added since its run is loaded again without overwriting newer data.

    An extract that is part of a ``backlog`` reads its payments and the existing keys from there.
    """
    completed_labels = warehouse.runs.labels()
    if batch.label in completed_labels:
        logger.info("%s is already loaded", batch.label)
        return
    run_no = count_completed_runs(warehouse)
    logger.info("run %d loads %s", run_no, batch.label)

    load_dimensions(warehouse, batch)

    # An interrupted attempt, even for another batch, may have written facts under this run number.
    was_interrupted = not warehouse.facts.labels() <= completed_labels
    existing_fact_count = (
        read_run_facts(warehouse, run_no).count() if was_interrupted else 0
    )

    if backlog:
        batch = backlog.staged(batch)
    payments, version_column = _get_payments_to_load(warehouse, batch)
    resolved = append_facts(
        warehouse,
        payments,
        batch.read("accounts"),
        load_time=batch.load_time,
        run_no=run_no,
        label=batch.label,
        version=version_column,
        loaded_ids=backlog.loaded_ids() if backlog else None,
    )
    warehouse.rejected.replace(resolved.filter("rejected"), batch.label)
    run_metadata = {"run_no": lit(run_no), "load_time": time_literal(batch.load_time)}
    warehouse.runs.append(
        count_lookup_matches(resolved, existing_fact_count).withColumns(run_metadata),
        batch.label,
    )
    warehouse.publish(warehouse.rejected, warehouse.runs)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "finished %s", warehouse.runs.added_by(batch.label).first().asDict()
        )


def run_loads(
    warehouse: Warehouse,
    batches: Iterable[SourceBatch],
    after_each: Callable[[], None] = lambda: None,
) -> None:
    """Load the batches in order, skipping those already loaded, and call ``after_each`` per batch.

    Each batch gets its own run. Consecutive extracts share a ``Backlog``.
    """
    queue = list(batches)
    completed_labels = warehouse.runs.labels()

    def is_new_extract(batch: SourceBatch) -> bool:
        return batch.extracted_at is not None and batch.label not in completed_labels

    while queue:
        next_batches = (
            list(takewhile(is_new_extract, queue[:MAX_EXTRACTS])) or queue[:1]
        )
        with scratch_scope(warehouse.spark):
            backlog = (
                Backlog(warehouse, next_batches) if len(next_batches) > 1 else None
            )
            for batch in next_batches:
                run_load(warehouse, batch, backlog)
                after_each()
        del queue[: len(next_batches)]


def compact_facts(warehouse: Warehouse) -> list[str]:
    """Compact the monthly partitions that have new facts and return the unused folders.

    Run it between loads. Readers see the full table throughout, and an interruption loses no data.
    """
    warehouse.facts.compact()
    warehouse.publish(warehouse.facts)
    unused_folders = warehouse.facts.unused_folders()
    logger.info(
        "%d folders of the fact table are no longer needed", len(unused_folders)
    )
    return unused_folders


def build_scratch_warehouse(bank: Bank) -> Warehouse:
    """Create a scratch warehouse and load the bank's export into its star schema."""
    warehouse = Warehouse.scratch(bank.spark)
    run_load(warehouse, SourceBatch.of_export(bank))
    return warehouse


def merge_new_runs(warehouse: Warehouse, turnover_table: KeyedTable) -> None:
    """Incrementally update the stored monthly totals with facts from runs not yet merged."""
    dimensions = Dimensions.stored_in(warehouse)
    merged_labels = turnover_table.labels()
    for run_no in range(count_completed_runs(warehouse)):
        if (label := f"run-{run_no}") not in merged_labels:
            facts = dimensions.describe(read_run_facts(warehouse, run_no))
            turnover_by_sk = monthly_turnover(facts, "client_sk")
            turnover = dimensions.with_client_ids(turnover_by_sk, spread="month_start")
            increments = turnover.withColumnRenamed("client_id_nk", "client_id").drop(
                "client_sk"
            )
            merge_turnover(turnover_table, increments, run_no, label)
