"""Bulk loads into the warehouse's copy of the operational tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from riskmart.operators.rows import union_all
from riskmart.quality.constraints import apply_defaults, require_not_null
from riskmart.runtime import run_concurrently
from riskmart.schemas import MONEY_TOTAL_TYPE
from riskmart.warehouse.layers import SOURCE, Warehouse


def load_source_tables(warehouse: Warehouse, inputs: Mapping[str, DataFrame]) -> None:
    """Append each input to the source-layer table of the same name, skipping existing keys.

    Missing columns get their defaults. A null in a required column of any input fails the load
    before anything is written.
    """
    inputs_by_table = {warehouse.source[name]: df for name, df in inputs.items()}
    with_defaults = {
        table: apply_defaults(df, table.relation)
        for table, df in inputs_by_table.items()
    }
    require_not_null((df, table.relation) for table, df in with_defaults.items())
    insert_tasks = [
        partial(table.insert_absent, df) for table, df in with_defaults.items()
    ]
    run_concurrently(warehouse.spark, insert_tasks)
    warehouse.publish(*with_defaults)


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return row count, max key and amount total (source layer only) per source and star table."""
    totals = []
    for table in (*warehouse.source.values(), *warehouse.star):
        relation = table.relation
        layer = warehouse.layer_of[table]
        money_columns = relation.money_columns if layer == SOURCE else ()
        totals.append(
            warehouse.spark.table(warehouse.name(table)).selectExpr(
                f"'{layer}' AS layer",
                f"'{relation.name}' AS table_name",
                "count(*) AS row_count",
                f"CAST(max({relation.key}) AS bigint) AS max_id",
                f"CAST(sum({money_columns[0] if money_columns else 'NULL'}) AS {MONEY_TOTAL_TYPE}) AS amount_total",
            )
        )
    return union_all(totals)
