"""SCD Type 2 client history, and an audit of changes the Type 1 dimension applies or ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    count_if,
    explode,
    expr,
    first,
    lag,
    lead,
    struct,
)

from riskmart.operators.rows import union_all
from riskmart.schemas import CLIENTS, Relation
from riskmart.sources.tables import KeyedTable
from riskmart.warehouse.dimensions import UPDATED_COLUMNS

TRACKED_COLUMNS = ("company_name", "industry", "region", "is_active")

CLIENT_HISTORY = Relation(
    "client_history",
    {
        "client_id": "bigint",
        "version_no": "int",
        **{name: CLIENTS.columns[name] for name in TRACKED_COLUMNS},
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
        "seen_at": "array<timestamp_ntz>",
    },
)


def get_client_snapshots(*batches: DataFrame) -> DataFrame:
    """Return one row per client and ``extracted_at``, which is null for the initial export.

    A client has at most one snapshot per extract, so per-client window partitions stay small.
    """
    snapshots = union_all(batches)
    ts = (
        "extracted_at"
        if "extracted_at" in snapshots.columns
        else "CAST(NULL AS timestamp_ntz)"
    )
    return snapshots.selectExpr(
        "client_id", *TRACKED_COLUMNS, f"{ts} AS extracted_at"
    ).distinct()


def _client_history_window() -> WindowSpec:
    return Window.partitionBy("client_id").orderBy(asc_nulls_first("extracted_at"))


def build_scd2_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse each client's consecutive equal snapshots into versions with validity periods."""
    attributes = struct(*TRACKED_COLUMNS)
    is_new_version = ~attributes.eqNullSafe(
        lag(attributes).over(_client_history_window())
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("client_id").orderBy("version_no")
    )
    return (
        snapshots.withColumn("opens_version", is_new_version)
        .withColumn(
            "version_no", count_if("opens_version").over(_client_history_window())
        )
        .groupBy("client_id", "version_no", *TRACKED_COLUMNS)
        .agg(
            expr("max(IF(opens_version, extracted_at, NULL)) AS valid_from"),
            expr("collect_list(struct(extracted_at)).extracted_at AS seen_at"),
        )
        .withColumns({"valid_to": next_start, "is_current": next_start.isNull()})
    )


def get_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the client history table, keyed by client id and version number."""
    return KeyedTable(spark, path, CLIENT_HISTORY, ["client_id", "version_no"])


def merge_history(table: KeyedTable, clients: DataFrame) -> None:
    """Merge export or extract rows into the history table, idempotently and in any order.

    ``seen_at`` records the extracts in which each version appeared. Versions of affected clients
    are rebuilt from those timestamps, so a late extract splits a validity period correctly.
    """
    affected_ids = clients.select("client_id").distinct()
    existing = table.read(
        lambda df: df.join(affected_ids, "client_id", "left_semi")
    ).select("client_id", *TRACKED_COLUMNS, explode("seen_at").alias("extracted_at"))
    table.upsert(build_scd2_versions(get_client_snapshots(existing, clients)), "merge")


def audit_upserts(snapshots: DataFrame) -> DataFrame:
    """Count inserted, updated and unchanged clients, and ignored industry changes, per extract."""
    attributes = struct(*UPDATED_COLUMNS)
    return (
        snapshots.withColumns(
            {
                "now": attributes,
                "before": lag(attributes).over(_client_history_window()),
                "kept_industry": first("industry").over(_client_history_window()),
            }
        )
        .filter("extracted_at IS NOT NULL")
        .groupBy("extracted_at")
        .agg(
            expr("count_if(before IS NULL) AS inserted"),
            expr("count_if(before IS NOT NULL AND NOT before <=> now) AS updated"),
            expr("count_if(before <=> now) AS unchanged"),
            expr("count_if(NOT industry <=> kept_industry) AS industry_ignored"),
        )
    )
