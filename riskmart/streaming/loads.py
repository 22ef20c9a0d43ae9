"""Streaming loads of the fact table and the client dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskmart.operators.ordered import number_rows
from riskmart.operators.rows import union_all
from riskmart.runtime import scratch_scope
from riskmart.schemas import DIM_CLIENT, REJECTED_PAYMENTS, Relation
from riskmart.sources.tables import AppendTable, KeyedTable
from riskmart.streaming.job import StreamJob, format_batch_label
from riskmart.warehouse.dimensions import UPDATED_COLUMNS
from riskmart.warehouse.facts import append_facts
from riskmart.warehouse.layers import Warehouse

STREAMED_CLIENTS = Relation(
    "dim_client",
    {
        **{
            name: dtype
            for name, dtype in DIM_CLIENT.columns.items()
            if dtype != "timestamp_ntz"
        },
        "first_extracted_at": "timestamp_ntz",
        "last_extracted_at": "timestamp_ntz",
    },
)


class FactLoad(StreamJob):
    """Appends each incoming payment exactly once to a warehouse whose dimensions are loaded.

    Payments are deduplicated against the fact table, so the stream is stateless. Those missing a
    dimension key go to ``quarantine``. Streamed facts belong to no run and have no ``run_no``.
    """

    def __init__(self, warehouse: Warehouse, folder: str, accounts: DataFrame) -> None:
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.accounts = accounts
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", REJECTED_PAYMENTS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        for table in (self.warehouse.facts, self.quarantine):
            table.compact_after(self.batches_per_compaction)
        resolved_df = append_facts(
            self.warehouse,
            batch_df,
            self.accounts,
            load_time=datetime.now(),
            label=label,
        )
        self.quarantine.insert_absent(resolved_df.filter("rejected"), label)

    def result(self) -> DataFrame:
        return self.warehouse.facts.read()


class ClientUpsert(StreamJob):
    """Upserts extract rows, which may arrive out of order, into a client dimension.

    Each stored row tracks the timestamps of its earliest and latest versions, with null for the
    initial export. A late-arriving older version can therefore still set the industry, which comes
    from the earliest version, without overwriting newer changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/dim_client", STREAMED_CLIENTS, ["client_id_nk"]
        )

    def seed(self, clients: DataFrame) -> None:
        """Load the initial client export, unless it has already been loaded."""
        with scratch_scope(self.spark):
            initial_df = clients.selectExpr(
                "*", "CAST(NULL AS timestamp_ntz) AS extracted_at"
            )
            self._merge(initial_df, "export")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._merge(batch_df, format_batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.table.read().drop("first_extracted_at")

    def _merge(self, versions_df: DataFrame, label: str) -> None:
        if self.table.has(label):
            return
        incoming_df = versions_df.selectExpr(
            "client_id AS client_id_nk",
            "industry",
            *UPDATED_COLUMNS,
            "extracted_at AS first_extracted_at",
            "extracted_at AS last_extracted_at",
        )
        keys_df = incoming_df.select("client_id_nk").distinct()
        existing_df = self.table.read(
            lambda df: df.join(keys_df, "client_id_nk", "left_semi")
        )
        merged_df = (
            union_all([existing_df, incoming_df])
            .groupBy("client_id_nk")
            .agg(
                expr("max(client_sk) AS stored_key"),
                expr("min(struct(first_extracted_at, industry)) AS oldest"),
                expr(
                    f"max(struct(last_extracted_at, {', '.join(UPDATED_COLUMNS)})) AS newest"
                ),
            )
            .selectExpr("*", "stored_key IS NOT NULL AS is_known")
        )
        # New clients sort first, so their surrogate keys continue the sequence without a gap.
        max_key = self.table.highest_ever("client_sk")
        keyed_df = number_rows(
            merged_df, ["is_known", "client_id_nk"], "new_key", max_key
        ).selectExpr(
            "coalesce(stored_key, new_key) AS client_sk",
            "client_id_nk",
            "oldest.*",
            "newest.*",
        )
        self.table.upsert(keyed_df, label)
