"""A persistent mapping from payment ids to gap-free surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.operators.ordered import number_rows
from riskmart.operators.rows import union_all
from riskmart.runtime import scratch_scope
from riskmart.schemas import Relation
from riskmart.sources.tables import AppendTable

PAYMENT_KEYS = Relation(
    "payment_keys",
    {"transaction_id": "bigint", "batch_no": "int", "surrogate_key": "bigint"},
)


def extend_key_map(table: AppendTable, batches: Mapping[int, DataFrame]) -> None:
    """Assign sequential surrogate keys to unmapped payments, ordered by batch and transaction id.

    Multiple batches are processed in one pass, with the same result as one call per batch.
    """
    if not batches:
        return
    first_seen = (
        union_all(
            payments.selectExpr("transaction_id", f"{batch_no} AS batch_no")
            for batch_no, payments in batches.items()
        )
        .groupBy("transaction_id")
        .agg(expr("min(batch_no) AS batch_no"))
    )
    order_by = ["batch_no", "transaction_id"]
    last_key = table.last_key("surrogate_key")
    with scratch_scope(table.spark):
        table.append(
            number_rows(table.unseen(first_seen), order_by, "surrogate_key", last_key)
        )
