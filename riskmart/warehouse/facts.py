"""Load payments into the fact table: key lookups, rejection reasons and idempotent appends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from riskmart.functions.clock import month_start, time_literal
from riskmart.operators.joins import skew_join
from riskmart.operators.rows import drop_sparse_duplicates
from riskmart.schemas import REJECTION_REASONS
from riskmart.sources.bank import CORE_COLUMNS
from riskmart.sources.tables import ASIDE_COLUMN, MONTH_COLUMN
from riskmart.warehouse.layers import Warehouse
from riskmart.warehouse.star import Dimensions

PAYMENT_COLUMNS = ("transaction_id", *CORE_COLUMNS, "description")

# Source columns retained for rejected payments in addition to the fact columns.
_REJECTION_COLUMNS = (
    "account_id",
    "transaction_date",
    "transaction_type",
    "extracted_at",
)


def resolve_keys(
    payments: DataFrame,
    accounts: DataFrame,
    dimensions: Dimensions,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add dimension keys, a failure flag per lookup, and ``rejected`` (true if any lookup failed).

    Accounts are resolved to client keys first, so payments go through only one large join.
    ``keys_like`` is forwarded to that ``skew_join``.
    """
    client_keys = dimensions.dim_client.selectExpr(
        "client_id_nk AS client_id", "client_sk"
    )
    account_lookup = skew_join(
        accounts.selectExpr("account_id", "client_id"),
        client_keys,
        "client_id",
        "left",
        spread="account_id",
    ).selectExpr("account_id", "client_sk", "true AS has_account")
    dates = dimensions.dim_date.selectExpr("date_id", "actual_date")
    return (
        skew_join(
            payments,
            account_lookup,
            "account_id",
            "left",
            spread="transaction_id",
            no_larger_than=accounts,
            keys_like=keys_like,
        )
        .join(
            broadcast(dates),
            F.expr("CAST(transaction_date AS date) = actual_date"),
            "left",
        )
        .join(
            broadcast(dimensions.dim_type),
            F.expr("transaction_type = type_name"),
            "left",
        )
        .selectExpr(
            *payments.columns,
            "client_sk",
            "date_id",
            "type_id",
            "has_account IS NULL AS no_account",
            "has_account IS NOT NULL AND client_sk IS NULL AS no_client",
            "type_id IS NULL AS no_type",
            "date_id IS NULL AS no_date",
        )
        .withColumn("rejected", F.expr(" OR ".join(REJECTION_REASONS)))
    )


def count_lookup_matches(resolved: DataFrame, loaded_count: int = 0) -> DataFrame:
    """Return one row counting source payments, account and dimension matches, and accepted rows.

    ``loaded_count`` adds the payments already written by an interrupted attempt at the same load.
    """
    conditions = {
        "source_rows": "true",
        "extracted_rows": "NOT no_account",
        "client_matches": "NOT (no_account OR no_client)",
        "type_matches": "NOT (no_account OR no_type)",
        "date_matches": "NOT (no_account OR no_date)",
        "kept_rows": "NOT rejected",
    }
    return resolved.selectExpr(
        *(
            f"count_if({expr}) + {loaded_count} AS {name}"
            for name, expr in conditions.items()
        )
    )


def append_facts(
    warehouse: Warehouse,
    payments: DataFrame,
    accounts: DataFrame,
    *,
    load_time: datetime,
    label: str,
    run_no: int | None = None,
    version: str | None = None,
    loaded_ids: DataFrame | None = None,
) -> DataFrame:
    """Append new payments whose dimension keys resolve; existing facts are never updated.

    Payments are deduplicated by keeping the highest ``version``, and the call is idempotent. Facts
    are written once with no global sort: each task assigns ids from its own range above all
    existing ids, so ids have gaps. ``loaded_ids`` is forwarded to the table's ``unseen`` method.

    Returns all payments that were not previously loaded, with the flags from ``resolve_keys``.
    Rejected rows include their source columns, plus ``extracted_at`` if present in ``payments``.
    The result is read back from the same write, so using it does not recompute any joins.
    """
    table = warehouse.facts
    incoming = payments.withColumnRenamed("transaction_id", "transaction_id_nk")
    if "extracted_at" not in payments.columns:
        incoming = incoming.withColumn("extracted_at", time_literal(None))
    if version or table.commits():
        deduplicated = table.unseen(incoming, "transaction_id_nk", version, loaded_ids)
    else:
        deduplicated = drop_sparse_duplicates(incoming, "transaction_id_nk")
    new_payments = deduplicated.withColumnRenamed(
        "transaction_id_nk", "transaction_id"
    ).selectExpr(*PAYMENT_COLUMNS, "extracted_at")
    rejected = col("rejected")
    fact_rows = (
        resolve_keys(
            new_payments, accounts, Dimensions.stored_in(warehouse), keys_like=payments
        )
        .withColumn("serial", monotonically_increasing_id())
        .withColumns(
            {
                "fact_id": when(
                    ~rejected, col("serial") + (table.last_key("fact_id") + 1)
                ),
                "transaction_id_nk": col("transaction_id"),
                "amount_rub": col("amount"),
                "etl_processed_dt": time_literal(load_time),
                "run_no": lit(run_no),
                MONTH_COLUMN: when(~rejected, month_start("transaction_date")),
                ASIDE_COLUMN: when(
                    rejected, struct(*_REJECTION_COLUMNS, *REJECTION_REASONS)
                ),
            }
        )
    )
    written = table.append_or_set_aside(fact_rows, label)
    warehouse.publish(table)
    return written.selectExpr(
        "transaction_id_nk AS transaction_id",
        "amount_rub AS amount",
        "description",
        *(f"{ASIDE_COLUMN}.{name}" for name in _REJECTION_COLUMNS),
        *(f"{ASIDE_COLUMN}.{name} <=> true AS {name}" for name in REJECTION_REASONS),
        f"{MONTH_COLUMN} IS NULL AS rejected",
    )
