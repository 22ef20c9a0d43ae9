"""Detection of suspicious patterns in the order and timing of payments."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr, lag, lead, unix_date

from riskmart.functions.clock import interval_sql
from riskmart.functions.money import as_total
from riskmart.operators.joins import skew_join
from riskmart.operators.ordered import (
    Aggregate,
    Timeline,
    aggregate_history_as_of,
    with_preceding_aggregates,
)
from riskmart.runtime import materialize, self_cleaning

REPORTING_THRESHOLD = Decimal("1000000.00")

# Payments that match on all of these columns are potential duplicates.
DUPLICATE_KEY_COLUMNS = (
    "account_id",
    "amount",
    "currency",
    "transaction_type",
    "description",
    "counterparty_inn",
)


@self_cleaning
def pass_throughs(
    facts: DataFrame,
    within: timedelta = timedelta(hours=24),
    min_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Find outgoing payments that quickly forward nearly all of the account's latest receipt."""
    receipt_sql = (
        "IF(is_receipt, struct(transaction_date, transaction_id, amount), NULL)"
    )
    payments = facts.filter("amount > 0").selectExpr(
        "transaction_id",
        "account_id",
        "client_id",
        "transaction_date",
        "amount",
        "transaction_type = 'INCOME' AS is_receipt",
    )
    # Outgoing payments sort first on timestamp ties, so they only match strictly earlier receipts.
    order_by = ["transaction_date", "is_receipt", "transaction_id"]
    return (
        with_preceding_aggregates(
            payments, ["account_id"], order_by, source=Aggregate("max", receipt_sql)
        )
        .filter(f"""NOT is_receipt
                AND transaction_date <= source.transaction_date + {interval_sql(within)}
                AND amount BETWEEN {min_share:f} * source.amount AND source.amount""")
        .selectExpr(
            "transaction_id AS outcome_id",
            "source.transaction_id AS income_id",
            "account_id",
            "client_id",
            "source.transaction_date AS income_at",
            "transaction_date AS outcome_at",
            "source.amount AS income_amount",
            "amount AS outcome_amount",
        )
    )


@self_cleaning
def split_payments(
    facts: DataFrame,
    threshold: Decimal = REPORTING_THRESHOLD,
    within: timedelta = timedelta(hours=72),
    min_parts: int = 3,
) -> DataFrame:
    """Detect structuring: payments below ``threshold`` whose rolling sum to one payee reaches it."""
    keys = ["client_id", "counterparty_inn"]
    below_threshold = materialize(
        facts.filter("transaction_type = 'OUTCOME' AND counterparty_inn IS NOT NULL")
        .filter(f"amount > 0 AND amount < {threshold:f}")
        .select("transaction_id", *keys, "transaction_date", "amount")
    )
    # Most pairs stay below the threshold over their full history; drop them before sorting.
    candidate_pairs = (
        below_threshold.groupBy(*keys)
        .agg(
            expr(f"count(*) >= {min_parts} AND sum(amount) >= {threshold:f} AS reaches")
        )
        .filter("reaches")
    )
    candidate_payments = skew_join(
        below_threshold, candidate_pairs, keys, spread="transaction_id"
    ).select(*below_threshold.columns)
    return (
        aggregate_history_as_of(
            Timeline(
                candidate_payments.drop("amount"), "transaction_date", "transaction_id"
            ),
            Timeline(candidate_payments, "transaction_date", "transaction_id"),
            keys,
            span=within,
            recent={"window_count": "1", "window_amount": "amount"},
            include_ties=True,
        )
        .filter(f"window_count >= {min_parts} AND window_amount >= {threshold:f}")
        .withColumn("window_amount", as_total("window_amount"))
    )


def find_account_reactivations(
    facts: DataFrame, min_dormant_days: int = 180
) -> DataFrame:
    """Find reactivation dates of dormant accounts, with activity totals for the first 30 days."""
    account_window = Window.partitionBy("account_id").orderBy(unix_date("wake_date"))
    next_30d_window = account_window.rangeBetween(0, 29)
    return (
        facts.groupBy(
            "account_id",
            "client_id",
            expr("CAST(transaction_date AS date) AS wake_date"),
        )
        .agg(expr("count(*) AS payments"), expr("sum(abs(amount)) AS turnover"))
        .withColumns(
            {
                "previous_date": lag("wake_date").over(account_window),
                "tx_count_30d": F.sum("payments").over(next_30d_window),
                "turnover_30d": F.sum("turnover").over(next_30d_window),
            }
        )
        .selectExpr(
            "account_id",
            "wake_date",
            "client_id",
            "previous_date",
            "datediff(wake_date, previous_date) AS gap_days",
            "tx_count_30d",
            "turnover_30d",
        )
        .filter(f"gap_days >= {min_dormant_days}")
    )


@self_cleaning
def double_bookings(
    payments: DataFrame, within: timedelta = timedelta(seconds=300)
) -> DataFrame:
    """Find payments that duplicate a recent payment under a different transaction id.

    Matching uses a SHA-256 of ``DUPLICATE_KEY_COLUMNS``, so long descriptions are never shuffled.
    Exact duplicate rows in ``payments`` are deduplicated rather than reported.
    """
    fingerprinted = (
        payments.filter("account_id IS NOT NULL")
        .selectExpr(
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            f"unhex(sha2(to_json(struct({', '.join(DUPLICATE_KEY_COLUMNS)})), 256)) AS twins",
        )
        .distinct()
    )
    order_by = ["transaction_date", "transaction_id"]
    return (
        with_preceding_aggregates(
            fingerprinted,
            ["twins"],
            order_by,
            twin=Aggregate("max", f"struct({', '.join(order_by)})"),
        )
        .filter(f"transaction_date <= twin.transaction_date + {interval_sql(within)}")
        .selectExpr(
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            "twin.transaction_id AS previous_id",
            "twin.transaction_date AS previous_date",
        )
    )


def find_inactive_client_payments(
    payments: DataFrame, accounts: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find payments made while the account owner's latest snapshot was marked inactive.

    ``snapshots`` comes from ``get_client_snapshots``. Only inactive periods are joined, at most
    one per account and extract.
    """
    client_window = Window.partitionBy("client_id").orderBy(
        asc_nulls_first("extracted_at")
    )
    inactive_periods = (
        snapshots.withColumn("superseded_at", lead("extracted_at").over(client_window))
        .filter("NOT is_active")
        .selectExpr("client_id", "extracted_at AS state_extracted_at", "superseded_at")
    )
    account_owners = accounts.select("account_id", "client_id")
    account_periods = materialize(
        skew_join(account_owners, inactive_periods, "client_id", spread="account_id")
    )
    return (
        skew_join(payments, account_periods, "account_id", spread="transaction_id")
        .filter("""coalesce(state_extracted_at <= transaction_date, true)
               AND coalesce(transaction_date < superseded_at, true)""")
        .select(
            "transaction_id",
            "client_id",
            "transaction_date",
            "amount",
            "state_extracted_at",
        )
    )
