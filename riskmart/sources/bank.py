"""Readers for Parquet exports from the bank's operational system."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskmart import schemas
from riskmart.functions.clock import within_calendar
from riskmart.operators.joins import skew_join
from riskmart.operators.rows import drop_sparse_duplicates, split_by_key_filter
from riskmart.runtime import glob, materialize

# Export and staging (unvalidated input) table names for each operational table.
EXPORT_TABLES = {
    "clients": "bank_clients",
    "accounts": "bank_accounts",
    "transactions": "bank_transactions",
    "credit_applications": "credit_applications",
}
STAGING_TABLES = {
    "clients": "staged_clients",
    "accounts": "staged_accounts",
    "transactions": "staged_transactions",
    "credit_applications": "staged_applications",
}

TABLES = {
    **{
        EXPORT_TABLES[relation.name]: relation
        for relation in schemas.OPERATIONAL_RELATIONS
    },
    **{
        STAGING_TABLES[relation.name]: schemas.to_staging_relation(relation)
        for relation in schemas.OPERATIONAL_RELATIONS
    },
    "client_extracts": schemas.to_extract_relation(schemas.CLIENTS),
    "transaction_extracts": schemas.to_extract_relation(schemas.TRANSACTIONS),
    "payment_messages": schemas.PAYMENT_MESSAGES,
    "past_reviews": schemas.PAST_REVIEWS,
}

CORE_COLUMNS = ("account_id", "transaction_date", "transaction_type", "amount")
HAS_KNOWN_TYPE = f"transaction_type IN {schemas.PAYMENT_TYPES}"


def deduplicate_payments(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per payment, with its id and the given columns or SQL expressions.

    Rows that share an id are exact duplicates, so unused columns can be pruned before the shuffle,
    and downstream filters are still pushed down to the scan.
    """
    return transactions.selectExpr("transaction_id", *columns).distinct()


def build_client_facts(
    payments: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    client_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the payments that qualify as facts, with ``client_id`` and ``client_columns``.

    A payment qualifies if it is within the calendar range, has a known transaction type, and its
    account belongs to a known client. Analyses call this directly because they need the account,
    time of day and counterparty, which the star schema omits.
    """
    account_owners = skew_join(
        accounts.selectExpr("account_id", "client_id"),
        clients.selectExpr("client_id", *client_columns),
        "client_id",
        spread="account_id",
    )
    valid_payments = payments.filter(within_calendar("transaction_date")).filter(
        HAS_KNOWN_TYPE
    )
    return skew_join(
        valid_payments,
        account_owners,
        "account_id",
        spread="transaction_id",
        no_larger_than=accounts,
    )


@dataclass(frozen=True)
class Bank:
    """Reads ``<folder>/<table>.parquet`` (a file or directory) with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def present(self, tables: Mapping[str, str]) -> dict[str, str]:
        """Filter ``EXPORT_TABLES`` or ``STAGING_TABLES`` to existing tables; raise if none exist."""
        existing = {
            key: table
            for key, table in tables.items()
            if glob(self.spark, self.path(table))
        }
        if not existing:
            raise FileNotFoundError(
                f"{self.folder} holds none of {', '.join(tables.values())}"
            )
        return existing

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table].ddl).parquet(self.path(table))

    def read_supplied(self, table: str) -> DataFrame:
        """Read only the declared columns present in the files, so defaults can fill the rest."""
        source_columns = set(self.spark.read.parquet(self.path(table)).columns)
        return self.read(table).select(
            *(c for c in TABLES[table].columns if c in source_columns)
        )

    def stream(self, table: str, **options: str) -> DataFrame:
        """Read the table as a stream, passing ``options`` to Spark's file source."""
        # The file source requires a directory unless the path is a glob pattern.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        # The default maxFileAge would skip late-arriving files with a week-old modification time.
        reader = self.spark.readStream.schema(TABLES[table].ddl).option(
            "maxFileAge", "36500d"
        )
        return reader.options(**options).parquet(pattern)

    @property
    def clients(self) -> DataFrame:
        return self.read("bank_clients")

    @property
    def accounts(self) -> DataFrame:
        return self.read("bank_accounts")

    @property
    def transactions(self) -> DataFrame:
        """The exported payments, including duplicates."""
        return self.read("bank_transactions")

    def payments(self, *columns: str) -> DataFrame:
        """Return the deduplicated payments with ``transaction_id`` and the given columns."""
        return deduplicate_payments(self.transactions, *columns)

    def facts(self, *columns: str, client_columns: Sequence[str] = ()) -> DataFrame:
        """Run ``build_client_facts`` on the export, with ids, ``CORE_COLUMNS`` and ``columns``."""
        payments = self.payments(*CORE_COLUMNS, *columns)
        return build_client_facts(payments, self.accounts, self.clients, client_columns)

    def facts_from(self, transactions: DataFrame) -> DataFrame:
        """Build ``facts`` from the given exported rows, keeping their id, core and extra columns."""
        value_columns = (
            name for name in transactions.columns if name != "transaction_id"
        )
        payments = drop_sparse_duplicates(
            transactions, "transaction_id", *value_columns
        )
        return build_client_facts(payments, self.accounts, self.clients)

    def facts_among(self, transaction_ids: DataFrame, *columns: str) -> DataFrame:
        """Return the ``facts`` for the given transaction ids, joining on the id column first."""
        join_key = "transaction_id"
        payments = self.transactions.selectExpr(join_key, *CORE_COLUMNS, *columns)
        # Use a sort-merge join: both sides grow with the data, and Spark underestimates the size
        # of a single column selected from a wide table.
        matched_ids = materialize(
            payments.select(join_key).join(
                transaction_ids.hint("merge"), join_key, "left_semi"
            )
        )
        candidates, _ = split_by_key_filter(payments, matched_ids, join_key)
        matched_payments = materialize(
            candidates.join(matched_ids, join_key, "left_semi").distinct()
        )
        return build_client_facts(matched_payments, self.accounts, self.clients)

    def facts_of(self, clients: DataFrame, *columns: str) -> DataFrame:
        """Return the ``facts`` for a small set of clients, deduplicating only their payments."""
        payments = self.transactions.selectExpr(
            "transaction_id", *CORE_COLUMNS, *columns
        )
        return build_client_facts(payments, self.accounts, clients).distinct()
