"""Schemas, constraints and defaults of the operational and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Matches strings that cast to MONEY_TYPE without rounding or overflow.
MONEY_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"

PAYMENT_TYPES = ("INCOME", "OUTCOME")
APPLICATION_STATUSES = ("APPROVED", "REJECTED", "IN_REVIEW")
BASE_CURRENCY = "RUB"

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)


@dataclass(frozen=True)
class Relation:
    """A table's schema and constraints.

    ``columns`` maps names to Spark SQL types, with the primary key first. ``required`` and
    ``unique`` list the non-key NOT NULL and UNIQUE columns. ``defaults`` holds SQL expressions.
    """

    name: str
    columns: Mapping[str, str]
    description: str = ""
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    references: Mapping[str, Relation] = field(default_factory=dict)
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def required_columns(self) -> tuple[str, ...]:
        return (self.key, *self.required)

    @property
    def unique_columns(self) -> tuple[str, ...]:
        return (self.key, *self.unique)

    @property
    def money_columns(self) -> tuple[str, ...]:
        return tuple(
            name for name, dtype in self.columns.items() if dtype == MONEY_TYPE
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def with_columns(self, **columns: str) -> Relation:
        """Return a copy with new columns appended and the types of existing ones overridden."""
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


def to_extract_relation(relation: Relation) -> Relation:
    """Return the schema of an incremental extract: full rows as of ``extracted_at``."""
    return relation.with_columns(extracted_at="timestamp_ntz")


def to_staging_relation(relation: Relation) -> Relation:
    """Return the schema of unvalidated rows, with an arrival-order id and amounts as strings."""
    string_overrides = dict.fromkeys(relation.money_columns, "string")
    return Relation(
        f"staged_{relation.name}",
        {"row_id": "bigint", **relation.columns, **string_overrides},
    )


CLIENTS = Relation(
    "clients",
    {
        "client_id": "bigint",
        "inn": "string",
        "company_name": "string",
        "industry": "string",
        "registration_date": "date",
        "region": "string",
        "is_active": "boolean",
    },
    description="Business clients; inn is the tax number",
    required=("inn", "company_name", "registration_date"),
    unique=("inn",),
    max_lengths={"inn": 12, "company_name": 255, "industry": 100, "region": 100},
    defaults={"is_active": "true"},
)

ACCOUNTS = Relation(
    "accounts",
    {
        "account_id": "bigint",
        "client_id": "bigint",
        "account_number": "string",
        "currency": "string",
        "open_date": "date",
        "current_balance": MONEY_TYPE,
    },
    description="Accounts and their owners",
    required=("account_number", "open_date"),
    unique=("account_number",),
    references={"client_id": CLIENTS},
    max_lengths={"account_number": 20, "currency": 3},
    defaults={"currency": f"'{BASE_CURRENCY}'", "current_balance": "0.00"},
)

TRANSACTIONS = Relation(
    "transactions",
    {
        "transaction_id": "bigint",
        "account_id": "bigint",
        "transaction_date": "timestamp_ntz",
        "amount": MONEY_TYPE,
        "currency": "string",
        "transaction_type": "string",
        "description": "string",
        "counterparty_inn": "string",
    },
    description="Payments into and out of accounts",
    required=("transaction_date", "amount"),
    references={"account_id": ACCOUNTS},
    domains={"transaction_type": PAYMENT_TYPES},
    max_lengths={"currency": 3, "transaction_type": 20, "counterparty_inn": 12},
    defaults={"currency": f"'{BASE_CURRENCY}'"},
)

CREDIT_APPLICATIONS = Relation(
    "credit_applications",
    {
        "application_id": "bigint",
        "client_id": "bigint",
        "request_date": "timestamp_ntz",
        "requested_amount": MONEY_TYPE,
        "requested_term_months": "int",
        "status": "string",
        "manager_comment": "string",
    },
    description="Loan requests and their decisions",
    required=("request_date",),
    references={"client_id": CLIENTS},
    domains={"status": APPLICATION_STATUSES},
    max_lengths={"status": 20},
)

# In dependency order: parent tables precede the tables that reference them.
OPERATIONAL_RELATIONS = (CLIENTS, ACCOUNTS, TRANSACTIONS, CREDIT_APPLICATIONS)

PAYMENT_MESSAGES = Relation(
    "payment_messages",
    {"message_id": "bigint", "received_at": "timestamp_ntz", "payload": "string"},
)

PAST_REVIEWS = Relation(
    "past_reviews",
    {
        "review_id": "bigint",
        "client_id": "bigint",
        "reviewed_at": "timestamp_ntz",
        "reply": "string",
    },
)

DIM_DATE = Relation(
    "dim_date",
    {
        "date_id": "int",
        "actual_date": "date",
        "day_name": "string",
        "month_name": "string",
        "year_num": "int",
        "quarter_num": "int",
    },
    description="Calendar: one row per day",
    unique=("actual_date",),
)

DIM_CLIENT = Relation(
    "dim_client",
    {
        "client_sk": "bigint",
        "client_id_nk": "bigint",
        "company_name": "string",
        "industry": "string",
        "region": "string",
        "load_date": "timestamp_ntz",
        "is_active": "boolean",
        "extracted_at": "timestamp_ntz",
    },
    description="Every client ever seen, with its surrogate key and the time of its newest extract",
    unique=("client_id_nk",),
)

DIM_TRANSACTION_TYPE = Relation(
    "dim_transaction_type",
    {"type_id": "bigint", "type_name": "string"},
    description="Payment directions",
    unique=("type_name",),
)

FACT_TRANSACTIONS = Relation(
    "fact_transactions",
    {
        "fact_id": "bigint",
        "transaction_id_nk": "bigint",
        "client_sk": "bigint",
        "date_id": "int",
        "type_id": "bigint",
        "amount_rub": MONEY_TYPE,
        "description": "string",
        "etl_processed_dt": "timestamp_ntz",
        "run_no": "int",
    },
    description="Payments as first loaded; amounts are not converted between currencies",
    unique=("transaction_id_nk",),
    references={
        "client_sk": DIM_CLIENT,
        "date_id": DIM_DATE,
        "type_id": DIM_TRANSACTION_TYPE,
    },
)

STAR_RELATIONS = (DIM_DATE, DIM_CLIENT, DIM_TRANSACTION_TYPE, FACT_TRANSACTIONS)

REJECTION_REASONS = ("no_account", "no_client", "no_type", "no_date")

REJECTED_PAYMENTS = Relation(
    "rejected_payments",
    {
        "transaction_id": "bigint",
        "account_id": "bigint",
        "transaction_date": "timestamp_ntz",
        "amount": MONEY_TYPE,
        "transaction_type": "string",
        "description": "string",
        **dict.fromkeys(REJECTION_REASONS, "boolean"),
    },
    description="Payments that miss a dimension key; every load tries them again",
)

# The incremental load also records which extract each rejected version came from.
PENDING_PAYMENTS = to_extract_relation(REJECTED_PAYMENTS)

LOAD_RUNS = Relation(
    "load_runs",
    {
        "run_no": "int",
        "load_time": "timestamp_ntz",
        "source_rows": "bigint",
        "extracted_rows": "bigint",
        "client_matches": "bigint",
        "type_matches": "bigint",
        "date_matches": "bigint",
        "kept_rows": "bigint",
    },
    description="One row per finished load: the unloaded payments it saw, matched and kept",
)

CLIENT_PROFILE = Relation(
    "client_financial_profile",
    {
        "client_sk": "bigint",
        "client_id_nk": "bigint",
        "company_name": "string",
        "industry": "string",
        "region": "string",
        "is_active": "boolean",
        "last_month_income": MONEY_TOTAL_TYPE,
        "avg_income_3m": "decimal(38,6)",
        "income_trend_label": "string",
        "total_income_all_time": MONEY_TOTAL_TYPE,
        "total_transactions": "bigint",
        "has_anomaly_tx": "int",
        "transaction_keywords_sample": "string",
    },
    description="Risk mart: income trend, lifetime totals, anomaly flag and keywords per client",
)

PORTFOLIO = Relation(
    "portfolio_by_industry",
    {
        "industry": "string",
        "total_income_all_time": MONEY_TOTAL_TYPE,
        "client_count": "bigint",
        "risky_count": "bigint",
    },
    description="Lifetime income, clients and risky clients per industry",
)
