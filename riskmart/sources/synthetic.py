"""Synthetic data generators for load tests of any size.

Every value is derived from a hash of the seed and the row id, so generation runs in parallel and
is deterministic on any cluster.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    format_string,
    lit,
    sequence,
    when,
)

from riskmart.functions.clock import months_before
from riskmart.functions.draws import SeededRandom
from riskmart.operators.ordered import number_rows
from riskmart.quality.constraints import apply_defaults
from riskmart.schemas import ACCOUNTS, CLIENTS, PAYMENT_TYPES, TRANSACTIONS
from riskmart.sources.bank import Bank

DEFAULT_SEED = 42
DEFAULT_AS_OF = date(2025, 1, 1)

# Industries of generated clients, sampled uniformly.
INDUSTRIES = ("IT", "Retail", "Agriculture", "Construction", "Finance", "Logistics")

# Account numbers are this balance-sheet prefix followed by a counter.
ACCOUNT_PREFIX = "40702"
FIRST_ACCOUNT_COUNTER = 40_000_000

# Ranges of generated amounts, in roubles.
BALANCE_RANGE = (10_000, 5_000_000)
AMOUNT_RANGE = (1_000, 500_000)
ANOMALY_AMOUNT_RANGE = (5_000_000, 10_000_000)

# Description of injected anomalies: "urgent transfer under an assignment agreement".
ANOMALY_DESCRIPTION = "Срочный перевод по договору цессии"
ANOMALY_RATE = 0.01

# Components of fictional company and town names.
_LEGAL_FORMS = ("ООО", "АО", "ПАО", "ТД")
_NAME_STEMS = (
    "Арвен",
    "Бельм",
    "Гелиор",
    "Дорун",
    "Кальв",
    "Лумер",
    "Норт",
    "Сивер",
    "Тарн",
)
_NAME_SUFFIXES = ("снаб", "торг", "пром", "сервис", "инвест", "лайн", "тех", "ресурс")
_TOWN_SUFFIXES = ("ск", "оград", "ополь", "огорск")

# Payment descriptions. The invoice prefix is followed by a three-digit invoice number.
_INVOICE_DESCRIPTION_PREFIX = "Расчёт покупателя по счёту "
_INCOME_DESCRIPTIONS = (
    "Аванс за поставку",
    "Выручка по эквайрингу",
    "Доход по депозиту",
    "Страховая выплата",
)
_EXPENSE_DESCRIPTIONS = (
    "Взносы в бюджет",
    "Выплата по зарплатной ведомости",
    "Плата за склад и офис",
    "Закупка станков",
    "Предоплата поставщику",
    "Канцелярия и уборка",
    "Гонорар аудитора",
)

_MIN_TAX_NUMBER = 10**9
_TAX_NUMBER_COUNT = 9 * 10**9
# A prime, so stepping by it visits every ten-digit number exactly once.
_TAX_NUMBER_STEP = 982_451_653


def generate_clients(
    spark: SparkSession,
    count: int,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate active clients with ids from 1, registered one to five years before ``as_of``."""
    if count > _TAX_NUMBER_COUNT:
        raise ValueError(
            f"ten-digit tax numbers suffice for {_TAX_NUMBER_COUNT} clients, not {count}"
        )
    rng = SeededRandom(seed, "client_id")
    offset_expr = f"pmod(client_id * {_TAX_NUMBER_STEP} + {seed % _TAX_NUMBER_COUNT}, {_TAX_NUMBER_COUNT})"
    clients = (
        spark.range(1, count + 1)
        .toDF("client_id")
        .withColumns(
            {
                "inn": expr(f"{_MIN_TAX_NUMBER} + {offset_expr}"),
                "company_name": format_string(
                    "%s «%s%s»",
                    rng.choice("legal form", _LEGAL_FORMS),
                    rng.choice("name stem", _NAME_STEMS),
                    rng.choice("name ending", _NAME_SUFFIXES),
                ),
                "industry": rng.choice("industry", INDUSTRIES),
                "registration_date": rng.day(
                    "registration", months_before(as_of, 60), months_before(as_of, 12)
                ),
                "region": concat(
                    rng.choice("town stem", _NAME_STEMS),
                    rng.choice("town ending", _TOWN_SUFFIXES),
                ),
            }
        )
    )
    return CLIENTS.conform(apply_defaults(clients, CLIENTS))


def generate_accounts(
    clients: DataFrame, seed: int = DEFAULT_SEED, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Generate one to three accounts per client, in client order and up to three years old."""
    num_accounts = SeededRandom(seed, "client_id").integer("accounts held", 1, 3)
    account_slots = clients.select(
        "client_id", explode(sequence(lit(1), num_accounts)).alias("slot")
    )
    rng = SeededRandom(seed, "client_id, slot")
    accounts = number_rows(
        account_slots, ["client_id", "slot"], "account_id"
    ).withColumns(
        {
            "account_number": expr(
                f"concat('{ACCOUNT_PREFIX}', account_id + {FIRST_ACCOUNT_COUNTER - 1})"
            ),
            "open_date": rng.day("opening", months_before(as_of, 36), as_of),
            "current_balance": rng.money("balance", *BALANCE_RANGE),
        }
    )
    return ACCOUNTS.conform(apply_defaults(accounts, ACCOUNTS))


def generate_transactions(
    accounts: DataFrame,
    count: int,
    start: datetime,
    end: datetime,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate payments with ids from 1, uniformly across accounts and from ``start`` to ``end``.

    Only ids go through the join with accounts; the other columns are generated afterwards.
    """
    indexed_accounts = number_rows(
        accounts.select("account_id"), ["account_id"], "position"
    )
    rng = SeededRandom(seed, "transaction_id")
    transaction_type = rng.choice("direction", PAYMENT_TYPES)
    invoice_description = concat(
        lit(_INVOICE_DESCRIPTION_PREFIX), rng.integer("invoice", 100, 999)
    )
    payments = (
        accounts.sparkSession.range(1, count + 1)
        .toDF("transaction_id")
        .withColumn(
            "position", rng.integer("account", 1, max(indexed_accounts.count(), 1))
        )
        .join(indexed_accounts, "position")
        .withColumns(
            {
                "transaction_date": rng.time("time", start, end),
                "amount": rng.money("amount", *AMOUNT_RANGE),
                "transaction_type": transaction_type,
                "description": when(
                    transaction_type == "INCOME",
                    rng.choice("purpose", (invoice_description, *_INCOME_DESCRIPTIONS)),
                ).otherwise(rng.choice("purpose", _EXPENSE_DESCRIPTIONS)),
                "counterparty_inn": rng.integer(
                    "counterparty",
                    _MIN_TAX_NUMBER,
                    _MIN_TAX_NUMBER + _TAX_NUMBER_COUNT - 1,
                ),
            }
        )
    )
    return TRANSACTIONS.conform(apply_defaults(payments, TRANSACTIONS))


def inject_payment_anomalies(
    payments: DataFrame, fraction: float = ANOMALY_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Turn about ``fraction`` of the payments into high-value anomalies, flagged as ``planted``."""
    rng = SeededRandom(seed, "transaction_id")
    is_anomaly = rng.chance("planting", fraction)
    return payments.withColumns(
        {
            "amount": when(
                is_anomaly, rng.money("planted amount", *ANOMALY_AMOUNT_RANGE)
            ).otherwise(col("amount")),
            "description": when(is_anomaly, ANOMALY_DESCRIPTION).otherwise(
                col("description")
            ),
            "planted": is_anomaly,
        }
    )


def get_payment_period(
    as_of: date = DEFAULT_AS_OF, months: int = 6
) -> tuple[datetime, datetime]:
    """Return the start and end of the lookback period of ``months`` months ending at ``as_of``."""
    end = datetime(as_of.year, as_of.month, as_of.day)
    return months_before(end, months), end


def generate_export(
    spark: SparkSession,
    export_dir: str,
    clients: int = 100,
    payments: int = 200_000,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
) -> Bank:
    """Write clients, accounts and six months of payments with anomalies to a new directory."""
    bank = Bank(spark, export_dir)
    generate_clients(spark, clients, seed, as_of).write.parquet(
        bank.path("bank_clients")
    )
    generate_accounts(bank.clients, seed, as_of).write.parquet(
        bank.path("bank_accounts")
    )
    baseline_payments = generate_transactions(
        bank.accounts, payments, *get_payment_period(as_of), seed
    )
    payments_with_anomalies = inject_payment_anomalies(
        baseline_payments, seed=seed
    ).drop("planted")
    payments_with_anomalies.write.parquet(bank.path("bank_transactions"))
    return bank
