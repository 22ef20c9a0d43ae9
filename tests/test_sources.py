"""Tests for CSV dumps, message ingestion and synthetic data generators."""

import math
import re
import statistics
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from riskmart.runtime import setting
from riskmart.schemas import TRANSACTIONS
from riskmart.sources import queries, synthetic
from riskmart.sources.delimited import import_csv_dump, read_csv_dump, write_csv_dump
from riskmart.sources.messages import MessageStore
from riskmart.sources.tables import AppendTable
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    make_payment,
    records,
    stopped_before_writing,
    collect_tuples,
)

HEADER = ",".join(TRANSACTIONS.columns)

# Synthetic strings that CSV dialects often fail to round-trip.
EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        '"',
        '""',
        '"a"',
        ' "a" ',
        "\\",
        '\\"',
        "a\\",
        "\\N",
        "null",
        "NULL",
        "#x",
    ),
    *("a,b", "\n", "\r", "\r\n", "a\r\nb\n\nc\r", "\t", "\0", "007"),
    "\N{ZERO WIDTH NO-BREAK SPACE}x",
    "я" * 100_000,
]


def test_csv_round_trip_preserves_all_values(spark, awkward, make_bank, tmp_path):
    edge_case_bank = make_bank(
        bank_transactions=[
            make_payment(n, None, "2024-03-10 02:30:00.000001", "-0.10", text)
            | {"description": text, "counterparty_inn": text}
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ]
    )
    transactions_df = awkward.transactions.union(edge_case_bank.transactions)
    write_csv_dump(transactions_df, str(tmp_path / "dump"), rows_per_file=500)
    table = AppendTable(spark, str(tmp_path / "table"), TRANSACTIONS)
    for _ in range(2):
        import_csv_dump(table, str(tmp_path / "dump"))
    assert collect_tuples(table.read()) == collect_tuples(transactions_df.distinct())


def test_external_csv_distinguishes_null_from_empty_string(spark, tmp_path):
    record = '1,,2024-01-02 03:04:05.6,7,,"","a ""b""\nc",007'
    (tmp_path / "dump.csv").write_text(f"{HEADER}\n{record}\n")
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 600_000)
    df = read_csv_dump(spark, str(tmp_path), TRANSACTIONS)
    assert collect_tuples(df) == [(1, None, timestamp, 7, None, "", 'a "b"\nc', "007")]


@pytest.mark.parametrize(
    "content",
    [
        # Deliberately malformed CSV dumps.
        f"{HEADER}\n1,x,2024-01-02 03:04:05,7,,,,\n",
        f"{HEADER}\n1,1,2024-02-30 03:04:05,7,,,,\n",
        f"{HEADER}\n1,1,2024-01-02 03:04:05,7.005,,,,\n",
        f'{HEADER}\n1,1,2024-01-02 03:04:05,"1,5",,,,\n',
        f"{HEADER}\n1,1,2024-01-02 03:04:05,,,,,\n",
        f"{HEADER}\n1,1,2024-01-02 03:04:05,7,,\n",
        f"{HEADER.replace('currency', 'kind')}\n1,1,2024-01-02 03:04:05,7,,,,\n",
    ],
    ids=["id", "date", "decimals", "comma", "required", "fields", "header"],
)
def test_csv_import_fails_on_schema_violation(spark, tmp_path, content):
    (tmp_path / "dump.csv").write_text(content)
    table = AppendTable(spark, str(tmp_path / "table"), TRANSACTIONS)
    with pytest.raises(Exception, match="FAILED_READ_FILE|USER_RAISED_EXCEPTION"):
        import_csv_dump(table, str(tmp_path / "dump.csv"))
    assert not table.commits()


def test_message_ingestion_is_idempotent_after_interruption(spark, awkward, tmp_path):
    store = MessageStore(spark, str(tmp_path))
    messages_df = awkward.read("payment_messages")
    with stopped_before_writing("payment_messages"):
        store.ingest(messages_df.filter("message_id < 300"))
    for _ in range(2):
        store.ingest(messages_df)
    assert_same_rows(
        store.outcomes(), get_expected_rows(awkward.folder, "ingest_payment_messages")
    )
    assert set(collect_tuples(store.quarantine.read().drop("status"))) < set(
        collect_tuples(messages_df)
    )


def assert_uniform(values, low, high):
    """Assert that values are in range and their mean is within five standard errors of the midpoint."""
    normalized = [float((value - low) / (high - low)) for value in values]
    assert 0 <= min(normalized) and max(normalized) <= 1
    assert abs(statistics.fmean(normalized) - 0.5) < 5 / math.sqrt(12 * len(normalized))


def assert_equally_likely(values, categories):
    counts = Counter(values)
    probability = 1 / len(categories)
    assert set(counts) == set(categories)
    stddev = math.sqrt(len(values) * probability * (1 - probability))
    assert all(
        abs(count - len(values) * probability) < 5 * stddev for count in counts.values()
    )


def collect_columns(df):
    return df.orderBy(df.columns[0]).toArrow().to_pydict()


def test_generated_clients(spark, samples):
    clients = collect_columns(queries.synth_clients(spark, str(samples / "sf0.01")))
    expected_count = len(
        get_expected_rows(samples / "sf0.01", "client_financial_profile")
    )
    assert clients["client_id"] == list(range(1, expected_count + 1))
    assert (
        len({inn for inn in clients["inn"] if re.fullmatch("[1-9][0-9]{9}", inn)})
        == expected_count
    )
    assert all(clients["company_name"] + clients["region"] + clients["is_active"])
    assert_equally_likely(clients["industry"], synthetic.INDUSTRIES)
    assert_uniform(clients["registration_date"], date(2020, 1, 1), date(2024, 1, 1))


def test_generated_accounts(spark, samples):
    accounts = collect_columns(queries.synth_accounts(spark, str(samples / "sf0.01")))
    assert accounts["account_id"] == list(range(1, len(accounts["account_id"]) + 1))
    assert accounts["account_number"] == [
        f"40702{39_999_999 + n}" for n in accounts["account_id"]
    ]
    assert accounts["client_id"] == sorted(accounts["client_id"])
    assert set(accounts["currency"]) == {"RUB"}
    assert_equally_likely(list(Counter(accounts["client_id"]).values()), [1, 2, 3])
    assert_uniform(accounts["open_date"], date(2022, 1, 1), date(2025, 1, 1))
    assert_uniform(accounts["current_balance"], Decimal(10_000), Decimal(5_000_000))


def test_generated_payments(spark, awkward):
    payments = collect_columns(queries.synth_transactions(spark, awkward.folder))
    expected_count = len(get_expected_rows(awkward.folder, "payments"))
    assert payments["transaction_id"] == list(range(1, expected_count + 1))
    assert_equally_likely(
        payments["account_id"], collect_columns(awkward.accounts)["account_id"]
    )
    assert_equally_likely(payments["transaction_type"], ["INCOME", "OUTCOME"])
    assert_uniform(payments["amount"], Decimal(1000), Decimal(500_000))
    assert_uniform(
        payments["transaction_date"], datetime(2024, 7, 1), datetime(2025, 1, 1)
    )
    assert_uniform(
        [int(inn) for inn in payments["counterparty_inn"]], 10**9, 10**10 - 1
    )
    templates = [
        re.sub("[1-9][0-9]{2}$", "#", text) for text in payments["description"]
    ]
    template_counts = Counter(
        direction for direction, _ in set(zip(payments["transaction_type"], templates))
    )
    assert template_counts == {"INCOME": 5, "OUTCOME": 7}
    assert len(set(templates)) == 12


def test_anomaly_injection_changes_only_amount_and_description(spark, samples):
    data_dir = samples / "sf0.01"
    originals_by_id = {
        row["transaction_id"]: row for row in get_expected_rows(data_dir, "payments")
    }
    rows = records(queries.inject_anomalies(spark, str(data_dir)))
    anomalies = [row for row in rows if row["planted"]]
    assert len(rows) == len(originals_by_id)
    assert abs(len(anomalies) - 0.01 * len(rows)) < 5 * math.sqrt(0.0099 * len(rows))
    assert_uniform(
        [row["amount"] for row in anomalies], Decimal(5_000_000), Decimal(10_000_000)
    )
    assert {row["description"] for row in anomalies} == {synthetic.ANOMALY_DESCRIPTION}
    for row in rows:
        ignored_columns = (
            {"planted", "amount", "description"} if row["planted"] else {"planted"}
        )
        original = originals_by_id[row["transaction_id"]]
        assert all(
            row[column] == original[column] for column in row.keys() - ignored_columns
        )


def test_seeded_export_is_deterministic_regardless_of_partitioning(spark, tmp_path):
    def generate_tables(name, seed):
        bank = synthetic.generate_export(spark, str(tmp_path / name), 50, 500, seed)
        return [
            collect_tuples(df)
            for df in (bank.clients, bank.accounts, bank.transactions)
        ]

    baseline = generate_tables("first", 7)
    with (
        setting(spark, "spark.sql.leafNodeDefaultParallelism", "3"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        assert generate_tables("again", 7) == baseline
    assert all(
        rows != other_rows
        for rows, other_rows in zip(baseline, generate_tables("other", 8))
    )
