"""Helpers for building small test exports and comparing query results."""

import math
import shutil
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskmart.catalog import load_reference_sql
from riskmart.sources.bank import TABLES
from riskmart.sources.tables import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def make_tax_number(client_id):
    return f"{client_id % 10**10:010d}"


def make_client(client_id, **overrides):
    return {
        "client_id": client_id,
        "inn": make_tax_number(client_id),
        "company_name": f"Client {client_id}",
        "industry": "IT",
        "registration_date": date(2020, 1, 1),
        "region": "North",
        "is_active": True,
    } | overrides


def account(account_id, client_id, **overrides):
    return {
        "account_id": account_id,
        "client_id": client_id,
        "account_number": f"{account_id % 10**20:020d}",
        "currency": "RUB",
        "open_date": date(2021, 1, 1),
        "current_balance": Decimal(0),
    } | overrides


def make_payment(
    transaction_id, account_id, timestamp, amount, direction="INCOME", **overrides
):
    return {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "transaction_date": (
            datetime.fromisoformat(timestamp)
            if isinstance(timestamp, str)
            else timestamp
        ),
        "amount": Decimal(amount),
        "currency": "RUB",
        "transaction_type": direction,
    } | overrides


def write_export(export_dir, tables, files=1):
    """Write each table round-robin across ``files`` Parquet files; omitted tables are empty."""
    for name, relation in TABLES.items():
        schema = pa.schema(
            {c: _ARROW_TYPES[dtype] for c, dtype in relation.columns.items()}
        )
        table_dir = Path(export_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::files], schema
            )
            pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")
    return str(export_dir)


def records(df):
    """Collect a DataFrame as a list of dicts, preserving row order."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(records(df.select(*columns) if columns else df))


def query_export(export_dir, sql):
    """Run SQL against an export with DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def get_expected_rows(export_dir, query_name):
    """Run the named query's reference SQL against an export and return the rows."""
    return query_export(export_dir, load_reference_sql(query_name))


def assert_same_rows(df, wanted, ignore=()):
    """Assert that rows match in any order: floats to nine significant digits, the rest exactly.

    ``fact_id`` values are not compared, but must be positive and unique.
    """
    if "fact_id" in df.columns:
        ids = [fact_id for (fact_id,) in collect_tuples(df, "fact_id")]
        assert len(set(ids)) == len(ids) and all(fact_id > 0 for fact_id in ids)
        df = df.drop("fact_id")
    assert all(list(row) == df.columns for row in wanted[:1])
    got, wanted = (
        _sort_rows(
            {name: row[name] for name in row if name not in ignore} for row in rows
        )
        for rows in (records(df), wanted)
    )
    for got_row, wanted_row in zip(got, wanted):
        assert all(
            map(_values_match, got_row, wanted_row)
        ), f"got {got_row}, wanted {wanted_row}"
    assert len(got) == len(wanted)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def _sort_rows(rows):
    def sort_key(row):
        return [(v is None, 0 if v is None or isinstance(v, float) else v) for v in row]

    return sorted((tuple(row.values()) for row in rows), key=sort_key)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def copy_without_unused(source, target, *tables):
    """Copy a directory without the tables' unused folders, simulating a retention cleanup."""
    unused_dirs = {
        path.removeprefix("file:")
        for table in tables
        for path in table.unused_folders()
    }
    assert unused_dirs

    def ignore_unused(parent, names):
        return [name for name in names if f"{parent}/{name}" in unused_dirs]

    return str(
        shutil.copytree(source.removeprefix("file:"), target, ignore=ignore_unused)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_before_writing(table_name):
    """Inject a crash before the first commit to the named table and assert the block raises."""
    original_commit = Table._commit

    def commit_or_crash(table, *args):
        if table.relation.name == table_name:
            raise SimulatedCrash(f"stopped before {table_name}")
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", commit_or_crash)
        with pytest.raises(Exception, match=f"stopped before {table_name}"):
            yield
