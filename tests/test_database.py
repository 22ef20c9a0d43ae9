"""Test JDBC extraction against the embedded Derby database that ships with Spark."""

import uuid

import pytest

from riskmart.cli import main
from riskmart.schemas import ACCOUNTS, CLIENTS, TRANSACTIONS
from riskmart.sources.bank import EXPORT_TABLES, Bank
from tests.support import collect_tuples


def insert(url, relation, df):
    df.toDF(*map(str.upper, relation.columns)).write.jdbc(
        url, f"oltp.{relation.name}", "append"
    )


def make_database_url(spark):
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def url(spark, awkward):
    url = make_database_url(spark)
    for relation in (CLIENTS, ACCOUNTS, TRANSACTIONS):
        insert(url, relation, awkward.read(EXPORT_TABLES[relation.name]))
    return url


def test_extract_returns_each_row_exactly_once(spark, awkward, url, tmp_path):
    main(["extract", "--url", url, "--source", str(tmp_path)])
    export = Bank(spark, str(tmp_path))
    assert collect_tuples(export.clients) == collect_tuples(awkward.clients)
    assert collect_tuples(export.accounts) == collect_tuples(awkward.accounts)
    assert collect_tuples(export.transactions) == collect_tuples(
        awkward.transactions.distinct()
    )
