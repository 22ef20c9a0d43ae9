"""Lossless reading and writing of CSV dumps of operational tables.

Uses the usual database dump dialect: UTF-8, a header row, doubled quotes inside quoted fields, an
empty field for null and ``""`` for an empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskmart.schemas import MONEY_TYPE, MONEY_PATTERN, Relation
from riskmart.sources.tables import AppendTable

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_dump(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a DataFrame as CSV to a new directory.

    Fields may contain line breaks, so the files are not splittable. ``rows_per_file`` limits their
    size.
    """
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    ).csv(path)


def read_csv_dump(
    spark: SparkSession, path: str, relation: Relation, line_separator: str = "\n"
) -> DataFrame:
    """Read a CSV dump with the relation's schema.

    Validation is lazy: the consuming job fails on a mismatched header, field count or type, or on
    a missing required value. Amounts are parsed here because the CSV reader would silently drop
    commas and round extra decimal places.
    """
    raw_relation = relation.with_columns(
        **dict.fromkeys(relation.money_columns, "string")
    )
    raw_df = (
        spark.read.schema(raw_relation.ddl)
        .options(**_CSV_OPTIONS, lineSep=line_separator, multiLine=True)
        .options(
            mode="FAILFAST", enforceSchema=False, unescapedQuoteHandling="RAISE_ERROR"
        )
        # Empty fields are always null. A unique sentinel prevents "" from being read as null too.
        .option("nullValue", uuid.uuid4().hex)
        .csv(path)
    )

    def build_validated_expr(name: str) -> str:
        expr = name
        if name in relation.money_columns:
            expr = f"""IF(NOT regexp_like({name}, r'{MONEY_PATTERN}'),
                           raise_error('{name} is not an amount: ' || {name}),
                           CAST({name} AS {MONEY_TYPE}))"""
        if name in relation.required_columns:
            expr = f"coalesce({expr}, raise_error('{name} is missing'))"
        return f"{expr} AS {name}"

    return raw_df.selectExpr(*map(build_validated_expr, relation.columns))


def import_csv_dump(table: AppendTable, path: str, line_separator: str = "\n") -> None:
    """Atomically append the rows of a CSV dump whose primary key is not already in the table."""
    table.insert_absent(
        read_csv_dump(table.spark, path, table.relation, line_separator), "dump"
    )
