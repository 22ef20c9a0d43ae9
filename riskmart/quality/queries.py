"""Entry points that validate the staged and exported tables in a folder of exports."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators.rows import union_all
from riskmart.quality import constraints
from riskmart.quality.admission import admit, combine_validation_results
from riskmart.schemas import OPERATIONAL_RELATIONS, Relation
from riskmart.sources.bank import EXPORT_TABLES, STAGING_TABLES, TABLES, Bank
from riskmart.warehouse.layers import Warehouse


def _check_staged(
    bank: Bank,
    check: Callable[[DataFrame, Relation, str], DataFrame],
    relations: Iterable[Relation] = OPERATIONAL_RELATIONS,
) -> DataFrame:
    violations = []
    for relation in relations:
        table = STAGING_TABLES[relation.name]
        table_violations = check(bank.read(table), relation, "row_id")
        violations.append(table_violations.selectExpr(f"'{table}' AS table_name", "*"))
    return union_all(violations)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row for each null in a required column of the staging tables."""
    return _check_staged(Bank(spark, source_dir), constraints.missing_values)


def check_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find staged strings that exceed their maximum length, and malformed or overflowing amounts."""
    return _check_staged(Bank(spark, source_dir), constraints.out_of_bounds)


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find staged payment types and application statuses that are not among the allowed values."""
    domain_relations = (
        relation for relation in OPERATIONAL_RELATIONS if relation.domains
    )
    return _check_staged(
        Bank(spark, source_dir), constraints.out_of_domain, domain_relations
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find staged key values that are duplicated or already exist in the export."""
    bank = Bank(spark, source_dir)
    violations = []
    for relation in OPERATIONAL_RELATIONS:
        table = STAGING_TABLES[relation.name]
        staged, existing = bank.read(table), bank.read(EXPORT_TABLES[relation.name])
        violations.extend(
            constraints.find_unique_violations(staged, existing, column).selectExpr(
                f"'{table}' AS table_name",
                f"'{column}' AS column_name",
                f"CAST({column} AS string) AS key_value",
                "staged_rows",
                "first_row_id",
                "already_stored",
            )
            for column in relation.unique_columns
        )
    return union_all(violations)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find exported and staged rows that reference a missing client or account.

    An exported row needs an exported parent; a staged row may also reference a staged one.
    """
    bank = Bank(spark, source_dir)

    def find_table_orphans(table: str, column: str, *parent_tables: str) -> DataFrame:
        row_key = TABLES[table].key
        parents = union_all(
            bank.read(parent).select(column) for parent in parent_tables
        )
        children = bank.read(table).select(row_key, column).distinct()
        return constraints.find_orphans(children, column, parents, row_key).selectExpr(
            f"'{table}' AS table_name",
            f"{row_key} AS row_key",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
        )

    violations = []
    for child in OPERATIONAL_RELATIONS:
        for column, parent in child.references.items():
            exported = EXPORT_TABLES[parent.name]
            staged = STAGING_TABLES[parent.name]
            violations.append(
                find_table_orphans(EXPORT_TABLES[child.name], column, exported)
            )
            violations.append(
                find_table_orphans(STAGING_TABLES[child.name], column, exported, staged)
            )
    return union_all(violations)


def admit_staged_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the valid staged rows, quarantine the rest and return each row's verdict."""
    bank = Bank(spark, source_dir)
    results = admit(
        Warehouse.scratch(spark),
        {name: bank.read(table) for name, table in STAGING_TABLES.items()},
        batch="staged",
        held_elsewhere={
            name: bank.read(table) for name, table in EXPORT_TABLES.items()
        },
    )
    return combine_validation_results(results)
