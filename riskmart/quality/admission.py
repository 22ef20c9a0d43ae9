"""Ingestion of staged rows into the source layer, with all constraints checked before writing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskmart.operators.joins import skew_join
from riskmart.operators.rows import union_all
from riskmart.quality.constraints import (
    build_bounds_rules,
    find_unique_violations,
    build_domain_rules,
    build_not_null_rules,
)
from riskmart.schemas import OPERATIONAL_RELATIONS, Relation, to_staging_relation
from riskmart.sources.bank import STAGING_TABLES
from riskmart.sources.tables import AppendTable
from riskmart.warehouse.layers import SOURCE, Warehouse

ACCEPTED = "ACCEPTED"


def validate_staged_rows(
    staged: DataFrame,
    relation: Relation,
    existing: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a ``verdict`` column with the first constraint type each row violates, or ACCEPTED.

    The order is NOT_NULL, BOUNDS, DOMAIN, DUPLICATE, ORPHAN. Among staged rows that share a unique
    key, only the earliest can be accepted. ``parents`` maps parent table names to DataFrames.
    """
    row_rules = {
        "NOT_NULL": build_not_null_rules(relation),
        "BOUNDS": build_bounds_rules(relation),
        "DOMAIN": build_domain_rules(relation),
    }
    checks = [
        (f"({rule}) IS NOT NULL", verdict)
        for verdict, rules in row_rules.items()
        for rule in rules.values()
    ]
    df = staged
    for column in relation.unique_columns:
        duplicate_keys = find_unique_violations(staged, existing, column).selectExpr(
            column, f"struct(first_row_id, already_stored) AS {column}_claim"
        )
        df = skew_join(
            df, duplicate_keys, column, "left", spread="row_id", no_larger_than=staged
        )
        is_duplicate = (
            f"{column}_claim.already_stored OR {column}_claim.first_row_id < row_id"
        )
        checks.append((is_duplicate, "DUPLICATE"))
    for column, parent in relation.references.items():
        parent_keys = (
            parents[parent.name]
            .selectExpr(column, f"true AS {column}_known")
            .distinct()
        )
        df = skew_join(df, parent_keys, column, "left", spread="row_id")
        checks.append((f"{column} IS NOT NULL AND {column}_known IS NULL", "ORPHAN"))

    when_clauses = " ".join(
        f"WHEN {condition} THEN '{verdict}'" for condition, verdict in checks
    )
    return df.selectExpr(
        *staged.columns, f"CASE {when_clauses} ELSE '{ACCEPTED}' END AS verdict"
    )


def get_intake_table(warehouse: Warehouse, relation: Relation) -> AppendTable:
    """Return the table that stores every staged row of a relation, unchanged, with its verdict.

    The ``quarantined=true`` partitions hold the rejected rows.
    """
    schema = to_staging_relation(relation).with_columns(
        verdict="string", quarantined="boolean"
    )
    path = warehouse.path(SOURCE, f"{relation.name}_intake")
    return AppendTable(warehouse.spark, path, schema, partition_by=["quarantined"])


def admit(
    warehouse: Warehouse,
    staged: Mapping[str, DataFrame],
    batch: str,
    held_elsewhere: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Append a batch's valid rows to the source layer, quarantine the rest, return all verdicts.

    Rows are validated against the source layer and against ``held_elsewhere``, rows of the same
    tables that were not copied into it. A foreign key must reference an existing or accepted row,
    so rejecting a client cascades to its new accounts and their payments.

    All verdicts are persisted under the ``batch`` label before any row is appended. A rerun
    reuses them, so it does not flag the rows it already wrote as duplicates.
    """
    results: dict[str, DataFrame] = {}
    valid_keys: dict[str, DataFrame] = {}
    for relation in OPERATIONAL_RELATIONS:
        name = relation.name
        key_columns = relation.unique_columns
        valid_keys[name] = warehouse.source[name].read().select(*key_columns)
        if held_elsewhere and name in held_elsewhere:
            valid_keys[name] = union_all(
                [valid_keys[name], held_elsewhere[name].select(*key_columns)]
            )
        if name not in staged:
            continue
        intake_table = get_intake_table(warehouse, relation)
        if not intake_table.has(batch):
            validated = validate_staged_rows(
                staged[name], relation, valid_keys[name], valid_keys
            )
            is_quarantined = col("verdict") != ACCEPTED
            intake_table.append(
                validated.withColumn("quarantined", is_quarantined), batch
            )
        results[name] = intake_table.added_by(batch)
        valid_keys[name] = union_all(
            [
                valid_keys[name],
                results[name].filter("NOT quarantined").select(*key_columns),
            ]
        )

    for name, df in results.items():
        table = warehouse.source[name]
        if not table.has(batch):
            table.append(df.filter("NOT quarantined"), batch)
        warehouse.publish(table)
    return results


def combine_validation_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of ``admit`` into one ``(table_name, row_id, verdict)`` per staged row."""
    return union_all(
        df.selectExpr(f"'{STAGING_TABLES[name]}' AS table_name", "row_id", "verdict")
        for name, df in results.items()
    )
