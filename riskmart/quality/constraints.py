"""One check per constraint type. Each returns its violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from riskmart.operators.joins import skew_join
from riskmart.operators.rows import union_all
from riskmart.schemas import MONEY_TYPE, Relation

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


class ConstraintViolation(ValueError):
    """Raised when rows violate a declared table constraint."""


def require_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise ``ConstraintViolation`` if any of the named checks returns rows. Runs as one query."""
    tagged = union_all(
        df.selectExpr(f"'{rule}' AS rule") for rule, df in violations.items()
    )
    counts = sorted(tagged.groupBy("rule").count().collect())
    if counts:
        raise ConstraintViolation(
            "; ".join(f"{rule}: {count} found" for rule, count in counts)
        )


def apply_defaults(rows: DataFrame, relation: Relation) -> DataFrame:
    """Add missing schema columns with their default value or null. Existing nulls are preserved."""
    default_exprs = (
        f"CAST({relation.defaults.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in relation.columns.items()
        if name not in rows.columns
    )
    return rows.selectExpr("*", *default_exprs)


def build_not_null_rules(relation: Relation) -> dict[str, str]:
    """Map each required column to an expression that is non-null when the value is missing."""
    return {
        name: f"IF({name} IS NULL, true, NULL)" for name in relation.required_columns
    }


def build_bounds_rules(relation: Relation) -> dict[str, str]:
    """Map each length-limited or money column to an expression returning an error code or null."""
    length_rules = {
        name: f"IF(char_length({name}) > {limit}, 'TOO_LONG', NULL)"
        for name, limit in relation.max_lengths.items()
    }
    amount_rules = {
        name: f"""CASE WHEN {name} IS NULL THEN NULL
                       WHEN NOT regexp_like({name}, r'{_DECIMAL_PATTERN}') THEN 'NOT_A_NUMBER'
                       WHEN try_cast({name} AS {MONEY_TYPE}) IS NULL THEN 'OVERFLOW' END"""
        for name in relation.money_columns
    }
    return length_rules | amount_rules


def build_domain_rules(relation: Relation) -> dict[str, str]:
    """Map each column with a domain to an expression returning the disallowed value or null."""
    return {
        name: f"IF({name} NOT IN ({', '.join(map(repr, allowed))}), {name}, NULL)"
        for name, allowed in relation.domains.items()
    }


def _find_violations(
    rows: DataFrame, row_key: str, rules: Mapping[str, str], detail_column: str
) -> DataFrame:
    """Return one row per input row and violated rule, in a single scan and without a shuffle."""
    stack_args = ", ".join(f"'{column}', {rule}" for column, rule in rules.items())
    return (
        rows.filter(f"coalesce({', '.join(rules.values())}) IS NOT NULL")
        .selectExpr(
            row_key,
            f"stack({len(rules)}, {stack_args}) AS (column_name, {detail_column})",
        )
        .filter(f"{detail_column} IS NOT NULL")
    )


def missing_values(rows: DataFrame, relation: Relation, row_key: str) -> DataFrame:
    """Return ``(row_key, column_name)`` for each null in a required column."""
    return _find_violations(rows, row_key, build_not_null_rules(relation), "gap").drop(
        "gap"
    )


def require_not_null(tables: Iterable[tuple[DataFrame, Relation]]) -> None:
    """Raise ``ConstraintViolation`` if any of the tables has a null in a required column."""
    require_no_violations(
        {
            f"required value of {relation.name}": missing_values(
                rows, relation, relation.key
            )
            for rows, relation in tables
        }
    )


def out_of_bounds(rows: DataFrame, relation: Relation, row_key: str) -> DataFrame:
    """Return ``(row_key, column_name, problem)`` for over-length strings and invalid amounts."""
    return _find_violations(rows, row_key, build_bounds_rules(relation), "problem")


def out_of_domain(rows: DataFrame, relation: Relation, row_key: str) -> DataFrame:
    """Return ``(row_key, column_name, bad_value)`` for each disallowed value. Nulls are allowed."""
    return _find_violations(rows, row_key, build_domain_rules(relation), "bad_value")


def find_unique_violations(
    staged: DataFrame, existing: DataFrame, column: str
) -> DataFrame:
    """Return the non-null staged values of ``column`` that are duplicated or already exist."""
    staged_keys = (
        staged.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(expr("count(*) AS staged_rows"), expr("min(row_id) AS first_row_id"))
    )
    existing_keys = (
        existing.select(column).distinct().withColumn("already_stored", lit(True))
    )
    return (
        staged_keys.join(existing_keys, column, "left")
        .fillna({"already_stored": False})
        .filter("staged_rows > 1 OR already_stored")
    )


def find_orphans(
    rows: DataFrame, column: str, parents: DataFrame, row_key: str
) -> DataFrame:
    """Return the rows whose non-null ``column`` has no match in the same column of ``parents``."""
    children = rows.filter(f"{column} IS NOT NULL")
    parent_keys = parents.select(column).distinct()
    return skew_join(children, parent_keys, column, "left_anti", spread=row_key)
