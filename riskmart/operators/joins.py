"""Equi-joins for large, skewed tables in which a few hot keys may hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from riskmart.runtime import can_broadcast

SAMPLE_ONE_IN = 1000
MIN_SAMPLED_ROWS = 3
MAX_HOT_KEYS = 1000
MAX_SALTS = 16384

_ROW_PRESERVING = ("inner", "left", "left_semi", "left_anti")


def find_hot_keys(rows: DataFrame, keys: Sequence[str], spread: str) -> DataFrame:
    """Return the most frequent keys in a hash sample, with their salt bucket counts in ``_salts``.

    At most ``MAX_HOT_KEYS`` rows are returned, so the result can always be broadcast, and any
    omitted key holds under 0.1% of the rows. The sample affects only join performance, not results.
    """
    return (
        rows.filter(f"pmod(xxhash64({spread}, 'sample'), {SAMPLE_ONE_IN}) = 0")
        .groupBy(*keys)
        .agg(expr("count(*) AS _sampled"))
        .filter(f"_sampled >= {MIN_SAMPLED_ROWS}")
        .orderBy(desc("_sampled"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(*keys, f"least(_sampled, {MAX_SALTS}) AS _salts")
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    spread: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join after salting the hot keys of ``rows`` and replicating matches in ``other``.

    Rows with a null join key never match, so they are salted without any replication. ``rows``
    must be deterministic, because both sides derive the same hot keys from it.
    """
    hot_keys = broadcast(
        find_hot_keys(rows if keys_like is None else keys_like, keys, spread)
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted = rows.join(hot_keys, list(keys), "left").selectExpr(
        *rows.columns,
        f"pmod(xxhash64({spread}), IF({has_null_key}, {MAX_SALTS}, coalesce(_salts, 1))) AS _salt",
    )
    replicated = other.join(hot_keys, list(keys), "left").selectExpr(
        *other.columns, "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread: str,
    no_larger_than: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``other`` without overloading any task.

    ``other`` is broadcast when its size is within the session's broadcast threshold. Otherwise
    the hot keys are salted by the hash of ``spread``, a column that varies within a key, such as
    the row id. AQE skew join handling is not enough here: it skips joins where one side comes
    directly from an aggregation, which is the usual case for per-client statistics.

    Spark estimates a join's size as the product of its sides. When ``other`` is a join that cannot
    add rows, pass the table that bounds it as ``no_larger_than`` to check that table's size instead.
    When ``rows`` is expensive to compute twice, pass its source table as ``keys_like`` to sample
    the hot keys from there.
    """
    if how not in _ROW_PRESERVING:
        raise ValueError(f"how must be one of {_ROW_PRESERVING}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(other if no_larger_than is None else no_larger_than):
        return rows.join(broadcast(other), keys, how)
    if can_broadcast(rows):
        return rows.join(other, keys, how)
    return salted_join(rows, other, keys, how, spread, keys_like)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, so null keys match each other."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
