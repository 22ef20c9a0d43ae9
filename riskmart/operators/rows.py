"""Helpers for deduplicating records and matching incoming rows against stored ones."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, struct

from riskmart.runtime import broadcast_limit, can_broadcast

_KEY_BYTES = 8

# Number of 64-bit words in the Bloom filter; small enough to broadcast for any number of keys.
_MARK_WORDS = 2**19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_records(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key, treating null as the oldest.

    Uses an aggregation rather than a window, so that duplicates are reduced before the shuffle.
    """
    value_columns = ", ".join(name for name in rows.columns if name not in keys)
    return (
        rows.groupBy(*keys)
        .agg(expr(f"max_by(struct({value_columns}), struct({version})) AS _latest"))
        .select(*(name if name in keys else f"_latest.{name}" for name in rows.columns))
    )


def deduplicate_by_key(
    rows: DataFrame, key: str, version: str | None = None
) -> DataFrame:
    """Keep the latest row for each key, or an arbitrary one when no ``version`` is given."""
    return (
        get_latest_records(rows, [key], version)
        if version
        else rows.dropDuplicates([key])
    )


def split_by_key_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys`` and definite non-matches, without shuffling them.

    Uses a fixed-size, single-hash Bloom filter. Collisions cause false positives, so the possible
    matches still need an exact join or aggregation. Both inputs must be deterministic.
    """
    key_hash = f"xxhash64(try_cast({key} AS {dict(rows.dtypes)[key]}))"
    word_index = f"pmod(shiftright({key_hash}, 6), {_MARK_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _marks")
    )
    joined = rows.join(broadcast(bloom_filter), expr(f"{word_index} = _word"), "left")
    might_match = expr(f"(coalesce(_marks, 0L) & {bit_mask}) != 0")
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def drop_sparse_duplicates(
    rows: DataFrame, key: str, *compare_columns: str
) -> DataFrame:
    """Deduplicate on ``key`` and ``compare_columns``; intended for wide rows with few duplicates.

    The keys are counted separately, so that rows with a unique key need not be shuffled or sorted.
    """
    if can_broadcast(rows):
        return rows.dropDuplicates([key, *compare_columns])
    possible_duplicates, unique_rows = split_by_key_filter(
        rows, rows.groupBy(key).count().filter("count > 1"), key
    )
    return unique_rows.unionByName(
        possible_duplicates.dropDuplicates([key, *compare_columns])
    )


def get_max_value(rows: DataFrame, column: str) -> int | None:
    """Return the maximum of an integer column, or None when there are no rows."""
    max_row = rows.select(column).orderBy(desc(column)).first()
    return max_row[0] if max_row else None


def _get_candidate_keys(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the stored keys that may occur in ``rows``, without shuffling ``stored``.

    This keeps a small batch cheap to check against a large table. Only stored keys within the
    incoming key range are read, which lets Parquet statistics skip most files, since ids grow with
    time. If the incoming keys are small enough to broadcast, a semi join keeps only exact matches;
    otherwise ``split_by_key_filter`` keeps the possible matches.
    """
    min_key, max_key, row_count = rows.selectExpr(
        f"min({key})", f"max({key})", "count(*)"
    ).first()
    stored_keys = stored.select(key).filter(
        col(key).between(lit(min_key), lit(max_key))
    )
    if row_count * _KEY_BYTES <= broadcast_limit(rows.sparkSession):
        return stored_keys.join(broadcast(rows.select(key)), key, "left_semi")
    return split_by_key_filter(stored_keys, rows, key)[0]


def get_existing_keys(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the stored keys that occur in ``rows``."""
    return _get_candidate_keys(rows, stored, key).join(
        rows.select(key), key, "left_semi"
    )


def get_new_records(
    rows: DataFrame,
    stored: DataFrame,
    key: str,
    version: str | None = None,
    narrow: bool = True,
) -> DataFrame:
    """Deduplicate ``rows`` by key and return those whose key is not stored yet.

    The stored keys are pre-filtered before the anti join, at the cost of two more passes over
    ``rows``. Set ``narrow=False`` when they have been filtered already.
    """
    stored_keys = (
        _get_candidate_keys(rows, stored, key) if narrow else stored.select(key)
    )
    return deduplicate_by_key(rows, key, version).join(stored_keys, key, "left_anti")


def update_matched_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    columns: Sequence[str],
    unless: str = "false",
) -> DataFrame:
    """Return the stored rows with ``columns`` updated from the matching incoming row, if any.

    Incoming nulls also overwrite stored values, which rules out ``coalesce``. Stored rows that
    satisfy the SQL predicate ``unless`` are left unchanged.
    """
    updates = incoming.select(key, struct(*columns).alias("_update"))
    skip_update = f"_update IS NULL OR ({unless})"
    return stored.join(updates, key, "left").selectExpr(
        *(
            (
                f"IF({skip_update}, {name}, _update.{name}) AS {name}"
                if name in columns
                else name
            )
            for name in stored.columns
        )
    )


def build_month_filter(rows: DataFrame) -> Column:
    """Build a partition-pruning filter for the ``month_start`` values found in ``rows``."""
    months = rows.select("month_start").distinct().collect()
    month_literals = ", ".join(f"DATE '{month}'" for (month,) in months)
    return expr(f"month_start IN ({month_literals})" if months else "false")
