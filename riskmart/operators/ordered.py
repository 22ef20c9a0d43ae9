"""Skew-resistant ordered operations that avoid sorting all rows of a hot key in one task.

A window partitioned by account puts the busiest account on a single core. Here the rows are
range-partitioned by key and sort order into balanced partitions, so a hot key spans many of them.
Each partition is aggregated separately, and a small table carries the running totals across
partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from riskmart.functions.clock import interval_sql
from riskmart.operators.joins import find_hot_keys, null_safe_join
from riskmart.operators.rows import union_all
from riskmart.runtime import materialize, get_shuffle_partitions

# monotonically_increasing_id keeps the row number within the partition in its low 33 bits.
_ROW_BITS = 33

_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


@dataclass(frozen=True)
class Aggregate:
    """A ``sum``, ``max`` or ``min`` of a SQL expression; empty input gives 0 for sum, else null."""

    function: str
    value: str

    def aggregate(self) -> Column:
        return expr(f"{self.function}({self.value})")


def _range_partition(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort rows, adding partition id ``_slice`` and local index ``_position``.

    The partition boundaries are sampled, so the result is materialized: every reader then sees the
    same partitions, and a lost executor cannot change them.
    """
    return materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() % {1 << _ROW_BITS} AS _position",
        )
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``after + 1`` in ascending ``order``.

    When ``order`` is unique, the numbers do not depend on the input partitioning. One row count per
    partition is collected to the driver.
    """
    partitioned = _range_partition(rows, order)
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=after + 1)
    )
    return partitioned.selectExpr(
        *rows.columns, f"array({offsets_sql})[_slice] + _position AS {output_col}"
    )


def number_rows_by_key(
    rows: DataFrame, key: str, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col`` with zero-based row numbers within each ``key``, in ascending ``order``.

    The rows are sorted once. A row's number is its position in its partition plus an offset, and
    the offset table has one row per combination of key and partition present in the data.
    """
    partitioned = _range_partition(rows, [key, *order])
    cumulative_count = F.sum("_rows").over(Window.partitionBy(key).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(key, "_slice")
        .agg(expr("count(*) AS _rows"), expr("max(_position) AS _last"))
        .select(key, "_slice", (cumulative_count - col("_last") - 1).alias("_offset"))
    )
    return null_safe_join(partitioned, offsets, [key, "_slice"]).selectExpr(
        *rows.columns, f"_offset + _position AS {output_col}"
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **aggregates: Aggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the same key in ``order``.

    Null is treated as a regular key value. End ``order`` with a row id, so that even rows with the
    same key and timestamp can be split across partitions.
    """
    partitioned = _range_partition(rows, [*keys, *order])
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_partitions = preceding_frame.partitionBy(*keys).orderBy("_slice")
    preceding_rows = preceding_frame.partitionBy("_slice", *keys).orderBy(*order)
    agg_exprs = {name: agg.aggregate() for name, agg in aggregates.items()}

    # Only a partition's first key can continue from an earlier partition, so neither broadcast
    # table has more rows than there are partitions.
    boundary_keys = broadcast(partitioned.filter("_position = 0").select(*keys))
    carryover = (
        null_safe_join(partitioned, boundary_keys, keys, "left_semi")
        .groupBy(*keys, "_slice")
        .agg(*(column.alias(name) for name, column in agg_exprs.items()))
        .select(
            *keys,
            "_slice",
            expr("count(*)").over(preceding_partitions).alias("_earlier_slices"),
            *(
                expr(f"{agg.function}({name})")
                .over(preceding_partitions)
                .alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        .filter("_earlier_slices > 0")
    )
    local_aggregates = partitioned.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_slice"
    ).withColumns(
        {
            f"_local_{name}": column.over(preceding_rows)
            for name, column in agg_exprs.items()
        }
    )
    return null_safe_join(
        local_aggregates, broadcast(carryover), [*keys, "_slice"], "left"
    ).selectExpr(
        *rows.columns,
        *(
            f"{_MERGE_TEMPLATES[agg.function].format(f'_carried_{name}', f'_local_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with the names of its time column and its unique ``bigint`` id column."""

    rows: DataFrame
    time: str
    row_id: str


def _split_by_hot_keys(
    events: Timeline, keys: Sequence[str]
) -> tuple[Timeline, Timeline]:
    """Split events into those with hot keys, which are materialized, and all others."""
    # A single hash covers any number of key columns, including null values.
    key_hash = xxhash64(*keys)
    hot_key_hashes = (
        find_hot_keys(events.rows, keys, events.row_id).select(key_hash).collect()
    )
    is_hot = key_hash.isin([value for (value,) in hot_key_hashes])
    return (
        replace(events, rows=materialize(events.rows.filter(is_hot))),
        replace(events, rows=events.rows.filter(~is_hot)),
    )


def _aggregate_history_by_window(
    events: Timeline,
    keys: Sequence[str],
    span: timedelta,
    recent: dict[str, str],
    ever: dict[str, Aggregate],
    include_ties: bool,
) -> DataFrame:
    """Compute as-of aggregates for every event in one shuffle, for keys that one task can sort."""
    microsecond = timedelta(microseconds=1)
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {events.time}"

    def build_window_sql(agg: Aggregate, min_age: timedelta) -> str:
        """Build SQL that aggregates the events at least ``min_age`` older than the current row."""
        frame = (
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {interval_sql(min_age)} PRECEDING"
        )
        agg_sql = f"{agg.function}({agg.value}) OVER ({window} {frame})"
        if min_age:
            agg_sql = f"IF({events.time} IS NULL, NULL, {agg_sql})"
        return f"coalesce({agg_sql}, 0)" if agg.function == "sum" else agg_sql

    end_offset = timedelta(0) if include_ties else microsecond
    expiry_offset = span + microsecond
    sums = {name: Aggregate("sum", value) for name, value in recent.items()}
    return events.rows.selectExpr(
        "*",
        *(
            f"{build_window_sql(agg, end_offset)} - {build_window_sql(agg, expiry_offset)} AS {name}"
            for name, agg in sums.items()
        ),
        *(
            f"{build_window_sql(agg, end_offset)} AS {name}"
            for name, agg in ever.items()
        ),
    )


def aggregate_history_as_of(
    observations: Timeline | str,
    events: Timeline,
    keys: Sequence[str],
    *,
    span: timedelta,
    recent: dict[str, str],
    ever: dict[str, Aggregate] | None = None,
    include_ties: bool = False,
) -> DataFrame:
    """Add point-in-time aggregates to each observation from the events with the same key.

    ``recent`` maps output columns to expressions that are summed over the events at most ``span``
    before the observation. ``ever`` holds aggregates over all earlier events. Events with the same
    timestamp as the observation count only with ``include_ties``.

    Each observation looks up the running totals at the start and the end of its lookback window,
    and a ``recent`` sum is the difference. A range join or a sliding window frame would be
    quadratic in a hot key's row count.

    When the observations are a subset of the events, pass the SQL predicate that selects them as
    ``observations``. Totals can then be computed on the event rows directly, and only hot keys need
    range partitioning.
    """
    ever = ever or {}
    if isinstance(observations, str):
        options = {
            "span": span,
            "recent": recent,
            "ever": ever,
            "include_ties": include_ties,
        }
        hot_events, other_events = _split_by_hot_keys(events, keys)
        hot_results = aggregate_history_as_of(
            replace(hot_events, rows=hot_events.rows.filter(observations)),
            hot_events,
            keys,
            **options,
        )
        return hot_results.unionByName(
            _aggregate_history_by_window(other_events, keys, **options).filter(
                observations
            )
        )

    aggregates = {
        name: Aggregate("sum", value) for name, value in recent.items()
    } | ever

    # _turn breaks timestamp ties: window boundaries sort before (0) or after (2) events (1).
    event_rows = events.rows.selectExpr(
        *keys,
        f"{events.time} AS _time",
        "1 AS _turn",
        f"{events.row_id} AS _row",
        *(f"{agg.value} AS _{name}" for name, agg in aggregates.items()),
    )
    window_start_sql = f"false, {observations.time} - {interval_sql(span)}, 0"
    window_end_sql = f"true, {observations.time}, {2 if include_ties else 0}"
    boundary_rows = observations.rows.selectExpr(
        "*",
        f"stack(2, {window_start_sql}, {window_end_sql}) AS (_is_end, _time, _turn)",
        f"{observations.row_id} AS _row",
    )
    running_aggregates = {
        name: Aggregate(agg.function, f"_{name}") for name, agg in aggregates.items()
    }
    return (
        with_preceding_aggregates(
            union_all([boundary_rows, event_rows]),
            keys,
            ["_time", "_turn", "_row"],
            **running_aggregates,
        )
        .filter("_is_end IS NOT NULL")
        .groupBy(*observations.rows.columns)
        .agg(
            *(expr(f"sum(IF(_is_end, {name}, -{name})) AS {name}") for name in recent),
            *(expr(f"max({name}) FILTER (WHERE _is_end) AS {name}") for name in ever),
        )
    )


def lower_median(
    rows: DataFrame, keys: Sequence[str], value_sql: str, output_col: str
) -> DataFrame:
    """Compute each key's exact lower median: position ``ceil(n / 2)`` of its sorted non-null values.

    Equal values are counted first, and the counts are accumulated across range partitions. The
    built-in ``median`` would hold every value of a key in one task's memory.
    """
    value_counts = (
        rows.filter(f"({value_sql}) IS NOT NULL")
        .groupBy(*keys, expr(f"{value_sql} AS {output_col}"))
        .agg(expr("count(*) AS _rows"))
    )
    # The size row has a null value and sorts first, so all later rows of its key can read the size.
    group_sizes = value_counts.groupBy(*keys).agg(expr("sum(_rows) AS _size"))
    cumulative_counts = with_preceding_aggregates(
        union_all([value_counts, group_sizes]),
        keys,
        [output_col],
        _below=Aggregate("sum", "_rows"),
        _n=Aggregate("max", "_size"),
    )
    return cumulative_counts.filter(
        "2 * _below < _n AND 2 * (_below + _rows) >= _n"
    ).select(*keys, output_col)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row numbers in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` rows), so each input partition sends at most
    ``n`` rows of even the largest group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")
