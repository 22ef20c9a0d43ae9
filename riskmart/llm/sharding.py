"""Stable sharding by jump consistent hashing (Lamping and Veach, 2014), in native Spark expressions.

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. Going
from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    floor,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from riskmart.operators.ordered import number_rows_by_key

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# A key jumps about ln(num_shards) times. Even at 2**31 shards, the probability of exceeding this
# limit is below 1e-50, and doing so raises an error rather than returning a wrong shard.
MAX_JUMPS = 128

_LOW_32_MASK = 2**32 - 1


def _next_state(state: Column) -> Column:
    """Compute ``state * MULTIPLIER + 1`` modulo 2**64, using 32-bit halves to avoid overflow."""
    multiplier_high = (MULTIPLIER + 2**31) >> 32
    multiplier_low = MULTIPLIER - (multiplier_high << 32)
    high = shiftrightunsigned(state, 32)
    low = state.bitwiseAND(_LOW_32_MASK)
    result_low = low * multiplier_low + 1
    result_high = (
        shiftright(result_low, 32) + high * multiplier_low + low * multiplier_high
    )
    return shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_LOW_32_MASK))


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards - 1``. A null key maps to null."""
    if not 0 < num_shards < 2**31:
        raise ValueError(f"shards must be between 1 and 2**31 - 1, not {num_shards}")

    def make_accumulator(state: Column, shard: Column, target: Column) -> Column:
        return struct(
            state.alias("state"), shard.alias("shard"), target.alias("target")
        )

    def jump(acc: Column, _: Column) -> Column:
        jump_factor = lit(float(2**31)) / (shiftrightunsigned(acc.state, 33) + 1)
        next_acc = make_accumulator(
            _next_state(acc.state), acc.target, floor((acc.target + 1) * jump_factor)
        )
        return when(acc.target < num_shards, next_acc).otherwise(acc)

    def finish(acc: Column) -> Column:
        error = raise_error("a key needed more jumps than provided for")
        return (
            when(acc.target >= num_shards, acc.shard)
            .when(acc.target < num_shards, error)
            .cast("int")
        )

    zero = lit(0).cast("long")
    steps = array_repeat(lit(0), min(num_shards, MAX_JUMPS))
    return aggregate(
        steps, make_accumulator(_next_state(key.cast("long")), zero, zero), jump, finish
    )


def get_shard(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type, including a null key.

    Keys are hashed as strings, so widening the key's type does not change its shard.
    """
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number per shard in key order.

    Rows with the same key share a shard and get adjacent slots; null keys sort first. Existing
    ``shard`` or ``slot`` columns are replaced. A shard is numbered in slices, never in one task.
    """
    keyed = df.select(
        get_shard(df[key], num_shards).alias("shard"),
        df[key].alias("key"),
        struct(*(f"`{name}`" for name in df.drop("shard", "slot").columns)).alias(
            "row"
        ),
    )
    # Break ties by row hash so that even a hot key can be split across slices.
    numbered = number_rows_by_key(
        keyed, "shard", ["key", xxhash64(to_json("row"))], "slot"
    )
    return numbered.select("row.*", "shard", "slot")


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when the shard count changes."""
    shard_cols = {
        "shard": get_shard(df[key], num_shards),
        "grown_shard": get_shard(df[key], new_num_shards),
    }
    return df.withColumns(shard_cols).filter("shard != grown_shard")


def write_shards(
    df: DataFrame, folder: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the rows to ``folder/shard=N``, in files of Spark's advisory partition size."""
    sharded = df.withColumn("shard", get_shard(df[key], num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
