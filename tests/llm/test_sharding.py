import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from riskmart.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_tuples


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = spark.createDataFrame([(key,) for key in [*keys, None]], "key long")
    actual = dict(
        collect_tuples(keys_df.withColumn("shard", jump_hash(col("key"), shards)))
    )
    assert actual == {key: reference_jump_hash(key, shards) for key in keys} | {
        None: None
    }


def test_shards_are_balanced_and_slots_contiguous_in_key_order(spark, many_slices):
    slots_by_shard = defaultdict(list)
    for _, shard, slot in collect_tuples(
        assign_shards(spark.range(16_000).toDF("doc_id"), 16)
    ):
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(16))
    for slots in slots_by_shard.values():
        assert 900 < len(slots) < 1100 and slots == list(range(len(slots)))


def test_adding_a_shard_moves_a_proportional_share_to_the_new_shard_only(spark):
    moved_df = find_rows_to_move(spark.range(17_000).toDF("doc_id"), 16, 17)
    target_shards = collect_tuples(moved_df, "grown_shard")
    assert set(target_shards) == {(16,)} and 900 < len(target_shards) < 1100
    assert not re.search("Python|Exchange", get_executed_plan(moved_df))


def test_written_shards_match_assigned_shards_for_edge_case_rows(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, None), (None, "x" * 10**6)]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    assigned_df = assign_shards(docs_df, 1000)
    assert collect_tuples(assigned_df, "doc_id", "slot") == [
        (1, 0),
        (1, 1),
        (None, 0),
        (None, 1),
    ]
    assert collect_tuples(assigned_df.drop("shard", "slot")) == collect_tuples(
        docs_df.drop("shard", "slot")
    )
    write_shards(docs_df, str(tmp_path / "shards"), 1000)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_tuples(written_df, "doc_id", "text", "shard") == collect_tuples(
        assigned_df, "doc_id", "text", "shard"
    )


def test_empty_table_and_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        jump_hash(lit(1), 0)
