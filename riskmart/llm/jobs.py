"""Helpers that bound Python worker memory and disk usage in multi-step jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmart.runtime import scratch_scope, setting, get_shuffle_partitions

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = dict[str, object]


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the Arrow batch size from Spark's 64 MB default to 2 MB, unless already configured.

    Text kernels need tens of bytes of working memory for each byte of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on small batches with a function that yields dicts of arrays or lists."""
    use_small_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused, and would otherwise hold their peak memory through later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch independently, using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups. The caller must bound the group size.

    Unlike ``applyInArrow``, this passes many small groups per call. Groups are sorted by the
    ``order`` columns, which must be constant within a group.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (buffer := next(batches, None)) is None:
            return
        for batch in batches:
            if last_group_start := buffer[key].index(buffer[key][-1]).as_py():
                yield func(buffer[:last_group_start])
            buffer = pa.concat_batches([buffer[last_group_start:], batch])
        yield func(buffer)

    num_partitions = get_shuffle_partitions(df.sparkSession)
    grouped = df.repartition(num_partitions, key).sortWithinPartitions(*order, key)
    return map_partitions(grouped, process_groups, schema)


def join_texts(
    texts: DataFrame, annotations_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join annotations back to their texts with a shuffle hash join.

    Annotations grow with the corpus, so they are never broadcast. They are much smaller than the
    texts in each partition, so they form the build side and the texts are streamed without a sort.
    """
    return texts.join(annotations_df.hint("shuffle_hash"), on, how)


@contextmanager
def staged_job(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` that deletes each step's shuffle files once its table is written.

    Peak disk usage is then that of the largest step, rather than the sum of all steps.
    """
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), scratch_scope(spark) as keep:
        yield keep
