"""Spark session utilities: shared scratch storage, file system access and size estimates.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
This is the only module that accesses the JVM directly, and the only one that deletes data. It
deletes only scratch directories that it created in this process.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from threading import Lock
from typing import ParamSpec

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_Arguments = ParamSpec("_Arguments")

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)

# Compressed input bytes per task in ``bounded_tasks``, and the assumed maximum ratio of shuffle
# size to Parquet file size.
TASK_BYTES = 16 * 2**20
_SHUFFLE_GROWTH_FACTOR = 4

_bounds_lock = Lock()
_bounded_blocks: Counter[SparkSession] = Counter()
_bounds: dict[SparkSession, ExitStack] = {}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(bytearray(text.encode()))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= broadcast_limit(rows.sparkSession)


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources, ignoring those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    default_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size < default_size)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> None:
    """Run independent writes concurrently, so that small ones do not underutilize the cluster."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    for future in futures:
        future.result()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskmart-"))
    return sc.getCheckpointDir()


@cache
def _get_application_dir(root: str, application_id: str) -> str:
    app_dir = f"{root.rstrip('/')}/riskmart-{application_id}-{uuid.uuid4().hex[:8]}"
    fs, hadoop_path = _resolve_hadoop_path(SparkSession.active(), app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    app_dir = _get_application_dir(
        get_checkpoint_root(spark), spark.sparkContext.applicationId
    )
    return f"{app_dir}/{purpose}-{uuid.uuid4().hex}"


def _remove_staging_dirs(spark: SparkSession, folders: list[str]) -> None:
    """Delete directories created by ``_stage_to_parquet``."""
    while folders:
        fs, hadoop_path = _resolve_hadoop_path(spark, folders.pop())
        fs.delete(hadoop_path, True)


def _stage_to_parquet(
    rows: DataFrame, scope: list[str] | None
) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    if scope is not None:
        scope.append(staging_dir)
    rows.write.parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir), staging_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. It also gives
    downstream reads column pruning, filter pushdown and an accurate size for join planning.
    """
    return _stage_to_parquet(rows, _scope.get())[0]


class IterationCheckpointer:
    """Materializes the state of each iteration and deletes the previous checkpoint.

    Checkpoints belong to the ``scratch_scope`` active at creation, so an iteration may open its own.
    """

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._previous: list[str] = []

    def save(self, rows: DataFrame) -> DataFrame:
        staged_df, staging_dir = _stage_to_parquet(rows, self._scope)
        _remove_staging_dirs(rows.sparkSession, self._previous)
        self._previous.append(staging_dir)
        return staged_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete everything that ``materialize`` wrote inside the block.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    """
    parent_scope, staging_dirs = _scope.get(), []
    token = _scope.set(staging_dirs)
    try:
        yield lambda rows: _stage_to_parquet(rows, parent_scope)[0]
    finally:
        _scope.reset(token)
        _remove_staging_dirs(spark, staging_dirs)


def self_cleaning(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a DataFrame job to run in its own ``scratch_scope`` and retain only its result.

    Intermediate results are often as large as the payments table. A lazy result would need all of
    them for the lifetime of the application.
    """

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        input_df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        with scratch_scope(input_df.sparkSession) as materialize_result:
            return materialize_result(job(*args, **kwargs))

    return wrapper


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def bounded_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Limit partition sizes in the block, so larger ``inputs`` yield more tasks, not larger ones.

    Spark sizes tasks by compressed bytes, and payments expand up to 20x in a sort or a
    high-cardinality aggregation. Stricter session settings are left unchanged. Blocks may overlap
    across threads, so overridden settings are restored only when the session's last block exits.
    """
    num_partitions = (
        _SHUFFLE_GROWTH_FACTOR * sum(map(input_bytes, inputs)) // TASK_BYTES
    )
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _bounds_lock:
        overrides = _bounds.setdefault(spark, ExitStack())
        for key in ("spark.sql.files.maxPartitionBytes", advisory_size_key):
            if parse_bytes(spark.conf.get(key)) > TASK_BYTES:
                overrides.enter_context(setting(spark, key, str(TASK_BYTES)))
        if num_partitions > get_shuffle_partitions(spark):
            for key in (
                "shuffle.partitions",
                "adaptive.coalescePartitions.initialPartitionNum",
            ):
                overrides.enter_context(
                    setting(spark, f"spark.sql.{key}", str(num_partitions))
                )
        _bounded_blocks[spark] += 1
    try:
        yield
    finally:
        with _bounds_lock:
            _bounded_blocks[spark] -= 1
            if not _bounded_blocks[spark]:
                del _bounded_blocks[spark]
                _bounds.pop(spark).close()
