"""Parquet tables with atomic writes.

Every write goes to a new numbered directory, ``<table>/commit_id=<number>.<kind>.<label>``, and is
committed once Spark writes its ``_SUCCESS`` marker. Nothing is renamed, overwritten or deleted, so
an interrupted job leaves the previous contents readable, even on object stores. Labels let a
restarted job identify its completed writes; a commit that supersedes others carries their labels
forward. Each table expects one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskmart.operators.rows import (
    get_new_records,
    get_max_value,
    get_latest_records,
    deduplicate_by_key,
    union_all,
)
from riskmart.runtime import (
    bounded_tasks,
    glob,
    input_bytes,
    read_text_file,
    setting,
    write_text_file,
)
from riskmart.schemas import Relation

COMMIT_COLUMN = "commit_id"
MONTH_COLUMN = "month_start"
ASIDE_COLUMN = "aside"

# Commit kinds: an append, a full snapshot, a compaction of some month partitions, or a table
# reset.
_ADDED = "added"
_WHOLE = "whole"
_MERGED = "merged"
_RESET = "reset"

_COMPACTED = "compacted"
_EARLIER_LABELS = "_labels"

_MERGED_FILE_BYTES = 32 * 2**20


class Commit(NamedTuple):
    """A single write to a table."""

    number: int
    kind: str
    label: str

    @classmethod
    def at(cls, folder: str) -> Commit:
        number, kind, label = folder.rpartition(f"{COMMIT_COLUMN}=")[2].split(".", 2)
        return cls(int(number), kind, label)

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.kind}.{self.label}"


class Table:
    """A table stored as commits under ``path`` and read with the relation's declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        relation: Relation,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.relation = relation
        self.partition_by = tuple(partition_by)

    def folder(self, commit: Commit) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={commit.name}"

    def commits(self) -> list[Commit]:
        """Return the completed commits since the last reset, oldest first."""
        completed: list[Commit] = []
        for marker in glob(self.spark, f"{self.path}/{COMMIT_COLUMN}=*/_SUCCESS"):
            commit = Commit.at(marker.removesuffix("/_SUCCESS"))
            if commit.kind == _RESET:
                completed.clear()
            else:
                completed.append(commit)
        return completed

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current snapshot."""
        commits = self.commits()
        snapshot_indexes = [
            index for index, commit in enumerate(commits) if commit.kind == _WHOLE
        ]
        return commits[max(snapshot_indexes, default=0) :]

    def live_parts(self) -> list[str]:
        """Return the partition directories of the current snapshot, relative to ``path``."""
        return [f"{COMMIT_COLUMN}={commit.name}" for commit in self.live_commits()]

    def live_condition(self) -> str:
        """Return a SQL predicate on the partition columns that selects ``live_parts``."""
        commit_ids = ", ".join(f"'{commit.name}'" for commit in self.live_commits())
        return f"{COMMIT_COLUMN} IN ({commit_ids})" if commit_ids else "false"

    def labels(self) -> set[str]:
        """Return the labels committed since the last reset, including those of vacuumed commits."""
        labels = set()
        for commit in reversed(self.commits()):
            labels.add(commit.label)
            if commit.kind != _ADDED:
                inherited = read_text_file(
                    self.spark, f"{self.folder(commit)}/{_EARLIER_LABELS}"
                )
                return labels.union(inherited.split()) - {_COMPACTED}
        return labels

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def resets(self) -> int:
        """Return the number of times the table has been reset."""
        return len(
            glob(self.spark, f"{self.path}/{COMMIT_COLUMN}=*.{_RESET}.*/_SUCCESS")
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.live_commits()).drop(COMMIT_COLUMN)

    def reset(self) -> None:
        """Logically truncate the table and clear its labels. Existing files are not deleted."""
        self._commit(self._scan([]), _RESET, "table")

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, safe to delete once no job reads or writes."""
        live_commits = set(self.live_commits())
        return [
            folder
            for folder in self._folders()
            if (commit := Commit.at(folder)) not in live_commits
            and commit.kind != _RESET
        ]

    def _folders(self) -> list[str]:
        return glob(self.spark, f"{self.path}/{COMMIT_COLUMN}=*")

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = self.relation.with_columns(**{COMMIT_COLUMN: "string"})
        if not commits:
            nulls = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in schema.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")
        reader = self.spark.read.schema(schema.ddl).option("basePath", self.path)
        return reader.parquet(*map(self.folder, commits)).selectExpr(*schema.columns)

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        if not (label.isascii() and label.replace("-", "").replace("_", "").isalnum()):
            raise ValueError(
                f"a label holds only letters, digits, '-' and '_', not {label!r}"
            )
        used_numbers = (Commit.at(folder).number for folder in self._folders())
        commit = Commit(max(used_numbers, default=0) + 1, kind, label)
        if kind in (_WHOLE, _MERGED) and (labels := sorted(self.labels())):
            write_text_file(
                self.spark,
                f"{self.folder(commit)}/{_EARLIER_LABELS}",
                "\n".join(labels),
            )
        (
            self._arranged(rows, kind)
            .write.mode("append")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .parquet(self.folder(commit))
        )

    def _arranged(self, rows: DataFrame, kind: str) -> DataFrame:
        """Apply the schema and file layout for a commit of the given kind."""
        rows = self.relation.conform(rows)
        # Range partitioning by month avoids a small file per task and month, and splits big months.
        if date_cols := [
            name for name in self.partition_by if self.relation.columns[name] == "date"
        ]:
            return rows.repartitionByRange(*date_cols, self.relation.key)
        return rows


class SnapshotTable(Table):
    """A table that is fully replaced on each write."""

    def replace(self, rows: DataFrame, label: str = "snapshot") -> None:
        """Commit a new snapshot, which may be derived from the current one."""
        self._commit(rows, _WHOLE, label)


class AppendTable(Table):
    """An append-only table of immutable rows."""

    def append(self, rows: DataFrame, label: str = "rows") -> None:
        self._commit(rows, _ADDED, label)

    def unseen(
        self,
        rows: DataFrame,
        key: str | None = None,
        version_col: str | None = None,
        existing_keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per ``key`` (default: the primary key) that is not yet in the table.

        Pass ``existing_keys_df`` to avoid a table scan. It must hold only stored keys, including
        every stored key that occurs in ``rows``.
        """
        key = key or self.relation.key
        if not self.commits():
            return deduplicate_by_key(rows, key, version_col)
        if existing_keys_df is not None:
            return get_new_records(
                rows, existing_keys_df, key, version_col, narrow=False
            )
        return get_new_records(rows, self.read(), key, version_col)

    def insert_absent(self, rows: DataFrame, label: str = "rows") -> None:
        """Append the rows with a new primary key; for existing keys the first write wins."""
        with bounded_tasks(rows.sparkSession, rows):
            self.append(self.unseen(rows), label)

    def added_by(self, label: str) -> DataFrame:
        """Return the rows appended under the given label."""
        commits = [commit for commit in self.commits() if commit.label == label]
        return self._scan(commits).drop(COMMIT_COLUMN)

    def last_key(self, column: str) -> int:
        """Return the maximum of a column that increases with each append, or 0 for an empty table.

        Only the commits from the latest non-empty append onwards are scanned.
        """
        max_key = 0
        for commit in reversed(self.live_commits()):
            if (commit_max := get_max_value(self._scan([commit]), column)) is not None:
                max_key = max(max_key, commit_max)
                if commit.kind != _MERGED:
                    break
        return max_key

    def compact(self) -> None:
        """Rewrite many small commits as one."""
        self._commit(self.read(), _WHOLE, _COMPACTED)

    def compact_after(self, min_appends: int) -> None:
        """Compact if there have been at least ``min_appends`` appends since the last compaction."""
        recent_commits = self.commits()[-min_appends:]
        if sum(commit.kind == _ADDED for commit in recent_commits) == min_appends:
            self.compact()


class MonthlyTable(AppendTable):
    """An append-only table partitioned by commit and ``month_start`` and sorted by ``order``.

    Each month can be read and compacted independently. Rows with a null month are treated as
    rejected: they are written with their commit, but excluded from the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, relation: Relation, order: str
    ) -> None:
        super().__init__(
            spark, path, relation.with_columns(month_start="date"), [MONTH_COLUMN]
        )
        self.order = [MONTH_COLUMN, order]

    def live_commits(self) -> list[Commit]:
        return list(self._live_months())

    def live_parts(self) -> list[str]:
        return [
            f"{COMMIT_COLUMN}={commit.name}/{MONTH_COLUMN}={month}"
            for commit, months in self._live_months().items()
            for month in months
        ]

    def live_condition(self) -> str:
        commit_ids_by_month = defaultdict(list)
        for commit, months in self._live_months().items():
            for month in months:
                commit_ids_by_month[month].append(f"'{commit.name}'")
        cases = " ".join(
            f"WHEN DATE '{month}' THEN {COMMIT_COLUMN} IN ({', '.join(commit_ids)})"
            for month, commit_ids in commit_ids_by_month.items()
        )
        return f"CASE {MONTH_COLUMN} {cases} ELSE false END" if cases else "false"

    def read(self) -> DataFrame:
        return (
            self._scan(self.live_commits())
            .filter(self.live_condition())
            .drop(COMMIT_COLUMN)
        )

    def read_after(self, commit_number: int) -> DataFrame:
        """Read the rows written after ``commit_number``, including rows rewritten by compaction."""
        later_commits = [
            commit for commit in self.live_commits() if commit.number > commit_number
        ]
        return (
            self._scan(later_commits).filter(self.live_condition()).drop(COMMIT_COLUMN)
        )

    def append_or_set_aside(self, rows: DataFrame, label: str) -> DataFrame:
        """Append ``rows`` and read back everything written, including the ``aside`` column.

        This lets a load store accepted rows and capture rejected rows in a single pass.
        """
        self.append(rows, label)
        reader = self.spark.read.schema(self._written_form(rows).ddl)
        return reader.parquet(self.folder(self.commits()[-1]))

    def compact(self) -> None:
        """Rewrite, in one commit, the months that were appended to since the last compaction.

        The files are already partitioned by month, so no shuffle is needed: each task merges some
        files of one month, and larger months get more tasks.
        """
        commits_by_month = defaultdict(list)
        for commit, months in self._live_months().items():
            for month in months:
                commits_by_month[month].append(commit)
        month_dfs = [
            self._gathered(month, commits)
            for month, commits in sorted(commits_by_month.items())
            if any(commit.kind == _ADDED for commit in commits)
        ]
        if month_dfs:
            # Without this setting, all single-partition months would go to the same task.
            with setting(self.spark, "spark.sql.unionOutputPartitioning", "false"):
                self._commit(union_all(month_dfs), _MERGED, _COMPACTED)

    def unused_folders(self) -> list[str]:
        live_months = self._live_months()
        stale_partitions = [
            folder
            for folder, commit, month in self._parts()
            if commit in live_months and month not in live_months[commit]
        ]
        return sorted(super().unused_folders() + stale_partitions)

    def _gathered(self, month: str, commits: Sequence[Commit]) -> DataFrame:
        """Read one month from the given commits, coalesced to one partition per output file."""
        reader = self.spark.read.schema(self.relation.ddl).option("basePath", self.path)
        df = reader.parquet(
            *(f"{self.folder(c)}/{MONTH_COLUMN}={month}" for c in commits)
        )
        return df.coalesce(input_bytes(df) // _MERGED_FILE_BYTES + 1)

    def _parts(self) -> Iterator[tuple[str, Commit, str]]:
        for folder in glob(
            self.spark, f"{self.path}/{COMMIT_COLUMN}=*/{MONTH_COLUMN}=*"
        ):
            commit_folder, _, month = folder.rpartition(f"/{MONTH_COLUMN}=")
            yield folder, Commit.at(commit_folder), month

    def _live_months(self) -> dict[Commit, list[str]]:
        """Map each live commit to its months that no later compaction has superseded."""
        commits = self.commits()
        months_by_commit = defaultdict(set)
        for _, commit, month in self._parts():
            if month[0].isdigit():
                months_by_commit[commit].add(month)
        live_months, compacted_months = {}, set()
        for commit in reversed(commits):
            # Even an empty commit stays live until a compaction has carried its label forward.
            if (
                months := months_by_commit[commit] - compacted_months
            ) or not compacted_months:
                live_months[commit] = sorted(months)
            if commit.kind == _MERGED:
                compacted_months |= months_by_commit[commit]
        return dict(reversed(live_months.items()))

    def _written_form(self, rows: DataFrame) -> Relation:
        extra_cols = {
            name: dtype for name, dtype in rows.dtypes if name == ASIDE_COLUMN
        }
        return self.relation.with_columns(**extra_cols)

    def _arranged(self, rows: DataFrame, kind: str) -> DataFrame:
        """Sort without a shuffle, so appends leave one file per task and month until compaction."""
        return self._written_form(rows).conform(rows).sortWithinPartitions(*self.order)


class KeyedTable(Table):
    """A merge-on-read table with upserts by key. Each write stores only the changed rows.

    Reads resolve the latest version of each key. After ``max_commits`` writes the versions are
    compacted into one snapshot, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        relation: Relation,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        max_commits: int = 64,
    ) -> None:
        super().__init__(
            spark, path, relation.with_columns(_deleted="boolean"), partition_by
        )
        self.keys = list(keys)
        self.max_commits = max_commits

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally applying ``prefilter`` before resolving versions.

        ``prefilter`` must keep a key's latest version whenever it keeps an older one, as any filter
        on the key does.
        """
        commits = self.live_commits()
        versions_df = self._scan(commits)
        if prefilter:
            versions_df = prefilter(versions_df)
        if len(commits) > 1:
            versions_df = get_latest_records(versions_df, self.keys, COMMIT_COLUMN)
        return versions_df.filter("NOT _deleted").drop("_deleted", COMMIT_COLUMN)

    def highest_ever(self, column: str) -> int:
        """Return the maximum of a column across all stored versions, or 0 for an empty table."""
        return get_max_value(self._scan(self.live_commits()), column) or 0

    def upsert(
        self, rows: DataFrame, label: str, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``replacing`` that are absent from ``rows``."""
        prior_commit_count = len(self.live_commits())
        changes_df = rows.withColumn("_deleted", lit(False))
        if replacing is not None and prior_commit_count:
            tombstones_df = replacing.withColumn("_deleted", lit(True))
            changes_df = get_latest_records(
                union_all([changes_df, tombstones_df]), self.keys, "NOT _deleted"
            )
        self._commit(changes_df, _ADDED, label)
        if prior_commit_count >= self.max_commits:
            self._commit(
                self.read().withColumn("_deleted", lit(False)), _WHOLE, "compacted"
            )
