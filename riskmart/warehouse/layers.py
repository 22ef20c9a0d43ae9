"""Table storage and catalog registration for the four warehouse layers."""

from __future__ import annotations

import uuid
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from riskmart import schemas
from riskmart.runtime import glob, make_dirs, qualify_path, new_scratch_path
from riskmart.schemas import Relation
from riskmart.sources.tables import (
    COMMIT_COLUMN,
    AppendTable,
    MonthlyTable,
    SnapshotTable,
    Table,
)

SOURCE, CORE, MART, VIEWS = LAYERS = ("oltp", "dwh", "dm_risk", "dwh_views")

AnyTable = TypeVar("AnyTable", bound=Table)

_FILES = "_files"

# Truncating a table does not require its actual schema.
_PLACEHOLDER_RELATION = Relation("any", {"id": "bigint"})


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _to_partition_spec(folder: str) -> str:
    """Convert a partition path such as ``a=1/b=2`` to a SQL partition spec."""
    pairs = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_quote_sql_string(value)}' for name, value in pairs)})"


class Warehouse:
    """A warehouse stored under ``root`` and exposed in SQL as ``<prefix><layer>.<table>``.

    The files are the source of truth. ``publish`` atomically points a catalog entry at committed
    writes, so the catalog can be rebuilt at any time and never exposes a partial load.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.prefix = prefix
        self.layer_of: dict[Table, str] = {}
        self._created_layers: set[str] = set()

        self.source = {
            relation.name: self._table(AppendTable, SOURCE, relation)
            for relation in schemas.OPERATIONAL_RELATIONS
        }
        self.dim_date = self._table(AppendTable, CORE, schemas.DIM_DATE)
        self.dim_client = self._table(SnapshotTable, CORE, schemas.DIM_CLIENT)
        self.dim_type = self._table(AppendTable, CORE, schemas.DIM_TRANSACTION_TYPE)
        self.facts = self._table(
            MonthlyTable, CORE, schemas.FACT_TRANSACTIONS, order="client_sk"
        )
        self.rejected = self._table(SnapshotTable, CORE, schemas.PENDING_PAYMENTS)
        self.runs = self._table(AppendTable, CORE, schemas.LOAD_RUNS)
        self.profile = self._table(SnapshotTable, MART, schemas.CLIENT_PROFILE)
        self.portfolio = self._table(SnapshotTable, MART, schemas.PORTFOLIO)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space with a unique catalog prefix."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:8]}_",
        )

    @property
    def star(self) -> tuple[Table, ...]:
        return (self.dim_date, self.dim_client, self.dim_type, self.facts)

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.prefix}{self.layer_of[table]}.{table.relation.name}"

    def view_name(self, report: str) -> str:
        return f"{self.prefix}{VIEWS}.v_{report}"

    def view(self, report: str) -> DataFrame:
        """Read a published report view from the catalog."""
        return self.spark.table(self.view_name(report))

    def create(self, reset: bool = False) -> None:
        """Create the layers and their source and star tables, preserving data unless ``reset``."""
        for layer in LAYERS:
            self._create_layer(layer)
        if reset:
            self._reset()
        self.publish(*self.source.values(), *self.star)

    def publish(self, *tables: Table) -> None:
        """Make the tables' current contents visible in the catalog and in dependent views."""
        for table in tables:
            self._create_layer(self.layer_of[table])
            if isinstance(table, SnapshotTable):
                self._publish_snapshot(table)
            else:
                self._publish_commits(table)

    def publish_view(self, report: str, description: str, query: str) -> None:
        self._create_layer(VIEWS)
        self._define_view(self.view_name(report), description, query)

    def _define_view(self, name: str, description: str, query: str) -> None:
        """Create or alter a view, avoiding ``CREATE OR REPLACE``, which would briefly drop it."""
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            self.spark.sql(
                f"CREATE VIEW {name} COMMENT {_quote_sql_string(description)} AS {query}"
            )

    def _table(
        self, table_cls: type[AnyTable], layer: str, relation: Relation, **options: str
    ) -> AnyTable:
        table = table_cls(
            self.spark, self.path(layer, relation.name), relation, **options
        )
        self.layer_of[table] = layer
        return table

    def _create_layer(self, layer: str) -> None:
        if layer in self._created_layers:
            return
        name = f"{self.prefix}{layer}"
        location = f"{self.root}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
        )
        actual_uri = self.spark.catalog.getDatabase(name).locationUri
        if qualify_path(self.spark, actual_uri) != location:
            raise ValueError(
                f"{name} belongs to {actual_uri}; give this warehouse another prefix"
            )
        self._created_layers.add(layer)

    def _declare(
        self, name: str, relation: Relation, location: str, partition_ddl: str = ""
    ) -> None:
        make_dirs(self.spark, location)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({relation.ddl}) USING parquet {partition_ddl}
                COMMENT {_quote_sql_string(relation.description)} LOCATION {_quote_sql_string(location)}"""
        )

    def _publish_snapshot(self, table: Table) -> None:
        live_commits = table.live_commits()
        location = (
            table.folder(live_commits[-1]) if live_commits else f"{table.path}/empty"
        )
        self._declare(self.name(table), table.relation, location)
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET LOCATION {_quote_sql_string(location)}"
        )

    def _publish_commits(self, table: Table) -> None:
        """Publish a view over the live partitions of the base table ``<name>_files``.

        New partitions stay hidden until the view is updated; stale ones are dropped afterwards.
        """
        base_table = f"{self.name(table)}{_FILES}"
        base_relation = table.relation.with_columns(**{COMMIT_COLUMN: "string"})
        partition_ddl = (
            f"PARTITIONED BY ({', '.join([COMMIT_COLUMN, *table.partition_by])})"
        )
        self._declare(base_table, base_relation, table.path, partition_ddl)
        live = set(table.live_parts())
        registered = {
            part
            for (part,) in self.spark.sql(f"SHOW PARTITIONS {base_table}").collect()
        }
        if added := live - registered:
            self.spark.sql(
                f"ALTER TABLE {base_table} ADD {' '.join(map(_to_partition_spec, added))}"
            )
        columns = ", ".join(table.relation.columns)
        query = f"SELECT {columns} FROM {base_table} WHERE {table.live_condition()}"
        self._define_view(self.name(table), table.relation.description, query)
        if stale := registered - live:
            self.spark.sql(
                f"ALTER TABLE {base_table} DROP {', '.join(map(_to_partition_spec, stale))}"
            )

    def _reset(self) -> None:
        """Drop published views and tables from the catalog and truncate the stored tables.

        Avoids ``DROP DATABASE CASCADE``, which would delete everything in the layer's directory.
        """
        for view in self.spark.sql(f"SHOW VIEWS IN {self.prefix}{VIEWS}").collect():
            if not view.isTemporary:
                self.spark.sql(f"DROP VIEW {view.namespace}.{view.viewName}")
        for table in self.layer_of:
            if isinstance(table, SnapshotTable):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            else:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.name(table)}")
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}{_FILES}")

        # Jobs store additional tables in the layers, such as verdicts and model responses. Truncate
        # the run log first, so an interrupted reset cannot leave deleted rows recorded as loaded.
        paths = glob(self.spark, self.path("{" + ",".join(LAYERS) + "}", "*"))
        for table in (
            self.runs,
            *(Table(self.spark, path, _PLACEHOLDER_RELATION) for path in paths),
        ):
            if table.commits():
                table.reset()
