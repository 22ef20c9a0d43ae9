"""Build and load the date, payment type and client dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskmart.functions.clock import date_key, time_literal, time_literal_sql
from riskmart.operators.ordered import number_rows
from riskmart.operators.rows import get_max_value, update_matched_rows
from riskmart.runtime import scratch_scope
from riskmart.schemas import CALENDAR_END, CALENDAR_START, DIM_CLIENT, PAYMENT_TYPES
from riskmart.warehouse.deliveries import SourceBatch
from riskmart.warehouse.layers import Warehouse

# Columns that later batches may overwrite. Industry retains its originally loaded value.
UPDATED_COLUMNS = ("company_name", "region", "is_active")


def build_date_dimension(
    spark: SparkSession, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> DataFrame:
    """Build one row per date from ``first`` to ``last`` inclusive; a reversed range is empty."""
    days = spark.range(max((last - first).days + 1, 0), numPartitions=1)
    return days.selectExpr(
        f"date_add(DATE '{first}', CAST(id AS int)) AS actual_date"
    ).select(
        date_key("actual_date").alias("date_id"),
        "actual_date",
        expr("date_format(actual_date, 'EEEE') AS day_name"),
        expr("date_format(actual_date, 'MMMM') AS month_name"),
        expr("year(actual_date) AS year_num"),
        expr("quarter(actual_date) AS quarter_num"),
    )


def build_payment_type_dimension(spark: SparkSession) -> DataFrame:
    """Build the payment type dimension with fixed surrogate keys."""
    rows = ", ".join(
        f"({key}L, '{name}')" for key, name in enumerate(PAYMENT_TYPES, start=1)
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS types(type_id, type_name)")


def fill_calendar(
    warehouse: Warehouse, first: date = CALENDAR_START, last: date = CALENDAR_END
) -> None:
    """Insert any dates in the range that are missing from the date dimension."""
    label = f"days-{first:%Y%m%d}-{last:%Y%m%d}"
    if not warehouse.dim_date.has(label):
        warehouse.dim_date.insert_absent(
            build_date_dimension(warehouse.spark, first, last), label
        )
        warehouse.publish(warehouse.dim_date)


def seed_payment_types(warehouse: Warehouse) -> None:
    """Insert any payment types missing from the dimension, matching on name."""
    table = warehouse.dim_type
    table.append(
        table.unseen(build_payment_type_dimension(warehouse.spark), "type_name")
    )
    warehouse.publish(table)


def upsert_clients(
    dimension: DataFrame,
    clients: DataFrame,
    load_time: datetime,
    updated_columns: Sequence[str] = UPDATED_COLUMNS,
    extracted_at: datetime | None = None,
) -> DataFrame:
    """Return the client dimension after an SCD Type 1 upsert of one batch.

    Existing clients keep their surrogate key and load time. Their ``updated_columns`` are
    overwritten unless set by a newer extract; rows without ``extracted_at`` are treated as current
    and always applied. New clients get the next surrogate keys in id order. No rows are deleted.
    """
    incoming = clients.selectExpr(
        "client_id AS client_id_nk", "company_name", "industry", "region", "is_active"
    ).dropDuplicates(["client_id_nk"])
    incoming = incoming.withColumn("extracted_at", time_literal(extracted_at))
    new_clients = number_rows(
        incoming.join(dimension, "client_id_nk", "left_anti"),
        ["client_id_nk"],
        "client_sk",
        after=get_max_value(dimension, "client_sk") or 0,
    ).withColumn("load_date", time_literal(load_time))
    existing_clients = update_matched_rows(
        dimension,
        incoming,
        "client_id_nk",
        [*updated_columns, "extracted_at"] if extracted_at else updated_columns,
        unless=f"extracted_at > {time_literal_sql(extracted_at)}",
    )
    return DIM_CLIENT.conform(existing_clients.unionByName(new_clients))


def load_clients(warehouse: Warehouse, delivery: SourceBatch) -> None:
    """Upsert a batch's clients into the stored dimension, unless the batch was already loaded."""
    table = warehouse.dim_client
    if not table.has(delivery.label):
        with scratch_scope(warehouse.spark):
            upserted = upsert_clients(
                table.read(),
                delivery.read("clients"),
                delivery.load_time,
                extracted_at=delivery.extracted_at,
            )
            table.replace(upserted, delivery.label)
    warehouse.publish(table)
