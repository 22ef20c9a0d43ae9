"""End-to-end warehouse build, from source tables to published reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from riskmart import schemas
from riskmart.functions.money import total
from riskmart.operators.rows import union_all
from riskmart.plans.loading import run_load
from riskmart.quality.constraints import ConstraintViolation, require_not_null
from riskmart.review.features import store_portfolio
from riskmart.sources.bank import Bank
from riskmart.warehouse.deliveries import SourceBatch
from riskmart.warehouse.layers import Warehouse
from riskmart.warehouse.mart import refresh_mart
from riskmart.warehouse.reports import REPORTS, publish_reports

# The column whose sum serves as each published relation's control total.
CONTROL_COLUMNS = {
    "fact_transactions": "amount_rub",
    "client_financial_profile": "last_month_income",
    "portfolio_by_industry": "total_income_all_time",
    "monthly_client_summary": "net_cashflow",
    "industry_risk_summary": "total_income",
    "top_anomaly_clients": "max_single_tx",
}

# The mart's commit label is this prefix followed by the highest verified fact id.
_VERIFIED_PREFIX = "verified-"


def validate_source(batch: SourceBatch) -> None:
    """Raise if a client, account or payment has a null in a required column."""
    relations = (schemas.CLIENTS, schemas.ACCOUNTS, schemas.TRANSACTIONS)
    require_not_null((batch.read(relation.name), relation) for relation in relations)


def _get_key_occurrences(df: DataFrame, relation: schemas.Relation) -> DataFrame:
    """Unpivot unique and foreign keys to ``(key, value, holds)``; ``holds`` marks unique keys."""

    def to_bigint_expr(name: str) -> str:
        """Cast integer keys to bigint and hash the low-cardinality date and type name keys."""
        return (
            f"bigint({name})"
            if relation.columns[name].endswith("int")
            else f"xxhash64({name})"
        )

    keys = [(relation.name, name, "true") for name in relation.unique_columns]
    keys += [
        (parent.name, name, "false") for name, parent in relation.references.items()
    ]
    stack_args = ", ".join(
        f"'{table}.{name}', {to_bigint_expr(name)}, {is_unique}"
        for table, name, is_unique in keys
    )
    return df.selectExpr(f"stack({len(keys)}, {stack_args}) AS (key, value, holds)")


def _select_facts_to_verify(facts: DataFrame, after: int) -> DataFrame:
    """Return the facts with an id above ``after``, plus earlier facts they could duplicate."""
    if not after:
        return facts
    is_new = col("fact_id") > after
    source_id = col("transaction_id_nk")
    min_id, max_id = (
        facts.filter(is_new).agg(F.min(source_id), F.max(source_id)).first()
    )
    return facts.filter(is_new | source_id.between(lit(min_id), lit(max_id)))


def verify_star_schema(warehouse: Warehouse, after: int = 0) -> int:
    """Raise if the star schema has a duplicate key or a fact references a missing dimension row.

    All rules are checked in one scan and one aggregation. Facts with an id up to ``after`` are
    treated as already verified. Returns the highest fact id verified so far.
    """
    dfs = {table.relation.name: table.read() for table in warehouse.star}
    fact_table = schemas.FACT_TRANSACTIONS.name
    dfs[fact_table] = _select_facts_to_verify(dfs[fact_table], after)
    violation_expr = """CASE WHEN holders > 1 THEN 'unique ' || key
                     WHEN holders = 0 THEN 'reference to ' || key END"""
    results = (
        union_all(
            _get_key_occurrences(dfs[relation.name], relation)
            for relation in schemas.STAR_RELATIONS
        )
        .filter("value IS NOT NULL")
        .groupBy("key", "value")
        .agg(expr("count_if(holds) AS holders"))
        .groupBy(expr(f"{violation_expr} AS rule"))
        .agg(F.count("*"), expr(f"max(IF(key = '{fact_table}.fact_id', value, 0))"))
        .collect()
    )
    if violations := sorted(f"{rule}: {count}" for rule, count, _ in results if rule):
        raise ConstraintViolation("; ".join(violations))
    return max([after, *(last_id for _, _, last_id in results)])


def publish_marts(warehouse: Warehouse, fanout_totals: bool = False) -> None:
    """Verify the new facts, then rebuild the mart, the report views and the portfolio summary."""
    verified_labels = [
        label
        for label in warehouse.profile.labels()
        if label.startswith(_VERIFIED_PREFIX)
    ]
    watermark = max(
        (int(label.removeprefix(_VERIFIED_PREFIX)) for label in verified_labels),
        default=0,
    )
    label = f"{_VERIFIED_PREFIX}{verify_star_schema(warehouse, after=watermark)}"
    refresh_mart(warehouse, fanout_totals=fanout_totals, label=label)
    publish_reports(warehouse)
    store_portfolio(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each published relation, read via the catalog."""
    tables = (*warehouse.star, warehouse.profile, warehouse.portfolio)
    catalog_names = {table.relation.name: warehouse.name(table) for table in tables}
    catalog_names |= {
        report.name: warehouse.view_name(report.name) for report in REPORTS
    }

    def compute_totals(relation: str, name: str) -> DataFrame:
        column = CONTROL_COLUMNS.get(relation)
        control_total = (
            total(column) if column else lit(None).cast(schemas.MONEY_TOTAL_TYPE)
        )
        return warehouse.spark.table(name).agg(
            lit(relation).alias("relation"),
            expr("count(*) AS row_count"),
            control_total.alias("control_total"),
        )

    return union_all(
        compute_totals(relation, name) for relation, name in catalog_names.items()
    )


def build_warehouse(
    spark: SparkSession,
    source_dir: str | None,
    warehouse_dir: str,
    *,
    prefix: str = "",
    load_time: datetime | None = None,
    reset: bool = False,
    fanout_totals: bool = False,
) -> DataFrame:
    """Load the export in ``source_dir``, publish the marts and reports, and return control totals.

    Without ``source_dir``, rows are read from the warehouse's own source layer. The build is
    idempotent: a rerun only picks up new source rows, so it also recovers from an interrupted run.
    ``load_time`` is the timestamp for new rows and defaults to now.
    """
    warehouse = Warehouse(spark, warehouse_dir, prefix)
    load_time = load_time or datetime.now()
    if source_dir is not None:
        batch = SourceBatch.of_export(Bank(spark, source_dir), load_time)
    elif reset:
        raise ValueError("a reset would empty the source layer that this build reads")
    else:
        batch = SourceBatch.of_source_layer(warehouse, load_time)

    validate_source(batch)
    warehouse.create(reset)
    run_load(warehouse, batch)
    publish_marts(warehouse, fanout_totals)
    return compute_control_totals(warehouse)
