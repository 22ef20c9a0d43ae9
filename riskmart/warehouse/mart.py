"""The risk mart: one financial profile per client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    desc,
    expr,
    size,
    sort_array,
    when,
)

from riskmart.functions.money import as_total
from riskmart.functions.risk import ANOMALY_FACTOR
from riskmart.functions.text import phrase
from riskmart.operators.ordered import top_n_per_group
from riskmart.runtime import bounded_tasks
from riskmart.schemas import CLIENT_PROFILE
from riskmart.sources.bank import Bank
from riskmart.warehouse.layers import Warehouse
from riskmart.warehouse.star import Dimensions, preview_facts
from riskmart.warehouse.turnover import compute_client_metrics, monthly_turnover

KEYWORD_SEPARATOR = " | "

_ZERO_FILL_COLUMNS = (
    "last_month_income",
    "avg_income_3m",
    "total_income_all_time",
    "total_transactions",
    "has_anomaly_tx",
)


def build_keyword_lists(facts: DataFrame, client_key: str = "client_id") -> DataFrame:
    """Concatenate each client's distinct phrases into one string, sorted by code point.

    Partial aggregation deduplicates phrases before the shuffle, so the final task holds no more
    data than the string it returns. Use ``get_top_phrases`` for a bounded result.
    """
    phrases = sort_array(collect_set("phrase"))
    keywords = when(size(phrases) > 0, array_join(phrases, KEYWORD_SEPARATOR))
    return (
        facts.select(client_key, phrase().alias("phrase"))
        .groupBy(client_key)
        .agg(keywords.alias("transaction_keywords_sample"))
    )


def get_top_phrases(facts: DataFrame, n: int = 10) -> DataFrame:
    """Return each client's ``n`` most frequent phrases and total distinct phrase count."""
    counts = (
        facts.filter("description IS NOT NULL")
        .groupBy("client_id", phrase().alias("phrase"))
        .agg(expr("count(*) AS uses"))
    )
    top_n = top_n_per_group(
        counts, ["client_id"], [desc("uses"), "phrase"], n, "phrase_rank"
    )
    # Referencing `uses` keeps the same columns in both branches, so Spark reuses the shuffle.
    totals = counts.groupBy("client_id").agg(
        expr("count_if(uses > 0) AS distinct_phrases")
    )
    return top_n.join(totals, "client_id").select(
        "client_id", "phrase_rank", "phrase", "uses", "distinct_phrases"
    )


def with_client_metrics(
    clients: DataFrame,
    facts: DataFrame,
    client_key: str = "client_id",
    factor: int = ANOMALY_FACTOR,
) -> DataFrame:
    """Add ``compute_client_metrics`` output; clients without facts get zeros and no trend label."""
    metrics = compute_client_metrics(
        monthly_turnover(facts, client_key), client_key, factor
    )
    return clients.join(metrics, client_key, "left").withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in _ZERO_FILL_COLUMNS}
    )


def with_fanout_totals(profiles: DataFrame) -> DataFrame:
    """Add lifetime totals that reproduce the fan-out from joining monthly rows to facts.

    A mart that sums after that join counts each month once per fact, multiplying the true totals by
    the client's fact count. These columns support migration reconciliation without running the join.
    """
    decimal_count = "CAST(total_transactions AS decimal(19,0))"
    return profiles.withColumns(
        {
            "fanout_transactions": expr(
                f"CAST({decimal_count} * {decimal_count} AS decimal(38,0))"
            ),
            "fanout_income": as_total("total_income_all_time * total_transactions"),
        }
    )


def build_client_profiles(
    facts: DataFrame,
    dimensions: Dimensions,
    factor: int = ANOMALY_FACTOR,
    fanout_totals: bool = False,
) -> DataFrame:
    """Build client profiles from a star schema; ``fanout_totals`` selects the inflated totals."""
    payments = dimensions.describe(facts)
    profiles = with_client_metrics(
        dimensions.dim_client, payments, "client_sk", factor
    ).join(build_keyword_lists(payments, "client_sk"), "client_sk", "left")
    if fanout_totals:
        profiles = with_fanout_totals(profiles).withColumns(
            {
                "total_income_all_time": col("fanout_income"),
                "total_transactions": col("fanout_transactions"),
            }
        )
    return CLIENT_PROFILE.conform(profiles)


def refresh_mart(
    warehouse: Warehouse,
    factor: int = ANOMALY_FACTOR,
    fanout_totals: bool = False,
    label: str = "snapshot",
) -> DataFrame:
    """Rebuild the stored mart from the star schema and return it.

    Readers and views see the old mart until the new one is complete.
    """
    facts = warehouse.facts.read()
    profiles = build_client_profiles(
        facts, Dimensions.stored_in(warehouse), factor, fanout_totals
    )
    with bounded_tasks(warehouse.spark, facts):
        warehouse.profile.replace(profiles, label)
    warehouse.publish(warehouse.profile)
    return warehouse.profile.read()


def preview_profiles(bank: Bank) -> DataFrame:
    """Build client profiles directly from an export."""
    return build_client_profiles(
        preview_facts(bank, "description"), Dimensions.preview(bank)
    )


def build_scratch_mart(bank: Bank) -> Warehouse:
    """Build the mart for an export in a scratch warehouse, without storing the facts."""
    warehouse = Warehouse.scratch(bank.spark)
    warehouse.profile.replace(preview_profiles(bank))
    return warehouse


def find_profile_changes(old_profiles: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Return clients that are new to the mart or whose trend label or anomaly flag changed."""

    def select_with_prefix(profiles: DataFrame, prefix: str) -> DataFrame:
        return profiles.selectExpr(
            "client_id_nk",
            f"income_trend_label AS {prefix}_label",
            f"has_anomaly_tx AS {prefix}_flag",
            f"total_transactions AS {prefix}_transactions",
        )

    return (
        select_with_prefix(new_profiles, "new")
        .join(select_with_prefix(old_profiles, "old"), "client_id_nk", "left")
        .filter("NOT (old_label <=> new_label AND old_flag <=> new_flag)")
        .selectExpr(
            "client_id_nk",
            "IF(old_flag IS NULL, 'ADDED', 'CHANGED') AS change_kind",
            "old_label",
            "new_label",
            "old_flag",
            "new_flag",
            "old_transactions",
            "new_transactions",
        )
    )
