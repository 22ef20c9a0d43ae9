"""Unsupervised outlier scoring of payments against each client's history."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from riskmart.functions.risk import exceeds_mean
from riskmart.functions.text import template
from riskmart.operators.joins import skew_join
from riskmart.runtime import materialize, self_cleaning
from riskmart.sources.bank import CORE_COLUMNS

CATEGORICAL_FEATURES = ("time", "counterparty", "text")
OUTLIER_FEATURES = ("amount", *CATEGORICAL_FEATURES)

# Log amounts follow a Student's t-distribution per client. The variance has a prior of 1, weighted
# as this many payments, so that short histories do not produce extreme scores.
_DEGREES_OF_FREEDOM = 30
_PRIOR_PAYMENTS = 3

# Surprisal is quantized into bins of 0.1 nat for comparison.
_BINS_PER_NAT = 10


def _quantize_sql(nats: str) -> str:
    return f"CAST(({nats}) * {_BINS_PER_NAT} AS int)"


def _unpivot_categorical_features(payments: DataFrame) -> DataFrame:
    """Unpivot to one row per payment and feature, with its index (``habit``) and ``value``."""
    stack_args = ", ".join(
        f"{index}, {feature}_value"
        for index, feature in enumerate(CATEGORICAL_FEATURES)
    )
    return payments.selectExpr(
        "client_id",
        f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (habit, value)",
    )


def _compute_categorical_surprisal(payments: DataFrame) -> DataFrame:
    """Compute surprisal in nats per client, feature and value, relative to the client's mean.

    A value's probability is a leave-one-out estimate from the client's payments, interpolated with
    its global frequency. The more distinct values a client has, the more weight the global
    frequency gets (Witten-Bell smoothing), so a new buyer at a marketplace is not an outlier.
    """
    value_counts = materialize(
        _unpivot_categorical_features(payments)
        .groupBy("client_id", "habit", "value")
        .agg(F.expr("count(*) AS uses"))
    )
    client_keys = ["client_id", "habit"]
    value_keys = ["habit", "value"]
    client_counts = value_counts.groupBy(*client_keys).agg(
        F.expr("sum(uses) AS n"), F.expr("count(*) AS kinds")
    )
    global_frequencies = value_counts.groupBy(*value_keys).agg(
        F.expr(f"sum(uses) / {max(payments.count(), 1)} AS popularity")
    )
    with_frequencies = skew_join(
        value_counts, global_frequencies, value_keys, spread="client_id"
    )
    surprisals = materialize(
        skew_join(
            with_frequencies, client_counts, client_keys, spread="value"
        ).selectExpr(
            *value_counts.columns,
            "-ln((uses - 1 + kinds * popularity) / (n - 1 + kinds)) AS rarity",
        )
    )
    mean_surprisals = surprisals.groupBy(*client_keys).agg(
        F.expr("sum(uses * rarity) / sum(uses) AS usual")
    )
    return skew_join(
        surprisals, mean_surprisals, client_keys, spread="value"
    ).selectExpr("client_id", "habit", "value", "rarity - usual AS surprise")


def _calibrate_scores(
    scored: DataFrame, columns: list[str], in_steps: bool = False
) -> DataFrame:
    """Replace each surprisal with the negative log of its empirical upper-tail probability.

    This puts all features on one scale; otherwise counterparties would dominate because of their
    high cardinality. One histogram per column is collected to the driver. Surprisal is logarithmic,
    so each histogram has at most a few thousand bins. Inputs are in nats, unless ``in_steps``
    indicates that they are already quantized.
    """
    bin_exprs = {name: name if in_steps else _quantize_sql(name) for name in columns}
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in bin_exprs.items())
    binned = scored.selectExpr(f"stack({len(columns)}, {stack_args}) AS (name, step)")
    counts = {
        (name, bin_id): n
        for name, bin_id, n in binned.groupBy("name", "step").count().collect()
    }

    def calibrate(name: str) -> str:
        max_bin = max(
            (bin_id for column, bin_id in counts if column == name), default=0
        )
        histogram = [counts.get((name, bin_id), 0) for bin_id in range(max_bin + 1)]
        tail_counts = [max(count, 1) for count in accumulate(reversed(histogram))][::-1]
        nats = ", ".join(
            f"{math.log(tail_counts[0] / count)}D" for count in tail_counts
        )
        return f"array({nats})[{bin_exprs[name]}]"

    return scored.withColumns({name: F.expr(calibrate(name)) for name in columns})


@self_cleaning
def surprise_scores(
    facts: DataFrame, resolve: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return each payment's surprisal by amount, time of week, counterparty and text, and the sum.

    A surprisal of s means that one in e^s payments is at least as unusual for its client on that
    feature. ``main_reason`` is the highest-scoring feature, and ``caught_by_rule`` indicates
    whether the fixed anomaly rule also flags the payment.

    ``facts`` may be raw payments if ``resolve`` converts them to facts. It is called after the text
    columns are hashed, so that no text is shuffled.
    """
    hashed = facts.select(
        *(
            name
            for name in ("transaction_id", "client_id", *CORE_COLUMNS)
            if name in facts.columns
        ),
        F.expr(
            "IF(weekday(transaction_date) > 4, 8, 0) + nvl(hour(transaction_date) div 3, -1)"
        ).alias("time_value"),
        F.expr("xxhash64(transaction_type, counterparty_inn) AS counterparty_value"),
        xxhash64(template()).alias("text_value"),
    )
    payments = materialize(
        (resolve(hashed) if resolve else hashed).select(
            "transaction_id",
            "client_id",
            "amount",
            *(f"{feature}_value" for feature in CATEGORICAL_FEATURES),
        )
    )
    log_amount = "log1p(abs(amount))"
    amount_stats = payments.groupBy("client_id").agg(
        F.expr("count(*) AS client_payments"),
        F.expr("sum(amount) AS client_total"),
        F.expr(f"avg({log_amount}) AS usual_size"),
        F.expr(
            f"(var_pop({log_amount}) * count(*) + {_PRIOR_PAYMENTS}) / (count(*) + {_PRIOR_PAYMENTS})"
        ).alias("size_variance"),
    )

    rare_values = materialize(
        _compute_categorical_surprisal(payments)
        .withColumn("surprise", F.expr(_quantize_sql("surprise")))
        .filter("surprise > 0")
    )

    def left_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return skew_join(
            left, right, keys, "left", spread="transaction_id", keys_like=payments
        )

    # Each join replaces a hash with a small integer, so rows get narrower with every join.
    scored = payments
    for feature in ("text", "counterparty"):
        feature_scores = rare_values.filter(
            col("habit") == CATEGORICAL_FEATURES.index(feature)
        ).selectExpr(
            "client_id", f"value AS {feature}_value", f"surprise AS {feature}_surprise"
        )
        scored = left_join(
            scored, feature_scores, "client_id", f"{feature}_value"
        ).drop(f"{feature}_value")

    # There are only 16 time buckets, so join each client's rare ones as a map with its amount stats.
    time_scores = (
        rare_values.filter(col("habit") == CATEGORICAL_FEATURES.index("time"))
        .groupBy("client_id")
        .agg(F.expr("map_from_entries(collect_list(struct(value, surprise))) AS times"))
    )
    amount_surprisal = f"""{(_DEGREES_OF_FREEDOM + 1) / 2}D
        * log1p(power({log_amount} - usual_size, 2) / size_variance / {_DEGREES_OF_FREEDOM})"""
    client_stats = materialize(amount_stats.join(time_scores, "client_id", "left"))
    scored = left_join(scored, client_stats, "client_id").withColumns(
        {
            "amount_surprise": F.expr(_quantize_sql(amount_surprisal)),
            "time_surprise": F.expr("try_element_at(times, time_value)"),
        }
    )

    score_columns = [f"{feature}_surprise" for feature in OUTLIER_FEATURES]
    raw_scores = materialize(
        scored.fillna(0, score_columns).select(
            "transaction_id",
            "client_id",
            "amount",
            exceeds_mean("amount", "client_total", "client_payments").alias(
                "caught_by_rule"
            ),
            *score_columns,
        )
    )
    reasons = (
        f"struct({feature}_surprise AS nats, '{feature}' AS name)"
        for feature in OUTLIER_FEATURES
    )
    return _calibrate_scores(raw_scores, score_columns, in_steps=True).selectExpr(
        "*",
        f"{' + '.join(score_columns)} AS score",
        f"greatest({', '.join(reasons)}).name AS main_reason",
    )
