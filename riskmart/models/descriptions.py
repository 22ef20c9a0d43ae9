"""Direction classification and topic clustering of payment descriptions.

Descriptions repeat a limited set of templates with varying numbers. Both models therefore train on
distinct templates weighted by frequency, which is equivalent to training on every payment.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, get, lit, split

from riskmart.functions.clock import time_literal_sql
from riskmart.functions.money import total
from riskmart.functions.text import normalize_nfc, template
from riskmart.operators.joins import skew_join
from riskmart.operators.ordered import top_n_per_group
from riskmart.runtime import materialize, self_cleaning
from riskmart.sources.bank import HAS_KNOWN_TYPE

_NUM_HASH_FEATURES = 2**16

_TOPIC_DIMENSIONS = 2**14
NUM_LABEL_WORDS = 3
_INIT_SAMPLE_SIZE = 20_000

# A description states its purpose first and the goods or documents after it, so the leading words
# get these weights; all later words have weight 1.
_LEADING_WORD_WEIGHTS = (4, 4, 2)

# Short words are mostly prepositions and tax notes, so words of at least this length are upweighted
# by this factor. Short words still determine the topic when a description has no longer ones.
_FULL_WORD_LENGTH, _FULL_WORD_WEIGHT = 4, 4

# Clusters whose centroids are at least this similar are near-duplicates and merge into one topic.
_MERGE_COSINE_THRESHOLD = 0.75


@self_cleaning
def direction_scores(payments: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each payment's income probability, training on labelled rows before ``cutoff``."""
    dataset = materialize(
        payments.select(
            "transaction_id",
            expr(f"""IF({HAS_KNOWN_TYPE},
                       IF(transaction_date < {time_literal_sql(cutoff)}, 'TRAIN', 'TEST'),
                       'UNTYPED')""").alias("split"),
            "transaction_type",
            template().alias("template"),
        )
    )
    training_set = materialize(
        dataset.filter("split = 'TRAIN'")
        .groupBy(
            "template", expr("CAST(transaction_type = 'INCOME' AS double) AS label")
        )
        .agg(expr("count(*) AS uses"))
    )

    def featurize(df: DataFrame) -> DataFrame:
        hasher = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        )
        return hasher.transform(df.withColumn("words", split("template", " ")))

    min_label, max_label = training_set.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        scored = dataset.withColumn(
            "income_score", lit(0.5 if min_label is None else min_label)
        )
    else:
        estimator = LogisticRegression(
            weightCol="uses", regParam=1e-4, standardization=False, maxIter=20
        )
        predictions = estimator.fit(featurize(training_set)).transform(
            featurize(dataset)
        )
        scored = predictions.withColumn(
            "income_score", vector_to_array(col("probability"))[1]
        )
    return scored.selectExpr(
        "transaction_id",
        "split",
        "transaction_type",
        "income_score",
        "IF(income_score >= 0.5, 'INCOME', 'OUTCOME') AS predicted_type",
    )


def _merge_similar_clusters(centroids: np.ndarray) -> list[int]:
    """Map each unit-length centroid to the first similar group, or to its own index if none."""
    groups: list[int] = []
    for index, centroid in enumerate(centroids):
        similar_groups = (
            group
            for group in groups
            if centroids[group] @ centroid >= _MERGE_COSINE_THRESHOLD
        )
        groups.append(next(similar_groups, index))
    return groups


def _build_topic_labels(clustered: DataFrame) -> dict[int, str]:
    """Label each ``group`` with its top ``words``, by total weight across its payments."""
    weights = (
        clustered.selectExpr("group", "explode(words) AS word", "uses")
        .groupBy("group", "word")
        .agg(expr("sum(uses) AS weight"))
    )
    top_words = top_n_per_group(
        weights, ["group"], [desc("weight"), "word"], NUM_LABEL_WORDS, "rank"
    )
    words_by_group = defaultdict(list)
    for row in sorted(top_words.collect(), key=lambda row: row.rank):
        words_by_group[row.group].append(row)
    return {
        group: " ".join(row.word for row in rows if 3 * row.weight > rows[0].weight)
        for group, rows in words_by_group.items()
    }


def assign_template_topics(
    templates: DataFrame, max_topics: int, seed: int
) -> DataFrame:
    """Assign a ``topic_id`` and ``topic_label`` to each non-empty ``(template, uses)`` row.

    Templates are clustered by cosine distance on hashed words, so vocabulary size is not a limit.
    A description states one purpose in a few words, which suits hard clustering better than a
    mixture model. Only the centroids and label words are collected to the driver.
    """
    position_weight = f"coalesce(get(array{_LEADING_WORD_WEIGHTS}, place), 1)"
    length_weight = f"IF(length(word) < {_FULL_WORD_LENGTH}, 1, {_FULL_WORD_WEIGHT})"
    repeat_expr = f"array_repeat(word, {position_weight} * {length_weight})"
    words_expr = f"flatten(transform(array_distinct(split(text, ' ')), (word, place) -> {repeat_expr}))"
    texts = materialize(
        templates.filter("template != ''").withColumn("text", normalize_nfc("template"))
    )
    if texts.isEmpty():
        return texts.selectExpr("template", "0 AS topic_id", "'' AS topic_label")
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_TOPIC_DIMENSIONS
    )
    featurized = hasher.transform(texts.withColumn("words", expr(words_expr)))

    # Spark ignores weights when initializing centroids, so frequent templates are replicated
    # into several rows with the same total weight.
    total_count = texts.agg(F.sum("uses")).scalar()
    replicated = featurized.withColumn(
        "copies", ceil(col("uses") / total_count * _INIT_SAMPLE_SIZE).cast("int")
    ).selectExpr("features", "explode(array_repeat(uses / copies, copies)) AS weight")
    estimator = KMeans(
        k=max_topics, distanceMeasure="cosine", weightCol="weight", seed=seed
    )
    model = estimator.fit(replicated)

    groups = _merge_similar_clusters(np.array(model.clusterCenters()))
    clustered = model.transform(featurized).withColumn(
        "group", get(lit(groups), "prediction")
    )
    labels = _build_topic_labels(clustered)
    topics = sorted(set(labels.values()))
    topic_ids = [
        topics.index(labels[group]) if group in labels else None for group in groups
    ]
    topic_id = get(lit(topic_ids), "prediction")
    return clustered.select(
        "template",
        topic_id.alias("topic_id"),
        get(lit(topics), topic_id).alias("topic_label"),
    )


@self_cleaning
def purpose_mix(facts: DataFrame, max_topics: int = 64, seed: int = 42) -> DataFrame:
    """Return the payment count, turnover and share of payments per client and discovered topic.

    Payments whose description has no words are counted under a null topic.
    """
    usage = materialize(
        facts.groupBy("client_id", template().alias("template")).agg(
            expr("count(*) AS uses"), expr("sum(abs(amount)) AS turnover")
        )
    )
    templates = usage.groupBy("template").agg(expr("sum(uses) AS uses"))
    template_topics = assign_template_topics(templates, max_topics, seed)
    return (
        skew_join(usage, template_topics, "template", "left", spread="client_id")
        .groupBy("client_id", "topic_id", "topic_label")
        .agg(expr("sum(uses) AS payments"), total("turnover").alias("turnover"))
        .withColumn(
            "share", expr("payments / sum(payments) OVER (PARTITION BY client_id)")
        )
    )
