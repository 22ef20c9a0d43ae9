"""Classify URLs with an allow/block list, falling back to association rules mined from labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

from riskmart.operators.joins import skew_join
from riskmart.operators.rows import union_all
from riskmart.runtime import materialize, scratch_scope, get_shuffle_partitions

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_SCHEMA = "items array<string>, confidence double, support long"


def _part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group_idx)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lowercase words, prefixed by component, e.g. ``host:casino``."""

    def tokenize_part(part_name: str, group_idx: int) -> Column:
        words = regexp_extract_all(lower(_part(url, group_idx)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def apply_url_list(pages: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` per distinct ``page_id`` and ``url``.

    ``url_list`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path; a null path is treated as empty. The
    longest rule takes precedence, with ties broken by longer host, then in favour of ``block``.
    Rule and verdict are null if no rule matches.
    """
    rules = url_list.dropna(subset=["host", "verdict"]).select(
        translate("host", _UPPER, _UPPER.lower()).alias("domain"),
        expr("coalesce(path, '') AS prefix"),
        "verdict",
    )
    max_depth = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    domains = pages.select(
        "page_id",
        "url",
        translate(_part(col("url"), 1), _UPPER, _UPPER.lower()).alias("host"),
        _part(col("url"), 2).alias("path"),
        expr(f"explode(sequence(1, {max_depth})) AS labels"),
    ).withColumn("domain", expr("substring_index(host, '.', -labels)"))
    rank_expr = "struct(length(domain || prefix), length(domain), verdict, domain || prefix AS rule)"
    return (
        skew_join(domains, rules, "domain", "left", spread="page_id")
        .groupBy("page_id", "url", "host", "path")
        .agg(expr(f"max({rank_expr}) FILTER (WHERE startswith(path, prefix)) AS best"))
        .select("page_id", "url", "host", "path", "best.rule", "best.verdict")
    )


def _match_itemsets(df: DataFrame, itemsets: DataFrame, salt_expr: str) -> DataFrame:
    """Left join rows to candidate itemsets, setting ``fits`` if ``tokens`` contains all ``items``.

    Uses an inverted index keyed only on each itemset's first item, which is its rarest, so common
    tokens produce few candidates and no match is duplicated.
    """
    postings = df.withColumn("token", explode_outer("tokens"))
    index = itemsets.withColumn("token", col("items")[0])
    return skew_join(postings, index, "token", "left", spread=salt_expr).withColumn(
        "fits", expr("size(array_except(items, tokens)) = 0")
    )


def _count_by_class(df: DataFrame, key: str, *extra_aggs: str) -> DataFrame:
    agg_exprs = ("count_if(blocked) AS support", "count(*) AS urls", *extra_aggs)
    return df.groupBy(key).agg(*map(expr, agg_exprs))


def _find_frequent_items(postings: DataFrame, min_count: int) -> DataFrame:
    """Collapse frequent tokens that occur in exactly the same URLs (``twins``) into one ``item``.

    URL sets are compared by 128-bit digest. Items sort by ascending frequency.
    """
    digest_expr = (
        "struct(bit_xor(xxhash64(1, url)), bit_xor(xxhash64(2, url))) AS digest"
    )
    return (
        _count_by_class(postings, "token", digest_expr)
        .filter(f"support >= {min_count}")
        .groupBy("support", "urls", "digest")
        .agg(expr("collect_list(struct(urls, token)) AS twins"))
        .selectExpr("array_min(twins) AS item", "twins", "support", "urls")
    )


def _expand_rules(rules: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' equivalent tokens (``twins``)."""
    rule_items = rules.withColumn("item", explode("items"))
    expanded = (
        skew_join(
            rule_items, frequent_items.select("item", "twins"), "item", spread="items"
        )
        .groupBy("items", "support", "urls")
        .agg(expr("collect_list(twins) AS choices"))
        .withColumn("items", F.slice("items", 1, 0))
    )
    for item_idx in range(rules.selectExpr("max(size(items))").first()[0] or 0):
        exploded = expanded.withColumn("twin", explode_outer(get("choices", item_idx)))
        expanded = exploded.withColumn("items", expr("array_append(items, twin)"))
    return expanded.selectExpr(
        "sort_array(array_compact(items)).token AS items",
        "support / urls AS confidence",
        "support",
    )


@dataclass(frozen=True)
class RuleMiner:
    """Mines association rules that predict blocked URLs from their tokens.

    A rule must match at least a ``min_support`` fraction of the blocked URLs and at least
    ``min_urls`` of them. At least ``min_confidence`` of the labelled URLs it matches must be
    blocked. FP-growth enumerates up to 2**n itemsets for a basket of n tokens, so baskets larger
    than ``short_basket`` use a level-wise search with early pruning. That cutoff does not affect
    which rules are found.
    """

    min_support: float = 0.005
    min_urls: int = 10
    min_confidence: float = 0.9
    short_basket: int = 8

    def _confident(self) -> Column:
        return expr("support / urls") >= self.min_confidence

    def _in_short_baskets(
        self, baskets: DataFrame, min_count: int
    ) -> Iterator[DataFrame]:
        """Yield itemsets that are frequent in the short baskets, counted over all baskets."""
        short_baskets = baskets.filter(
            f"blocked AND size(tokens) <= {self.short_basket}"
        )
        if (basket_count := short_baskets.count()) < min_count:
            return
        num_partitions = get_shuffle_partitions(baskets.sparkSession)
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / basket_count, numPartitions=num_partitions
        )
        frequent_itemsets = fp_growth.fit(
            short_baskets.selectExpr("tokens AS items")
        ).freqItemsets
        itemsets = frequent_itemsets.filter("size(items) > 1").selectExpr(
            "sort_array(items) AS items"
        )
        yield _count_by_class(
            _match_itemsets(baskets, materialize(itemsets), "url").filter("fits"),
            "items",
        )

    def _in_long_baskets(
        self, baskets: DataFrame, singletons: DataFrame, min_count: int
    ) -> Iterator[DataFrame]:
        """Yield frequent itemsets in any long basket, level by level, counted over all baskets.

        An itemset is pruned if a subset is already a rule, or if one of its items excludes no
        additional allowed URL. In either case, no rule containing it could be minimal.
        """
        is_long_expr = f"blocked AND size(tokens) > {self.short_basket}"
        if baskets.filter(is_long_expr).isEmpty():
            return
        extensions_expr = (
            "explode(filter(tokens, item -> item > element_at(items, -1))) AS item"
        )
        subsets_expr = (
            "explode(transform(items, item -> array_remove(items, item))) AS part"
        )
        frontier = singletons
        while not frontier.isEmpty():
            candidates = (
                _match_itemsets(baskets, frontier.select("items"), "url")
                .filter("fits")
                .selectExpr(
                    "blocked", f"{is_long_expr} AS in_long", "items", extensions_expr
                )
                .withColumn("items", expr("array_append(items, item)"))
            )
            candidate_counts = materialize(
                _count_by_class(candidates, "items", "bool_or(in_long) AS in_long")
                .filter(f"in_long AND support >= {min_count}")
                .selectExpr("items", "support", "urls", subsets_expr)
            )
            subset_counts = frontier.selectExpr(
                "items AS part", "urls - support AS allowed"
            )
            level_itemsets = materialize(
                skew_join(candidate_counts, subset_counts, "part", spread="items")
                .groupBy("items", "support", "urls")
                .agg(expr("count_if(urls - support < allowed) AS needed"))
                .filter("needed = size(items)")
                .drop("needed")
            )
            yield level_itemsets
            frontier = level_itemsets.filter(~self._confident())

    def mine(self, labelled_urls: DataFrame) -> DataFrame:
        """Mine rules (``items``, ``confidence``, ``support``) from ``url`` and ``blocked`` rows.

        Rules that are supersets of another rule are dropped. Rows with nulls are ignored. Repeated
        URLs are deduplicated by majority vote, with ties treated as allowed.
        """
        spark = labelled_urls.sparkSession
        with scratch_scope(spark) as persist_result:
            examples = materialize(
                labelled_urls.select("url", "blocked")
                .dropna()
                .groupBy("url")
                .agg(expr("2 * count_if(blocked) > count(*) AS blocked"))
                .withColumn("tokens", tokenize_url(col("url")))
            )
            blocked_count, allowed_count = examples.selectExpr(
                "count_if(blocked)", "count_if(NOT blocked)"
            ).first()
            min_count = max(self.min_urls, ceil(self.min_support * blocked_count), 1)
            if blocked_count < min_count:
                return persist_result(spark.createDataFrame([], _RULE_SCHEMA))
            postings = examples.selectExpr("url", "blocked", "explode(tokens) AS token")
            frequent_items = materialize(_find_frequent_items(postings, min_count))
            # Multi-item rules never need a token that is itself a rule or is in every allowed URL.
            candidate_items = frequent_items.filter(~self._confident()).filter(
                f"urls - support < {allowed_count}"
            )
            baskets = materialize(
                skew_join(
                    postings,
                    candidate_items.select("item", "item.token"),
                    "token",
                    spread="url",
                )
                .groupBy("url", "blocked")
                .agg(expr("sort_array(collect_list(item)) AS tokens"))
            )
            singleton_exprs = ("array(item) AS items", "support", "urls")
            itemsets = [
                frequent_items.selectExpr(*singleton_exprs),
                *self._in_short_baskets(baskets, min_count),
                *self._in_long_baskets(
                    baskets, candidate_items.selectExpr(*singleton_exprs), min_count
                ),
            ]
            rules = materialize(
                union_all(itemsets).filter(self._confident()).distinct()
            )
            redundant_rules = _match_itemsets(
                rules.selectExpr("items AS tokens"), rules, "tokens"
            ).filter("fits AND size(items) < size(tokens)")
            minimal_rules = rules.join(
                redundant_rules.selectExpr("tokens AS items"), "items", "left_anti"
            )
            return persist_result(
                _expand_rules(materialize(minimal_rules), frequent_items)
            )


def classify_urls(
    pages: DataFrame, url_list: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Run ``apply_url_list`` and add the best matching ``mined_rule`` and its ``confidence``.

    Mined rules are ranked by confidence. A matching list rule determines the verdict; otherwise a
    URL is blocked if any mined rule matches and allowed if none does. A null URL or one without
    "://" has an empty host and path. Rows are deduplicated on ``page_id`` and ``url``.
    """
    list_verdicts = apply_url_list(pages, url_list)
    rank_expr = "struct(confidence, support, items)"
    return (
        _match_itemsets(
            list_verdicts.withColumn("tokens", tokenize_url(col("url"))),
            mined_rules,
            "page_id",
        )
        .groupBy(*list_verdicts.columns)
        .agg(expr(f"max({rank_expr}) FILTER (WHERE fits) AS best"))
        .selectExpr(
            "* EXCEPT (verdict, best)",
            "coalesce(verdict, IF(best IS NULL, 'allow', 'block')) AS verdict",
            "array_join(best.items, ' ') AS mined_rule",
            "best.confidence",
        )
    )
