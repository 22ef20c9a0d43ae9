"""Document-level quality rules, and host classification based on their failure rates.

Hosts with a high failure rate have all their documents dropped, while hosts with a very low rate
are exempt from the soft rules. Raw failure rates are noisy for small hosts, so each rate is shrunk
towards a beta prior that is fitted to all hosts (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, size, when

from riskmart.llm.arrays import flatten_bytes
from riskmart.llm.jobs import Columns, map_batches
from riskmart.llm.words import TokenizedBatch, split_words, encode_tuples
from riskmart.operators.joins import skew_join
from riskmart.runtime import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Minimum and maximum prior strength, as an equivalent number of documents. The upper bound keeps
# a single bad host detectable even when all other hosts have similar rates.
PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules, the three soft rules and host classification."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 10)
    trusted_below: float = 0.05
    blocked_above: float = 0.5

    def base(self) -> dict[str, Column]:
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def soft(self) -> dict[str, Column]:
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return {
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "dup_lines": col("n_dup_lines") > self.max_dup_line_share * col("n_lines"),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    last_offset = REPEAT_WINDOW - 1
    (starts,) = np.nonzero(words.rows[:-last_offset] == words.rows[last_offset:])
    codes = encode_tuples(
        [words.rows[starts], *(words.ids[starts + k] for k in range(last_offset + 1))]
    )
    order = np.argsort(codes)
    (duplicates,) = np.nonzero(np.diff(codes[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.zeros(len(words.ids), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.rows[covered], minlength=len(words.counts))


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _measure_batch(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].fill_null("")
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    data, offsets = flatten_bytes(texts)
    (symbol_positions,) = np.nonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    n_lines, n_dup_lines = zip(*map(_count_lines, texts.cast(pa.binary()).to_pylist()))
    return {
        "doc_id": batch["doc_id"],
        "host": batch["host"],
        "n_words": words.counts,
        "word_chars": np.bincount(words.rows, word_lengths, len(texts)).astype(
            np.int64
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
    }


def measure_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Compute the quality metrics for each row of ``doc_id``, ``text`` and ``host``.

    ``word_chars`` counts code points in words, ``n_symbols`` the ``SYMBOLS``, ``n_lines`` non-blank
    lines, ``n_dup_lines`` duplicates of an earlier line, and ``n_repeat_words`` the words covered
    by a repeated trigram. All are 0 for a null or empty text.
    """
    return map_batches(
        docs.select(
            col("doc_id").cast("long"), docs[host].cast("string").alias("host"), "text"
        ),
        _measure_batch,
        "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_lines long,"
        " n_dup_lines long, n_repeat_words long",
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates and return its mean and strength (alpha + beta).

    Uses the method of moments for the beta-binomial model: variance in ``failures`` per
    ``documents`` beyond sampling noise is attributed to true differences between hosts.
    """
    n_hosts, n_docs, n_failures, squared_sizes, squared_failures = (
        host_stats.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(documents, 2))",
            "sum(pow(failures, 2) / documents)",
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH
    if not n_failures or n_failures == n_docs:
        return float(bool(n_failures)), max_strength
    mean = n_failures / n_docs
    overdispersion = (squared_failures - n_failures * mean) / (mean * (1 - mean)) - (
        n_hosts - 1
    )
    if n_hosts == 1 or overdispersion <= 0:
        return mean, max_strength
    max_overdispersion = n_docs - squared_sizes / n_docs - (n_hosts - 1)
    return mean, min(
        max(max_overdispersion / overdispersion - 1, min_strength), max_strength
    )


def classify_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, the smoothed ``host_rate`` and ``host_verdict`` per host.

    ``rule_results`` has one row per document with its ``host`` and its list of ``failed_rules``.
    """
    host_stats = materialize(
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            expr("count(*) AS documents"),
            expr("count(get(failed_rules, 0)) AS failures"),
        )
    )
    mean, strength = fit_beta_prior(host_stats)
    rate = (col("failures") + mean * strength) / (col("documents") + strength)
    verdict = (
        when(rate > rules.blocked_above, "blocked")
        .when(rate < rules.trusted_below, "trusted")
        .otherwise("ordinary")
    )
    return host_stats.withColumns({"host_rate": rate, "host_verdict": verdict})


def _get_failed_rule_names(rules: dict[str, Column]) -> Column:
    return array_compact(array(*(when(failed, name) for name, failed in rules.items())))


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return document metrics with ``failed_rules``, ``base_failed``, ``host_verdict``, ``kept``.

    A document that fails a base rule is always rejected; a null or empty text is too short. Other
    documents are rejected on blocked hosts, kept on trusted hosts, and kept on ordinary hosts if
    they pass the soft rules. A document with a null host has no rate or verdict and must pass all
    rules. Every row is evaluated and counted, including duplicates and rows with a null id. A value
    exactly at a rule's threshold passes. The texts are read once and never shuffled.
    """
    rule_results = materialize(measure_documents(docs, host)).withColumns(
        {
            "failed_rules": _get_failed_rule_names(rules.base() | rules.soft()),
            "base_failed": size(_get_failed_rule_names(rules.base())) > 0,
        }
    )
    host_condition = """CASE host_verdict WHEN 'blocked' THEN false WHEN 'trusted' THEN true
                 ELSE size(failed_rules) = 0 END"""
    with_verdicts = skew_join(
        rule_results,
        classify_hosts(rule_results, rules),
        "host",
        "left",
        spread="doc_id",
    )
    return with_verdicts.selectExpr(
        *rule_results.columns,
        "host_rate",
        "host_verdict",
        f"NOT base_failed AND {host_condition} AS kept",
    )
