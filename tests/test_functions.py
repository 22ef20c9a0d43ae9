"""Test column expressions against expected values computed in plain Python."""

import random
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr

from riskmart.functions import clock, text
from riskmart.functions.money import rounded_quotient_sql
from riskmart.functions.risk import is_risky, trend_label, trend_score
from tests.support import records


def evaluate(spark, column, schema, rows):
    df = spark.createDataFrame(rows, schema).select(column.alias("result"))
    return [row["result"] for row in records(df)]


@pytest.mark.parametrize("places", [1, 2])
def test_quotient_avoids_double_rounding(spark, places):
    rng = random.Random(places)
    just_below_half = [
        (10000, 2000100),
        (10**17 - 1, 2 * 10**18),
        (-(10**17) + 1, 2 * 10**19),
    ]
    edge_cases = [(25, 100), (-25, 100), (25, -100), (1, 200), (10**30, 1), (7, 0)]
    random_cases = [
        (rng.randint(-(10**25), 10**25), rng.randint(1, 10**20)) for _ in range(200)
    ]
    pairs = just_below_half + edge_cases + random_cases

    def divide_half_up(numerator, denominator):
        if denominator == 0:
            return None
        scaled = Fraction(numerator, denominator) * 10**places
        return Fraction(
            int(abs(scaled) + Fraction(1, 2)) * (1 if scaled > 0 else -1), 10**places
        )

    actual = evaluate(
        spark,
        expr(rounded_quotient_sql("top", "bottom", places)),
        "top decimal(38,2), bottom decimal(28,2)",
        [
            (Decimal(f"{numerator}E-2"), Decimal(f"{denominator}E-2"))
            for numerator, denominator in pairs
        ],
    )
    assert actual == [divide_half_up(*pair) for pair in pairs]


def test_trend_labels(spark):
    rows = [(5, None), (5, 0), (0, 0), (6, 5), (5, 5), (0, 5), (-1, -2)]
    actual = evaluate(spark, trend_label("now", "before"), "now int, before int", rows)
    assert actual == ["NEW", "NEW", "NEW", "GROWTH", "STABLE", "DECLINE", "GROWTH"]


def test_only_flagged_clients_with_a_negative_score_are_risky(spark):
    labels = ["GROWTH", "STABLE", "DECLINE", "NEW", "other", None]
    rows = [(1, label) for label in labels] + [(0, "NEW")]
    schema = "has_anomaly_tx int, income_trend_label string"
    scores = evaluate(spark, trend_score("income_trend_label"), schema, rows)
    assert scores == [1, 0, -1, -2, None, None, -2]
    assert (
        evaluate(spark, is_risky(), schema, rows)
        == [False, False, True, True] + [False] * 3
    )


def test_wall_clock_timestamps_round_trip_through_instants(spark):
    for timestamp in (
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime.max,
    ):
        instant_df = spark.range(1).select(
            clock.as_instant(clock.time_literal_sql(timestamp)).alias("at")
        )
        assert records(instant_df.select(clock.as_wall_clock("at").alias("at"))) == [
            {"at": timestamp}
        ]


def test_months_before_clamps_to_last_day_of_shorter_month():
    assert clock.months_before(date(2024, 2, 29), 12) == date(2023, 2, 28)
    assert clock.months_before(datetime(2025, 1, 1, 5), 6) == datetime(2024, 7, 1, 5)


def test_verdict_uses_first_whole_word_yes_or_no(spark):
    # Synthetic review replies.
    cases = {
        "Да. Транзит.": ("YES", "Транзит."),
        "**НЕТ**, да и обороты ровные": ("NO", "да и обороты ровные"),
        "Итог:\nдА - крупные суммы": ("YES", "крупные суммы"),
        "Данные нетипичны, иногда": ("UNCLEAR", "Данные нетипичны, иногда"),
        "\N{MATHEMATICAL BOLD CAPITAL A}да 1нет2": ("NO", "2"),
        "слово " * 50_000 + "нет": ("NO", ""),
        None: ("UNCLEAR", None),
    }
    rows = [(reply,) for reply in cases]
    verdicts = evaluate(spark, text.verdict(), "reply string", rows)
    reasons = evaluate(spark, text.reason(), "reply string", rows)
    assert list(zip(verdicts, reasons)) == list(cases.values())


def test_normalize_nfc_skips_only_already_normalized_text(spark):
    texts = [base + chr(code_point) for base in "eи" for code_point in range(1, 0x2200)]
    actual = evaluate(
        spark,
        text.normalize_nfc("value"),
        "value string",
        [(t,) for t in [*texts, None]],
    )
    assert actual == [unicodedata.normalize("NFC", value) for value in texts] + [None]


def test_templates_ignore_case_numbers_and_whitespace(spark):
    rows = [("  СЧЁТ №15, без\tНДС ",), ("счёт 7 без ндс",), (None,), ("42",)]
    actual = evaluate(spark, text.template(), "description string", rows)
    assert actual == ["счёт без ндс", "счёт без ндс", "", ""]
