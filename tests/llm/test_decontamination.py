import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from riskmart.llm import decontamination
from riskmart.llm.decontamination import canonicalise, flag_contaminated
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
    table,
)
from tests.support import get_executed_plan, collect_tuples

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market with {3}. On the way back {4} takes a longer road that adds "
    "{5} {2}. How far does {6} walk in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", 5, "km", "Eva", "Tom", 2, "Tom")


def test_numbers_names_and_units_become_typed_placeholders(spark):
    docs = documents(spark, ["How did Émile save $1,200.50 in 3 Weeks? 三周"])
    assert " ".join(canonicalise(docs, "doc_id").first().template) == (
        "how did <name> save <unit> <number> in <number> <unit> 三 周"
    )


def test_multiword_names_and_spelled_out_numbers_become_single_placeholders(spark):
    text = "If Mary Ann O'Neil gives Jean-Luc twenty-five of her well-worn hats. Ten Danes ask Bo."
    row = canonicalise(documents(spark, [text]), "doc_id").first()
    assert " ".join(row.template) == (
        "if <name> gives <name> <number> of they well worn hats <number> <name> ask <name>"
    )
    assert row.words[1:5] == ["mary ann o'neil", "gives", "jean-luc", "twenty-five"]


def test_flags_variants_with_multiword_names_spelled_out_numbers_and_different_pronouns(
    spark,
):
    question = "{0} has {1} pears and gives {2} of {3} pears to {4}. How many does {5} have left?"
    cases = [
        (
            question.format(
                "Mary Ann", "forty-two", "six", "her", "Jean-Luc", "Mary Ann"
            ),
            True,
        ),
        (question.format("Eva", 9, 3, "her", "Tom Smith", "Eva"), True),
        (question.format("Mary Ann", 9, 3, "her", "Jean-Luc", "Mary Lou"), False),
        (
            question.format("Mary Ann", "many", "some", "the", "charity", "Mary Ann"),
            False,
        ),
    ]
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, question.format("Tom", 9, 3, "his", "Eva", "Tom"))],
    )
    flagged = flag_contaminated(
        documents(spark, [text for text, _ in cases]), benchmark
    )
    assert collect_tuples(flagged, "doc_id", "contaminated", "reparameterised") == [
        (doc_id, expected, expected) for doc_id, (_, expected) in enumerate(cases)
    ]


def test_flags_variants_of_items_with_many_numbers_and_units(spark):
    car_template = "A car travels {} {} in {} hours and {} {} in {} hours. What is its average speed?"
    walk_template = (
        "{0} walks {1} {2} in {3} hours. How many {2} does {0} walk in {4} hours?"
    )
    mean_template = "What is the mean of {}?"
    numbers = [str(n) for n in range(500)]
    items = [
        car_template.format(60, "km", 2, 90, "km", 3),
        walk_template.format("Tom", 5, "km", 2, 6),
        mean_template.format(", ".join(numbers[:12])),
    ]
    cases = [
        (car_template.format(80, "miles", 4, 50, "miles", 5), [0], 19),
        (walk_template.format("Eva", 9, "miles", 3, 7), [1], 16),
        (mean_template.format(", ".join(numbers[50:62])), [2], 17),
        (
            "A car travels 80 miles in 4 hours and 50 miles in 5 hours, they say.",
            [0],
            14,
        ),
        (car_template.format(80, "miles", 4, 50, "kg", 5), [], 0),
        (f"A table of {' '.join(numbers[100:])}", [], 0),
    ]
    docs = documents(spark, [text for text, _, _ in cases])
    flagged = flag_contaminated(docs, table(spark, BENCHMARK_SCHEMA, enumerate(items)))
    assert collect_tuples(
        flagged, "doc_id", "item_ids", "n_tokens", "reparameterised"
    ) == [
        (doc_id, item_ids, n_tokens, bool(item_ids))
        for doc_id, (_, item_ids, n_tokens) in enumerate(cases)
    ]


def test_matches_items_shorter_than_window_size(spark):
    generator = TextGenerator(4)
    items = [
        "Who wrote the novel Moby Dick?",
        "Who wrote Hamlet?",
        "What is the square root of 9?",
    ]
    cases = [
        (
            f"{generator.text(20)} who wrote the novel MOBY DICK {generator.text(20)}",
            [0],
        ),
        (items[0], [0]),
        ("Who wrote the novel Jane Eyre?", []),
        (f"{generator.text(20)}: Who wrote Hamlet? {generator.text(20)}", [1]),
        ("The man who wrote Hamlet was an actor too.", []),
        ("What is the square root of 144?", [2]),
        (ORIGINAL_QUESTION, [3]),
    ]
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate([*items, ORIGINAL_QUESTION]))
    flagged = flag_contaminated(
        documents(spark, [text for text, _ in cases]), benchmark
    )
    assert collect_tuples(flagged, "doc_id", "item_ids") == [
        (doc_id, item_ids) for doc_id, (_, item_ids) in enumerate(cases)
    ]


def test_flags_verbatim_excerpt_despite_inconsistent_ending(spark):
    docs = documents(
        spark, [QUESTION_TEMPLATE.format("Tom", 5, "km", "Eva", "Tom", 2, "Omar")]
    )
    flagged = flag_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, ORIGINAL_QUESTION)])
    )
    assert collect_tuples(flagged, "contaminated", "n_tokens", "reparameterised") == [
        (True, 25, False)
    ]


@pytest.mark.parametrize(
    "broadcast_limit", [40_000, decontamination.MAX_BROADCAST_WINDOWS]
)
def test_flags_copies_and_consistent_variants(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    generator = TextGenerator(1)
    cases = [
        (f"{generator.text(100_000)} {ORIGINAL_QUESTION}", True, False),
        (ORIGINAL_QUESTION.upper().replace(" ", "!! "), True, False),
        (ORIGINAL_QUESTION.lower().replace(" ", "\n"), True, False),
        (
            QUESTION_TEMPLATE.format("Aisha", 12.5, "miles", "Li", "Aisha", 7, "Aisha"),
            True,
            True,
        ),
        (
            QUESTION_TEMPLATE.format("Aisha", 12, "miles", "Li", "Omar", 7, "Ben"),
            False,
            False,
        ),
        (
            QUESTION_TEMPLATE.format("Li", 12, "miles", "Li", "Li", 7, "Li"),
            False,
            False,
        ),
        (
            "Tom walks 5 km to the market with Eva, who sells cheese there.",
            False,
            False,
        ),
        ("Red Green Blue Pink Grey Black White Brown Teal", False, False),
        (None, False, False),
        ("", False, False),
    ]
    items = [
        (7, ORIGINAL_QUESTION),
        (9, ORIGINAL_QUESTION),
        (1, "Oslo Rome Bern Riga Kyiv Baku Lima Doha Apia"),
    ]
    items += [(2, None), (3, ""), (4, "to the market"), (5, generator.text(30_000))]
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    flagged = flag_contaminated(
        documents(spark, [text for text, _, _ in cases]), benchmark
    )
    assert collect_tuples(
        flagged, "doc_id", "contaminated", "reparameterised", "item_ids"
    ) == [
        (doc_id, is_match, is_variant, [7] * is_match)
        for doc_id, (_, is_match, is_variant) in enumerate(cases)
    ]
    assert not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop", get_executed_plan(flagged)
    )


def test_flags_excerpts_of_at_least_thirteen_words_or_a_whole_item(spark):
    generator = TextGenerator(2)
    items = [generator.words(generator.randint(8, 30)) for _ in range(200)]
    excerpts = [
        words[generator.choice([0, 0, 3]) :][: generator.randint(8, 18)]
        for words in items
    ]
    texts = [
        " ".join([*generator.words(5), *excerpt, *generator.words(5)])
        for excerpt in excerpts
    ]
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    assert collect_tuples(
        flag_contaminated(documents(spark, texts), benchmark), "doc_id", "n_tokens"
    ) == [
        (doc_id, len(excerpt) * (len(excerpt) >= min(13, len(words))))
        for doc_id, (words, excerpt) in enumerate(zip(items, excerpts))
    ]


def test_skewed_item_is_balanced_across_partitions_without_python_udfs(
    spark, monkeypatch, no_broadcast, many_slices
):
    plans = []
    original_materialize = decontamination.materialize

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", record_plan_and_materialize)
    item = TextGenerator(3).text(8)
    docs = spark.range(30_000).select(
        col("id").alias("doc_id"), lit(item).alias("text")
    )
    index = original_materialize(
        decontamination._build_benchmark_index(
            table(spark, BENCHMARK_SCHEMA, [(1, item)]), 8, 5
        )
    )
    aligned = decontamination._align_tokens(docs, index, 8)
    partition_sizes = [
        size
        for (size,) in collect_tuples(
            aligned.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 30_000 * 2 * 8 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )
    assert plans and not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, ORIGINAL_QUESTION), (1, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION)],
    )
    benchmark = table(spark, BENCHMARK_SCHEMA, [(None, ORIGINAL_QUESTION)])
    flagged = collect_tuples(
        flag_contaminated(docs, benchmark), "doc_id", "contaminated", "item_ids"
    )
    assert flagged == [(1, True, []), (1, True, []), (None, False, [])]
    assert (
        flag_contaminated(docs, table(spark, BENCHMARK_SCHEMA, []))
        .where("contaminated")
        .isEmpty()
    )
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()
