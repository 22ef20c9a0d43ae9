import numpy as np
import pytest

import corpus_pipeline
from riskmart.llm.queries import load_multilingual_tokenizer
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.support import collect_tuples

BENCHMARK_ITEM = TextGenerator(0).text(20)


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_applies_all_stages_and_preserves_clean_documents(spark, folder):
    generator = TextGenerator(1)
    clean, original, passage, first, second = (
        generator.text(size) for size in (9000, 200, 51, 90, 90)
    )
    texts = [
        *(clean, original, original, generator.edited(original, 2)),
        *(f"{first} ({passage})", f"[{passage}] {second}"),
        *(f"{generator.text(60)} {BENCHMARK_ITEM}", "too short", "buy now " * 40, None),
    ]
    table(spark, DOCUMENTS_SCHEMA, enumerate(texts)).write.parquet(
        f"{folder}/documents.parquet"
    )
    tokenizer = load_multilingual_tokenizer()
    assert {
        doc_id: tokenizer.decode(np.array(row["ids"])).decode()
        for doc_id, row in collect_by_id(corpus_pipeline.run(spark, folder)).items()
    } == {0: clean, 1: original, 4: f"{first} ()", 5: f"[] {second}"}


def test_removes_repeated_passages_of_at_least_fifty_short_words(spark, folder):
    generator = TextGenerator(3)
    passage, short_passage, unique_passage = (
        " ".join(generator.choices("abcdéfgh", k=n)) for n in (50, 49, 60)
    )
    first = generator.text(30)
    second = generator.text(30)
    unchanged = [f"x {short_passage}", f"{short_passage} y", unique_passage]
    texts = [f"{first} ({passage})", f"[{passage}] {second}", *unchanged]
    docs_df = table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
    expected = [f"{first} ()", f"[] {second}", *unchanged]
    assert collect_tuples(deduplicated_df, "doc_id", "text") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [1, 2, 2]),
        ("ngram_jaccard_join", [1, 2, 3, 4]),
        ("suffix_array_dedup", [1]),
        ("benchmark_decontamination", [1, 2, 2, 3, 4]),
        ("byte_level_bpe", [1, 2, 2, 3, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    generator = TextGenerator(2)
    stage = dict(corpus_pipeline.STAGES)[name]
    unique_text, duplicate_text, null_id_text = (generator.text(60) for _ in range(3))
    rows = [
        (1, unique_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, None),
        (4, ""),
        (None, null_id_text),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    result_df = stage(spark, docs_df, folder)
    assert [doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")] == kept
    assert name == "byte_level_bpe" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, table(spark, DOCUMENTS_SCHEMA, []), folder).isEmpty()
