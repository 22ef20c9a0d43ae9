from riskmart.llm.queries import sentence_span_dedup
from riskmart.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from tests.llm.corpus import DOCUMENTS_SCHEMA, TextGenerator, documents, table
from tests.support import collect_tuples


def get_deduplicated_texts(spark, texts, *rule):
    result_df = remove_repeated_sentences(documents(spark, texts), *rule)
    return [text for _, text in collect_tuples(result_df, "doc_id", "text")]


def test_three_sentence_spans_match_brute_force(spark, no_broadcast):
    generator = TextGenerator(1)
    sentence_pool = [f"{sentence} " for sentence in generator.sentences(14)]
    corpus = [
        generator.choices(sentence_pool, k=generator.randint(0, 25)) for _ in range(80)
    ]
    corpus.append(
        [f"{sentence} " for sentence in generator.sentences(20_000)]
        + sentence_pool[:1] * 5
    )
    seen, expected = set(), []
    for sentences in corpus:
        removed_indices = set()
        for i, span in enumerate(zip(sentences, sentences[1:], sentences[2:])):
            removed_indices.update(range(i, i + 3) if span in seen else ())
            seen.add(span)
        expected.append(
            "".join(
                text for i, text in enumerate(sentences) if i not in removed_indices
            )
        )
    assert (
        get_deduplicated_texts(
            spark, ["".join(sentences) for sentences in corpus], SpanRule(3)
        )
        == expected
    )


def test_dedup_ignores_case_and_whitespace_and_keeps_short_phrases(spark):
    generator = TextGenerator(2)
    passage, (long_sentence,), unique = (
        generator.sentences(4),
        generator.sentences(1, 55),
        generator.sentences(6),
    )
    chinese = "".join(f"{'字' * size}。" for size in (20, 21, 22))
    texts = [
        f"{unique[0]} {' '.join(passage)} Yes. No. Why? {unique[1]} {long_sentence} {chinese}",
        f"{unique[2]}\n"
        + "\n\n".join(passage).replace("a", "A").replace(" ", "  ")
        + f"\n{unique[3]}",
        f"{unique[4]} Yes. No. Why? {unique[5]}",
        f"Quote! {long_sentence} End.",
        chinese,
    ]
    assert get_deduplicated_texts(spark, texts) == [
        texts[0],
        f"{unique[2]}\n{unique[3]}",
        texts[2],
        "Quote! End.",
        "",
    ]


def test_removes_only_complete_sentences_from_passage_quoted_mid_sentence(
    spark, tmp_path
):
    generator = TextGenerator(4)
    head = generator.text(14)
    middle = " ".join(generator.sentences(2, 13))
    tail = generator.text(13)
    texts = [
        f"{generator.text(5)} {head}. {middle} {tail} {generator.text(5)}."
        for _ in range(2)
    ]
    table(spark, DOCUMENTS_SCHEMA, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [(0, texts[0]), (1, texts[1].replace(f"{middle} ", ""))]
    assert (
        collect_tuples(sentence_span_dedup(spark, str(tmp_path)), "doc_id", "text")
        == expected
    )


def test_handles_edge_case_rows(spark):
    text = " ".join(TextGenerator(3).sentences(3))
    rows = [(1, text), (1, text), (2, text), (3, None), (4, " \n"), (None, text)]
    result_df = remove_repeated_sentences(table(spark, DOCUMENTS_SCHEMA, rows))
    assert collect_tuples(result_df, "doc_id", "text", "n_removed") == [
        *[(1, text, 0)] * 2,
        (2, "", len(text.encode())),
        (3, "", 0),
        (4, " \n", 0),
        (None, text, 0),
    ]


def test_empty_table(spark):
    assert get_deduplicated_texts(spark, []) == []
