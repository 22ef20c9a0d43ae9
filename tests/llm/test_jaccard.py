import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskmart.llm import jaccard
from riskmart.llm.jaccard import cluster_similar_documents, find_similar_pairs
from riskmart.llm.shingles import JaccardSimilarity, build_shingle_sets
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_by_id,
    documents,
    table,
)
from tests.support import collect_tuples


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    return {
        (i, j): len(left & right) / len(left | right)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= similarity.threshold * len(left | right)
    }


def brute_force_clusters(texts, similarity):
    component_ids = list(range(len(texts)))
    for edge in brute_force_similar_pairs(texts, similarity):
        min_id, max_id = sorted(component_ids[node] for node in edge)
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    sizes = [len(shingles(text, similarity.width)) for text in texts]
    return list(zip(range(len(texts)), sizes, component_ids))


def generate_corpus(seed):
    """Generate near-threshold clusters of varied text length, an edit chain, shared boilerplate and edge cases."""
    generator = TextGenerator(seed)
    texts = [
        None,
        "",
        " \n",
        "",
        "One",
        "one ",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a b " * 50,
    ]
    for size in (8, 13, 20, 29, 43, 64, 95, 142, 212, 5000):
        base = generator.text(size)
        texts += [base, base]
        texts += [
            generator.edited(base, generator.randint(1, 2 + size // 30))
            for _ in range(6)
        ]
        texts += [
            " ".join(base.split()[:-n_dropped])
            for n_dropped in (1, size // 10 + 1, size // 5)
        ]
    revision = generator.text(100)
    texts += [revision := generator.edited(revision, 1) for _ in range(40)]
    boilerplate = generator.text(60)
    texts += [
        f"{boilerplate} {generator.text(generator.randint(1, 25))}" for _ in range(50)
    ]
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_similar_sizes_share_a_band_with_enough_segments(threshold):
    similarity = JaccardSimilarity(1, threshold)
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(map(str, range(size))) for size in range(150)]), 1
    )
    own_counts, lower_counts = (
        similarity.segments(shingle_sets, band).counts for band in (True, False)
    )
    for small, large in combinations(range(1, 150), 2):
        if small >= threshold * large:
            max_differences = int((1 - threshold) / (1 + threshold) * (small + large))
            assert (
                own_counts[small] in (own_counts[large], lower_counts[large])
                and own_counts[small] > max_differences
            )
            assert similarity.most_differences(np.array(small)) >= max_differences


def test_clusters_match_brute_force(spark):
    texts = generate_corpus(1)
    similarity = JaccardSimilarity(3, Fraction(9, 10))
    clusters_df = cluster_similar_documents(documents(spark, texts), similarity)
    assert collect_tuples(clusters_df) == brute_force_clusters(texts, similarity)


def test_clusters_spanning_many_tiles_match_brute_force(spark, no_broadcast):
    texts = generate_corpus(2)
    clusters_df = cluster_similar_documents(documents(spark, texts), tile_weight=1000)
    assert collect_tuples(clusters_df) == brute_force_clusters(
        texts, JaccardSimilarity(5, Fraction(4, 5))
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_corpus(3)
    similarity = JaccardSimilarity(1, Fraction(4, 5))
    # With one document per side, a tile contains only the candidate pairs generated by the signatures.
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), similarity, tile_weight=1
    )
    representative_ids = {texts.index(text) for text in texts}
    expected = {
        pair: score
        for pair, score in brute_force_similar_pairs(texts, similarity).items()
        if {*pair} <= representative_ids
    }
    assert {
        (src, dst): score for src, dst, score in collect_tuples(pairs_df)
    } == expected
    assert 0.8 in expected.values()
    for doc_id, row in collect_by_id(members_df).items():
        representative_id = texts.index(texts[doc_id]) if row["n_shingles"] else doc_id
        assert row["representative"] == representative_id


def test_probe_selection_skips_long_boilerplate_posting_lists(spark):
    generator = TextGenerator(4)
    similarity = JaccardSimilarity(3, Fraction(9, 10))
    boilerplate = generator.text(100)
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        ((i, f"{boilerplate} {generator.text(40)}") for i in range(200)),
    )
    index_df = jaccard._build_inverted_index(docs_df, similarity)
    assert index_df.filter("n_subsets > 10 AND NOT deleted").count() > 200
    assert jaccard._select_probes(index_df).isEmpty()


def test_probe_tiles_contain_only_probing_and_indexed_documents_of_a_posting_list(
    spark,
):
    # Of 600 sets in one block, every seventh probes the posting list that contains set 600.
    postings_df = spark.range(601).selectExpr(
        "IF(id % 7 = 0 OR id = 600, 1, 2) AS list",
        "id AS doc_id",
        "id < 600 AS probes",
        "id AS component",
        "id DIV 600 AS group",
        "1 AS weight",
    )
    tiles_df = jaccard._build_probe_tiles(
        postings_df, postings_df.select("doc_id"), tile_weight=1000
    )
    assert collect_tuples(tiles_df, "doc_id") == [
        (doc_id,) for doc_id in (*range(0, 600, 7), 600)
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (-3, "A B C"),
        (None, "a b c"),
        (9, "alone"),
        (9, "alone"),
    ]
    assert collect_tuples(
        cluster_similar_documents(table(spark, DOCUMENTS_SCHEMA, rows)),
        "doc_id",
        "component_id",
    ) == [
        (-3, -3),
        *[(7, -3)] * 2,
        *[(9, 9)] * 2,
        (None, None),
    ]


def test_empty_table(spark):
    assert cluster_similar_documents(documents(spark, [])).isEmpty()


def test_rejects_float_threshold():
    with pytest.raises(ValueError, match="Fraction"):
        JaccardSimilarity(5, 0.8)
