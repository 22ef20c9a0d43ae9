"""Exact Jaccard similarity self-join of word-shingle sets, using partition-based signatures.

Based on Deng et al., "An efficient partition based method for exact set similarity joins" (2015).
The shingle universe is partitioned into segments. By the pigeonhole principle, two sets that differ
in at most H shingles differ in at most H segments:

1. *Prefilter.* Drop sets with more than H unique segments, since they cannot match any other set.
2. *Index.* Build an inverted index of each segment's subset and its single-shingle deletions.
3. *Select probes.* A set probes each segment at level 0 (skip), 1 (equal subsets) or 2 (also
   subsets that differ by one shingle). Any levels that sum to H + 1 find all matches, so choose
   those with the shortest posting lists. This skips boilerplate shared by thousands of documents.
4. *Verify.* Compare candidates exactly, in tiles of bounded size rather than pair by pair.

Identical texts are deduplicated first and represented by their smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, dense_rank, desc, expr, lit, row_number

from riskmart.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges, runs
from riskmart.llm.jobs import (
    Columns,
    join_texts,
    map_batches,
    map_groups,
    map_partitions,
    staged_job,
)
from riskmart.llm.shingles import (
    JaccardSimilarity,
    find_component_roots,
    compute_intersection_sizes,
    build_shingle_sets,
)
from riskmart.operators.graph import connected_components
from riskmart.operators.joins import skew_join
from riskmart.operators.ordered import top_n_per_group
from riskmart.runtime import materialize, scratch_scope

# Approximate number of shingles on one side of a tile. Each document adds a fixed overhead to its
# shingle count, which also bounds the number of documents per tile.
TILE_WEIGHT = 100_000
_DOCUMENT_WEIGHT = 400

# Every tile of a large candidate group is compared with this many of its most central documents.
_NUM_PIVOTS = 8

# The 64-bit words of a bitmask with one bit per set in a probe batch (``party``), about one block.
_MASK_COLUMNS = [f"mask_{word}" for word in range(4)]
_PROBE_BATCH_SIZE = 64 * len(_MASK_COLUMNS)


def _profile_batch(batch: pa.RecordBatch, similarity: JaccardSimilarity) -> Columns:
    shingle_sets = build_shingle_sets(batch["text"], similarity.width)
    own_segments, lower_segments = (
        similarity.segments(shingle_sets, own) for own in (True, False)
    )
    lower_limit = similarity.most_differences_from_smaller(
        shingle_sets.sizes, own=False
    )
    return {
        "doc_id": batch["doc_id"],
        "digest": list(
            map(xxhash.xxh3_128_digest, batch["text"].cast(pa.binary()).to_pylist())
        ),
        "n_shingles": shingle_sets.sizes,
        "own_keys": to_list_array(own_segments.keys, own_segments.counts),
        "own_limit": similarity.most_differences(shingle_sets.sizes),
        "lower_keys": to_list_array(lower_segments.keys, lower_segments.counts),
        "lower_limit": np.where(lower_segments.counts > 0, lower_limit, -1),
    }


def _prefilter_documents(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``n_shingles`` and ``representative``, and the candidate texts."""
    texts = docs.selectExpr("CAST(doc_id AS long)", "coalesce(text, '') AS text")
    with scratch_scope(docs.sparkSession) as keep:
        profiles = materialize(
            map_batches(
                texts,
                lambda batch: _profile_batch(batch, similarity),
                "doc_id long, digest binary, n_shingles long, own_keys array<long>, own_limit long,"
                " lower_keys array<long>, lower_limit long",
            )
        )
        representatives = (
            profiles.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(expr("min(doc_id) AS representative"))
        )
        members = keep(
            skew_join(
                profiles, representatives, "digest", "left", spread="doc_id"
            ).selectExpr(
                *("doc_id", "n_shingles", "own_limit", "lower_limit"),
                "nvl2(doc_id, coalesce(representative, doc_id), NULL) AS representative",
            )
        )
        # For a key that occurs once, max(doc_id) identifies its document, avoiding a join on key.
        unique_key_counts = (
            profiles.selectExpr("doc_id", "true AS own", "explode(own_keys) AS key")
            .union(profiles.selectExpr("doc_id", "false", "explode(lower_keys)"))
            .groupBy("key")
            .agg(
                expr("max(doc_id) AS doc_id"),
                expr("max(own) AS own"),
                expr("count(*) AS holders"),
            )
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(expr("count_if(own) AS own"), expr("count_if(NOT own) AS lower"))
        )
        candidates = keep(
            members.filter("doc_id = representative AND n_shingles > 0")
            .join(unique_key_counts, "doc_id", "left")
            .filter(
                "coalesce(own, 0) <= own_limit OR coalesce(lower, 0) <= lower_limit"
            )
            .groupBy("doc_id")
            .agg(expr(f"max(n_shingles) + {_DOCUMENT_WEIGHT} AS weight"))
        )
    candidate_texts = materialize(
        join_texts(texts, candidates, "doc_id").dropDuplicates(["doc_id"])
    )
    return members.drop("own_limit", "lower_limit"), candidate_texts


def _generate_signatures(
    texts: DataFrame, similarity: JaccardSimilarity, deleted: bool
) -> DataFrame:
    """Generate a ``key`` per segment subset or, if ``deleted``, per single-shingle deletion.

    ``own`` distinguishes the set's own band from the one below. ``spare`` is the number of probe
    levels, out of two per segment, that the set can skip in that band.
    """

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"], similarity.width)
            for own in (True, False):
                segments = similarity.segments(shingle_sets, own)
                required_levels = (
                    similarity.most_differences_from_smaller(shingle_sets.sizes, own)
                    + 1
                )
                selector = segments.of_shingle if deleted else slice(None)
                rows = np.arange(len(batch)).repeat(segments.counts)[selector]
                yield {
                    "doc_id": batch["doc_id"].take(rows),
                    "own": np.full(len(rows), own),
                    "spare": (2 * segments.counts - required_levels)[rows],
                    "segment": concat_ranges(0 * segments.counts, segments.counts)[
                        selector
                    ],
                    "key": segments.deletion_keys if deleted else segments.keys,
                }

    schema = "doc_id long, own boolean, spare int, segment int, key long"
    signatures = map_partitions(
        texts.select("doc_id", "text"), compute_signatures, schema
    )
    return signatures.withColumn("deleted", lit(deleted))


def _build_inverted_index(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the shared signatures with the lengths of each key's two posting lists."""
    with scratch_scope(texts.sparkSession) as keep:
        subsets = materialize(_generate_signatures(texts, similarity, deleted=False))
        # Deletion signatures are only matched against full subsets.
        subset_keys = materialize(subsets.select("key").distinct())
        deletions = _generate_signatures(texts, similarity, deleted=True).join(
            subset_keys, "key", "left_semi"
        )
        signatures = subsets.unionByName(materialize(deletions))
        list_lengths = (
            signatures.groupBy("key")
            .agg(
                expr("count_if(own AND NOT deleted) AS n_subsets"),
                expr("count_if(own AND deleted) AS n_deletions"),
                expr("count(*) AS holders"),
            )
            .filter("holders > 1")
            .drop("holders")
        )
        return keep(skew_join(signatures, list_lengths, "key", spread="doc_id"))


def _select_probes(index: DataFrame) -> DataFrame:
    """Select the posting lists each set probes, skipping its ``spare`` most expensive levels."""
    # ``key`` identifies the posting list of subsets, and ``~key`` the posting list of deletions.
    lookups = """stack(2, key, IF(deleted, 2, 1), n_subsets - int(own AND NOT deleted),
                          ~key, 2, IF(deleted, 0, n_deletions)) AS (list, level, others)"""
    # Level 2 includes the cost of level 1, so it is always dropped first within a segment.
    cumulative_window = Window.partitionBy("doc_id", "own", "segment").orderBy("level")
    cost_rank_window = Window.partitionBy("doc_id", "own").orderBy(
        desc("cost"), "segment", desc("level")
    )
    return (
        index.repartition("doc_id")
        .selectExpr("*", lookups)
        .withColumn("cost", F.sum("others").over(cumulative_window))
        .withColumn("dearness", dense_rank().over(cost_rank_window))
        .filter("dearness > spare AND others > 0")
        .select("list", "doc_id")
    )


def _generate_candidates(
    texts: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and entries of each probed ``list``, and each document's candidate group.

    ``group`` is the smallest id in any of the document's posting lists. It only determines which
    documents are compared first and packed together; it does not affect which pairs match.
    """
    with scratch_scope(texts.sparkSession) as keep:
        index = _build_inverted_index(texts, similarity)
        entries = index.filter("own").selectExpr(
            "IF(deleted, ~key, key) AS list", "doc_id", "false"
        )
        postings = (
            materialize(_select_probes(index))
            .withColumn("probes", lit(True))
            .union(entries)
        )
        probed_lists = (
            postings.groupBy("list")
            .agg(expr("min(doc_id) AS leader"), expr("count_if(probes) AS readers"))
            .filter("readers > 0")
        )
        candidates = keep(skew_join(postings, probed_lists, "list", spread="doc_id"))
    doc_groups = candidates.groupBy("doc_id").agg(
        expr("min(leader) AS group"), expr("sum(IF(probes, 0, readers)) AS centrality")
    )
    weighted_groups = materialize(
        doc_groups.join(texts.select("doc_id", "weight"), "doc_id")
    )
    return candidates.select("list", "doc_id", "probes"), weighted_groups


def _assign_tiles(df: DataFrame, tile_weight: int) -> DataFrame:
    """Hash-partition each ``group`` into ``parts`` tiles, based on its total ``weight``."""
    tile_counts = df.groupBy("group").agg(
        expr(f"ceil(sum(weight) / {tile_weight}) AS parts")
    )
    return skew_join(df, tile_counts, "group", spread="doc_id").withColumn(
        "tile", expr("xxhash64(group, pmod(xxhash64(doc_id), parts))")
    )


def _attach_tile_texts(
    tiled_docs: DataFrame,
    replicated_docs: DataFrame,
    texts: DataFrame,
    min_parts: int = 1,
) -> DataFrame:
    """Join texts to their tiles, copying ``replicated_docs`` to every tile of their group.

    Copies are flagged ``is_host`` and only made for groups with at least ``min_parts`` tiles.
    A text is sent to a tile once, however many signatures it shares with other texts in the tile.
    """
    tiles = (
        tiled_docs.filter(col("parts") >= min_parts).select("group", "tile").distinct()
    )
    assignment_cols = ("tile", "group", "doc_id")
    assignments = tiled_docs.selectExpr(*assignment_cols, "false AS is_host").union(
        tiles.join(replicated_docs.select("group", "doc_id"), "group").selectExpr(
            *assignment_cols, "true"
        )
    )
    return skew_join(materialize(assignments), texts, "doc_id", spread="tile")


def _compute_tile_overlaps(
    batch: pa.RecordBatch, similarity: JaccardSimilarity
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's row indices and its exact pairwise intersection and union sizes."""
    shingle_sets = build_shingle_sets(batch["text"], similarity.width)
    offsets = lengths_to_offsets(shingle_sets.sizes)
    for start, count in zip(*runs(batch["tile"].to_numpy())):
        sizes = shingle_sets.sizes[start : start + count]
        intersection = compute_intersection_sizes(
            shingle_sets.codes[offsets[start] : offsets[start + count]], sizes
        )
        yield np.arange(start, start + count), intersection, sizes + sizes[
            :, None
        ] - intersection


def _label_local_components(
    tile_texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Label each row with its connected ``component`` within the tile.

    The label is the component's smallest ``is_host`` id, falling back to its smallest id.
    """

    def label_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["doc_id"].to_numpy()
        is_host = batch["is_host"].to_numpy(zero_copy_only=False)
        component = ids.copy()
        for rows, intersection, union in _compute_tile_overlaps(batch, similarity):
            root_order = np.lexsort([ids[rows], ~is_host[rows]])
            roots = find_component_roots(
                similarity.reached(intersection, union), root_order
            )
            component[rows] = ids[rows[roots]]
        return dict(zip(batch.column_names, batch.columns), component=component)

    schema = "tile long, group long, doc_id long, is_host boolean, weight long, component long"
    return materialize(map_groups(tile_texts, "tile", label_batch, schema))


def _assign_blocks(candidates: DataFrame, tile_weight: int) -> DataFrame:
    """Split each ``group`` into blocks and assign each set a bit in a probe batch (``party``)."""
    docs = candidates.groupBy("group", "doc_id", "weight").agg(
        expr("max(probes) AS probes")
    )
    position = (
        row_number().over(Window.partitionBy("tile").orderBy(desc("probes"), "doc_id"))
        - 1
    )
    mask_exprs = (
        f"IF(place % {_PROBE_BATCH_SIZE} DIV 64 = {word}, shiftleft(1L, place % 64), 0) AS {name}"
        for word, name in enumerate(_MASK_COLUMNS)
    )
    probe_batch_expr = f"xxhash64(tile, place DIV {_PROBE_BATCH_SIZE}) AS party"
    return materialize(
        _assign_tiles(docs, tile_weight)
        .withColumn("place", position)
        .selectExpr("doc_id", "weight", "tile AS block", probe_batch_expr, *mask_exprs)
    )


def _build_probe_tiles(
    candidates: DataFrame, texts: DataFrame, tile_weight: int
) -> DataFrame:
    """Co-locate each probing set with its posting list entries, unless all share a ``component``.

    Posting lists join probe batches to blocks rather than sets to sets. A bitmask records which
    sets in the batch probe each list, so all lists that point to the same block are merged into
    one batch-block pair without being exploded.
    """
    blocks = _assign_blocks(candidates, tile_weight)
    postings = candidates.select("list", "doc_id", "probes", "component").join(
        blocks, "doc_id"
    )
    single_component = expr("IF(min(component) = max(component), min(component), NULL)")
    index_side = (
        postings.filter("NOT probes")
        .groupBy("list", "block")
        .agg(single_component.alias("theirs"))
    )
    probe_side = (
        postings.filter("probes")
        .groupBy("list", "party")
        .agg(
            single_component.alias("ours"),
            *(bit_or(name).alias(name) for name in _MASK_COLUMNS),
        )
    )
    batch_block_pairs = (
        skew_join(probe_side, index_side, "list", spread="party")
        .filter("(ours = theirs) IS NOT TRUE")
        .groupBy("party", expr("block AS group"))
        .agg(*(bit_or(name).alias(f"going_{name}") for name in _MASK_COLUMNS))
    )
    mask_filter = " OR ".join(f"going_{name} & {name} != 0" for name in _MASK_COLUMNS)
    probe_docs = materialize(
        batch_block_pairs.join(blocks, "party")
        .filter(mask_filter)
        .select("group", "doc_id", "weight")
    )
    return _attach_tile_texts(
        _assign_tiles(probe_docs, tile_weight),
        blocks.withColumnRenamed("block", "group"),
        texts,
    )


def _filter_unresolved_candidates(
    candidates: DataFrame, docs: DataFrame, tile_weight: int
) -> DataFrame:
    """Keep the candidates whose posting lists span multiple components and multiple tiles.

    Each large component is split into its own ``group``, so that its members probe only the few
    blocks of remaining documents and skip the blocks of their own component.
    """
    large_components = (
        docs.groupBy("component")
        .agg(expr(f"sum(weight) > {tile_weight} AS is_large"))
        .filter("is_large")
    )
    regrouped = skew_join(
        docs, large_components, "component", "left", spread="doc_id"
    ).selectExpr(
        "doc_id",
        "tile",
        "component",
        "weight",
        "IF(is_large, ~component, group) AS group",
    )
    postings = materialize(candidates.join(regrouped, "doc_id"))
    unresolved_lists = (
        postings.groupBy("list")
        .agg(
            expr("min(tile) < max(tile) AND min(component) < max(component) AS is_open")
        )
        .filter("is_open")
    )
    return materialize(
        skew_join(postings, unresolved_lists, "list", "left_semi", spread="doc_id")
    )


def _compute_components(
    texts: DataFrame, similarity: JaccardSimilarity, tile_weight: int
) -> DataFrame:
    """Compute the similarity graph's connected components, skipping redundant comparisons.

    A first pass over the candidate groups, linear in their size, connects most near-duplicates.
    A second pass probes only the posting lists that remain unresolved.
    """
    candidates, doc_groups = _generate_candidates(texts, similarity)
    pivots = top_n_per_group(
        doc_groups, ["group"], [desc("centrality"), "doc_id"], _NUM_PIVOTS, "rank"
    )
    tile_texts = _attach_tile_texts(
        _assign_tiles(doc_groups, tile_weight), pivots, texts, min_parts=2
    )
    local_components = _label_local_components(tile_texts, similarity)
    unresolved = _filter_unresolved_candidates(
        candidates, local_components.filter("NOT is_host"), tile_weight
    )
    if not unresolved.isEmpty():
        local_components = local_components.union(
            _label_local_components(
                _build_probe_tiles(unresolved, texts, tile_weight), similarity
            )
        )
    edges = local_components.filter("doc_id != component").selectExpr(
        "component AS src", "doc_id AS dst"
    )
    return connected_components(edges)


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_weight: int = TILE_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and each row's representative.

    Pairs have ``src < dst`` and their ``jaccard`` similarity. They refer to the ids that the second
    DataFrame gives as the ``representative`` of each ``doc_id``. A group of n near-duplicates has
    up to n² / 2 pairs; ``cluster_similar_documents`` avoids enumerating them. See that
    function for how nulls, empty texts and duplicate ids are handled.
    """

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        ids, matches = batch["doc_id"].to_numpy(), []
        for rows, intersection, union in _compute_tile_overlaps(batch, similarity):
            is_match = similarity.reached(intersection, union) & (
                ids[rows, None] < ids[rows]
            )
            matches.append(
                (
                    *ids[rows][np.argwhere(is_match).T],
                    intersection[is_match] / union[is_match],
                )
            )
        return dict(zip(("src", "dst", "jaccard"), map(np.concatenate, zip(*matches))))

    with staged_job(docs.sparkSession) as keep:
        members, texts = _prefilter_documents(docs, similarity)
        candidates, doc_groups = _generate_candidates(texts, similarity)
        singletons = candidates.join(doc_groups, "doc_id").selectExpr(
            "*", "doc_id AS component"
        )
        tile_texts = _build_probe_tiles(materialize(singletons), texts, tile_weight)
        pairs = map_groups(
            tile_texts, "tile", verify_pairs, "src long, dst long, jaccard double"
        )
        return keep(pairs.distinct()), keep(members)


def cluster_similar_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text``, returning ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component. The threshold is inclusive.
    A text that is null or has no words has no shingles and matches nothing. Rows that share an id
    are treated as one document. A row with a null id is not compared and gets a null component.
    """
    with staged_job(docs.sparkSession) as keep:
        members, texts = _prefilter_documents(docs, similarity)
        components = _compute_components(texts, similarity, tile_weight)
        component_lookup = components.withColumnRenamed("node", "representative")
        return keep(
            skew_join(
                members, component_lookup, "representative", "left", spread="doc_id"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, representative) AS component_id",
            )
        )
