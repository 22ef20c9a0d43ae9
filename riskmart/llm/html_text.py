"""Extract the main text of web pages by classifying their text blocks with a decision tree.

Following Kohlschütter et al., "Boilerplate detection using shallow text features" (2010), the
features are the word count and link density of each block and its two neighbours. Markup features
are added because adverts and user comments can look like ordinary prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskmart.llm.html_blocks import TextBlock, ElementContext, flatten
from riskmart.llm.jobs import Columns, map_batches


class BlockFeatures(NamedTuple):
    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    is_heading: bool
    is_paragraph: bool
    content_rank: int
    # Whether the markup flags this block as boilerplate, or ranks another block higher.
    marked_as_other: bool
    outranked: bool


class SplitNode(NamedTuple):
    """Internal decision tree node. Leaves are bools indicating whether the block is main text."""

    feature: int
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def extract_block_features(blocks: Sequence[TextBlock]) -> Iterator[BlockFeatures]:
    """Yield the features for each block of a single page."""
    boilerplate_flags = [
        block.context.boilerplate or block.context.in_form for block in blocks
    ]
    ranks = (
        block.context.content_rank
        for block, is_boilerplate in zip(blocks, boilerplate_flags)
        if not is_boilerplate
    )
    max_rank = max(ranks, default=0)
    padding = TextBlock("", 0, 0.0, ElementContext())
    for prev_block, block, next_block, is_boilerplate in zip(
        [padding, *blocks], blocks, [*blocks[1:], padding], boilerplate_flags
    ):
        tag = block.context.block_tag
        rank = block.context.content_rank
        yield BlockFeatures(
            *(
                value
                for b in (block, prev_block, next_block)
                for value in (b.words, b.link_density)
            ),
            is_heading=tag[1:].isdigit(),
            is_paragraph=tag in ("blockquote", "li", "p", "pre"),
            content_rank=rank,
            marked_as_other=is_boilerplate,
            outranked=rank < max_rank and tag != "h1",
        )


def is_main_text(tree: SplitNode | bool, features: BlockFeatures) -> bool:
    while not isinstance(tree, bool):
        tree = tree.at_most if features[tree.feature] <= tree.threshold else tree.above
    return tree


def _parse_tree(lines: Iterator[str]) -> SplitNode | bool:
    """Parse a fitted tree from Spark's ``toDebugString`` so tasks can evaluate it locally."""
    line = next(lines)
    if not (match := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return float(line.partition("Predict:")[2]) == 1
    left_child = _parse_tree(lines)
    next(lines)
    return SplitNode(int(match[1]), float(match[2]), left_child, _parse_tree(lines))


def _parse_pages(batch: pa.RecordBatch) -> Iterator[list[TextBlock]]:
    return (
        flatten((html or b"").decode(errors="replace"))
        for html in batch["html"].to_pylist()
    )


def _label_blocks(batch: pa.RecordBatch) -> Columns:
    features, labels = [], []
    for blocks, text in zip(_parse_pages(batch), batch["text"].to_pylist()):
        main_lines = set((text or "").split("\n"))
        features += (
            [float(value) for value in row] for row in extract_block_features(blocks)
        )
        labels += (float(block.text in main_lines) for block in blocks)
    return {"features": features, "label": labels}


def train_block_tree(labelled_pages: DataFrame, max_depth: int = 8) -> SplitNode | bool:
    """Train the decision tree on page ``html`` labelled with its main ``text``, one block per line.

    If there are no labelled blocks, the returned tree classifies every block as main text.
    """
    blocks = map_batches(
        labelled_pages.selectExpr("CAST(html AS binary)", "text"),
        _label_blocks,
        "features array<double>, label double",
    ).cache()
    try:
        if not blocks.count():
            return True
        training_data = blocks.withColumn("features", array_to_vector(col("features")))
        model = DecisionTreeClassifier(maxDepth=max_depth, seed=0).fit(training_data)
    finally:
        blocks.unpersist()
    return _parse_tree(iter(model.toDebugString.splitlines()[1:]))


def load_seed_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled pages as ``html`` and main ``text`` columns."""
    raw_text = (resources.files(__package__) / "data" / "labelled_pages.txt").read_text(
        "utf-8"
    )
    pages = []
    for page in raw_text.split("\n\n")[1:]:
        lines = [line.split(" ", 1) for line in page.splitlines()]
        main_lines = (
            block.text
            for label, html in lines
            if label == "+"
            for block in flatten(html)
        )
        pages.append(
            {"html": "".join(html for _, html in lines), "text": "\n".join(main_lines)}
        )
    return spark.createDataFrame(pa.Table.from_pylist(pages)).coalesce(1)


def extract_main_text(pages: DataFrame, tree: SplitNode | bool) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, without a shuffle.

    Main text blocks are joined with newlines in page order. Null or empty pages, and pages with no
    main text, yield an empty string. Unclosed or truncated markup is parsed on a best-effort basis.
    Duplicate rows and rows with a null id or URL are processed normally.
    """

    def join_main_blocks(blocks: list[TextBlock]) -> str:
        blocks_with_features = zip(blocks, extract_block_features(blocks))
        return "\n".join(
            block.text
            for block, features in blocks_with_features
            if is_main_text(tree, features)
        )

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = list(map(join_main_blocks, _parse_pages(batch)))
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    return map_batches(
        pages.selectExpr("CAST(page_id AS long)", "url", "CAST(html AS binary)"),
        extract_batch,
        "page_id long, url string, text string",
    )
