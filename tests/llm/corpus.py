"""Helpers for building small test corpora."""

import random

import pyarrow as pa

from tests.support import records

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """bytes component_id content digest hash host ids kept key n_words path row shard slot
    spans start tokens verdict words _salt _slice""".split()

_SYLLABLES = "ba ke li mo nu pra sté tü vo zi ña do".split()


def table(spark, schema, rows, num_partitions=3):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema)).repartition(
        num_partitions
    )


def documents(spark, texts):
    """Create documents with IDs from 0 and columns that collide with the operators' internal names."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, enumerate(texts)))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS {name}" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    rows = records(df)
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


class TextGenerator(random.Random):
    """Generates reproducible random text that includes two-byte UTF-8 characters."""

    def words(self, count):
        return [
            "".join(self.choices(_SYLLABLES, k=self.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def sentences(self, count, length=8):
        return [f"{self.text(length).capitalize()}." for _ in range(count)]

    def edited(self, text, num_edits):
        """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
        words = text.split()
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + self.randint(0, 1)] = self.words(self.randint(0, 1))
        return " ".join(words)
