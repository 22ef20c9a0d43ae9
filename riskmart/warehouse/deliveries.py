"""Source batches for loading the star schema: full table snapshots or timestamped extracts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.clock import time_literal_sql
from riskmart.operators.rows import union_all
from riskmart.sources.bank import EXPORT_TABLES, Bank
from riskmart.warehouse.layers import Warehouse

# Default load time for exports, which have no timestamp of their own.
EXPORT_TIME = datetime(2025, 1, 1)

# Operational tables covered by later extracts. Accounts always come from the export.
EXTRACT_TABLES = {"clients": "client_extracts", "transactions": "transaction_extracts"}


@dataclass(frozen=True)
class SourceBatch:
    """Source rows as of ``load_time``. ``read`` returns them by operational table name.

    ``files`` is a digest of the files containing an extract's rows. If another file arrives, even
    after later extracts, the extract is treated as a new batch and reprocessed.
    """

    kind: str
    load_time: datetime
    read: Callable[[str], DataFrame]
    files: int = 0

    @property
    def label(self) -> str:
        """Idempotency key for this batch's writes, used to detect them after a restart."""
        return f"{self.kind}-{self.load_time:%Y%m%d-%H%M%S-%f}-{self.files % 2**64:x}"

    @property
    def extracted_at(self) -> datetime | None:
        """Extraction timestamp used to order row versions, or ``None`` for full snapshots."""
        return self.load_time if self.kind == "extract" else None

    @classmethod
    def of_export(cls, bank: Bank, load_time: datetime = EXPORT_TIME) -> SourceBatch:
        return cls("export", load_time, lambda table: bank.read(EXPORT_TABLES[table]))

    @classmethod
    def of_source_layer(cls, warehouse: Warehouse, load_time: datetime) -> SourceBatch:
        return cls("source", load_time, lambda table: warehouse.source[table].read())

    @classmethod
    def of_extract(cls, bank: Bank, extracted_at: datetime, digest: int) -> SourceBatch:
        def read(table: str) -> DataFrame:
            if table not in EXTRACT_TABLES:
                return bank.read(EXPORT_TABLES[table])
            predicate = f"extracted_at = {time_literal_sql(extracted_at)}"
            return (
                bank.read(EXTRACT_TABLES[table]).filter(predicate).drop("extracted_at")
            )

        return cls("extract", extracted_at, read, digest)


def list_extract_batches(bank: Bank, *tables: str) -> list[SourceBatch]:
    """Return one batch per extraction timestamp in ``tables`` (default: all), oldest first."""
    extract_files = union_all(
        bank.read(EXTRACT_TABLES[table]).selectExpr(
            "extracted_at", f"'{table}/' || _metadata.file_name AS file"
        )
        for table in tables or EXTRACT_TABLES
    )
    digests = (
        extract_files.groupBy("extracted_at", "file")
        .count()
        .groupBy("extracted_at")
        .agg(expr("bit_xor(xxhash64(file, count))"))
    )
    return [
        SourceBatch.of_extract(bank, ts, digest)
        for ts, digest in sorted(digests.collect())
    ]


def list_source_batches(bank: Bank, *tables: str) -> list[SourceBatch]:
    """Return the export batch followed by the extract batches."""
    return [SourceBatch.of_export(bank), *list_extract_batches(bank, *tables)]
