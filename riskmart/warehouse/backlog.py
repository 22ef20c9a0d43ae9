"""Share one existing-key lookup on the fact table across consecutively loaded extracts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskmart.operators.rows import get_existing_keys, union_all
from riskmart.runtime import materialize
from riskmart.warehouse.deliveries import SourceBatch
from riskmart.warehouse.facts import PAYMENT_COLUMNS
from riskmart.warehouse.layers import Warehouse

# Each run shuffles all loaded ids in its backlog, so longer queues are split into several backlogs.
MAX_EXTRACTS = 8

_NATURAL_KEY = "transaction_id_nk"


class Backlog:
    """Stages payments from extracts and looks up which staged or pending ones are already loaded.

    Staging ensures each run reads exactly the rows covered by the lookup, even if a file is added
    to an extract in the meantime. Create and use an instance within a single ``scratch_scope``.
    """

    def __init__(self, warehouse: Warehouse, extracts: Sequence[SourceBatch]) -> None:
        self._facts = warehouse.facts
        self._payments = materialize(
            union_all(
                extract.read("transactions").withColumn("label", lit(extract.label))
                for extract in extracts
            ).select(*PAYMENT_COLUMNS, "label")
        )
        lookup_keys = union_all(
            df.selectExpr(f"transaction_id AS {_NATURAL_KEY}")
            for df in (self._payments, warehouse.rejected.read())
        )
        self._searched_up_to = max(
            (commit.number for commit in self._facts.commits()), default=0
        )
        self._found = materialize(
            get_existing_keys(lookup_keys, self._facts.read(), _NATURAL_KEY)
        )

    def staged(self, extract: SourceBatch) -> SourceBatch:
        """Return a copy of the extract that reads its payments from staging."""

        def read(table: str) -> DataFrame:
            if table != "transactions":
                return extract.read(table)
            return self._payments.filter(col("label") == extract.label).drop("label")

        return replace(extract, read=read)

    def loaded_ids(self) -> DataFrame:
        """Return ids to deduplicate the next run against: lookup matches plus any loaded since."""
        new_facts = self._facts.read_after(self._searched_up_to)
        return self._found.unionByName(new_facts.select(_NATURAL_KEY))
