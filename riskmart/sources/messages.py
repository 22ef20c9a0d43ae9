"""Raw payment feed ingestion: strictly parse JSON messages, then store or quarantine them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators.rows import union_all
from riskmart.runtime import materialize, scratch_scope
from riskmart.schemas import (
    MONEY_PATTERN,
    PAYMENT_MESSAGES,
    PAYMENT_TYPES,
    TRANSACTIONS,
    Relation,
)
from riskmart.sources.tables import AppendTable

# The payload contains every transaction column except the primary key.
PAYLOAD_FIELDS = {
    name: dtype
    for name, dtype in TRANSACTIONS.columns.items()
    if name != TRANSACTIONS.key
}

ACCEPTED_PAYMENTS = Relation(
    "accepted_payments", {"message_id": "bigint", **PAYLOAD_FIELDS}
)
QUARANTINED_MESSAGES = PAYMENT_MESSAGES.with_columns(status="string")

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add a ``status`` column and, for ACCEPTED messages, the typed payment columns.

    MALFORMED means the payload is not exactly one JSON object. INVALID means a field has the wrong
    JSON type, the timestamp or amount is missing or badly formatted, or the transaction type is
    unrecognized. A missing field takes the column's default; an explicit null stays null.

    ``from_json`` would coerce numbers to strings and cannot distinguish missing fields from nulls,
    so the payload is parsed once as a variant. Also supports streaming DataFrames.
    """
    input_columns = messages.columns
    # The parser ignores trailing content, so wrap the payload in an array with its own MD5 hash.
    # A payload cannot contain its own hash, so finding it at index 1 rules out trailing content.
    variant_df = messages.selectExpr(
        "*",
        """try_parse_json('[' || payload || ',"' || md5(payload) || '"]') AS _sealed""",
    ).selectExpr(
        *input_columns,
        r"""regexp_like(payload, r'\A\s*\{')
            AND try_variant_get(_sealed, '$[1]', 'string') = md5(payload) AS _is_object""",
        *(
            f"try_variant_get(_sealed, '$[0].{name}', 'variant') AS _{name}"
            for name in PAYLOAD_FIELDS
        ),
    )
    string_df = variant_df.selectExpr(
        "*",
        *(
            f"""IF(_{name} IS NULL, {TRANSACTIONS.defaults.get(name, "NULL")},
                   try_cast(_{name} AS string)) AS {name}""" for name in PAYLOAD_FIELDS
        ),
    )
    rules = [
        *(
            f"""coalesce(schema_of_variant(_{name}), 'VOID')
                IN ('VOID', '{"BIGINT" if dtype == "bigint" else "STRING"}')"""
            for name, dtype in PAYLOAD_FIELDS.items()
        ),
        f"regexp_like(transaction_date, r'{_TIMESTAMP_PATTERN}')",
        "try_cast(transaction_date AS timestamp_ntz) IS NOT NULL",
        f"regexp_like(amount, r'{MONEY_PATTERN}')",
        f"coalesce(transaction_type IN {PAYMENT_TYPES}, true)",
    ]
    status_expr = (
        f"IF(_is_object, IF({' AND '.join(rules)}, 'ACCEPTED', 'INVALID'), 'MALFORMED')"
    )
    return string_df.selectExpr(
        *input_columns, *PAYLOAD_FIELDS, f"{status_expr} AS status"
    ).selectExpr(
        *input_columns,
        "status",
        *(
            f"CAST(IF(status = 'ACCEPTED', {name}, NULL) AS {dtype}) AS {name}"
            for name, dtype in PAYLOAD_FIELDS.items()
        ),
    )


class MessageStore:
    """Stores a feed's accepted payments and quarantined messages under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.accepted = AppendTable(spark, f"{base_dir}/accepted", ACCEPTED_PAYMENTS)
        self.quarantine = AppendTable(
            spark, f"{base_dir}/quarantine", QUARANTINED_MESSAGES
        )

    def ingest(self, messages: DataFrame) -> None:
        """Route messages to the accepted or quarantine table, skipping those already stored."""
        with scratch_scope(messages.sparkSession):
            parsed_df = materialize(
                parse_messages(messages).selectExpr(
                    "* EXCEPT (payload)",
                    "IF(status = 'ACCEPTED', NULL, payload) AS payload",
                )
            )
            self.accepted.insert_absent(parsed_df.filter("status = 'ACCEPTED'"))
            self.quarantine.insert_absent(parsed_df.filter("status != 'ACCEPTED'"))

    def outcomes(self) -> DataFrame:
        """Return the status of every stored message, with payment columns for accepted ones."""
        accepted_df = self.accepted.read().selectExpr(
            "message_id", "'ACCEPTED' AS status", *PAYLOAD_FIELDS
        )
        return union_all(
            [accepted_df, self.quarantine.read().select("message_id", "status")]
        )
