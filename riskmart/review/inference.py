"""Batch inference with a chat model. Replies are persisted to avoid paying for duplicate calls."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, pandas_udf

from riskmart.review.chat import ChatModel, get_model_name
from riskmart.review.features import store_portfolio, with_risk_features
from riskmart.review.prompts import with_prompts
from riskmart.runtime import materialize
from riskmart.schemas import Relation
from riskmart.sources.files import Journal
from riskmart.sources.tables import KeyedTable
from riskmart.warehouse.layers import MART, Warehouse

TEMPERATURE = 0.3
SHORTLIST_SIZE = 3

REVIEW_REPLIES = Relation(
    "review_replies",
    {
        "client_id_nk": "bigint",
        "request_hash": "string",
        "model": "string",
        "company_name": "string",
        "income_trend_label": "string",
        "is_risky_client": "boolean",
        "system_message": "string",
        "prompt": "string",
        "status": "string",
        "reply": "string",
        "error": "string",
    },
)


def get_replies_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each request's latest result. A new prompt or model is a new request."""
    path = warehouse.path(MART, REVIEW_REPLIES.name)
    return KeyedTable(
        warehouse.spark, path, REVIEW_REPLIES, ["client_id_nk", "request_hash"]
    )


def get_journal_dir(table: KeyedTable) -> str:
    """Return the reply journal directory, which is needed only until a review completes."""
    return f"{table.path}/_journal-{table.resets()}"


def call_model(
    model: ChatModel, journal_path: str, temperature: float = TEMPERATURE
) -> Column:
    """Return the ``reply`` or ``error`` of one model call per row. A failure affects only its row.

    Each reply is journaled before the next call begins, and journaled calls are not repeated.
    """

    def invoke(system_message: str, prompt: str) -> tuple[str | None, str | None]:
        messages = (("system", system_message), ("user", prompt))
        try:
            reply = model(
                [{"role": role, "content": text} for role, text in messages],
                temperature,
            )
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"
        if not isinstance(reply, str):
            return None, f"the model returned {type(reply).__name__} instead of text"
        return reply, None

    def invoke_cached(
        journal: Journal, key: str, *messages: str
    ) -> tuple[str | None, str | None]:
        if (reply := journal.get(key)) is not None:
            return reply, None
        reply, error = invoke(*messages)
        if reply is not None:
            journal.put(key, reply)
        return reply, error

    @pandas_udf("reply string, error string")
    def invoke_batch(
        keys: pd.Series, system_messages: pd.Series, prompts: pd.Series
    ) -> pd.DataFrame:
        journal = Journal.at(journal_path)
        results = (
            invoke_cached(journal, *request)
            for request in zip(keys, system_messages, prompts)
        )
        return pd.DataFrame(results, columns=["reply", "error"])

    # Mark the UDF non-deterministic so the optimizer neither repeats it nor moves it above a limit.
    key = concat_ws("-", "request_hash", "client_id_nk")
    return invoke_batch.asNondeterministic()(key, "system_message", "prompt")


def collect_replies(
    table: KeyedTable,
    clients: DataFrame,
    model: ChatModel,
    *,
    concurrency: int | None = None,
) -> DataFrame:
    """Call the model for each client without a stored reply and return results for all ``clients``.

    At most ``concurrency`` calls are in flight, by default one per core, and only those are
    repeated after an interruption or executor loss. Failed calls are retried on the next run.
    """
    requests = materialize(
        with_prompts(clients)
        .withColumn("model", lit(get_model_name(model)))
        .selectExpr(
            "*",
            "sha2(to_json(array(model, system_message, prompt)), 256) AS request_hash",
        )
    )
    results = (
        requests.join(table.read().where("status = 'OK'"), table.keys, "left_anti")
        .repartition(concurrency or table.spark.sparkContext.defaultParallelism)
        .withColumn("outcome", call_model(model, get_journal_dir(table)))
        .selectExpr(
            "*", "outcome.*", "IF(outcome.error IS NULL, 'OK', 'FAILED') AS status"
        )
    )
    table.upsert(results, "replies")
    return table.read(lambda df: df.join(requests, table.keys, "left_semi"))


def flagged_clients(warehouse: Warehouse) -> DataFrame:
    """Return risk features for the clients in the stored mart that have an anomalous payment."""
    return with_risk_features(warehouse.profile.read()).where("has_anomaly_tx = 1")


def review_flagged(
    warehouse: Warehouse, model: ChatModel, concurrency: int | None = None
) -> DataFrame:
    """Review every flagged client in the stored mart."""
    clients = flagged_clients(warehouse)
    return collect_replies(
        get_replies_table(warehouse), clients, model, concurrency=concurrency
    )


def review_shortlist(
    warehouse: Warehouse, model: ChatModel, size: int = SHORTLIST_SIZE
) -> DataFrame:
    """Store the portfolio summary and review the ``size`` flagged clients with the lowest ids.

    If the mart is empty, the model is not called and the previous summary is kept.
    """
    if not warehouse.profile.read().isEmpty():
        store_portfolio(warehouse)
    shortlist = flagged_clients(warehouse).orderBy("client_id_nk").limit(size)
    return collect_replies(
        get_replies_table(warehouse), shortlist, model, concurrency=size
    )
