"""Build payment graph edges from transaction facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.operators.joins import skew_join
from riskmart.runtime import materialize


def filter_client_transfers(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return facts whose counterparty is another client, adding its id as ``counterparty_id``."""
    inn_lookup = clients.selectExpr(
        "inn AS counterparty_inn", "client_id AS counterparty_id"
    )
    return skew_join(
        facts, inn_lookup, "counterparty_inn", spread="transaction_id"
    ).filter("counterparty_id != client_id")


def transfers(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the outgoing leg of each payment between clients; the incoming leg may be missing."""
    return filter_client_transfers(
        facts.filter("transaction_type = 'OUTCOME'"), clients
    )


def build_payment_edges(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Materialize one edge per payer ``src`` and payee ``dst``, with total paid as ``weight``."""
    return materialize(
        transfers(facts, clients)
        .groupBy(expr("client_id AS src"), expr("counterparty_id AS dst"))
        .agg(expr("sum(amount) AS weight"))
    )
