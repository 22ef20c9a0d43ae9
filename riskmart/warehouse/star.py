"""The star schema as DataFrames, either read from a warehouse or derived from an export."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskmart.functions.clock import date_key
from riskmart.operators.joins import skew_join
from riskmart.sources.bank import Bank
from riskmart.warehouse.dimensions import (
    build_date_dimension,
    build_payment_type_dimension,
)
from riskmart.warehouse.layers import Warehouse


class Dimensions(NamedTuple):
    """The three dimension tables of the star schema.

    ``dim_date`` has one row per day and ``dim_type`` one per payment direction, so both are always
    broadcast. ``dim_client`` grows with the data and is broadcast only when it is small enough.
    """

    dim_date: DataFrame
    dim_client: DataFrame
    dim_type: DataFrame

    @classmethod
    def stored_in(cls, warehouse: Warehouse) -> Dimensions:
        return cls(
            warehouse.dim_date.read(),
            warehouse.dim_client.read(),
            warehouse.dim_type.read(),
        )

    @classmethod
    def preview(cls, bank: Bank) -> Dimensions:
        """Build the dimensions directly from an export, using client IDs as surrogate keys."""
        clients = bank.clients.selectExpr(
            "client_id AS client_sk",
            "client_id AS client_id_nk",
            "company_name",
            "industry",
            "region",
            "is_active",
        )
        return cls(
            build_date_dimension(bank.spark),
            clients,
            build_payment_type_dimension(bank.spark),
        )

    def describe(self, facts: DataFrame) -> DataFrame:
        """Add each fact's date, transaction type and amount under their source column names."""
        dates = self.dim_date.selectExpr("date_id", "actual_date AS transaction_date")
        types = self.dim_type.selectExpr("type_id", "type_name AS transaction_type")
        return (
            facts.join(broadcast(dates), "date_id")
            .join(broadcast(types), "type_id")
            .selectExpr("*", "amount_rub AS amount")
        )

    def with_client_ids(self, df: DataFrame, spread: str = "fact_id") -> DataFrame:
        """Add the natural key ``client_id_nk`` by looking up each row's ``client_sk``."""
        client_keys = self.dim_client.selectExpr("client_sk", "client_id_nk")
        return skew_join(df, client_keys, "client_sk", spread=spread)


def preview_facts(
    bank: Bank, *columns: str, of_clients: DataFrame | None = None
) -> DataFrame:
    """Build facts matching ``Dimensions.preview``: keys, amount and the given source columns.

    This lets an ad hoc report run directly on an export, without loading it into a warehouse first.
    ``of_clients`` filters the facts to the given ``client_id`` values before deduplication.
    """
    types = broadcast(build_payment_type_dimension(bank.spark))
    facts = (
        bank.facts(*columns)
        if of_clients is None
        else bank.facts_of(of_clients, *columns)
    )
    return facts.join(types, expr("transaction_type = type_name")).select(
        expr("client_id AS client_sk"),
        date_key("transaction_date").alias("date_id"),
        "type_id",
        expr("amount AS amount_rub"),
        *columns,
    )
