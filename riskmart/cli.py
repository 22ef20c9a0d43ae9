"""Command line for the warehouse's jobs. Cluster settings come from ``spark-submit`` as usual."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from riskmart import catalog
from riskmart.plans.end_to_end import build_warehouse, publish_marts
from riskmart.plans.loading import compact_facts, run_loads
from riskmart.quality import admission
from riskmart.review.chat import DryRunModel, HostedModel
from riskmart.review.inference import review_flagged, review_shortlist
from riskmart.review.verdicts import parse_model_outcomes
from riskmart.sources import database, synthetic
from riskmart.sources.bank import EXPORT_TABLES, STAGING_TABLES, Bank
from riskmart.sources.delimited import import_csv_dump
from riskmart.warehouse.deliveries import list_extract_batches
from riskmart.warehouse.layers import Warehouse
from riskmart.warehouse.source_layer import load_source_tables, compute_table_totals

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    warehouse.create()
    return warehouse


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a synthetic export to a new folder."""
    sizes = (args.clients, args.payments)
    synthetic.generate_export(
        spark, args.source, *sizes, seed=args.seed, as_of=args.as_of
    )


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy clients, accounts and payments from a SQL database into a new export folder."""
    credentials = {"user": args.user} if args.user else {}
    if args.password_variable:
        credentials["password"] = os.environ[args.password_variable]
    database.extract(
        database.Database(spark, args.url, credentials, args.schema), args.source
    )


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append an export's tables to a warehouse's source layer and show that layer's totals."""
    bank = Bank(spark, args.source)
    warehouse = _create_warehouse(spark, args)
    inputs = {
        name: bank.read_supplied(table)
        for name, table in bank.present(EXPORT_TABLES).items()
    }
    load_source_tables(warehouse, inputs)
    return compute_table_totals(warehouse)


def load_dump(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append a comma-separated dump to a table of the source layer and show the layer's totals."""
    warehouse = _create_warehouse(spark, args)
    import_csv_dump(warehouse.source[args.table], args.source)
    warehouse.publish(warehouse.source[args.table])
    return compute_table_totals(warehouse)


def admit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check staged rows, append the valid ones to the source layer, and count the verdicts."""
    bank = Bank(spark, args.source)
    warehouse = _create_warehouse(spark, args)
    staged = {
        name: bank.read(table) for name, table in bank.present(STAGING_TABLES).items()
    }
    verdicts = admission.combine_validation_results(
        admission.admit(warehouse, staged, args.batch)
    )
    return (
        verdicts.groupBy("table_name", "verdict")
        .count()
        .orderBy("table_name", "verdict")
    )


def build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the star schema, publish the mart and reports, and show control totals."""
    return build_warehouse(
        spark,
        args.source,
        args.warehouse,
        prefix=args.prefix,
        load_time=args.load_time,
        reset=args.reset,
        fanout_totals=args.fanout_totals,
    )


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the extracts that a warehouse has not seen, refresh its mart, and show the run log."""
    warehouse = _create_warehouse(spark, args)
    run_loads(warehouse, list_extract_batches(Bank(spark, args.source)))
    publish_marts(warehouse)
    return warehouse.runs.read().orderBy("run_no")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the fact files of the months with new facts, and print the folders no longer needed."""
    for folder in compact_facts(_create_warehouse(spark, args)):
        print(folder)


def review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ask a chat model about a warehouse's flagged clients and store its replies."""
    model = HostedModel(*args.model, args.key_variable) if args.model else DryRunModel()
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    if args.shortlist:
        return parse_model_outcomes(review_shortlist(warehouse, model, args.shortlist))
    return parse_model_outcomes(review_flagged(warehouse, model, args.concurrency))


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one query over an export."""
    return catalog.queries()[args.name](spark, args.source)


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one streaming query over the files that have arrived since its last run."""
    return catalog.queries("streaming")[args.name](spark, args.source, args.state)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskmart", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)

    def add(
        run: Command, *folders: str, returns_rows: bool = True
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if "warehouse" in folders:
            command.add_argument(
                "--prefix", default="", help="put before the layers' SQL names"
            )
        if returns_rows:
            command.add_argument(
                "--output", metavar="FOLDER", help="write the rows as Parquet"
            )
        return command

    command = add(generate, "source", returns_rows=False)
    command.add_argument("--clients", type=int, default=100)
    command.add_argument("--payments", type=int, default=200_000)
    command.add_argument("--seed", type=int, default=synthetic.DEFAULT_SEED)
    command.add_argument(
        "--as-of", type=date.fromisoformat, default=synthetic.DEFAULT_AS_OF
    )

    command = add(extract, "source", returns_rows=False)
    command.add_argument("--url", required=True, help="JDBC URL")
    command.add_argument("--schema", default="oltp")
    command.add_argument("--user")
    command.add_argument(
        "--password-variable", help="environment variable with the password"
    )

    add(load, "source", "warehouse")
    add(load_dump, "source", "warehouse").add_argument(
        "--table", required=True, choices=EXPORT_TABLES
    )
    add(admit, "source", "warehouse").add_argument(
        "--batch", required=True, metavar="NAME"
    )

    command = add(build, "warehouse")
    command.add_argument(
        "--source", metavar="FOLDER", help="an export; default: the source layer"
    )
    command.add_argument("--load-time", type=datetime.fromisoformat)
    command.add_argument("--reset", action="store_true", help="start from empty tables")
    command.add_argument(
        "--fanout-totals",
        action="store_true",
        help="count lifetime totals once per payment",
    )

    add(update, "source", "warehouse")
    add(compact, "warehouse", returns_rows=False)

    command = add(review, "warehouse")
    model = command.add_mutually_exclusive_group(required=True)
    model.add_argument(
        "--model", nargs=2, metavar=("URL", "NAME"), help="a hosted chat model"
    )
    model.add_argument(
        "--dry-run", action="store_true", help="reply with each prompt's hash"
    )
    command.add_argument(
        "--key-variable", help="executor environment variable with the API key"
    )
    command.add_argument(
        "--shortlist", type=int, metavar="N", help="review only N clients"
    )
    command.add_argument(
        "--concurrency", type=int, metavar="N", help="calls in flight at once"
    )

    add(query, "source").add_argument("name", choices=catalog.queries(), metavar="NAME")
    add(stream, "source", "state").add_argument(
        "name", choices=catalog.queries("streaming")
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    args = _build_parser().parse_args(arguments)
    if args.run is None:
        for name, function in catalog.queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskmart").setLevel(logging.INFO)
    result = args.run(SparkSession.builder.getOrCreate(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=60)
