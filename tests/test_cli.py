"""End-to-end CLI tests, from data generation to stored reviews."""

from riskmart.cli import main
from riskmart.sources.delimited import write_csv_dump
from tests.support import (
    account,
    assert_same_rows,
    make_client,
    get_expected_rows,
    make_payment,
    collect_tuples,
)


def test_generate_build_and_review(spark, tmp_path, warehouse):
    source_dir, totals_dir, replies_dir = (
        str(tmp_path / name) for name in ("source", "totals", "replies")
    )
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    main(["generate", "--source", source_dir, "--clients", "10", "--payments", "3000"])
    main(["build", "--source", source_dir, *warehouse_args, "--output", totals_dir])
    main(
        [
            "review",
            *warehouse_args,
            "--dry-run",
            "--shortlist",
            "3",
            "--output",
            replies_dir,
        ]
    )

    row_counts = dict(
        collect_tuples(spark.read.parquet(totals_dir), "relation", "row_count")
    )
    assert (row_counts["dim_client"], row_counts["fact_transactions"]) == (10, 3000)
    assert (
        collect_tuples(spark.read.parquet(replies_dir), "model", "status")
        == [("dry-run", "OK")] * 3
    )


def test_update_loads_extracts(spark, awkward, tmp_path, warehouse, capsys):
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    common_args = ["--source", awkward.folder, *warehouse_args]
    main(["build", *common_args, "--load-time", "2025-01-01"])
    main(["update", *common_args, "--output", str(tmp_path / "log")])
    log_df = spark.read.parquet(str(tmp_path / "log"))
    assert_same_rows(log_df, get_expected_rows(awkward.folder, "load_run_log"))

    capsys.readouterr()
    main(["compact", *warehouse_args])
    assert len(capsys.readouterr().out.splitlines()) == log_df.count()


def test_fact_table_includes_payments_from_load_load_dump_and_admit(
    make_bank, tmp_path, warehouse
):
    bank = make_bank(
        bank_clients=[make_client(1)],
        bank_accounts=[account(1, 1)],
        bank_transactions=[make_payment(1, 1, "2024-05-01", 10)],
        staged_transactions=[
            make_payment(3, 1, "2024-05-03", 0) | {"row_id": 1, "amount": "30"}
        ],
    )
    dump_source = make_bank(bank_transactions=[make_payment(2, 1, "2024-05-02", 20)])
    write_csv_dump(dump_source.transactions, str(tmp_path / "dump"))

    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    main(["load", "--source", bank.folder, *warehouse_args])
    main(
        [
            "load-dump",
            "--source",
            str(tmp_path / "dump"),
            "--table",
            "transactions",
            *warehouse_args,
        ]
    )
    main(["admit", "--source", bank.folder, "--batch", "monday", *warehouse_args])
    main(["build", *warehouse_args])
    assert collect_tuples(warehouse.facts.read(), "amount_rub") == [(10,), (20,), (30,)]


def test_queries_are_listed_and_run_by_name(awkward, tmp_path, capsys):
    main(["list"])
    assert "check_domain" in capsys.readouterr().out
    main(["query", "check_domain", "--source", awkward.folder])
    assert "bad_value" in capsys.readouterr().out
    main(
        [
            "stream",
            "stream_payment_bursts",
            "--source",
            awkward.folder,
            "--state",
            str(tmp_path),
        ]
    )
    assert "first_at" in capsys.readouterr().out
    assert (tmp_path / "checkpoint").exists()
