"""End-to-end pipeline tests using the Python API and the CLI."""

import pytest

from tallystar import cli
from tallystar.operators.frames import union_with_label
from tallystar.plans.workflow import queries, sql
from tallystar.plans.workflow.run import STAGES, run_pipeline
from tallystar.retail import LINE_FEED
from tallystar.sources.csv_files import read_csv_folder
from tests.duck import assert_matches
from tests.made_up import (
    HEADER,
    generate_edge_case_tables,
    csv_line,
    message,
    make_numbered_lines,
    write_csv_files,
    write_table,
)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches(
        queries.run_csv_to_answers(spark, sample_dir), sample_dir, sql.MARGINS_FROM_CSV
    )


def test_run_command_completes_interrupted_pipeline(
    spark, store, tmp_path, awkward_dir
):
    def stop_after_validation(stage: str) -> None:
        if stage == "validation":
            raise InterruptedError

    csv_dir = write_csv_files(
        tmp_path / "csv", generate_edge_case_tables()["export_lines"]
    )
    with pytest.raises(InterruptedError):
        run_pipeline(
            read_csv_folder(spark, csv_dir), store, progress=stop_after_validation
        )
    assert [stage for stage in STAGES if store.child(stage).current().tables] == [
        "raw",
        "validation",
    ]

    assert cli.main(["run", csv_dir, store.root]) == 0
    assert all(store.child(stage).current().tables for stage in STAGES)
    margins_by_source = {
        source: store.child(f"{source}_answers").read("category_margin")
        for source in ("flat", "star")
    }
    assert_matches(
        union_with_label(margins_by_source, "source"), awkward_dir, sql.MARGINS_FROM_CSV
    )


def test_stages_run_as_separate_cli_commands(store, tmp_path, capsys):
    def run_cli(*args, exit_code=0) -> str:
        assert cli.main([str(arg) for arg in args]) == exit_code
        return "".join(capsys.readouterr())

    csv_dir = write_csv_files(
        tmp_path / "csv",
        make_numbered_lines({"a.csv": [HEADER, csv_line(1), csv_line(2), "cut off"]}),
    )
    feed_dir = tmp_path / "feed"
    write_table(feed_dir / "1.parquet", [message(1, 2, sales=23)], LINE_FEED)

    assert "no published table order_lines" in run_cli("build", store.root, exit_code=1)
    assert "lines rejected for shape: 1" in run_cli(
        "load", csv_dir, store.root, "--strict", exit_code=1
    )
    run_cli("watch", csv_dir, store.root)
    assert "period_ok=False" in run_cli("validate", store.root, exit_code=1)
    run_cli("validate", store.root, "--first-year", 2014, "--rows", 2)
    run_cli("build", store.root, "--strict")
    run_cli("follow", feed_dir, store.root, "monthly_revenue")
    write_table(feed_dir / "2.parquet", [message(2, 1, sales=300)], LINE_FEED)
    run_cli("merge", feed_dir, store.root)
    run_cli("follow", feed_dir, store.root, "monthly_revenue")
    assert "323.0000" in run_cli(
        "show", store.root, "monthly_revenue", "monthly_revenue"
    )
    assert "323.0000" in run_cli(
        "dashboard", store.root, "--years", 2014, "--segments", "Household"
    )
    assert "323.0000" in run_cli(
        "dashboard", store.root, "--page", "product", "--regions", "Heartland"
    )
    assert "cut off" in run_cli("show", store.root, "raw", "rejected_lines")
    ship_months_sql = (
        "SELECT month_name FROM fact_sales JOIN dim_date ON date_key = ship_date_key"
    )
    assert "Março" in run_cli("sql", store.root, ship_months_sql)


def test_cli_lists_and_runs_named_queries(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["queries"]) == 0
    assert "flat_order_count" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "flat_yearly_revenue",
                sample_dir,
                "--output",
                str(tmp_path / "years"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "years")).columns == [
        "year",
        "revenue",
        "profit",
    ]
