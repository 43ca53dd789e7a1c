"""Tests for the CLI commands, invoked as a scheduler would invoke them."""

import pyarrow.parquet as pq
import pytest

from barlake.cli import main
from barlake.operators.sectors import sector_performance
from tests.support import (
    MON,
    THU,
    TUE,
    WED,
    make_arrow_table,
    list_parquet_files,
    make_job_run,
    make_raw_bar,
    collect_sorted_rows,
    make_vendor_file,
    write_tables,
)


@pytest.fixture
def data(tmp_path):
    late_bar = make_raw_bar("0700", TUE, 90.0, f"{WED}T08:00:00")
    return write_tables(
        tmp_path,
        raw_bars=[make_raw_bar("0700", MON, 80.0), make_raw_bar("0700", TUE), late_bar],
        vendor_files=[
            make_vendor_file(1, "0700", WED, "99"),
            make_vendor_file(2, "M&M", WED),
        ],
        watchlists=[(1, "desk", "0700, M&M")],
        symbol_metadata=[("0700", "Software")],
        job_runs=[make_job_run("done", MON), make_job_run("cut", TUE, None)],
    )


@pytest.fixture
def call(spark, lake):
    """Yield a function that runs a CLI command against the test lake and returns its exit code."""

    def run_command(name, *args):
        return main(
            [
                "--database",
                lake.database.name,
                name,
                "--lake",
                lake.root,
                *map(str, args),
            ]
        )

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_end_to_end_from_empty_lake_to_query(call, data, capsys):
    assert call("import-table", "--data", data) == 0
    assert call("backfill", "--data", data, "--start", MON, "--end", TUE) == 0
    assert call("run", "--data", data, "--date", WED, "--incremental") == 0
    assert (
        call(
            "sql",
            f"SELECT sector, sector_return FROM sector_performance WHERE trade_date = '{WED}'",
        )
        == 0
    )
    assert "|Software|0.1 " in capsys.readouterr().out


def test_pipeline_steps_run_individually(call, lake, data, tmp_path, capsys):
    assert call("ingest", "--data", data, "--date", WED) == 0
    assert call("validate", "--date", WED, "--strict") == 0
    assert (
        main(
            [
                "transform",
                "--date",
                str(WED),
                "--input",
                lake.raw.path,
                "--output",
                lake.processed.path,
            ]
        )
        == 0
    )
    assert call("load", "--date", WED, "--run-id", "evening") == 0
    assert call("marts", "--data", data) == 0
    assert call("test", "--marts") == 0
    assert collect_sorted_rows(lake.warehouse.read(), "symbol", "run_id") == [
        ("0700", "evening"),
        ("M&M", "evening"),
    ]
    assert "sector_not_null" in capsys.readouterr().out

    assert call("export-folders", "--date", WED, "--output", tmp_path / "export") == 0
    partition_dirs = {
        path.rsplit("/", 1)[0] for path in list_parquet_files(str(tmp_path / "export"))
    }
    assert partition_dirs == {f"date={WED}/symbol=0700", f"date={WED}/symbol=M&M"}


def test_failed_pipeline_check_returns_exit_code_one(call, lake, data):
    assert call("run", "--data", data, "--date", THU) == 1
    assert call("ingest", "--data", data, "--date", WED, "--symbols", "UNKNOWN") == 1
    assert call("load", "--date", THU) == 1
    assert (
        main(
            [
                "transform",
                "--date",
                str(THU),
                "--input",
                lake.raw.path,
                "--output",
                lake.processed.path,
            ]
        )
        == 1
    )


def test_resume_reload_and_compact(call, lake, data):
    call("import-table", "--data", data)
    assert call("resume", "--data", data, "--run-id", "resumed") == 0
    assert collect_sorted_rows(lake.warehouse.read(), "trade_date", "run_id") == [
        (TUE, "resumed")
    ]
    assert call("reload", "--run-id", "again") == 0
    assert collect_sorted_rows(lake.warehouse.read(), "close", "run_id") == [
        (90.0, "again")
    ]
    assert call("compact") == 0
    assert collect_sorted_rows(lake.compacted.read(), "close") == [(80.0,), (90.0,)]


def test_run_requires_only_vendor_files(call, lake, tmp_path):
    pq.write_table(
        make_arrow_table("vendor_files", [make_vendor_file(1, "TCS", WED)]),
        tmp_path / "vendor_files.parquet",
    )
    assert call("run", "--data", tmp_path, "--date", WED) == 0
    assert collect_sorted_rows(lake.sector_mart.read(), "sector") == [("IT",)]
    assert collect_sorted_rows(lake.summaries.read(), "ingested", "failed") == [(1, 9)]


def test_stream_processes_available_data_and_stops(lake, data, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table("raw_bars", [make_raw_bar("A", MON)]),
        input_dir / "first.parquet",
    )
    args = [
        "stream",
        "warehouse",
        "--input",
        str(input_dir),
        "--output",
        lake.root,
        "--data",
        data,
        "--compact",
    ]
    assert main(["--database", lake.database.name, *args]) == 0
    assert collect_sorted_rows(lake.warehouse.read(), "symbol") == [("A",)]


def test_reports_are_queryable_by_name_even_when_empty(
    spark, call, data, tmp_path, capsys
):
    reports = [
        "failed_symbols",
        "issues",
        "quarantine",
        "run_summaries",
        "run_history",
        "file_issues",
    ]
    count_query = (
        "SELECT concat_ws('-', "
        + ", ".join(f"(SELECT count(*) FROM {name})" for name in reports)
        + ") AS n"
    )
    assert call("sql", count_query) == 0
    assert "0-0-0-0-0-0" in capsys.readouterr().out

    files = [make_vendor_file(1, "GOOD", WED), make_vendor_file(2, "BAD", WED, "-1")]
    pq.write_table(
        make_arrow_table("vendor_files", files), tmp_path / "vendor_files.parquet"
    )
    assert call("run", "--data", data, "--date", WED, "--symbols", "ABSENT") == 1
    assert (
        call("run", "--data", data, "--date", WED, "--symbols", "GOOD,BAD,ABSENT") == 0
    )
    assert call("sql", count_query) == 0
    assert "1-1-1-1-2-0" in capsys.readouterr().out
    assert call("report", "--date", WED) == 0
    assert "|ABSENT|ok    |true " in capsys.readouterr().out


def test_catch_up_is_idempotent(call, lake, data):
    call("import-table", "--data", data)
    for _ in range(2):
        assert call("catch-up", "--data", data) == 0
        assert collect_sorted_rows(
            lake.rolling_mart.read(), "symbol", "daily_return"
        ) == [("0700", 0.1), ("M&M", None)]


def test_query_result_can_be_saved(spark, data, tmp_path):
    assert (
        main(
            [
                "query",
                "watched_symbols",
                "--data",
                data,
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "ticker"
    ) == [("0700.NS",), ("M&M.NS",)]
