"""Test date-partitioned layers, catalog tables, the symbol metadata CSV and the shared scratch directory."""

from datetime import date
from types import SimpleNamespace

import pytest

from barlake import schemas
from barlake.session import temporary_default_conf, run_concurrently
from barlake.sources.layers import Layer
from barlake.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    get_scratch_root,
)
from barlake.sources.symbol_sheet import read_sheet
from tests.support import (
    MON,
    TUE,
    WED,
    list_parquet_files,
    make_raw_bar,
    landings,
    get_rewritten_partitions,
    collect_sorted_rows,
)

APRIL = date(2025, 4, 1)


@pytest.fixture(params=[False, True], ids=["daily", "monthly"])
def layer(spark, tmp_path, request):
    raw_layer = Layer(
        spark,
        str(tmp_path / "a layer"),
        schemas.RAW_BARS,
        "run_date",
        monthly=request.param,
    )
    raw_layer.append(
        landings(
            spark,
            *(
                make_raw_bar(symbol, day)
                for symbol in ("0700", "B")
                for day in (MON, TUE, APRIL)
            )
        )
    )
    return raw_layer


def test_missing_layer_reads_as_empty(spark, tmp_path):
    missing_layer = Layer(
        spark, str(tmp_path / "missing"), schemas.RAW_BARS, "run_date"
    )
    assert missing_layer.read().collect() == missing_layer.read([MON]).collect() == []
    assert missing_layer.read().schema == schemas.RAW_BARS


def test_read_by_date_prunes_partitions(layer):
    filtered_df = layer.read([MON, WED])
    assert collect_sorted_rows(filtered_df, "symbol", "run_date") == [
        ("0700", MON),
        ("B", MON),
    ]
    assert len(filtered_df.inputFiles()) == 1
    assert set(collect_sorted_rows(layer.read_between(TUE), "run_date")) == {
        (TUE,),
        (APRIL,),
    }
    assert set(collect_sorted_rows(layer.read_between(last=MON), "run_date")) == {
        (MON,)
    }


def test_replace_dates_preserves_other_dates(spark, layer):
    files_before = list_parquet_files(layer.path)
    write_result = layer.replace_dates(landings(spark, make_raw_bar("C", MON)), [MON])
    assert (write_result.rows, write_result.dates) == (1, {MON})
    assert collect_sorted_rows(layer.read([MON, TUE]), "run_date", "symbol") == [
        (MON, "C"),
        (TUE, "0700"),
        (TUE, "B"),
    ]
    assert (
        len(get_rewritten_partitions(files_before, list_parquet_files(layer.path))) == 1
    )


def test_clear_dates_deletes_matching_rows(layer):
    layer.clear_dates([TUE, APRIL, WED])
    assert set(collect_sorted_rows(layer.read(), "run_date")) == {(MON,)}


def test_replace_all_overwrites_all_existing_rows(spark, layer):
    layer.replace_all(landings(spark, make_raw_bar("C", WED)))
    assert collect_sorted_rows(layer.read(), "symbol", "run_date") == [("C", WED)]


def test_failed_write_preserves_existing_rows(spark, layer):
    rows_before = collect_sorted_rows(layer.read())
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        layer.replace_all(
            landings(spark, make_raw_bar("C", MON))
            .drop("close")
            .selectExpr("*", "symbol AS close")
        )
    assert collect_sorted_rows(layer.read()) == rows_before


def test_read_sheet_parses_spreadsheet_csv_export(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_bytes(
        'symbol,sector,market_cap_bucket\r\n007,"Cafés, Bars",\r\n B ,IT,mid_cap'.encode()
    )
    assert collect_sorted_rows(read_sheet(spark, str(path))) == [
        (" B ", "IT", "mid_cap"),
        ("007", "Cafés, Bars", None),
    ]


def test_read_sheet_rejects_swapped_columns(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_text("sector,symbol,market_cap_bucket\nIT,A,mid_cap\n")
    with pytest.raises(Exception, match="header"):
        read_sheet(spark, str(path)).collect()


def test_scratch_data_uses_shared_directory(spark):
    assert scratch_path(spark, "test").startswith(get_scratch_root(spark))
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_default_conf_respects_existing_value_and_resets_on_exit(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with temporary_default_conf(spark, key, "5"), temporary_default_conf(
        spark, key, "9"
    ):
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
