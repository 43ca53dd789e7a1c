"""Test streaming jobs with out-of-order data, mid-batch interruptions and retractions."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from barlake.functions.dates import get_date_range
from barlake.operators import sieve
from barlake.operators.features import processed_bars
from barlake.operators.rolling import latest_metrics
from barlake.operators.staging import staged_bars
from barlake.session import temporary_default_conf
from barlake.sources import scratch
from barlake.sources.defaults import single_watchlist
from barlake.streaming import tables as landing_streams
from barlake.streaming.job import replay
from barlake.streaming.monitors import FeedSessionMonitor, FeedQualityMonitor
from barlake.streaming.tables import (
    RollingMetricsSnapshot,
    SectorTurnover,
    WarehouseUpsert,
)
from tests.support import (
    MON,
    THU,
    TUE,
    WED,
    assert_same_rows,
    list_parquet_files,
    make_dataframe,
    make_raw_bar,
    landings,
    generate_raw_bars,
    collect_sorted_rows,
    count_shuffled_rows,
)


def test_replay_delivers_all_rows_in_multiple_batches(spark, odd, tmp_path):
    batch_sizes = []

    class BatchSizeRecorder(FeedQualityMonitor):
        def apply(self, batch, batch_id):
            batch_sizes.append(batch.count())

    BatchSizeRecorder(spark, str(tmp_path)).catch_up(replay(odd, "raw_bars"))
    assert (len(batch_sizes), sum(batch_sizes)) == (3, odd.raw_bars.count())


def test_retraction_deletes_row_and_updates_next_day(spark, lake):
    job = WarehouseUpsert(lake)
    retraction = make_raw_bar("A", MON, None, at="20:00:00")
    job.apply(landings(spark, make_raw_bar("A", MON, 50.0), make_raw_bar("A", TUE)), 0)
    assert collect_sorted_rows(job.result(), "trade_date", "prev_close") == [
        (MON, None),
        (TUE, 50.0),
    ]
    job.apply(landings(spark, retraction), 1)
    job.apply(
        landings(spark, retraction, make_raw_bar("A", MON, 60.0, at="15:00:00")), 2
    )
    assert collect_sorted_rows(job.result(), "trade_date", "prev_close") == [
        (TUE, None)
    ]
    assert collect_sorted_rows(job.quarantine.read(), "run_date", "reasons") == [
        (MON, "null_close")
    ]


def spy_on_row_counts(monkeypatch, module, func_name):
    """Patch a module's function and return a list that records the input row count of each call."""
    original_func = getattr(module, func_name)
    row_counts = []
    monkeypatch.setattr(
        module,
        func_name,
        lambda df, *args: row_counts.append(df.count()) or original_func(df, *args),
    )
    return row_counts


@pytest.mark.parametrize(
    "kind, most_rows",
    [(WarehouseUpsert, 7), (SectorTurnover, 2), (RollingMetricsSnapshot, 5)],
)
def test_single_row_update_touches_few_rows_and_partitions_of_large_state(
    spark, lake, monkeypatch, kind, most_rows
):
    metadata_args = (
        [make_dataframe(spark, "symbol_metadata", [])] if kind is SectorTurnover else []
    )
    job = (
        kind(lake)
        if kind is WarehouseUpsert
        else kind(spark, lake.root, *metadata_args)
    )
    job.apply(
        landings(
            spark,
            *(
                make_raw_bar(f"S{n}", day)
                for n in range(500)
                for day in (MON, TUE, WED, THU)
            ),
        ),
        0,
    )

    files_before = list_parquet_files(lake.root)
    row_counts = spy_on_row_counts(monkeypatch, landing_streams, "current_rows")
    job.apply(landings(spark, make_raw_bar("S1", TUE, 50.0, at="20:00:00")), 1)
    rewritten_partitions = {
        path.split("/")[-2] for path in files_before - list_parquet_files(lake.root)
    }
    assert max(row_counts) == most_rows
    assert rewritten_partitions == (
        {f"trade_date={TUE}", f"trade_date={WED}"} if kind is WarehouseUpsert else set()
    )


def test_retracting_large_volume_preserves_turnover_precision(spark, tmp_path):
    job = SectorTurnover(
        spark, str(tmp_path), make_dataframe(spark, "symbol_metadata", [])
    )
    job.apply(
        landings(
            spark,
            make_raw_bar("A", MON, 1.1, volume=1),
            make_raw_bar("B", MON, volume=10**18),
        ),
        0,
    )
    job.apply(landings(spark, make_raw_bar("B", MON, at="20:00:00", volume=0)), 1)
    assert collect_sorted_rows(job.result()) == [(MON, None, 1, 1, 1.1)]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_snapshot_falls_back_to_earlier_bars_after_retraction(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_limit)
    earlier_bars = [
        make_raw_bar("A", day, 90.0 + day.day % 5)
        for day in get_date_range(date(2024, 6, 1), date(2024, 6, 30))
    ]
    job = RollingMetricsSnapshot(spark, str(tmp_path))
    job.apply(
        landings(spark, *earlier_bars, make_raw_bar("A", MON), make_raw_bar("B", MON)),
        0,
    )
    job.apply(
        landings(
            spark,
            *(make_raw_bar(symbol, MON, at="20:00:00", volume=0) for symbol in "AB"),
        ),
        1,
    )
    assert_same_rows(
        job.result(), latest_metrics(staged_bars(landings(spark, *earlier_bars)))
    )


def test_late_arriving_record_merges_two_sessions(spark, tmp_path):
    job = FeedSessionMonitor(spark, str(tmp_path))
    job.apply(
        landings(
            spark,
            make_raw_bar("A", MON, at="10:00:00"),
            make_raw_bar("A", MON, at="10:20:00"),
        ),
        0,
    )
    assert job.result().count() == 2
    job.apply(
        landings(
            spark,
            make_raw_bar("B", MON, at="10:10:00"),
            make_raw_bar("A", MON, at="10:20:00"),
        ),
        1,
    )
    job.apply(landings(spark), 2)
    assert collect_sorted_rows(job.result()) == [
        ("feed", datetime(2025, 3, 3, 10), datetime(2025, 3, 3, 10, 20), 3, MON, MON)
    ]


def test_batch_too_large_to_broadcast_does_not_shuffle_stored_bars(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 10)
    job = WarehouseUpsert(lake)
    stored_bars = generate_raw_bars(spark, 0, 400, 20)
    batch = generate_raw_bars(spark, 400, 100, 20)
    job.apply(stored_bars, 0)
    assert 2000 <= count_shuffled_rows(spark, lambda: job.apply(batch, 1)) < 3 * 2000
    columns = "symbol", "trade_date", "close", "prev_close"
    assert_same_rows(
        job.result().select(*columns),
        processed_bars(stored_bars.union(batch)).select(*columns),
    )


@pytest.mark.parametrize(
    "slots, most_rows",
    [(sieve.SLOTS, 3.5 * 2000), (1, 12 * 2000)],
    ids=["fine", "all pass"],
)
def test_large_batch_turnover_shuffles_only_prefiltered_rows(
    spark, tmp_path, monkeypatch, slots, most_rows
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(sieve, "SLOTS", slots)
    job = SectorTurnover(
        spark,
        str(tmp_path),
        make_dataframe(spark, "symbol_metadata", [("other", "one")]),
    )
    stored_bars = generate_raw_bars(spark, 0, 400, 20)
    batch = generate_raw_bars(spark, 400, 100, 20)
    job.apply(stored_bars, 0)
    with temporary_default_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert count_shuffled_rows(spark, lambda: job.apply(batch, 1)) < most_rows
    expected = (
        stored_bars.union(batch)
        .selectExpr("run_date", "1 AS n", "close * volume")
        .groupBy("run_date")
        .sum()
    )
    assert collect_sorted_rows(
        job.result(), "trade_date", "n_symbols", "turnover"
    ) == collect_sorted_rows(expected.toDF("day", "n", "sum"))
