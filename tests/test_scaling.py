"""Test physical query plans, and force the code paths for large or skewed data on small inputs."""

import random
import re
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlake.analytics import symbols, watchlists
from barlake.analytics.sectors import compute_relative_strength
from barlake.audits.prices import find_stale_quotes
from barlake.audits.versions import get_versions_as_of, bar_versions
from barlake.functions.windows import preceding_window, with_preceding_min_max
from barlake.operators import joins
from barlake.operators import landings as landing_operators
from barlake.operators.graphs import connected_components, resolve_chains
from barlake.operators.joins import join_salted, join_lookup, exclude_keys
from barlake.operators.landings import (
    current_histories,
    current_rows,
    split_hot_symbols,
    traded_bars,
)
from barlake.operators.ranking import with_position
from barlake.operators.rolling import rolling_metrics
from barlake.operators.sectors import sector_days
from barlake.operators.staging import staged_bars
from barlake.queries import audits, market
from barlake.session import temporary_default_conf
from barlake.sources import scratch
from tests.support import (
    MON,
    assert_same_rows,
    bars_from_returns,
    make_dataframe,
    make_raw_bar,
    landings,
    collect_sorted_rows,
    run_sql,
)


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_rolling_mart_uses_one_shuffle_and_one_sort(odd, capsys):
    plan = get_explain_output(rolling_metrics(staged_bars(odd.raw_bars)), capsys)
    assert get_shuffle_keys(plan) == ["symbol"]
    assert plan.count("Sort [") == 1
    assert "source" not in plan and "Python" not in plan


def test_only_hot_symbols_are_preaggregated_before_symbol_shuffle(
    odd, capsys, monkeypatch
):
    monkeypatch.setattr(landing_operators, "POLLED_ABOVE", 500)
    plan = get_explain_output(rolling_metrics(staged_bars(odd.raw_bars)), capsys)
    assert get_shuffle_keys(plan) == ["symbol", "symbol, run_date"]
    assert plan.count("Sort [") == 1
    assert re.search(r"HashAggregate.*partial_max_by", plan)
    assert "EqualTo(symbol,FUND)" in plan


def test_current_rows_partially_deduplicates_before_shuffle(odd, capsys):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_explain_output(current_rows(odd.raw_bars), capsys),
    )


@pytest.fixture(
    params=[(500, 1000), (100, 2)], ids=["one polled symbol", "too many to name"]
)
def polled(request, monkeypatch):
    hot_threshold, max_named_symbols = request.param
    monkeypatch.setattr(landing_operators, "POLLED_ABOVE", hot_threshold)
    monkeypatch.setattr(landing_operators, "MAX_NAMED_SYMBOLS", max_named_symbols)


def test_current_histories_match_current_rows_for_hot_and_null_symbols(
    spark, odd, polled
):
    raw_bars = odd.raw_bars.union(
        landings(
            spark, make_raw_bar(None, MON), make_raw_bar(None, MON, 7.0, "20:00:00")
        )
    )
    assert_same_rows(current_histories(raw_bars), current_rows(raw_bars))


def test_split_preserves_regular_symbols_when_hot_symbols_exceed_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(landing_operators, "MAX_NAMED_SYMBOLS", 2)
    regular_df, hot_df = split_hot_symbols(
        landings(spark, *(make_raw_bar(symbol, MON) for symbol in "AABBCCDE")), above=1
    )
    assert collect_sorted_rows(regular_df, "symbol") == [("D",), ("E",)]
    assert hot_df.count() == 6


@pytest.mark.parametrize("first_key", [0, 1], ids=["hot key goes", "hot key stays"])
def test_exclude_keys_filters_hot_key_without_shuffling_it(
    spark, monkeypatch, first_key
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(900, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    keys = spark.range(first_key, 500).toDF("key")
    filtered_df = exclude_keys(df, keys, keys.count(), max_rows=30)
    assert_same_rows(filtered_df, df.where(f"key NOT BETWEEN {first_key} AND 499"))
    partition_ids = {
        partition_id
        for key, partition_id in filtered_df.select(
            "key", F.spark_partition_id()
        ).collect()
        if key == 0
    }
    assert len(partition_ids) == 6 * first_key


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_without_shuffling_hottest_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 3)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    df = spark.range(900, numPartitions=6).selectExpr(
        "array(0, NULL, id DIV 15)[int(id % 3)] AS key", "id"
    )
    lookup_df = spark.range(80).selectExpr("id % 40 AS key", "id AS entry")
    joined = join_lookup(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    key_partitions = set(joined.select("key", F.spark_partition_id()).collect())
    assert all(
        sum(key == hot_key for key, _ in key_partitions) in (0, 6)
        for hot_key in (0, None)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_constant_price_symbols_tie_on_relative_strength(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_limit)
    returns = np.zeros((401, 20))
    returns[:3, 0] = -0.2, -0.1, 0.1
    strengths = compute_relative_strength(
        bars_from_returns(spark, returns), make_dataframe(spark, "symbol_metadata", [])
    )
    assert collect_sorted_rows(strengths.groupBy("strength").count()) == [
        (0.0, 1),
        (1 / 400, 1),
        (2 / 400, 398),
        (1.0, 1),
    ]


@pytest.mark.parametrize(
    "name", ["duplicate_bar_keys", "landing_delay_by_symbol", "missing_symbols"]
)
def test_audits_match_reference_sql_with_hot_symbols(spark, odd_dir, polled, name):
    expected = run_sql(odd_dir, getattr(audits, f"{name.upper()}_SQL"))
    assert_same_rows(getattr(audits, name)(spark, odd_dir), expected)


def test_non_broadcast_metadata_join_reuses_symbol_shuffle(spark, odd, capsys):
    with temporary_default_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_explain_output(
            sector_days(staged_bars(odd.raw_bars), odd.symbol_metadata), capsys
        )
    assert "Broadcast" not in plan
    assert get_shuffle_keys(plan).count("symbol") == 2


def test_top_movers_apply_group_limit_before_shuffle(spark, odd_dir, capsys):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_explain_output(market.daily_top_movers(spark, odd_dir), capsys),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_position_matches_row_number_for_group_spanning_partitions(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_limit)
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 > 0, NULL, id % 50) AS team", "hash(id) % 40 AS score"
    )
    expected = df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY team) AS group_size",
        "CAST(row_number() OVER (PARTITION BY team ORDER BY score, id) AS BIGINT) AS position",
    )
    assert_same_rows(with_position(df, ["team"], ["score", "id"]), expected)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(20).selectExpr("id % 10 AS key", "id AS own")
    skewed_df = spark.range(900).selectExpr(
        "IF(id < 600, 0, id % 12) AS key", "id AS use"
    )
    with (
        temporary_default_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporary_default_conf(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        joined = join_salted(df, skewed_df, "key", max_uses=30)
        assert_same_rows(joined, df.join(skewed_df, "key"))
        assert (
            joined.where("key = 0").select(F.spark_partition_id()).distinct().count()
            > 4
        )


@pytest.mark.parametrize("max_landings", [0, 2])
def test_sliced_bar_versions_match_reference_sql(odd, max_landings):
    assert_same_rows(
        bar_versions(odd.raw_bars, max_landings),
        run_sql(odd.folder, audits.BAR_VERSION_HISTORY_SQL),
    )


def test_bar_versions_can_span_and_change_within_slices(spark):
    rng = random.Random(1)
    ingest_times = {
        f"10:00:{rng.randrange(40):02}.{rng.randrange(1, 10**6):06}" for _ in range(150)
    }
    raw_bars = landings(
        spark,
        *(
            make_raw_bar("A", MON, rng.choice([1.0] * 6 + [2.0, None]), ingest_time)
            for ingest_time in sorted(ingest_times)
        ),
    )
    assert_same_rows(
        bar_versions(raw_bars.union(raw_bars), max_landings=1), bar_versions(raw_bars)
    )


def test_versions_as_of_returns_point_in_time_snapshot(odd):
    snapshot = get_versions_as_of(
        bar_versions(odd.raw_bars), datetime(2025, 3, 9, 2, 45)
    )
    expected = current_rows(odd.raw_bars.where("ingested_at <= '2025-03-09T02:45:00'"))
    assert_same_rows(
        *(
            df.select("symbol", "run_date", "close", "volume")
            for df in (snapshot, expected)
        )
    )


def test_watchlist_metrics_match_reference_sql_with_large_lists_and_hot_symbols(
    odd, monkeypatch
):
    monkeypatch.setattr(watchlists, "SEATS_PER_TASK", 1)
    bars = traded_bars(odd.raw_bars)
    correlations = watchlists.compute_pair_correlations(
        bars, odd.watchlists, block_size=3
    )
    assert_same_rows(
        correlations, run_sql(odd.folder, market.WATCHLIST_PAIR_CORRELATIONS_SQL)
    )
    performance = watchlists.compute_daily_performance(bars, odd.watchlists)
    assert_same_rows(
        performance, run_sql(odd.folder, market.WATCHLIST_DAILY_PERFORMANCE_SQL)
    )


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components_of_path_star_and_random_graphs(spark, batch_size):
    rng = random.Random(2)
    nodes = [f"n{i:03}" for i in rng.sample(range(300), 300)]
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[101:180]),
    ]
    edges += [tuple(rng.sample(nodes[180:], 2)) for _ in range(70)]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    with temporary_default_conf(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_size
    ):
        actual = connected_components(
            spark.createDataFrame(pa.table(list(np.array(edges).T), ["a", "b"]))
        )
    assert collect_sorted_rows(actual) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_resolve_chains_handles_long_chains_and_paths_into_cycles(spark):
    chain = spark.range(70).selectExpr("id + 1 AS node", "id AS target")
    path_into_cycle = spark.range(100, 140).selectExpr(
        "id AS node", "IF(id = 139, 135, id + 1) AS target"
    )
    expected = [(node, 0, node) for node in range(1, 71)] + [
        (node, None, None) for node in range(100, 140)
    ]
    assert collect_sorted_rows(resolve_chains(chain.union(path_into_cycle))) == expected


@pytest.mark.parametrize("count", [1, 2, 11, 16, 251])
def test_preceding_min_max_matches_window_aggregates(spark, count):
    df = spark.range(900).selectExpr(
        "id % 2 AS symbol", "id AS trade_date", "hash(id) % 1000 + id * 9 AS close"
    )
    window = preceding_window(count)
    expected = df.withColumns(
        {"highest": F.max("close").over(window), "lowest": F.min("close").over(window)}
    )
    assert_same_rows(with_preceding_min_max(df, "close", count), expected)


def test_find_stale_quotes_uses_one_sort_and_no_aggregation(spark, capsys):
    rows = [
        ("A", day, float(close), day % 2) for day, close in enumerate("122333314444")
    ]
    spans = find_stale_quotes(
        spark.createDataFrame(
            rows, "symbol string, trade_date int, close double, volume long"
        ),
        1,
    )
    plan = get_explain_output(spans, capsys)
    assert "Aggregate" not in plan and plan.count("Sort [") == 1
    expected = [
        (0, 0, 1.0, 1, 0),
        (1, 2, 2.0, 2, 1),
        (3, 6, 3.0, 4, 2),
        (7, 7, 1.0, 1, 1),
        (8, 11, 4.0, 4, 2),
    ]
    assert collect_sorted_rows(spans.drop("symbol")) == expected


def test_watchlist_join_output_is_repartitioned_before_sorting(odd, capsys):
    plan = get_explain_output(
        watchlists.compute_daily_performance(traded_bars(odd.raw_bars), odd.watchlists),
        capsys,
    )
    post_join_plan = plan[plan.index("Exchange hashpartitioning(list_id") :].partition(
        "Join"
    )[0]
    assert "Sort [" not in post_join_plan and "Aggregate" not in post_join_plan
    assert get_shuffle_keys(plan).count("list_id, trade_date") == 1


def test_ewma_is_computed_in_bounded_batches(spark, monkeypatch):
    original_smooth_batches = symbols._smooth_batches

    def smooth_with_size_limit(batches):
        for smoothed in original_smooth_batches(batches):
            if len(smoothed) > 150_000:
                raise MemoryError("too many bars at once")
            yield smoothed

    monkeypatch.setattr(symbols, "_smooth_batches", smooth_with_size_limit)
    bars = bars_from_returns(
        spark, np.random.default_rng(3).normal(0, 0.02, (900, 300))
    ).repartition(1, "symbol")
    sort_keys = [("symbol", "ascending"), ("trade_date", "ascending")]
    actual, input_bars = (
        df.toArrow().sort_by(sort_keys).to_pandas()
        for df in (symbols.compute_ewma_indicators(bars), bars)
    )
    np.testing.assert_allclose(
        actual["ema_12"],
        input_bars.groupby("symbol")["close"].ewm(span=12, adjust=False).mean(),
    )
