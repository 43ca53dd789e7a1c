"""Raw layer audits: row count reconciliation, duplicates, feed conflicts and landing delays.

These reports read every landing, and a frequently polled symbol can skew the data heavily. A hot symbol's
landings are aggregated in stages from the finest grain or range-partitioned, never processed in a single task.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.bars import is_clean, is_tradable, landing_time
from barlake.functions.dates import truncate_to_month
from barlake.operators.landings import (
    BAR_KEY,
    current_rows,
    latest_per_key,
    split_hot_symbols,
)
from barlake.operators.ranking import (
    nearest_rank_percentile,
    with_position,
    with_position_by_window,
)
from barlake.schemas import QUOTE

# The time of day, in UTC, at which the daily run is scheduled.
SCHEDULED_AT = timedelta(hours=13, minutes=30)


def reconcile_row_counts(landings: DataFrame) -> DataFrame:
    """Break down landed rows per date and feed into duplicate, superseded, quarantined, no-volume and staged."""
    group_cols = ["run_date", "source"]
    landed_counts = landings.groupBy(*group_cols).agg(
        F.expr("count(*) AS landed"),
        F.expr("count(DISTINCT symbol, ingested_at) AS different"),
    )
    status = (
        F.when(is_tradable(), "staged")
        .when(is_clean(), "no_volume")
        .otherwise("quarantined")
    )
    statuses = ["quarantined", "no_volume", "staged"]
    status_counts = (
        current_rows(
            landings.select(*group_cols, "symbol", "ingested_at", status.alias("fate"))
        )
        .groupBy(*group_cols)
        .agg(*(F.expr(f"count_if(fate = '{name}') AS {name}") for name in statuses))
    )
    return (
        landed_counts.join(status_counts, group_cols, "left")
        .fillna(0, statuses)
        .selectExpr(
            *group_cols,
            "landed",
            "landed - different AS repeats",
            "different - quarantined - no_volume - staged AS superseded",
            *statuses,
        )
    )


def find_duplicate_keys(landings: DataFrame) -> DataFrame:
    """Return the symbol and date keys with multiple rows, with counts of their distinct landings and quotes."""
    regular_rows, hot_rows = split_hot_symbols(
        landings.select(*BAR_KEY, *QUOTE.names, landing_time().alias("landed_at"))
    )
    # Most bars land only once and are filtered out after the first shuffle.
    duplicates = (
        regular_rows.withColumn("n", F.count("*").over(Window.partitionBy(*BAR_KEY)))
        .where("n > 1")
        .drop("n")
    )
    candidates = duplicates.unionByName(hot_rows)
    landing_counts = candidates.groupBy(*BAR_KEY, *QUOTE.names, "landed_at").agg(
        F.expr("count(*) AS n_rows")
    )
    variant_stats = landing_counts.groupBy(*BAR_KEY, *QUOTE.names).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_landings"),
        F.expr("min(landed_at) AS first_landed"),
        F.expr("max(landed_at) AS last_landed"),
    )
    key_stats = variant_stats.groupBy(*BAR_KEY).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_landings) AS n_landings"),
        F.expr("count(*) AS n_variants"),
        F.expr("min_by(close, first_landed) AS first_close"),
        F.expr("max_by(close, last_landed) AS last_close"),
    )
    return key_stats.where("n_rows > 1")


def summarise_feed_conflicts(landings: DataFrame) -> DataFrame:
    """Count the bars superseded by another feed and measure the differences in close, per month and feed.

    Each feed's latest landing of a bar is compared with the current one, which avoids a self-join. A null counts
    as different from any number. Gaps are relative to the current close and cover only positive closes.
    """
    latest_per_feed = latest_per_key(landings, [*BAR_KEY, "source"], ["ingested_at"])
    newest_first = Window.partitionBy(*BAR_KEY).orderBy(F.desc("ingested_at"))
    compared = latest_per_feed.withColumns(
        {
            "overruled": F.row_number().over(newest_first) > 1,
            "current_close": F.first("close").over(newest_first),
        }
    )
    relative_diff = "IF(overruled AND close > 0 AND current_close > 0, abs(close / current_close - 1), NULL)"
    return compared.groupBy(truncate_to_month("run_date").alias("month"), "source").agg(
        F.expr("count(*) AS n_bars"),
        F.expr("count_if(overruled) AS n_overruled"),
        F.expr("count_if(close IS DISTINCT FROM current_close) AS n_different"),
        F.expr(f"avg({relative_diff}) AS mean_gap"),
        F.expr(f"max({relative_diff}) AS max_gap"),
    )


def summarise_landing_delays(
    landings: DataFrame, scheduled_at: timedelta = SCHEDULED_AT
) -> DataFrame:
    """Compute exact per-symbol percentiles of the seconds from the scheduled run to each distinct landing."""
    regular_rows, hot_rows = split_hot_symbols(
        landings.select(*BAR_KEY, landing_time().alias("landed_at"))
    )
    regular_ranked = with_position_by_window(
        _compute_delays(regular_rows.repartition("symbol"), scheduled_at),
        ["symbol"],
        ["delay"],
    )
    hot_ranked = with_position(
        _compute_delays(hot_rows, scheduled_at), ["symbol"], ["delay"]
    )
    return _compute_delay_percentiles(regular_ranked).unionByName(
        _compute_delay_percentiles(hot_ranked)
    )


def _compute_delays(landings: DataFrame, scheduled_at: timedelta) -> DataFrame:
    scheduled_ts = f"CAST(run_date AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, 0, {scheduled_at.total_seconds()})"
    return landings.distinct().selectExpr(
        "symbol",
        f"CAST(CAST(landed_at - ({scheduled_ts}) AS DECIMAL(18, 6)) AS DOUBLE) AS delay",
        "CAST(landed_at AS DATE) > run_date AS is_late",
    )


def _compute_delay_percentiles(ranked_delays: DataFrame) -> DataFrame:
    return ranked_delays.groupBy("symbol").agg(
        F.expr("count(*) AS n_landings"),
        F.expr("count_if(is_late) AS n_late"),
        nearest_rank_percentile("delay", 50).alias("median_delay"),
        nearest_rank_percentile("delay", 95).alias("p95_delay"),
        F.expr("max(delay) AS max_delay"),
    )
