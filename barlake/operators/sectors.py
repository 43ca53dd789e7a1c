"""Daily sector aggregates and symbol-to-sector lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.windows import trailing_window
from barlake.schemas import SECTOR_DAYS, SECTOR_MART, conform_to_schema
from barlake.sources.scratch import broadcast_if_small, with_join_hint


def with_sector(df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Add each symbol's minimum ``sector`` and ``market_cap_bucket`` from the metadata, or null if unmatched.

    The metadata grows with the market, so Spark decides whether it is small enough to broadcast.
    """
    lookup_df = metadata_df.groupBy("symbol").agg(
        F.expr("min(sector) AS sector"),
        F.expr("min(market_cap_bucket) AS market_cap_bucket"),
    )
    return df.join(lookup_df, "symbol", "left")


def sector_days(staged_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Compute single-day aggregates per sector. Symbols missing from the metadata have a null sector.

    A symbol counts once per metadata row. Duplicate rows become a weight to avoid join fan-out: bars are
    pre-aggregated by weight, and those few partial aggregates are then merged.
    """
    weights_df = metadata_df.groupBy("symbol", "sector").agg(
        F.expr("count(*) AS weight")
    )
    partial_agg_df = (
        staged_df.join(weights_df, "symbol", "left")
        .groupBy("trade_date", "sector", F.expr("coalesce(weight, 1) AS weight"))
        .agg(
            F.expr("count(*) AS stocks"),
            F.expr("count(daily_return) AS n"),
            F.expr("sum(daily_return) AS total"),
            F.expr("var_pop(daily_return) AS variance"),
            F.expr("sum(dollar_volume) AS turnover"),
            F.expr("count_if(daily_return > 0) AS up"),
            F.expr("count_if(daily_return < 0) AS down"),
            F.expr("max(daily_return) AS best"),
            F.expr("min(daily_return) AS worst"),
        )
        .repartition("sector")
    )
    sector_day_window = Window.partitionBy("sector", "trade_date")
    weighted_mean = F.try_divide(
        F.expr("sum(weight * total)").over(sector_day_window),
        F.expr("sum(weight * n)").over(sector_day_window),
    )
    sum_squares_expr = (
        "sum(weight * n * (variance + pow(try_divide(total, n) - mean, 2)))"
    )
    variance_numerator_expr = f"IF(max(best) = min(worst), 0, {sum_squares_expr})"
    return (
        partial_agg_df.withColumn("mean", weighted_mean)
        .groupBy("trade_date", "sector")
        .agg(
            F.expr("sum(stocks) AS num_stocks"),
            F.expr("max(mean) AS sector_return"),
            F.expr(
                f"sqrt(try_divide({variance_numerator_expr}, sum(weight * n) - 1)) AS sector_vol"
            ),
            F.expr("sum(weight * turnover) AS sector_dollar_volume"),
            F.expr("sum(weight * up) AS gainers"),
            F.expr("sum(weight * down) AS losers"),
            F.expr("max(best) AS best_stock_return"),
            F.expr("min(worst) AS worst_stock_return"),
        )
    )


def with_sector_metrics(sector_days_df: DataFrame) -> DataFrame:
    """Add breadth, the five-row moving average return and the daily rank to the output of ``sector_days``."""
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.desc_nulls_last("sector_return")
    )
    metrics_df = sector_days_df.selectExpr(*SECTOR_DAYS.names).withColumns(
        {
            "sector_return_5d_avg": F.avg("sector_return").over(
                trailing_window(5, "sector")
            ),
            "breadth_pct": F.expr("round(gainers / num_stocks * 100, 1)"),
        }
    )
    return conform_to_schema(
        metrics_df.withColumn("daily_rank", F.rank().over(rank_window)), SECTOR_MART
    )


def sector_performance(staged_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Compute mean return, dispersion, turnover, breadth, moving average and rank per date and sector."""
    return with_sector_metrics(sector_days(staged_df, metadata_df))


def with_sector_rank(
    df: DataFrame, sector_mart_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Add ``sector_rank``, the best daily rank among the sectors that the row's symbol belongs to.

    Both lookups have one row per join key, so the result does not need to be re-aggregated.
    """
    # Sets and map keys cannot hold null, so encode the null sector as '' and prefix all other sectors.
    sector_key_expr = "coalesce(concat('=', sector), '')"
    sectors_df = metadata_df.groupBy("symbol").agg(
        F.expr(f"collect_set({sector_key_expr}) AS _sectors")
    )
    entries_expr = f"collect_list(struct({sector_key_expr}, daily_rank))"
    ranks_df = sector_mart_df.groupBy("trade_date").agg(
        F.expr(f"map_from_entries({entries_expr}) AS _ranks")
    )
    best_rank_expr = "array_min(transform(coalesce(_sectors, array('')), name -> try_element_at(_ranks, name)))"
    return (
        df.join(broadcast_if_small(sectors_df), "symbol", "left")
        .join(with_join_hint(ranks_df, sector_mart_df.count()), "trade_date", "left")
        .select(*df.columns, F.expr(f"{best_rank_expr} AS sector_rank"))
    )


def build_leaderboard(sector_mart_df: DataFrame) -> DataFrame:
    """Number all rows of the sector mart by date descending, then by rank ascending.

    Each position is the row number within its date plus the row count of all later dates, so the
    single-partition window processes only one count per date.
    """
    later_dates_window = Window.orderBy(F.desc("trade_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = sector_mart_df.groupBy("trade_date").count()
    offsets_df = offsets_df.select(
        "trade_date",
        F.zeroifnull(F.sum("count").over(later_dates_window)).alias("offset"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("trade_date").orderBy(
            "daily_rank", F.asc_nulls_last("sector")
        )
    )
    return (
        sector_mart_df.join(F.broadcast(offsets_df), "trade_date")
        .withColumn("position", F.col("offset") + row_number)
        .select(
            "position",
            "trade_date",
            "sector",
            "sector_return",
            "breadth_pct",
            "daily_rank",
        )
        .orderBy("position")
    )
