"""Completeness audits: missing deliveries, gaps in symbol histories, and missing symbol metadata."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.bars import is_tradable
from barlake.functions.dates import explode_date_range
from barlake.functions.windows import lag_by_symbol, history_window, unbounded_window
from barlake.operators.calendar import filter_trading_days, with_calendar_flags
from barlake.operators.landings import LANDING_KEY, current_histories


def find_missing_deliveries(
    landings: DataFrame, watched_symbols: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the watched symbols with no rows on each trading day, along with their last delivery date.

    Only dates between deliveries are generated, which avoids a cross join of symbols and dates. Each watched
    symbol gets a sentinel row after the last date. This turns the period after its last delivery into a
    regular gap and distinguishes it from unwatched symbols.
    """
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in landings.agg(F.min("run_date"), F.max("run_date")).first()
    )
    sentinel_rows = watched_symbols.select("symbol", (max_date + 1).alias("run_date"))
    boundaries = current_histories(
        landings.select(*LANDING_KEY).unionByName(
            sentinel_rows, allowMissingColumns=True
        )
    )
    gaps = (
        boundaries.withColumnRenamed("run_date", "trade_date")
        .withColumns(
            {
                "last_delivered": lag_by_symbol("trade_date"),
                "last_mark": F.max("trade_date").over(unbounded_window()),
            }
        )
        .where(F.col("last_mark") > max_date)
    )
    gap_days = explode_date_range(
        F.coalesce(F.col("last_delivered") + 1, min_date), F.col("trade_date") - 1
    )
    return filter_trading_days(
        gaps.select(gap_days.alias("run_date"), "symbol", "last_delivered"),
        holidays,
        "run_date",
    )


def find_gap_ranges(landings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the ranges of trading days to refetch between each symbol's consecutive tradable bars.

    ``n_days_landed`` counts the days in a gap on which a bar landed but was not tradable.
    """
    current_bars = filter_trading_days(
        current_histories(landings), holidays, "run_date"
    )
    tradable_bars = (
        current_bars.select(
            "symbol",
            F.col("run_date").alias("trade_date"),
            is_tradable().alias("usable"),
        )
        .withColumn("landed_no", F.row_number().over(history_window()).cast("bigint"))
        .where("usable")
        .withColumns(
            {
                "prev_date": lag_by_symbol("trade_date"),
                "prev_no": lag_by_symbol("landed_no"),
            }
        )
    )
    gap_days = tradable_bars.select(
        "symbol",
        "prev_date",
        F.expr("landed_no - prev_no - 1 AS n_days_landed"),
        explode_date_range(F.expr("prev_date + 1"), F.expr("trade_date - 1")).alias(
            "day"
        ),
    )
    return (
        filter_trading_days(gap_days, holidays, "day")
        .groupBy("symbol", "prev_date", "n_days_landed")
        .agg(
            F.expr("min(day) AS gap_start"),
            F.expr("max(day) AS gap_end"),
            F.expr("count(*) AS n_days"),
        )
        .select("symbol", "gap_start", "gap_end", "n_days", "n_days_landed")
    )


def find_session_mismatches(
    bars: DataFrame, holidays: DataFrame, min_bar_ratio: float = 0.5
) -> DataFrame:
    """Return the dates on which the bars do not match the trading calendar.

    A date counts as a full session if it has at least ``min_bar_ratio`` of the month's highest daily bar count.
    Trading days without one are ``no_session`` or ``thin_session``; closed days with bars are
    ``unlisted_session`` or ``stray_bars``. All steps after the initial aggregation process one row per date.
    """
    daily_counts = bars.groupBy("trade_date").agg(F.expr("count(*) AS n"))
    date_ranges = daily_counts.selectExpr(
        "*",
        "coalesce(lead(trade_date) OVER (ORDER BY trade_date) - 1, trade_date) AS until",
    )
    days = date_ranges.withColumn(
        "day", explode_date_range(F.col("trade_date"), F.col("until"))
    ).selectExpr("day AS calendar_date", "IF(day = trade_date, n, 0) AS n_bars")
    is_full_session = f"n_bars >= {min_bar_ratio} * max(n_bars) OVER (PARTITION BY trunc(calendar_date, 'month'))"
    finding = (
        f"CASE WHEN is_trading_day AND n_bars = 0 THEN 'no_session' WHEN n_bars = 0 THEN NULL"
        f" WHEN is_trading_day THEN IF({is_full_session}, NULL, 'thin_session')"
        f" ELSE IF({is_full_session}, 'unlisted_session', 'stray_bars') END AS finding"
    )
    return (
        with_calendar_flags(days, holidays)
        .selectExpr("calendar_date", "n_bars", finding)
        .where("finding IS NOT NULL")
    )


def _normalise_symbol() -> Column:
    """Trim surrounding spaces from the symbol and convert its ASCII letters to upper case."""
    return F.translate(F.trim("symbol"), ascii_lowercase, ascii_uppercase)


def audit_metadata_coverage(landings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Reconcile symbol metadata with the landed symbols, suggesting a near match for those without an entry."""
    landed_symbols = landings.groupBy("symbol").agg(
        F.expr("count(DISTINCT run_date) AS n_days")
    )
    valid_metadata = metadata.where("symbol IS NOT NULL")
    metadata_counts = valid_metadata.groupBy("symbol").agg(
        F.expr("count(*) AS n_entries"), F.expr("count(DISTINCT sector) AS n_sectors")
    )
    near_matches = valid_metadata.groupBy(_normalise_symbol().alias("spelling")).agg(
        F.expr("min(symbol) AS similar")
    )
    status = F.expr(
        "CASE WHEN n_entries = 0 THEN 'no_metadata' WHEN n_days = 0 THEN 'no_bars'"
        " WHEN n_sectors = 0 THEN 'no_sector' WHEN n_sectors > 1 THEN 'conflicting'"
        " WHEN n_entries > 1 THEN 'repeated' ELSE 'ok' END"
    )
    return (
        landed_symbols.join(metadata_counts, "symbol", "full")
        .fillna(0)
        .withColumns({"status": status, "spelling": _normalise_symbol()})
        .join(near_matches, "spelling", "left")
        .withColumn("near_match", F.expr("IF(n_entries = 0, similar, NULL)"))
        .drop("spelling", "similar")
    )
