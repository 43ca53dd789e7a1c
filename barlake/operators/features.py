"""Daily features for clean bars, with the previous close taken from the previous calendar day or bar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import utc_now
from barlake.operators.landings import clean_bars
from barlake.operators.weeks import drop_overlap_rows, week_partition_columns

# Daily bars have no trade-level data, so vwap is approximated by the typical price. daily_return is a fraction.
_FEATURE_EXPRESSIONS = {
    "daily_return": "try_divide(close - prev_close, prev_close)",
    "vwap": "(high + low + close) / 3",
    "dollar_volume": "close * volume",
    "intraday_range_pct": "try_divide(high - low, open) * 100",
    "gap_pct": "try_divide(open - prev_close, prev_close) * 100",
    "is_green": "close >= open",
}


def with_previous_bar(bars: DataFrame) -> DataFrame:
    """Add ``prev_date`` and ``prev_close`` from the symbol's previous bar, regardless of date gaps."""
    window = Window.partitionBy(*week_partition_columns(bars), "symbol").orderBy(
        "trade_date"
    )
    return bars.withColumns(
        {
            "prev_date": F.lag("trade_date").over(window),
            "prev_close": F.lag("close").over(window),
        }
    )


def with_bar_return(bars: DataFrame) -> DataFrame:
    """Apply ``with_previous_bar`` and add the close-to-close ``bar_return``, null on a symbol's first bar."""
    return with_previous_bar(bars).selectExpr(
        "*", "close / prev_close - 1 AS bar_return"
    )


def bar_returns(bars: DataFrame) -> DataFrame:
    """Add ``bar_return`` and drop the bars where it is null."""
    return with_bar_return(bars).where("bar_return IS NOT NULL")


def with_daily_features(bars: DataFrame, *, across_gaps: bool = False) -> DataFrame:
    """Add the previous close, the daily features and ``processed_at`` to clean bars.

    By default the previous close comes from the previous calendar day. Each date then depends on only two raw
    partitions and can be rerun independently, but Mondays have no return. With ``across_gaps`` it comes
    from the previous bar, which requires the symbol's full history.
    """
    lagged = with_previous_bar(bars)
    if not across_gaps:
        lagged = lagged.withColumn(
            "prev_close", F.expr("IF(prev_date = trade_date - 1, prev_close, NULL)")
        )
    feature_columns = {
        name: F.expr(expression) for name, expression in _FEATURE_EXPRESSIONS.items()
    }
    return lagged.withColumns({**feature_columns, "processed_at": utc_now()})


def processed_bars(landings: DataFrame, *, across_gaps: bool = False) -> DataFrame:
    """Clean the landings and add daily features to produce the processed layer's rows."""
    return with_daily_features(clean_bars(landings), across_gaps=across_gaps)


def processed_by_week(landings: DataFrame) -> DataFrame:
    """Compute ``processed_bars`` partitioned by week, so they can be written by date without another shuffle."""
    return drop_overlap_rows(
        with_daily_features(clean_bars(landings, weekly=True))
    ).sortWithinPartitions("trade_date", "symbol")
