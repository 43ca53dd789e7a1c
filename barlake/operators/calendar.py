"""The trading calendar: weekdays that are not market holidays.

Tables with one row per date are small enough to broadcast or window unpartitioned: a century is 36,525 rows.
"""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.dates import explode_date_range, is_weekend


def _holiday_dates(holidays: DataFrame, column: str) -> DataFrame:
    return F.broadcast(holidays.selectExpr(f"holiday_date AS {column}").distinct())


def filter_trading_days(
    df: DataFrame, holidays: DataFrame, date_column: str
) -> DataFrame:
    """Return the rows whose ``date_column`` is a trading day."""
    weekdays = df.where(~is_weekend(date_column))
    return weekdays.join(
        _holiday_dates(holidays, date_column), date_column, "left_anti"
    )


def trading_days(holidays: DataFrame, start_date: date, end_date: date) -> list[date]:
    """Return the trading days from ``start_date`` to ``end_date``, inclusive."""
    days = holidays.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(F.lit(start_date), F.lit(end_date)).alias("day")
    )
    return sorted(
        row.day for row in filter_trading_days(days, holidays, "day").collect()
    )


def is_trading_day(holidays: DataFrame, day: date) -> bool:
    return bool(trading_days(holidays, day, day))


def date_labels_to_df(
    spark: SparkSession, labels: dict[date, str], label_column: str
) -> DataFrame:
    """Convert a job's per-date outcomes to a DataFrame of ``run_date`` and ``label_column``."""
    table = pa.table(
        {
            "run_date": pa.array(labels, pa.date32()),
            label_column: pa.array(labels.values(), pa.string()),
        }
    )
    return spark.createDataFrame(table)


def with_calendar_flags(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_weekend``, ``is_holiday`` and ``is_trading_day`` for each row's ``calendar_date``."""
    holiday_flags = _holiday_dates(holidays, "calendar_date").withColumn(
        "listed", F.lit(True)
    )
    return (
        days.join(holiday_flags, "calendar_date", "left")
        .withColumns(
            {
                "is_weekend": is_weekend("calendar_date"),
                "is_holiday": F.isnotnull("listed"),
            }
        )
        .withColumn("is_trading_day", F.expr("NOT (is_weekend OR is_holiday)"))
        .drop("listed")
    )


def calendar(holidays: DataFrame) -> DataFrame:
    """Build a date dimension for the years that ``holidays`` covers, with previous and next trading days."""
    date_bounds = holidays.selectExpr(
        "trunc(min(holiday_date), 'year') AS first_day",
        "make_date(year(max(holiday_date)), 12, 31) AS last_day",
    )
    date_range = explode_date_range(F.col("first_day"), F.col("last_day"))
    days = with_calendar_flags(
        date_bounds.select(date_range.alias("calendar_date")), holidays
    )
    trading_date = F.expr("IF(is_trading_day, calendar_date, NULL)")
    asc_window = Window.orderBy("calendar_date")
    desc_window = Window.orderBy(F.desc("calendar_date"))
    return days.withColumns(
        {
            "previous_trading_day": F.max(trading_date).over(
                asc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_trading_day": F.min(trading_date).over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "trading_day_no": F.count(trading_date).over(asc_window),
        }
    )
