"""Vendor feed audits: fetch failures and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import explode_dates
from barlake.operators.landings import count_rows_per_date
from barlake.operators.vendor import (
    CELL_PARSERS,
    column_index,
    file_defect,
    has_collision,
    parse_cell,
    split_files,
)

# Fetch outcomes, ordered from worst to best.
OUTCOMES = ["failed", "unreadable", "empty", "wrong_date", "ok"]


def with_outcome(files: DataFrame) -> DataFrame:
    """Add each file's ``outcome``.

    A file is ``failed`` if it has no content, ``unreadable`` if its header is invalid, ``empty`` if it has no
    data lines, ``wrong_date`` if no line matches the requested date, and otherwise ``ok``.
    """

    def matches_run_date(line: Column) -> Column:
        return parse_cell(
            "trade_date", F.split(line, ","), column_index("trade_date")
        ) == F.col("run_date")

    content_outcome = F.when(F.array_size("data_lines") == 0, "empty").when(
        F.exists("data_lines", matches_run_date), "ok"
    )
    outcome = F.coalesce(file_defect(), content_outcome.otherwise("wrong_date"))
    return split_files(files).select(*files.columns, outcome.alias("outcome"))


def count_fetch_outcomes(files: DataFrame) -> DataFrame:
    """Count distinct files and tickers per date, feed and outcome."""
    group_cols = ["run_date", "source", "outcome"]
    distinct_files = (
        with_outcome(files).select(*group_cols, "ticker", "file_id").distinct()
    )
    return distinct_files.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_files"), F.expr("count(DISTINCT ticker) AS n_tickers")
    )


def get_failure_reasons(files: DataFrame, watched_symbols: DataFrame) -> DataFrame:
    """Return the watched symbols with no successful fetch on each fetched date, along with their best outcome."""
    outcome_rank = F.array_position(F.lit(OUTCOMES), F.col("outcome")).cast("int")
    attempts = (
        with_outcome(files)
        .groupBy("run_date", "ticker")
        .agg(
            F.element_at(F.lit(OUTCOMES), F.max(outcome_rank)).alias("best"),
            F.expr("count(DISTINCT file_id) AS n"),
        )
    )
    expected = watched_symbols.withColumn(
        "run_date", explode_dates(count_rows_per_date(files, "run_date"))
    )
    return (
        expected.join(attempts, ["run_date", "ticker"], "left")
        .selectExpr(
            "run_date",
            "symbol",
            "coalesce(best, 'not_fetched') AS reason",
            "coalesce(n, 0) AS n_fetches",
        )
        .where("reason <> 'ok'")
    )


def summarise_header_layouts(files: DataFrame) -> DataFrame:
    """List each feed's normalised headers with first and last seen times, missing columns and a duplicate-column flag."""
    missing_columns = F.array_except(F.lit(list(CELL_PARSERS)), "header")
    return (
        split_files(files)
        .groupBy("source", "header")
        .agg(
            F.expr("count(DISTINCT file_id) AS n_files"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
        .where("header IS NOT NULL")
        .select(
            "source",
            F.array_join("header", ",").alias("layout"),
            "n_files",
            "first_seen",
            "last_seen",
            F.array_join(missing_columns, ",").alias("missing_columns"),
            has_collision().alias("has_collision"),
        )
    )
