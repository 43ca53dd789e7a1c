"""Point-in-time rolling metrics, for training and backtests without look-ahead bias.

The mart is restated whenever a bar is corrected, so its historical rows leak future information. A symbol's
history changes only on days with a late-arriving bar. Each such day starts a new snapshot of the history
(the ``edition`` column), and the standard operators process each snapshot as a separate symbol. A snapshot
includes only the earlier bars within its lookback windows, so the cost stays close to that of one mart build.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.bars import is_tradable
from barlake.operators.features import with_daily_features
from barlake.operators.landings import BAR_KEY, filter_clean, latest_per_key
from barlake.operators.rolling import LOOKBACK_ROWS, rolling_metrics
from barlake.operators.staging import stage_processed
from barlake.schemas import QUOTE

_SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY run_date, known_on"
_BAR_WINDOW = "PARTITION BY symbol, run_date ORDER BY known_on"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_ALWAYS = "DATE '0001-01-01'"
_NEVER = "DATE '9999-12-31'"


def compute_point_in_time_metrics(raw_df: DataFrame) -> DataFrame:
    """Compute the mart row for each symbol and date using only records ingested by the end of that day.

    A bar first ingested on a later day has no output row, but is included in windows from that day on.
    """
    snapshots_df = expand_to_snapshots(raw_df).withColumn(
        "symbol", F.expr("concat(edition, symbol)")
    )
    metrics_df = rolling_metrics(
        stage_processed(with_daily_features(filter_clean(snapshots_df)))
    )
    as_of_df = metrics_df.where("trade_date >= CAST(left(symbol, 10) AS DATE)")
    return as_of_df.withColumn("symbol", F.expr("substring(symbol, 11)"))


def _end_of_day_versions(raw_df: DataFrame) -> DataFrame:
    """Return each bar's latest record per day if it changed, valid from ``known_on`` until ``replaced_on``."""
    dated_df = raw_df.withColumn(
        "known_on", F.expr("greatest(run_date, CAST(ingested_at AS DATE))")
    )
    values_expr = f"struct(bar_ts, {', '.join(QUOTE.names)})"
    return (
        latest_per_key(dated_df, [*BAR_KEY, "known_on"], ["ingested_at"])
        .repartition("symbol")
        .withColumn(
            "is_news",
            F.expr(
                f"{values_expr} IS DISTINCT FROM lag({values_expr}) OVER ({_BAR_WINDOW})"
            ),
        )
        .where("is_news")
        .withColumn(
            "replaced_on", F.expr(f"lead(known_on, 1, {_NEVER}) OVER ({_BAR_WINDOW})")
        )
    )


def expand_to_snapshots(raw_df: DataFrame) -> DataFrame:
    """Explode each bar version into one row per snapshot that needs it. ``edition`` is the snapshot start date.

    A bar is settled from the day it becomes permanently tradable, regardless of later restatements.
    A version drops out of the lookback range once a full window of later bars has settled.
    """
    versions_df = _end_of_day_versions(raw_df)
    last_untradable_expr = f"max(IF(is_tradable, {_ALWAYS}, known_on)) OVER ({_BAR_WINDOW} {_UNBOUNDED_FRAME})"
    settled_on_expr = f"IF(lag(known_on, 1, {_ALWAYS}) OVER ({_BAR_WINDOW}) = {last_untradable_expr}, known_on, NULL)"
    next_settled_exprs = (
        f"lead(settled_on, {n + 1}) IGNORE NULLS OVER ({_SYMBOL_WINDOW})"
        for n in range(LOOKBACK_ROWS)
    )
    bounded_df = (
        versions_df.withColumn("is_tradable", is_tradable())
        .withColumn("settled_on", F.expr(settled_on_expr))
        .selectExpr(
            "*",
            f"greatest({', '.join(f'coalesce({expr}, {_NEVER})' for expr in next_settled_exprs)}) AS reach",
            f"collect_set(IF(known_on > run_date, known_on, NULL)) OVER ({_SYMBOL_WINDOW} {_UNBOUNDED_FRAME}) AS starts",
        )
    )
    first_snapshot_expr = (
        f"coalesce(array_max(filter(starts, day -> day <= known_on)), {_ALWAYS})"
    )
    later_snapshots_expr = (
        "filter(starts, day -> day > known_on AND day <= least(replaced_on - 1, reach))"
    )
    return bounded_df.selectExpr(
        *versions_df.columns,
        f"explode(concat(array({first_snapshot_expr}), {later_snapshots_expr})) AS edition",
    )
