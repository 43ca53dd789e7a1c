"""Infer each symbol's sector from its returns.

A sector's daily signal is the sum of its members' ranked returns net of the market. Each symbol is assigned
the sector whose signal best matches its own ranked returns. A symbol is excluded from its own sector's signal,
so every prediction is leave-one-out. Ranks are scaled to integers, which makes that subtraction exact:
a symbol's own sector label in the metadata cannot leak into its prediction.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.features import bar_returns
from barlake.operators.sectors import with_sector
from barlake.operators.series import MIN_RETURNS
from barlake.sources.scratch import broadcast_if_small, materialize

log = logging.getLogger(__name__)

# The ``move`` column is a return's rank within its symbol's history, scaled to plus or minus this value.
_MOVE_RANGE = 1000

# Every symbol gets a zero ``move`` on this date, so it joins to every sector even without overlapping dates.
_SENTINEL_DATE = "DATE '9999-12-31'"


def _rank_returns(bars: DataFrame) -> DataFrame:
    """Rank-transform returns within each symbol, so that splits and decimal-point errors cannot dominate."""
    symbol_window = Window.partitionBy("symbol")
    rank_window = symbol_window.orderBy("bar_return")
    ranked = bar_returns(bars).withColumns(
        {
            "n": F.count("*").over(
                rank_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "twice_rank": F.rank().over(rank_window) + F.count("*").over(rank_window),
            "is_first": F.row_number().over(rank_window) == 1,
        }
    )
    rank_struct = (
        f"struct(trade_date, (twice_rank - n - 1) * {_MOVE_RANGE} DIV n AS move)"
    )
    sentinel_struct = f"struct({_SENTINEL_DATE} AS trade_date, 0L AS move)"
    return ranked.where(f"n >= {MIN_RETURNS}").selectExpr(
        "symbol",
        f"inline(IF(is_first, array({rank_struct}, {sentinel_struct}), array({rank_struct})))",
    )


def predict_sectors(bars: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the ``known_sector`` and ``predicted_sector`` of each symbol with enough returns."""
    ranked_returns = materialize(
        with_sector(_rank_returns(bars), metadata).drop("market_cap_bucket")
    )
    date_window = "OVER (PARTITION BY trade_date)"
    signals = (
        ranked_returns.groupBy("trade_date", F.col("sector").alias("candidate"))
        .agg(F.expr("sum(move) AS total"), F.expr("count(*) AS members"))
        .withColumn(
            "market", F.expr(f"sum(total) {date_window} DIV sum(members) {date_window}")
        )
        .where("candidate IS NOT NULL")
    )
    candidate_scores = (
        ranked_returns.join(broadcast_if_small(signals), "trade_date", "left")
        .withColumns(
            {
                "own": F.expr("CAST(sector <=> candidate AS INT)"),
                "net": F.expr("move - market"),
            }
        )
        .withColumn("signal", F.expr("total - members * market - own * net"))
        .groupBy("symbol", "sector", "candidate")
        .agg(
            F.expr("bool_or(members > own) AS has_others"),
            F.expr(
                "coalesce(try_divide(sum(net * signal), sqrt(sum(pow(signal, 2)))), 0) AS fit"
            ),
        )
    )
    return candidate_scores.groupBy(
        "symbol", F.col("sector").alias("known_sector")
    ).agg(
        F.expr(
            "max(IF(has_others, struct(fit, candidate), NULL)).candidate AS predicted_sector"
        )
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Log and return the prediction accuracy over symbols with a known sector."""
    n_labelled, accuracy = (
        predictions.where("known_sector IS NOT NULL")
        .selectExpr("count(*)", "avg(CAST(predicted_sector <=> known_sector AS INT))")
        .first()
    )
    log.info("Held-out sector accuracy on %d symbols: %s", n_labelled, accuracy)
    return accuracy
