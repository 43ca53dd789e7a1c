"""Analytics on the rolling mart's regime and trend labels: forward returns, transitions and streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.windows import lag_by_symbol, lead_by_symbol, streak_id
from barlake.operators.ranking import exact_median, with_position
from barlake.operators.sectors import with_sector


def get_latest_regimes(rolling: DataFrame, count: int = 10) -> DataFrame:
    """Return the mart's latest ``count`` rows with their row number, regime, Sharpe ratio and drawdown."""
    sort_order = [F.desc("trade_date"), F.asc("symbol")]
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    latest_rows = rolling.orderBy(*sort_order).limit(count)
    return latest_rows.select(
        position,
        "symbol",
        "trade_date",
        "vol_regime",
        "sharpe_20d",
        "drawdown_from_20d_high",
    )


def compute_volume_spike_returns(
    rolling: DataFrame, min_ratio: float = 3.0, horizon: int = 5
) -> DataFrame:
    """Summarise forward returns over ``horizon`` bars after a volume spike, by the regime and trend at the spike."""
    group_cols = ["vol_regime", "trend_label"]
    spikes = (
        rolling.withColumn(
            "outcome", lead_by_symbol("close_price", horizon) / F.col("close_price") - 1
        )
        .where((F.col("volume_ratio_20d") >= min_ratio) & F.isnotnull("outcome"))
        .select(*group_cols, "symbol", "outcome")
    )
    return (
        with_position(spikes, group_cols, ["outcome"])
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_spikes"),
            F.expr("count(DISTINCT symbol) AS n_symbols"),
            F.expr("avg(outcome) AS mean_outcome"),
            exact_median("outcome").alias("median_outcome"),
            F.expr("count_if(outcome > 0) / count(*) AS share_up"),
        )
    )


def compute_regime_transitions(rolling: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute volatility regime transition probabilities per sector, where both bars have a non-null ``vol_20d``."""
    transitions = (
        rolling.withColumn("to_regime", F.expr("IF(vol_20d IS NULL, NULL, vol_regime)"))
        .withColumn("from_regime", lag_by_symbol("to_regime"))
        .dropna(subset=["from_regime", "to_regime"])
    )
    counts = (
        with_sector(transitions, metadata)
        .groupBy("sector", "from_regime", "to_regime")
        .agg(F.expr("count(*) AS n"))
    )
    return counts.withColumn(
        "probability", F.expr("n / sum(n) OVER (PARTITION BY sector, from_regime)")
    )


def find_trend_streaks(rolling: DataFrame) -> DataFrame:
    """Split each symbol's history into streaks of consecutive bars with the same trend label."""
    return (
        rolling.withColumns(
            {
                "spell": streak_id("trend_label"),
                "is_last": lead_by_symbol("trade_date").isNull(),
            }
        )
        .groupBy("symbol", "spell", "trend_label")
        .agg(
            F.expr("min(trade_date) AS start_date"),
            F.expr("max(trade_date) AS end_date"),
            F.expr("count(*) AS n_bars"),
            F.expr(
                "max_by(close_price, trade_date) / min_by(close_price, trade_date) - 1 AS spell_return"
            ),
            F.expr("bool_or(is_last) AS is_latest"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            "trend_label",
            "n_bars",
            "spell_return",
            "is_latest",
        )
    )
