"""Anomaly detection for prices that pass row-level validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.windows import (
    lag_by_symbol,
    history_window,
    lead_by_symbol,
    expanding_window,
)
from barlake.operators.corporate_actions import factor_between, with_adjustments
from barlake.operators.features import with_previous_bar

# Absolute bar-to-bar return above which a price move counts as a jump.
JUMP_THRESHOLD = 0.25

# Maximum relative deviation of a jump's ratio from the nearest integer for it to be classified as a split.
SPLIT_TOLERANCE = 0.05


def find_stale_quotes(clean_bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return runs of at least ``min_bars`` consecutive clean bars with the same close.

    Nearly every bar forms its own run, so grouping by run would hold them all in memory. Run statistics are
    instead computed from the differences in running counts between each run's first and last bar.
    """
    close = F.col("close")
    traded_flag = F.expr("IF(volume > 0, 1, 0)")
    run_boundaries = clean_bars.select(
        "symbol",
        "trade_date",
        "close",
        traded_flag.alias("traded"),
        F.row_number().over(history_window()).cast("bigint").alias("bars_so_far"),
        F.sum(traded_flag).over(expanding_window()).alias("traded_so_far"),
        (~close.eqNullSafe(lag_by_symbol("close"))).alias("is_first"),
        (~close.eqNullSafe(lead_by_symbol("close"))).alias("is_last"),
    ).where("is_first OR is_last")

    def get_start_value(col_name: str) -> Column:
        return F.when(F.col("is_first"), F.col(col_name)).otherwise(
            lag_by_symbol(col_name)
        )

    runs = run_boundaries.select(
        "symbol",
        get_start_value("trade_date").alias("first_date"),
        F.col("trade_date").alias("last_date"),
        "close",
        (F.col("bars_so_far") - get_start_value("bars_so_far") + 1).alias("n_bars"),
        (
            F.col("traded_so_far")
            - get_start_value("traded_so_far")
            + get_start_value("traded")
        ).alias("n_traded"),
        "is_last",
    )
    return runs.where(F.col("is_last") & (F.col("n_bars") >= min_bars)).drop("is_last")


def _with_adjusted_return(bars: DataFrame, actions: DataFrame) -> DataFrame:
    return (
        with_adjustments(with_previous_bar(bars), actions)
        .withColumn(
            "factor",
            factor_between("price_factor", after="prev_date", until="trade_date"),
        )
        .withColumn("ratio", F.expr("try_divide(close, prev_close * factor)"))
        .withColumn("adjusted_return", F.expr("ratio - 1"))
    )


def find_unexplained_jumps(
    bars: DataFrame, actions: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Return bars whose absolute bar-to-bar return, adjusted for splits and dividends, exceeds ``threshold``."""
    jumps = _with_adjusted_return(bars, actions).where(
        F.abs("adjusted_return") > threshold
    )
    return jumps.select(
        "symbol",
        "trade_date",
        "prev_date",
        "prev_close",
        "close",
        "factor",
        "adjusted_return",
    )


def classify_jumps(
    bars: DataFrame, actions: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Infer the most likely ``cause`` of each jump reported by ``find_unexplained_jumps`` from adjacent bars.

    In order of precedence: a ``rebound`` reverses the previous jump. A jump reversed by the next bar is a
    ``decimal_slip``, with a ``suggested_close``, if its ratio is near a power of ten, and otherwise a ``spike``.
    A jump caused only by the corporate action adjustment is ``notice_not_followed``. A persistent jump by a
    near-integer ratio is an ``unannounced_split``. Any other jump is a ``large_move``.
    """
    jumps = _with_jump_causes(bars, actions, threshold).where("cause IS NOT NULL")
    return jumps.select(
        "symbol", "trade_date", "close", "adjusted_return", "cause", "suggested_close"
    )


def repair_closes(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return all ``bars``, correcting closes with a misplaced decimal point and flagging them ``is_repaired``.

    ``adj_close`` is the corrected close adjusted for later splits and dividends.
    """
    return (
        _with_jump_causes(bars, actions, JUMP_THRESHOLD)
        .withColumn("close", F.coalesce("suggested_close", "close"))
        .withColumn(
            "adj_close",
            F.col("close") * factor_between("price_factor", after="trade_date"),
        )
        .selectExpr(
            *bars.columns, "adj_close", "suggested_close IS NOT NULL AS is_repaired"
        )
    )


def _with_jump_causes(
    bars: DataFrame, actions: DataFrame, threshold: float
) -> DataFrame:
    def is_within_threshold(ratio: str) -> str:
        return f"abs({ratio} - 1) <= {threshold}D"

    is_reversed = is_within_threshold("ratio * next_ratio")
    split_ratio = "greatest(ratio, 1 / ratio)"
    cause_conditions = {
        "rebound": f"NOT {is_within_threshold('last_ratio')} AND {is_within_threshold('ratio * last_ratio')}",
        "decimal_slip": f"{is_reversed} AND {is_within_threshold('ratio / power_of_ten')}",
        "spike": is_reversed,
        "notice_not_followed": is_within_threshold("close / prev_close"),
        "unannounced_split": f"abs({split_ratio} / round({split_ratio}) - 1) <= {SPLIT_TOLERANCE}D",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in cause_conditions.items()
    )
    return (
        _with_adjusted_return(bars, actions)
        .withColumns(
            {
                "last_ratio": lag_by_symbol("ratio"),
                "next_ratio": lead_by_symbol("ratio"),
            }
        )
        .withColumn("power_of_ten", F.expr("pow(10, round(log10(ratio)))"))
        .withColumn(
            "cause",
            F.when(
                F.abs("adjusted_return") > threshold,
                F.expr(f"CASE {when_clauses} ELSE 'large_move' END"),
            ),
        )
        .withColumn(
            "suggested_close",
            F.expr("IF(cause = 'decimal_slip', close / power_of_ten, NULL)"),
        )
    )
