"""Feature drift detection against the historical data on which the models were trained."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import truncate_to_month

# Monitored features and the value range of each, which is split into equal-width bins.
FEATURE_RANGES = {
    "daily_return": (-0.04, 0.04),
    "intraday_range_pct": (0.0, 8.0),
    "vol_20d": (0.0, 0.04),
    "volume_ratio_20d": (0.0, 2.0),
    "roc_20d": (-16.0, 16.0),
    "drawdown_from_20d_high": (-16.0, 0.0),
}
INNER_BINS = 8

# By convention, a population stability index (PSI) above this indicates drift that calls for retraining.
PSI_DRIFT_THRESHOLD = 0.25

# Single-bar features. The others need a full rolling window, indicated by a non-null ``roc_20d``.
_DAILY_FEATURES = ("daily_return", "intraday_range_pct")

# The underflow bin, the inner bins and the overflow bin. Nulls and incomplete windows get sentinel values.
_BINS = range(INNER_BINS + 2)
_NULL, _SHORT_WINDOW = -1, -2


def _build_bin_expr(feature: str, low: float, high: float) -> str:
    bin_index = f"floor(least(greatest(({feature} - {low}D) / {high - low}D * {INNER_BINS}, -1), {INNER_BINS}))"
    is_short_window = "false" if feature in _DAILY_FEATURES else "roc_20d IS NULL"
    return f"CASE WHEN {feature} IS NULL THEN {_NULL} WHEN {is_short_window} THEN {_SHORT_WINDOW} ELSE {bin_index} + 1 END AS {feature}"


def compute_monthly_drift(rolling_metrics: DataFrame) -> DataFrame:
    """Compute the null rate and the PSI against all earlier months, per month and feature.

    The PSI excludes nulls and the incomplete windows at the start of a history, which reflect a new symbol
    rather than a market change. It is null if the month or its baseline has no remaining values.

    Rows are aggregated into one histogram per month and feature before comparison. Additive smoothing of 0.5
    per bin keeps the logarithm defined for empty bins.
    """
    bin_exprs = (
        F.expr(_build_bin_expr(name, *bounds))
        for name, bounds in FEATURE_RANGES.items()
    )
    count_conditions = {
        "n_values": "bin >= 0",
        **{f"bin_{i}": f"bin = {i}" for i in _BINS},
    }
    histograms = (
        rolling_metrics.select(
            truncate_to_month("trade_date").alias("month"), *bin_exprs
        )
        .unpivot("month", list(FEATURE_RANGES), "feature", "bin")
        .groupBy("month", "feature")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if(bin = {_NULL}) / count(*) AS null_share"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )
    baseline_window = "PARTITION BY feature ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    baselines = (
        f"sum({name}) OVER ({baseline_window}) AS past_{name}"
        for name in count_conditions
    )

    def build_psi_term(i: int) -> str:
        actual, expected = (
            f"(({prefix}bin_{i} + 0.5D) / ({prefix}n_values + {len(_BINS) / 2}D))"
            for prefix in ("", "past_")
        )
        return f"({actual} - {expected}) * ln({actual} / {expected})"

    psi_expr = f"IF(n_values > 0 AND past_n_values > 0, {' + '.join(map(build_psi_term, _BINS))}, NULL)"
    return (
        histograms.selectExpr("*", *baselines)
        .selectExpr(
            "month", "feature", "n_rows", "null_share", f"{psi_expr} AS stability_index"
        )
        .withColumn("has_shifted", F.col("stability_index") > PSI_DRIFT_THRESHOLD)
    )
