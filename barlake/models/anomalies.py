"""Anomaly detection for bars, to catch bad data that passes rule-based validation.

The baseline is estimated from the data: each feature's median and robust scale, and the feature covariance
among inlier bars. The anomaly score is the Mahalanobis distance from that centre.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.windows import lag_by_symbol, preceding_window
from barlake.operators.rolling import LOOKBACK_ROWS
from barlake.sources.scratch import materialize

# Feature definitions as SQL over a mart row. Price moves are normalised by the symbol's recent volatility.
FEATURES = {
    "close_jump": "IF(abs(move_2) < abs(move_1), move_2, move_1) / unit",
    "open_to_close": "ln(close_price / greatest(coalesce(open_price, close_price), close_price / 100)) / unit",
    "close_off_range": "(close_price - (high_price + low_price) / 2) / close_price / unit",
    "wide_range": "sqrt((high_price - low_price) / close_price / unit)",
    "unusual_volume": "log_volume - usual_log_volume",
}

# Default daily volatility when no estimate exists yet, and the bounds that estimates are clipped to.
_TYPICAL_VOL = 0.02
_LEAST_VOL = 0.01
_GREATEST_VOL = 0.04

# Interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349

# Only bars with an absolute z-score below this on every feature are used to estimate the covariance.
_BASELINE_Z_SCORE = 4.0

# Added to each variance, so that a constant feature cannot make the covariance matrix singular.
_RIDGE = 0.05


@dataclass(frozen=True)
class BarAnomalyModel:
    """The fitted centre and scale of each feature, and the whitening matrix that decorrelates them."""

    centres: list[float]
    spreads: list[float]
    whitening: np.ndarray


def bar_features(rolling: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for every mart row. A feature is null where there is insufficient history.

    To keep a bad bar from causing false positives on later bars, each close is compared with the nearer
    of the previous two, and volume with a geometric mean, which is robust to a single outlier.
    """
    recent_vol = F.coalesce(lag_by_symbol("vol_20d"), F.lit(_TYPICAL_VOL))
    reference_cols = {
        "unit": F.least(
            F.greatest(recent_vol, F.lit(_LEAST_VOL)), F.lit(_GREATEST_VOL)
        ),
        "usual_log_volume": F.avg("log_volume").over(preceding_window(LOOKBACK_ROWS)),
        **{
            f"move_{lag}": F.ln(
                F.col("close_price") / lag_by_symbol("close_price", lag)
            )
            for lag in (1, 2)
        },
    }
    return (
        rolling.withColumn("log_volume", F.ln("volume"))
        .withColumns(reference_cols)
        .selectExpr(
            "symbol",
            "trade_date",
            *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
        )
    )


def _standardise(
    features: DataFrame, centres: list[float], spreads: list[float]
) -> DataFrame:
    """Convert features to robust z-scores. Nulls become 0, so they are not treated as anomalous."""
    stats = zip(FEATURES, centres, spreads)
    return features.withColumns(
        {
            name: F.zeroifnull((F.col(name) - centre) / spread)
            for name, centre, spread in stats
        }
    )


def fit(features: DataFrame) -> BarAnomalyModel:
    """Fit the model in two aggregations, using quartiles and trimming for robustness to outliers."""
    quartiles = features.select(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75], 1000) for name in FEATURES)
    ).first()
    q1, centres, q3 = np.array([values or [0.0, 0.0, 0.0] for values in quartiles]).T
    spreads = np.where(q3 > q1, (q3 - q1) / _NORMAL_IQR, 1.0)

    scaled = _standardise(features, centres.tolist(), spreads.tolist())
    inliers = scaled.where(
        " AND ".join(f"abs({name}) < {_BASELINE_Z_SCORE}" for name in FEATURES)
    )
    products = (
        f"coalesce(avg({a} * {b}), 0)"
        for a, b in combinations_with_replacement(FEATURES, 2)
    )
    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    covariance[np.triu_indices(len(FEATURES))] = inliers.selectExpr(*products).first()
    covariance += np.triu(covariance, 1).T + _RIDGE * np.eye(len(FEATURES))
    return BarAnomalyModel(
        centres.tolist(),
        spreads.tolist(),
        np.linalg.inv(np.linalg.cholesky(covariance)),
    )


def _mahalanobis_distance(whitening: np.ndarray) -> Column:
    axes = (
        " + ".join(f"{weight}D * {name}" for name, weight in zip(FEATURES, row))
        for row in whitening.tolist()
    )
    return F.expr(f"sqrt({' + '.join(f'pow({axis}, 2)' for axis in axes)})")


def score(
    features: DataFrame, model: BarAnomalyModel, threshold: float = 12.0
) -> DataFrame:
    """Return each bar's ``anomaly_score``, its most extreme feature, and whether the score exceeds ``threshold``."""
    deviations = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS feature)" for name in FEATURES
    )
    scored = _standardise(features, model.centres, model.spreads).select(
        "symbol",
        "trade_date",
        _mahalanobis_distance(model.whitening).alias("anomaly_score"),
        F.expr(f"greatest({deviations}).feature AS main_feature"),
    )
    return scored.withColumn("is_anomaly", F.col("anomaly_score") > threshold)


def score_bars(rolling: DataFrame) -> DataFrame:
    """Fit the model on all rows of the rolling mart and score them."""
    features = materialize(bar_features(rolling))
    return score(features, fit(features))
