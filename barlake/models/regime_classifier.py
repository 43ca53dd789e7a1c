"""Predict a symbol's volatility regime 20 bars ahead from the rolling feature table.

Regimes are ordered volatility buckets, so the model forecasts log volatility and buckets the prediction.
This is as accurate here as a logistic regression on the labels, and the normal equations need one
pass over the examples instead of dozens.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.windows import lead_by_symbol, expanding_window, trailing_window
from barlake.operators.rolling import vol_regime
from barlake.sources.files import list_directory, touch
from barlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Marker file written once a model version has been fully saved.
_COMPLETE = "_COMPLETE"

HORIZON = 20

# Clipping bounds for daily volatilities and ranges. Values outside them indicate stale quotes or bad prices.
_QUIETEST, _WILDEST = 0.002, 0.08


@dataclass(frozen=True)
class Accuracy:
    """Accuracy of the model and the majority-class and persistence baselines on rows with a known outcome."""

    rows: int
    model: float | None
    commonest_regime: float | None
    unchanged_regime: float | None


def _clipped_log(value: Column) -> Column:
    return F.when(
        value.isNotNull(),
        F.ln(F.least(F.greatest(value, F.lit(_QUIETEST)), F.lit(_WILDEST))),
    )


def build_examples(rolling: DataFrame) -> DataFrame:
    """Build each mart row's ``inputs`` without look-ahead, and label it with the future regime.

    The current regime is a noisy estimate of a symbol's mean-reverting volatility. The inputs
    therefore include volatility and intraday range over both short trailing windows and an expanding window.
    """
    log_features = rolling.withColumns(
        {
            "range": _clipped_log(F.expr("(high_price - low_price) / close_price")),
            "short_vol": _clipped_log(F.col("vol_10d")),
            "long_vol": _clipped_log(F.col("vol_20d")),
        }
    )
    ranges = [
        F.avg("range").over(window)
        for window in (trailing_window(5), trailing_window(20), expanding_window())
    ]
    volatilities = [
        F.col("short_vol"),
        F.col("long_vol"),
        F.avg("long_vol").over(expanding_window()),
    ]
    # Until a symbol has two returns, impute its volatility as half its range.
    fallback_vol = ranges[-1] - F.ln(F.lit(2.0))
    return log_features.select(
        "symbol",
        "trade_date",
        "vol_regime",
        F.array(
            *ranges, *(F.coalesce(value, fallback_vol) for value in volatilities)
        ).alias("inputs"),
        lead_by_symbol("vol_regime", HORIZON).alias("actual_regime"),
        F.coalesce(lead_by_symbol("long_vol", HORIZON), F.ln(F.lit(_QUIETEST))).alias(
            "label"
        ),
        lead_by_symbol("trade_date", HORIZON).alias("outcome_date"),
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("inputs"))


def train(examples: DataFrame, cutoff: date, model_path: str) -> str | None:
    """Fit the regression on the ``examples`` whose outcome was known before ``cutoff`` and save a new version.

    Returns the most frequent training regime. If the training set is empty, saves nothing and returns ``None``.
    """
    training = examples.where(F.col("outcome_date") < cutoff)
    regime_counts = dict(sorted(training.groupBy("actual_regime").count().collect()))
    if not regime_counts:
        return None
    model = LinearRegression(solver="normal", regParam=0.0001).fit(
        _with_feature_vector(training)
    )
    version_path = f"{model_path}/version-{max(_list_model_versions(examples.sparkSession, model_path), default=0) + 1}"
    model.write().save(version_path)
    touch(examples.sparkSession, f"{version_path}/{_COMPLETE}")
    return max(regime_counts, key=regime_counts.get)


def _list_model_versions(spark: SparkSession, model_path: str) -> list[int]:
    names = list_directory(spark, model_path)
    return sorted(
        int(name.removeprefix("version-"))
        for name in names
        if name.startswith("version-")
    )


def _load_latest_model(spark: SparkSession, model_path: str) -> LinearRegressionModel:
    for version in reversed(_list_model_versions(spark, model_path)):
        if _COMPLETE in list_directory(spark, f"{model_path}/version-{version}"):
            return LinearRegressionModel.load(f"{model_path}/version-{version}")
    raise FileNotFoundError(f"{model_path} holds no trained model")


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_regime`` to ``examples`` using the latest saved model."""
    predictions = _load_latest_model(examples.sparkSession, model_path).transform(
        _with_feature_vector(examples)
    )
    return predictions.select(
        *examples.columns, vol_regime(F.exp("prediction")).alias("predicted_regime")
    )


def compute_accuracy(scored: DataFrame, majority_regime: str | None) -> Accuracy:
    predictions = [
        F.col("predicted_regime"),
        F.lit(majority_regime),
        F.col("vol_regime"),
    ]
    accuracies = (
        F.avg((prediction == F.col("actual_regime")).cast("int"))
        for prediction in predictions
    )
    return Accuracy(*scored.agg(F.count("actual_regime"), *accuracies).first())


def _write_accuracy_report(
    spark: SparkSession, accuracy: Accuracy, cutoff: date, path: str
) -> None:
    columns = (
        F.lit(value).alias(name)
        for name, value in {"cutoff": cutoff, **asdict(accuracy)}.items()
    )
    spark.range(1, numPartitions=1).select(*columns).write.json(path, mode="append")


def train_and_score(
    rolling: DataFrame, cutoff: date, model_path: str
) -> tuple[DataFrame, Accuracy]:
    """Train on outcomes known before ``cutoff``, and score all rows on or after it with the saved model.

    Metrics are appended to the ``accuracy`` log under ``model_path``. If the training set is empty,
    the prediction falls back to the current regime.
    """
    examples = materialize(build_examples(rolling))
    majority_regime = train(examples, cutoff, model_path)
    holdout = examples.where(F.col("trade_date") >= cutoff)
    scored = (
        score(holdout, model_path)
        if majority_regime
        else holdout.withColumn("predicted_regime", F.col("vol_regime"))
    )
    accuracy = compute_accuracy(scored, majority_regime)
    log.info("Regime prediction from %s on: %s", cutoff, accuracy)
    _write_accuracy_report(
        rolling.sparkSession, accuracy, cutoff, f"{model_path}/accuracy"
    )
    return (
        scored.select(
            "symbol", "trade_date", "vol_regime", "actual_regime", "predicted_regime"
        ),
        accuracy,
    )


def predict_day(rolling: DataFrame, day: date, model_path: str) -> DataFrame:
    """Return the latest saved model's prediction for each symbol that traded on ``day``."""
    examples = build_examples(rolling.where(F.col("trade_date") <= day)).where(
        F.col("trade_date") == day
    )
    return score(examples, model_path).select(
        "symbol", "trade_date", "vol_regime", "predicted_regime"
    )
