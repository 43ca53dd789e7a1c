"""Model training and scoring queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlake.models.anomalies import score_bars
from barlake.models.garch import fit_garch
from barlake.models.hidden_states import volatility_states
from barlake.models.regime_classifier import train_and_score
from barlake.models.sector_inference import held_out_accuracy, predict_sectors
from barlake.models.trading_styles import cluster_styles
from barlake.models.volatility_forecast import fit_by_sector
from barlake.operators.landings import traded_bars
from barlake.operators.rolling import rolling_metrics
from barlake.operators.staging import staged_bars
from barlake.queries.shared_sql import WITH_LAYERS
from barlake.sources.scratch import materialize, scratch_path
from barlake.sources.tables import Tables


def vol_regime_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Train on data before ``cutoff`` to predict the regime 20 bars ahead, and score mart rows from ``cutoff`` on."""
    metrics = rolling_metrics(staged_bars(Tables(spark, data_dir).raw_bars))
    predictions, _ = train_and_score(metrics, cutoff, scratch_path(spark, "model"))
    return predictions


def volatility_forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress forward 10-bar volatility on current 10-bar and 20-bar volatility for each sector."""
    tables = Tables(spark, data_dir)
    return fit_by_sector(
        rolling_metrics(staged_bars(tables.raw_bars)), tables.symbol_metadata
    )


VOLATILITY_FORECAST_FIT_SQL = f"""{WITH_LAYERS}, examples AS (
    SELECT sector, ln(vol_10d) AS a, ln(vol_20d) AS b, ln(target) AS y
    FROM (SELECT *, lead(vol_10d, 10) OVER (PARTITION BY symbol ORDER BY trade_date) AS target FROM rolling_mart)
    LEFT JOIN sectors USING (symbol) WHERE vol_10d > 1e-6 AND vol_20d > 1e-6 AND target > 1e-6
), apart AS (
    SELECT *, a - b * nullif(regr_slope(a, b) OVER w, 'NaN') AS only_a,
           b - a * nullif(regr_slope(b, a) OVER w, 'NaN') AS only_b
    FROM examples WINDOW w AS (PARTITION BY sector)
), fitted AS (
    SELECT *, var_pop(only_a) OVER w > 1e-12 AND var_pop(only_b) OVER w > 1e-12 AS is_unique,
           if(is_unique, regr_slope(y, only_a) OVER w, NULL) AS coef_10d,
           if(is_unique, regr_slope(y, only_b) OVER w, NULL) AS coef_20d
    FROM apart WINDOW w AS (PARTITION BY sector)
)
SELECT sector, count(*) AS n_examples, avg(rest) AS intercept, max(coef_10d) AS coef_10d,
       max(coef_20d) AS coef_20d, stddev_pop(rest) AS rmse
FROM (SELECT *, y - coef_10d * a - coef_20d * b AS rest FROM fitted) GROUP BY sector HAVING count(*) >= 100
"""


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast the next bar's volatility."""
    return fit_garch(traded_bars(Tables(spark, data_dir).raw_bars))


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into five trading styles by typical price move, intraday range and liquidity."""
    return cluster_styles(traded_bars(Tables(spark, data_dir).raw_bars))


def infer_missing_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's sector from its price movements, to impute and cross-check the symbol metadata."""
    tables = Tables(spark, data_dir)
    predictions = materialize(
        predict_sectors(traded_bars(tables.raw_bars), tables.symbol_metadata)
    )
    held_out_accuracy(predictions)
    return predictions


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each staged bar and identify its most anomalous feature."""
    return score_bars(rolling_metrics(staged_bars(Tables(spark, data_dir).raw_bars)))


def hidden_volatility_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each return's hidden volatility state, from 0 (lowest) to 2, with the state's level and persistence."""
    return volatility_states(traded_bars(Tables(spark, data_dir).raw_bars))
