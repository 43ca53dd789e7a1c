"""Test the models against brute-force references, held-out data and synthetic series with known ground truth."""

from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from barlake.models import hidden_states
from barlake.models.anomalies import score_bars
from barlake.models.regime_classifier import train_and_score
from barlake.models.sector_inference import held_out_accuracy, predict_sectors
from barlake.models.volatility_forecast import fit_by_sector
from barlake.operators.landings import traded_bars
from barlake.operators.rolling import VOL_REGIMES, rolling_metrics
from barlake.operators.series import return_series, sum_over_batches
from barlake.operators.staging import staged_bars
from barlake.queries import models
from barlake.sources.scratch import scratch_path
from barlake.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    bars_from_returns,
    make_dataframe,
    query_reference_layers,
    collect_sorted_rows,
    to_pandas,
)

CUTOFF = date(2025, 1, 1)


def classify(raw_bars, cutoff=CUTOFF):
    return train_and_score(
        rolling_metrics(staged_bars(raw_bars)),
        cutoff,
        scratch_path(raw_bars.sparkSession, "model"),
    )


def test_classifier_beats_baselines_without_lookahead_bias(spark, sample_dir):
    raw_bars = Tables(spark, sample_dir).raw_bars
    scored, accuracy = classify(raw_bars)
    assert accuracy.rows >= 4000
    assert accuracy.model >= max(
        accuracy.commonest_regime + 0.05, accuracy.unchanged_regime
    )

    expected = query_reference_layers(
        sample_dir,
        "SELECT symbol, trade_date, vol_regime,"
        " lead(vol_regime, 20) OVER (PARTITION BY symbol ORDER BY trade_date) AS actual_regime"
        f" FROM rolling_mart QUALIFY trade_date >= '{CUTOFF}'",
    )
    assert_same_rows(scored.drop("predicted_regime"), pa.table(expected))

    scored_without_future, _ = classify(
        raw_bars.where("run_date < '2025-01-15'").repartition(3)
    )
    scored_with_future = scored.where("trade_date < '2025-01-15'")
    assert_same_rows(
        scored_without_future.drop("actual_regime"),
        scored_with_future.drop("actual_regime"),
    )


@pytest.mark.parametrize(
    "condition, cutoff",
    [("true", CUTOFF), ("true", date(2024, 1, 1)), ("symbol = 'FLAT'", CUTOFF)],
)
def test_classifier_labels_every_row_regardless_of_training_data(
    odd, condition, cutoff
):
    scored, _ = classify(odd.raw_bars.where(condition), cutoff)
    predicted_regimes = {
        regime for (regime,) in collect_sorted_rows(scored, "predicted_regime")
    }
    assert predicted_regimes and predicted_regimes <= set(VOL_REGIMES)


@pytest.mark.parametrize("long_vol", ["0.02D", "vol_10d * 3"])
def test_forecast_fit_is_null_for_collinear_features(spark, long_vol):
    metrics = spark.range(150).selectExpr(
        "'A' AS symbol",
        "id AS trade_date",
        "0.01D + id % 7 / 100 AS vol_10d",
        f"{long_vol} AS vol_20d",
    )
    assert collect_sorted_rows(
        fit_by_sector(metrics, make_dataframe(spark, "symbol_metadata", []))
    ) == [(None, 140, None, None, None, None)]


def garch_loss(returns, alpha, beta):
    residuals = returns - returns.mean()
    long_run_variance = variance = np.mean(residuals**2)
    loss = 0
    for residual in residuals:
        loss = loss + np.log(variance) + residual**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * residual**2
            + beta * variance
        )
    return loss / len(residuals), np.sqrt(variance)


def test_garch_fit_matches_or_beats_grid_search(spark, data_dir):
    series = query_reference_layers(
        data_dir,
        "SELECT symbol, list(bar_return ORDER BY trade_date) AS returns FROM bar_returns"
        " GROUP BY ALL HAVING count(*) >= 100 AND count(DISTINCT bar_return) > 1",
    )
    fits = to_pandas(models.garch_volatility_fit(spark, data_dir))
    assert sorted(fits["symbol"]) == sorted(series["symbol"]) != []
    grid = np.array(
        [(a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20]
    ).T
    for fit in fits.merge(series).itertuples():
        assert (
            fit.n_returns == len(fit.returns)
            and min(fit.alpha, fit.beta) >= 0
            and fit.alpha + fit.beta <= 0.999
        )
        assert (fit.loss, fit.next_vol) == pytest.approx(
            garch_loss(fit.returns, fit.alpha, fit.beta), rel=1e-10
        )
        assert fit.loss <= garch_loss(fit.returns, *grid)[0].min() + 1e-10


def test_style_clusters_are_compact_and_use_expected_features(spark, sample_dir):
    clustered = models.symbol_behaviour_clusters(spark, sample_dir)
    expected = query_reference_layers(
        sample_dir,
        "SELECT symbol, median(abs(bar_return)) AS typical_move, avg((high - low) / close) AS mean_range,"
        " avg(ln(close * volume)) AS log_turnover FROM bars GROUP BY ALL HAVING count(bar_return) >= 60",
    )
    assert_same_rows(clustered.drop("cluster"), pa.table(expected))

    actual = to_pandas(clustered)
    features = actual.drop(columns=["symbol", "cluster"])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(actual["cluster"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == actual["cluster"]).mean() >= 0.97
    assert (
        squared_distances[actual.index, actual["cluster"]].sum()
        <= 0.4 * scaled_features.size
    )


def test_cluster_styles_with_fewer_symbols_than_clusters(spark, odd):
    for symbols in (["ABC"], ["ABC", "TWIN", "FLAT"]):
        bars = traded_bars(odd.raw_bars).where(F.col("symbol").isin(symbols))
        clusters = dict(
            collect_sorted_rows(models.cluster_styles(bars), "symbol", "cluster")
        )
        assert len(clusters) == len(symbols) and clusters["ABC"] == clusters.get(
            "TWIN", 0
        ) != clusters.get("FLAT")


def test_sectors_are_inferred_from_prices(spark, sample_dir):
    predictions = models.infer_missing_sectors(spark, sample_dir)
    expected = query_reference_layers(
        sample_dir,
        "SELECT symbol, sector AS known_sector FROM bars LEFT JOIN sectors USING (symbol)"
        " GROUP BY ALL HAVING count(*) > 60",
    )
    assert_same_rows(predictions.drop("predicted_sector"), pa.table(expected))
    assert held_out_accuracy(predictions) >= 0.85


def test_sector_prediction_has_no_label_leakage(spark, odd):
    other_metadata = odd.symbol_metadata.where("symbol <> 'abc'")
    predicted_sectors = set()
    for sector in (None, "Banks", "Tied", "Its very own"):
        metadata = other_metadata.union(
            make_dataframe(spark, "symbol_metadata", [("abc", sector)])
        )
        prediction = predict_sectors(traded_bars(odd.raw_bars), metadata).where(
            "symbol = 'abc'"
        )
        predicted_sectors |= set(collect_sorted_rows(prediction, "predicted_sector"))
    assert len(predicted_sectors) == 1 and predicted_sectors != {(None,)}


def test_sector_prediction_requires_another_labelled_symbol_but_not_overlapping_dates(
    spark,
):
    bars = bars_from_returns(spark, np.random.default_rng(4).normal(0, 0.01, (2, 60)))
    disjoint_bars = bars.withColumn(
        "trade_date", F.expr("trade_date + IF(symbol = 'S0000', 500, 0)")
    )
    predictions = predict_sectors(
        disjoint_bars, make_dataframe(spark, "symbol_metadata", [("S0000", "Banks")])
    )
    assert collect_sorted_rows(predictions) == [
        ("S0000", "Banks", None),
        ("S0001", None, "Banks"),
    ]


def test_anomaly_scores_flag_decimal_point_errors(spark, sample_dir):
    # Inject synthetic decimal point errors, each of which passes the fixed validation rules.
    bucket_expr = "pmod(hash(symbol, {}), 400)"
    factors = {"close": 10, "open": 0.1, "high": 10, "volume": 10_000}
    corrupted_columns = {
        name: F.expr(
            f"{name} * IF({bucket_expr.format('run_date')} = {bucket}, {factor}, 1)"
        )
        for bucket, (name, factor) in enumerate(factors.items())
    }
    scores = score_bars(
        rolling_metrics(
            staged_bars(
                Tables(spark, sample_dir).raw_bars.withColumns(corrupted_columns)
            )
        )
    )
    actual = to_pandas(
        scores.selectExpr("*", f"least({bucket_expr.format('trade_date')}, 4) AS slip")
    )
    anomaly_rates = actual.groupby("slip")["is_anomaly"].mean()
    assert anomaly_rates[:4].min() >= 0.95 and anomaly_rates[4] <= 0.03
    assert actual.loc[actual["slip"] == 3, "main_feature"].mode()[0] == "unusual_volume"


def test_every_bar_has_a_score_and_every_return_a_state_on_edge_case_data(
    spark, odd_dir
):
    bars = query_reference_layers(odd_dir, "FROM bars")
    scores = to_pandas(models.bar_anomaly_scores(spark, odd_dir))
    assert len(scores) == len(bars) and np.isfinite(scores["anomaly_score"]).all()
    states = to_pandas(models.hidden_volatility_states(spark, odd_dir))
    assert (
        len(states) == bars["bar_return"].count()
        and states["probability"].between(1 / 3, 1).all()
    )
    assert (
        states["is_masked"].sum()
        == ((bars["bar_return"] == 0) | (bars["bar_return"].abs() > 0.25)).sum()
        > 0
    )


def test_hmm_recovers_known_markov_chain(spark):
    rng = np.random.default_rng(5)
    volatility = np.array([0.005, 0.015, 0.045])
    transitions = np.where(
        rng.random((60, 300)) < 0.03, rng.integers(1, 3, (60, 300)), 0
    )
    true_states = (rng.integers(0, 3, (60, 1)) + transitions.cumsum(axis=1)) % 3
    labelled = hidden_states.volatility_states(
        bars_from_returns(spark, rng.normal(0, volatility[true_states]))
    )
    actual = to_pandas(labelled).sort_values(["symbol", "trade_date"])
    fitted_params = actual.groupby("state")[
        ["state_annual_vol", "stay_probability"]
    ].first()
    assert (actual["state"] == true_states.ravel()).mean() >= 0.9
    np.testing.assert_allclose(
        fitted_params["state_annual_vol"], volatility * 252**0.5, rtol=0.05
    )
    np.testing.assert_allclose(fitted_params["stay_probability"], 0.97, atol=0.01)


def test_forward_backward_matches_sum_over_all_paths():
    model = hidden_states.StateModel.first_guess(3)
    returns = np.array([0.01, -0.04, 0.002, 0.03])
    paths = np.array(list(product(range(3), repeat=4)))
    density = (
        np.exp(-0.5 * (returns / model.volatility[paths]) ** 2)
        / model.volatility[paths]
    )
    weights = (
        model.start[paths[:, 0]]
        * model.switch[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        * density.prod(axis=1)
    )
    expected = [
        np.bincount(step_states, weights) / weights.sum() for step_states in paths.T
    ]

    ragged_batch = pa.record_batch({"bar_return": [returns.tolist(), [0.01] * 9]})
    np.testing.assert_allclose(model.smooth(ragged_batch).states[:4, 0], expected)


def test_hmm_fits_and_decodes_in_bounded_batches(spark):
    class SizeLimitedStateModel(hidden_states.StateModel):
        def smooth(self, series):
            if len(series["bar_return"].flatten()) > 150_000:
                raise MemoryError("too many returns at once")
            return super().smooth(series)

    bars = bars_from_returns(
        spark, np.random.default_rng(6).normal(0, 0.02, (900, 300))
    )
    series = return_series(bars).coalesce(1)
    model = SizeLimitedStateModel.first_guess(3)
    full_batch = series.toArrow().sort_by("symbol").combine_chunks().to_batches()[0]
    reference_model = hidden_states.StateModel.first_guess(3)
    np.testing.assert_allclose(
        sum_over_batches(series, model.expected_counts, 19),
        reference_model.expected_counts(full_batch),
    )
    actual = to_pandas(hidden_states.decode(series, model)).sort_values(
        ["symbol", "trade_date"]
    )
    np.testing.assert_allclose(
        actual["probability"],
        reference_model.smooth(full_batch).states.max(axis=2).T.ravel(),
    )
