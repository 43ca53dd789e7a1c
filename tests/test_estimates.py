"""Test approximate and numerical results against exact brute-force references."""

import math

import numpy as np
import pandas as pd
import pytest

from barlake.analytics import similarity
from barlake.analytics.factors import compute_factor_loadings
from barlake.analytics.similarity import find_similar_symbols
from barlake.analytics.sketches import (
    RETURN_QUANTILES,
    estimate_active_symbols,
    assign_liquidity_deciles,
    find_heavy_hitters,
)
from barlake.operators.landings import traded_bars
from barlake.queries import estimates
from barlake.sources.tables import Tables
from tests.support import (
    bars_from_returns,
    query_reference_layers,
    to_pandas,
    unit_return_vectors,
)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = query_reference_layers(
        data_dir,
        "SELECT month, sector, list(bar_return ORDER BY bar_return) AS returns"
        " FROM bar_returns LEFT JOIN sectors USING (symbol) GROUP BY ALL",
    )
    actual = to_pandas(estimates.approx_return_quantiles(spark, data_dir)).merge(
        exact, validate="1:1"
    )
    assert len(actual) == len(exact)
    for group in actual.to_dict("records"):
        n = len(group["returns"])
        assert group["n_returns"] == n
        for name, quantile in RETURN_QUANTILES.items():
            ranks = np.flatnonzero(group["returns"] == group[name]) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.002 * n + 1


def assert_active_symbols_are_close(raw_bars):
    rows = to_pandas(raw_bars.select("source", "run_date", "symbol"))
    actual = to_pandas(estimate_active_symbols(raw_bars))
    daily = rows.groupby(["source", "run_date"])["symbol"].agg(["size", set])
    assert len(actual) == len(daily)
    for row in actual.itertuples():
        assert row.n_rows == daily.loc[(row.source, row.run_date), "size"]
        for estimate, window_days in [
            (row.symbols_day, 1),
            (row.symbols_30d, 30),
            (row.symbols_to_date, math.inf),
        ]:
            symbol_sets = (
                symbols
                for day, symbols in daily.loc[row.source, "set"].items()
                if 0 <= (row.run_date - day).days < window_days
            )
            exact = len(set().union(*symbol_sets))
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_active_symbol_estimates_on_edge_case_data(odd):
    assert_active_symbols_are_close(odd.raw_bars)


@pytest.fixture
def crowded(spark):
    """Return rows whose symbol cardinality exceeds every sketch's capacity; three symbols hold 33%, 2.1% and 0.9%."""
    upper_bounds = {"flood": 330, "heavy": 351, "light": 360}
    symbol_expr = "CASE " + " ".join(
        f"WHEN id % 1000 < {bound} THEN '{name}'"
        for name, bound in upper_bounds.items()
    )
    return spark.range(240_000).selectExpr(
        "'feed' AS source",
        "DATE '2025-01-01' + CAST(id DIV 8000 AS INT) * 2 AS run_date",
        f"{symbol_expr} ELSE CAST(id % 170000 AS STRING) END AS symbol",
    )


def test_active_symbol_estimates_on_high_cardinality_data(crowded):
    assert_active_symbols_are_close(crowded)


def test_heavy_hitters_on_high_cardinality_data(crowded):
    actual = find_heavy_hitters(crowded).collect()
    assert sorted(row.symbol for row in actual) == ["flood", "flood", "heavy", "heavy"]
    assert {row.month_rows for row in actual} == {128_000, 112_000}
    for row in actual:
        assert (
            abs(
                row.est_rows / row.month_rows
                - {"flood": 0.33, "heavy": 0.021}[row.symbol]
            )
            <= 0.005
        )


def test_heavy_hitter_counts_are_within_tolerance(spark, data_dir):
    exact = query_reference_layers(
        data_dir,
        "SELECT CAST(date_trunc('month', run_date) AS DATE) AS month, symbol, count(*) AS n FROM raw_bars GROUP BY ALL",
    )
    joined = exact.merge(
        to_pandas(estimates.approx_most_landed_symbols(spark, data_dir)),
        how="outer",
        validate="1:1",
    )
    total = joined.groupby("month")["n"].transform("sum")
    is_reported = joined["est_rows"].notna()
    assert (
        is_reported[joined["n"] >= 0.02 * total].all()
        and not is_reported[joined["n"] < 0.01 * total].any()
    )
    assert (
        (joined["month_rows"] == total)
        & (abs(joined["est_rows"] - joined["n"]) <= 0.005 * total + 1)
    )[is_reported].all()


def assert_deciles_are_close(deciles):
    for _, group in deciles.sort_values("turnover").groupby("trade_date"):
        n = len(group)
        assert (
            group["decile"].is_monotonic_increasing
            and (group.groupby("turnover")["decile"].nunique() == 1).all()
        )
        tolerance = math.floor(0.01 * n + 1)
        min_rank = np.maximum(
            group["turnover"].rank(method="min") - tolerance,
            (group["decile"] - 1) * n // 10 + 1,
        )
        max_rank = np.minimum(
            group["turnover"].rank(method="max") + tolerance, group["decile"] * n // 10
        )
        assert (min_rank <= max_rank).all() and group["decile"].between(1, 10).all()


def test_liquidity_deciles(spark, data_dir):
    actual = to_pandas(estimates.approx_liquidity_deciles(spark, data_dir))
    bars = query_reference_layers(
        data_dir, "SELECT symbol, trade_date, close * volume AS turnover FROM bars"
    )
    assert len(actual) == len(bars) == len(actual.merge(bars))
    assert_deciles_are_close(actual)


def test_liquidity_deciles_across_group_sizes(spark):
    sizes = spark.range(1, 122).selectExpr(
        "CAST(id AS INT) AS day", "IF(id > 120, 60000, id) AS n"
    )
    bars = sizes.selectExpr(
        "DATE '2025-01-01' + day AS trade_date", "explode(sequence(1, n)) AS symbol"
    )
    deciles = assign_liquidity_deciles(
        bars.selectExpr("*", "1D AS close", "hash(symbol) AS volume")
    )
    assert_deciles_are_close(to_pandas(deciles))


def assert_neighbours_are_nearly_best(actual, vectors):
    cosines = vectors @ vectors.T
    k = min(5, len(vectors) - 1)
    ordered = actual.sort_values(
        ["symbol", "similarity", "neighbour"], ascending=[True, False, True]
    )
    assert ordered["position"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert (actual["symbol"] != actual["neighbour"]).all() and not actual.duplicated(
        ["symbol", "neighbour"]
    ).any()
    exact = [cosines.at[pair] for pair in zip(actual["symbol"], actual["neighbour"])]
    np.testing.assert_allclose(actual["similarity"], exact, atol=1e-10)
    assert (
        np.sort(cosines, axis=1)[:, -k - 1 : -1].mean() - actual["similarity"].mean()
        <= 0.03
    )


def test_similar_symbols(spark, data_dir):
    actual = to_pandas(estimates.approx_similar_symbols(spark, data_dir))
    assert_neighbours_are_nearly_best(actual, unit_return_vectors(data_dir))


@pytest.mark.parametrize("n_symbols, n_copies", [(3, 0), (1500, 0), (900, 300)])
def test_similar_symbols_with_random_returns_and_small_cells(
    spark, n_symbols, n_copies
):
    returns = np.random.default_rng(3).normal(0, 0.01, (n_symbols, 64))
    returns[:n_copies] = returns[0]
    centred = returns - returns.mean(axis=1, keepdims=True)
    symbols = [f"S{i:04}" for i in range(n_symbols)]
    vectors = pd.DataFrame(
        centred / np.linalg.norm(centred, axis=1, keepdims=True), symbols
    )
    actual = find_similar_symbols(bars_from_returns(spark, returns), cell_size=150)
    assert_neighbours_are_nearly_best(to_pandas(actual), vectors)


def make_uncorrelated_market(spark, n_symbols):
    returns = np.random.default_rng(5).normal(0, 0.01, (n_symbols, 64))
    centred = returns - returns.mean(axis=1, keepdims=True)
    symbols = [f"S{i:04}" for i in range(n_symbols)]
    vectors = pd.DataFrame(
        centred / np.linalg.norm(centred, axis=1, keepdims=True), symbols
    )
    return bars_from_returns(spark, returns), vectors


def test_similarity_search_continues_when_initial_trees_are_insufficient(spark):
    bars, vectors = make_uncorrelated_market(spark, 2000)
    assert_neighbours_are_nearly_best(
        to_pandas(find_similar_symbols(bars, cell_size=32)), vectors
    )


def test_similarity_search_falls_back_to_brute_force_when_error_bound_is_not_met(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_BLOCK_SIZE", 100)
    bars, vectors = make_uncorrelated_market(spark, 300)
    actual = to_pandas(
        find_similar_symbols(bars, trees=2, cell_size=100, max_shortfall=0)
    )
    expected = np.sort(vectors @ vectors.T, axis=1)[:, -2:-7:-1]
    np.testing.assert_allclose(
        actual.sort_values(["symbol", "position"])["similarity"],
        expected.ravel(),
        atol=1e-10,
    )


def test_comparison_count_scales_linearly_with_symbol_count(spark, monkeypatch):
    original_cells_of = similarity.cells_of
    comparison_counts = []

    def count_comparisons(*args):
        cells = original_cells_of(*args)
        comparison_counts.append(
            sum(size**2 for _, size in cells.groupBy("cell").count().collect())
        )
        return cells

    monkeypatch.setattr(similarity, "cells_of", count_comparisons)
    for n_symbols in (1500, 6000):
        rng = np.random.default_rng(4)
        sector_returns = rng.normal(0, 0.006, 64) + rng.normal(0, 0.006, (12, 64))
        returns = sector_returns[rng.integers(12, size=n_symbols)] + rng.normal(
            0, 0.01, (n_symbols, 64)
        )
        centred = returns - returns.mean(axis=1, keepdims=True)
        symbols = [f"S{i:04}" for i in range(n_symbols)]
        vectors = pd.DataFrame(
            centred / np.linalg.norm(centred, axis=1, keepdims=True), symbols
        )
        assert_neighbours_are_nearly_best(
            to_pandas(find_similar_symbols(bars_from_returns(spark, returns))), vectors
        )
    assert comparison_counts[1] / 6000 <= 1.05 * comparison_counts[0] / 1500


@pytest.mark.parametrize("max_directions", [512, 48])
def test_factor_loadings_match_leading_eigenvector(spark, data_dir, max_directions):
    vectors = unit_return_vectors(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(vectors @ vectors.T)
    leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    loadings = compute_factor_loadings(
        traded_bars(Tables(spark, data_dir).raw_bars), max_directions
    )
    actual = to_pandas(loadings).set_index("symbol").sort_index()
    assert actual.index.equals(vectors.index)
    np.testing.assert_allclose(actual["loading"], leading_eigenvector, atol=1e-9)
    np.testing.assert_allclose(
        actual["explained_share"], eigenvalues[-1] / len(vectors)
    )
