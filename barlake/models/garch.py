"""One GARCH(1,1) volatility model per symbol, with variance targeting.

Given centred returns e with variance v, the conditional variance h is initialised to v and updated as
``v * (1 - alpha - beta) + alpha * e^2 + beta * h``. The loss is the mean of ``ln(h) + e^2 / h``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlake.operators.series import (
    centre_rows,
    map_batches,
    to_padded_matrix,
    return_series,
    drop_constant_series,
)

MAX_PERSISTENCE = 0.999

# The loss has local minima, so run a full grid search first and then refine around the best point.
GRID_STEP = 0.05
REFINEMENTS = 4

# Symbols fitted per chunk, kept small so that their parameter grids fit in the CPU cache.
_CHUNK_SIZE = 64


def fit_garch(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit each symbol's model and return ``alpha``, ``beta``, the loss and the next-bar volatility forecast."""
    schema = "symbol string, n_returns bigint, alpha double, beta double, loss double, next_vol double"
    return map_batches(
        drop_constant_series(return_series(bars, min_returns)).drop("trade_date"),
        _fit_batches,
        schema,
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_SIZE):
            yield _fit_chunk(batch.slice(start, _CHUNK_SIZE))


def _fit_chunk(series: pa.RecordBatch) -> pa.RecordBatch:
    returns, valid_mask = to_padded_matrix(series["bar_return"])
    n_returns = valid_mask.sum(axis=1)
    squared_residuals = centre_rows(returns, valid_mask) ** 2
    variance = squared_residuals.sum(axis=1) / n_returns
    shocks = squared_residuals / variance[:, None]

    grid = np.stack(np.meshgrid(*[np.arange(0, 1, GRID_STEP)] * 2)).reshape(2, 1, -1)
    neighbour_offsets = np.stack(np.meshgrid([0, -1, 1], [0, -1, 1])).reshape(2, 1, -1)
    candidates = np.repeat(
        grid[:, :, grid.sum(axis=0)[0] <= MAX_PERSISTENCE], len(series), axis=1
    )
    rows = np.arange(len(series))
    for refinement in range(1, REFINEMENTS + 2):
        loss, next_variance = _evaluate_candidates(shocks, n_returns, *candidates)
        best_indices = loss.argmin(axis=1)
        best_params = candidates[:, rows, best_indices, None]
        neighbours = np.maximum(
            best_params + neighbour_offsets * GRID_STEP / 2**refinement, 0
        )
        candidates = np.where(
            neighbours.sum(axis=0) <= MAX_PERSISTENCE, neighbours, best_params
        )
    return pa.record_batch(
        {
            "symbol": series["symbol"],
            "n_returns": n_returns,
            "alpha": best_params[0].ravel(),
            "beta": best_params[1].ravel(),
            "loss": loss[rows, best_indices] + np.log(variance),
            "next_vol": np.sqrt(next_variance[rows, best_indices] * variance),
        }
    )


def _evaluate_candidates(
    shocks: np.ndarray, lengths: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and one-step variance forecast per symbol and candidate, for series scaled to unit variance."""
    omega = 1 - alpha - beta
    variance = np.ones(alpha.shape)
    total_loss = np.zeros(alpha.shape)
    loss = np.empty(alpha.shape)
    next_variance = np.empty(alpha.shape)
    for step, shock in enumerate(shocks.T[:, :, None], start=1):
        total_loss += np.log(variance) + shock / variance
        variance = omega + alpha * shock + beta * variance
        is_last_step = lengths == step
        if is_last_step.any():
            loss[is_last_step], next_variance[is_last_step] = (
                total_loss[is_last_step] / step,
                variance[is_last_step],
            )
    return loss, next_variance
