"""The first principal component of returns across all symbols."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.series import (
    collect_series_dates,
    map_series,
    return_series,
    sum_over_batches,
    unit_vectors,
    drop_constant_series,
)
from barlake.sources.scratch import materialize_with_count

# Maximum number of date-space basis vectors multiplied in one pass over the symbols.
MAX_SUBSPACE_DIM = 512

_TOLERANCE = 1e-11


def compute_factor_loadings(
    bars: DataFrame, max_subspace_dim: int = MAX_SUBSPACE_DIM
) -> DataFrame:
    """Compute each symbol's loading on the first principal component of the standardised returns.

    Let X hold one unit vector per symbol. The symbol-by-symbol matrix XX' is never built: X'X has
    the same eigenvalues and only one row per date, so its leading eigenvector is computed first, and
    each symbol is projected onto it to get its loading.
    """
    series, n_symbols = materialize_with_count(
        drop_constant_series(return_series(bars))
    )
    calendar = collect_series_dates(series)
    eigenvalue, eigenvector = (
        _compute_leading_eigenpair(series, calendar, max_subspace_dim)
        if n_symbols
        else (1.0, None)
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "n_returns": batch["bar_return"].value_lengths().cast(pa.int64()),
                    "loading": unit_vectors(batch, calendar)
                    @ eigenvector
                    / np.sqrt(eigenvalue),
                }
            )

    loadings = map_series(
        series, project_batches, "symbol string, n_returns bigint, loading double"
    )
    return loadings.withColumn("explained_share", F.lit(eigenvalue / max(n_symbols, 1)))


def _compute_leading_eigenpair(
    series: DataFrame, calendar: np.ndarray, max_subspace_dim: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of X'X and its eigenvector, signed so that the sum of the loadings is positive.

    Runs subspace iteration until the residual is within tolerance. If the number of dates is at most
    ``max_subspace_dim``, the basis spans the full space and the first pass is exact.
    """
    basis = np.random.default_rng(0).standard_normal(
        (len(calendar), min(len(calendar), max_subspace_dim))
    )
    while True:
        basis = np.linalg.qr(basis).Q
        gram_product, loading_sums = _multiply_gram_matrix(series, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        eigenvalue = float(eigenvalues[-1])
        coefficients = eigenvectors[:, -1]
        if (
            np.linalg.norm((gram_product - eigenvalue * basis) @ coefficients)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, np.copysign(1, loading_sums @ coefficients) * (
                basis @ coefficients
            )
        basis = gram_product


def _multiply_gram_matrix(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X'X @ basis`` and the column sums of ``X @ basis`` in one pass over the symbols."""
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_products(batch: pa.RecordBatch) -> np.ndarray:
        vectors = unit_vectors(batch, calendar)
        projected = vectors @ broadcast_basis.value
        return np.vstack([vectors.T @ projected, projected.sum(axis=0)])

    subspace_dim = basis.shape[1]
    totals = sum_over_batches(
        series, compute_partial_products, basis.size + subspace_dim
    ).reshape(-1, subspace_dim)
    broadcast_basis.unpersist()
    return totals[:-1], totals[-1]
