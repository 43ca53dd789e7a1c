"""Volatility states learned from the data, as an alternative to the mart's fixed thresholds.

A single hidden Markov model is fitted to all symbols' returns with Baum-Welch. Each state emits zero-mean
Gaussian returns with its own volatility. Tasks run the forward-backward algorithm over their symbols, and
only the expected counts, a small vector, are aggregated in each iteration.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlake.errors import NotConvergedError
from barlake.functions.bars import TRADING_DAYS_PER_YEAR
from barlake.operators.series import (
    map_series,
    to_padded_matrix,
    return_series,
    sum_over_batches,
)
from barlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# A larger absolute return indicates a split or a bad price. Like a zero return, it is masked as uninformative.
JUMP_THRESHOLD = 0.25

_ANNUALISATION_FACTOR = TRADING_DAYS_PER_YEAR**0.5

# Pseudo-count given to the previous estimate in each update. It keeps unvisited states defined.
_PRIOR = 0.01


@dataclass(frozen=True)
class StateModel:
    """HMM parameters: initial probabilities, transition matrix (row to column) and daily volatilities."""

    start: np.ndarray
    switch: np.ndarray
    volatility: np.ndarray

    @classmethod
    def first_guess(cls, n_states: int) -> "StateModel":
        transition_matrix = 0.95 * np.eye(n_states) + 0.05 / n_states
        return cls(
            np.full(n_states, 1 / n_states),
            transition_matrix,
            np.geomspace(0.13, 0.5, n_states) / _ANNUALISATION_FACTOR,
        )

    def smooth(self, batch: pa.RecordBatch) -> "_Posterior":
        """Run the scaled forward-backward algorithm, vectorised over all symbols in a batch."""
        returns, present = (
            matrix.T for matrix in to_padded_matrix(batch["bar_return"])
        )
        informative = present & (returns != 0) & (np.abs(returns) <= JUMP_THRESHOLD)
        density = (
            np.exp(-0.5 * (returns[..., None] / self.volatility) ** 2) / self.volatility
        )
        emission = np.where(informative[..., None], density + 1e-100, 1.0)

        forward = np.empty(emission.shape)
        backward = np.ones(emission.shape)
        scale = np.empty((*returns.shape, 1))
        for step in range(len(returns)):
            joint = (
                forward[step - 1] @ self.switch if step else self.start
            ) * emission[step]
            scale[step] = joint.sum(axis=1, keepdims=True)
            forward[step] = joint / scale[step]
        emission /= scale
        for step in range(len(returns) - 1, 0, -1):
            backward[step - 1] = (emission[step] * backward[step]) @ self.switch.T

        weighted_backward = (emission * backward * present[..., None])[1:]
        transition_counts = self.switch * np.tensordot(
            forward[:-1], weighted_backward, axes=([0, 1], [0, 1])
        )
        return _Posterior(
            returns,
            present,
            informative,
            forward * backward,
            transition_counts,
            np.log(scale).sum(),
        )

    def expected_counts(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return per-state start counts, observation counts, sums of squares and transitions, then the log-likelihood."""
        posterior = self.smooth(batch)
        weights = posterior.states[posterior.telling]
        sum_squares = posterior.returns[posterior.telling] ** 2 @ weights
        start_counts = posterior.states[0].sum(axis=0)
        observation_counts = weights.sum(axis=0)
        return np.r_[
            start_counts,
            observation_counts,
            sum_squares,
            posterior.switches.ravel(),
            posterior.log_likelihood,
        ]


@dataclass(frozen=True)
class _Posterior:
    """Forward-backward results. Per-return arrays are indexed by step and symbol; ``states`` also by state."""

    returns: np.ndarray
    present: np.ndarray
    telling: np.ndarray
    states: np.ndarray
    switches: np.ndarray
    log_likelihood: float


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def fit(
    series: DataFrame,
    n_states: int = 3,
    tolerance: float = 2e-4,
    max_iterations: int = 500,
) -> StateModel:
    """Fit the model until the log-likelihood per return improves by less than ``tolerance``.

    States are sorted by ascending volatility. Raises ``NotConvergedError`` if ``max_iterations`` is exceeded.
    """
    model = StateModel.first_guess(n_states)
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        totals = sum_over_batches(
            series.select("bar_return"),
            model.expected_counts,
            n_states * (n_states + 3) + 1,
        )
        start_counts, observation_counts, sum_squares, *transition_counts = totals[
            :-1
        ].reshape(-1, n_states)
        model = StateModel(
            _shares(start_counts + _PRIOR * model.start),
            _shares(transition_counts + _PRIOR * model.switch),
            np.sqrt(
                (sum_squares + _PRIOR * model.volatility**2)
                / (observation_counts + _PRIOR)
            ),
        )
        previous = log_likelihood
        log_likelihood = totals[-1] / max(observation_counts.sum(), 1)
        if log_likelihood - previous < tolerance:
            break
    else:
        raise NotConvergedError(
            f"The state model still gained {log_likelihood - previous:.2g} in update {max_iterations}"
        )
    order = np.argsort(model.volatility)
    return StateModel(
        model.start[order], model.switch[np.ix_(order, order)], model.volatility[order]
    )


def decode(series: DataFrame, model: StateModel) -> DataFrame:
    """Label each return with its most likely state given the symbol's full history, and that state's parameters.

    ``is_masked`` flags zero returns and jumps, whose state is inferred only from the surrounding bars.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posterior = model.smooth(batch)
            probabilities = posterior.states.swapaxes(0, 1)[posterior.present.T]
            state = probabilities.argmax(axis=1)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(
                        pc.list_parent_indices(batch["trade_date"])
                    ),
                    "trade_date": batch["trade_date"].flatten(),
                    "state": state.astype(np.int32),
                    "probability": np.minimum(probabilities.max(axis=1), 1),
                    "state_annual_vol": model.volatility[state] * _ANNUALISATION_FACTOR,
                    "stay_probability": model.switch[state, state],
                    "is_masked": ~posterior.telling.T[posterior.present.T],
                }
            )

    parameter_fields = "state_annual_vol double, stay_probability double"
    schema = f"symbol string, trade_date date, state int, probability double, {parameter_fields}, is_masked boolean"
    return map_series(series, decode_batches, schema)


def volatility_states(bars: DataFrame, n_states: int = 3) -> DataFrame:
    """Fit the model on all returns and label each with its volatility state."""
    series = materialize(return_series(bars, min_returns=1))
    model = fit(series, n_states)
    log.info(
        "Annual volatilities %s, switching %s",
        model.volatility * _ANNUALISATION_FACTOR,
        model.switch.tolist(),
    )
    return decode(series, model)
