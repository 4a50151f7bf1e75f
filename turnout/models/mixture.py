"""Model season ticket holders as a binomial mixture of committed and drifting attendees."""

from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.histories import count_visits
from turnout.sources.scratch import materialize

# Expectation maximisation (EM) is initialised from every pair of these rates with each weight.
_INITIAL_RATES = np.linspace(0.01, 0.99, 9)
_INITIAL_WEIGHTS = (0.05, 0.5, 0.95)
_EM_ITERATIONS = 400
# Clips rates and weights away from 0 and 1 to avoid log(0).
_EPSILON = 1e-9


class BinomialMixture(NamedTuple):
    """Two binomial attendance rates and the mixing weight of the low-rate component."""

    drifting_share: float
    drifting_rate: float
    committed_rate: float


def score_drifting_holders(histories: DataFrame, fixture_count: int) -> DataFrame:
    """Return each holder's probability of drifting, with the fitted parameters on every row.

    The likelihood depends only on the number of holders with each visit count, so only that
    histogram (one row per visit count) is collected to the driver.
    """
    holders = materialize(
        histories.select(
            "fan_id", count_visits(F.col("resolved")).alias("fixtures_attended")
        )
    )
    histogram = np.zeros(fixture_count + 1)
    for visits, holder_count in holders.groupBy("fixtures_attended").count().collect():
        histogram[visits] = holder_count

    mixture = fit_mixture(histogram)
    posterior, _ = _expectation_step(*np.array(mixture), fixture_count)
    p_drifting = F.lit(posterior.tolist())[F.col("fixtures_attended")]
    param_columns = {name: F.lit(value) for name, value in mixture._asdict().items()}
    return holders.withColumns({"p_drifting": p_drifting, **param_columns})


def fit_mixture(histogram: np.ndarray) -> BinomialMixture:
    """Fit the maximum-likelihood mixture to the counts of holders with 0, 1, 2, ... visits."""
    trials = len(histogram) - 1
    initial_params = [
        (weight, *rates)
        for weight in _INITIAL_WEIGHTS
        for rates in combinations(_INITIAL_RATES, 2)
    ]
    weight, low_rate, high_rate = np.array(initial_params).T[:, :, np.newaxis]

    def clipped_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        sums = [
            values.sum(axis=-1, keepdims=True) for values in (numerator, denominator)
        ]
        return np.clip(sums[0] / np.maximum(sums[1], _EPSILON), _EPSILON, 1 - _EPSILON)

    for _ in range(_EM_ITERATIONS):
        drifting_counts = (
            _expectation_step(weight, low_rate, high_rate, trials)[0] * histogram
        )
        weight = clipped_ratio(drifting_counts, histogram)
        low_rate, high_rate = (
            clipped_ratio(counts * np.arange(trials + 1), counts * trials)
            for counts in (drifting_counts, histogram - drifting_counts)
        )

    best_index = np.argmax(
        _expectation_step(weight, low_rate, high_rate, trials)[1] @ histogram
    )
    weight, low_rate, high_rate = (
        float(values[best_index, 0]) for values in (weight, low_rate, high_rate)
    )
    return (
        BinomialMixture(weight, low_rate, high_rate)
        if low_rate <= high_rate
        else BinomialMixture(1 - weight, high_rate, low_rate)
    )


def _expectation_step(
    weight, low_rate, high_rate, trials: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the low-rate posterior and log-likelihood (up to a constant) per visit count."""
    visits = np.arange(trials + 1)
    log_drifting, log_committed = (
        np.log(prior) + visits * np.log(rate) + (trials - visits) * np.log1p(-rate)
        for prior, rate in ((weight, low_rate), (1 - weight, high_rate))
    )
    log_likelihood = np.logaddexp(log_drifting, log_committed)
    return np.exp(log_drifting - log_likelihood), log_likelihood
