"""Segment fans into marketing audiences with k-means on purchases, attendance and spend.

K-means is sensitive to initialisation, and every restart costs many passes over the data. Restarts
therefore run on a coarse histogram, and only the best result is refined on the full dataset.
MLlib's estimator does not accept initial centres, so the iterations use plain aggregations.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.draws import DEFAULT_SEED
from turnout.sources.scratch import materialize

NUM_AUDIENCES = 5
BEHAVIOUR_COLUMNS = ["tickets_bought", "fixtures_attended", "cashless_cents"]

_FEATURE_COLUMNS = [f"scaled_{name}" for name in BEHAVIOUR_COLUMNS]

# Bins per feature, which caps the histogram at 13,824 cells regardless of the number of fans.
_NUM_BINS = 24
_NUM_RESTARTS = 100
_ITERATIONS_PER_RESTART = 20
# Stop iterating once at most this fraction of fans would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.005
# Squared distances below this are treated as floating-point error from computing a mean.
_DISTANCE_EPSILON = 1e-20


def cluster_fans_by_behaviour(
    fan_records: DataFrame, num_audiences: int = NUM_AUDIENCES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each fan a ``cluster_id``, numbered from the least to the most engaged audience.

    The features are the log-transformed, standardised behaviour columns.
    """
    fans = materialize(fan_records.select("fan_id", *BEHAVIOUR_COLUMNS))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in BEHAVIOUR_COLUMNS]
    fan_count, means, stddevs = fans.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if fan_count == 0:
        return fans.withColumn("cluster_id", F.lit(0))

    scaled = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    points = fans.withColumns(dict(zip(_FEATURE_COLUMNS, scaled)))
    initial_centres = _find_initial_centres(
        _build_histogram(points), num_audiences, seed
    )
    centres = _refine_centres(
        points, _add_missing_centres(points, initial_centres, num_audiences), fan_count
    )
    return points.select(
        *fans.columns,
        _nearest_centre_index(sorted(centres, key=sum)).alias("cluster_id"),
    )


def _build_histogram(points: DataFrame) -> np.ndarray:
    """Return each non-empty cell's count and centroid. Bins are finer in the dense central area."""
    asinh_features = [F.asinh(name) for name in _FEATURE_COLUMNS]
    lows, highs = points.agg(
        F.array(*map(F.min, asinh_features)), F.array(*map(F.max, asinh_features))
    ).first()
    bins = [
        F.least(
            F.floor((value - low) / (high - low or 1.0) * _NUM_BINS),
            F.lit(_NUM_BINS - 1),
        )
        for value, low, high in zip(asinh_features, lows, highs)
    ]
    cells = points.groupBy(F.array(*bins)).agg(
        F.count("*"), *map(F.avg, _FEATURE_COLUMNS)
    )
    return np.array([row[1:] for row in sorted(cells.collect())])


def _add_missing_centres(
    points: DataFrame, centres: list[list[float]], num_audiences: int
) -> list[list[float]]:
    """If there are too few centres, repeatedly add the point furthest from its nearest centre."""
    while len(centres) < num_audiences:
        min_distance = F.array_min(_squared_distances(centres))
        distance, *furthest_point = points.agg(
            F.max(F.struct(min_distance, *_FEATURE_COLUMNS))
        ).first()[0]
        if distance < _DISTANCE_EPSILON:
            break
        centres = [*centres, furthest_point]
    return centres


def _find_initial_centres(
    histogram: np.ndarray, num_audiences: int, seed: int
) -> list[list[float]]:
    """Run weighted k-means++ repeatedly on the histogram and return the lowest-cost centres."""
    counts = histogram[:, 0]
    cell_means = histogram[:, 1:]
    rng = np.random.default_rng(seed)

    def squared_distances(centres: Sequence[np.ndarray]) -> np.ndarray:
        return ((cell_means[:, np.newaxis] - np.array(centres)) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, list[list[float]]]:
        centres, sampling_weights = [], counts
        while len(centres) < num_audiences and sampling_weights.any():
            centres.append(
                rng.choice(cell_means, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = counts * squared_distances(centres).min(axis=1)
        for _ in range(_ITERATIONS_PER_RESTART):
            assignments = squared_distances(centres).argmin(axis=1)
            weights = (assignments == np.unique(assignments)[:, np.newaxis]) * counts
            centres = weights @ cell_means / weights.sum(axis=1, keepdims=True)
        return counts @ squared_distances(centres).min(axis=1), centres.tolist()

    return min(run_kmeans() for _ in range(_NUM_RESTARTS))[1]


def _refine_centres(
    points: DataFrame, centres: list[list[float]], fan_count: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all fans until the cluster assignments converge."""
    while True:
        assigned = points.withColumn("cluster", _nearest_centre_index(centres))
        means = dict(
            assigned.groupBy("cluster")
            .agg(F.array(*map(F.avg, _FEATURE_COLUMNS)))
            .collect()
        )
        new_centres = [means.get(index, centre) for index, centre in enumerate(centres)]
        (reassigned_count,) = assigned.agg(
            F.count_if(F.col("cluster") != _nearest_centre_index(new_centres))
        ).first()
        if reassigned_count <= _CONVERGENCE_TOLERANCE * fan_count:
            return centres
        centres = new_centres


def _nearest_centre_index(centres: Sequence[Sequence[float]]) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centres: Sequence[Sequence[float]]) -> Column:
    features = [F.col(name) for name in _FEATURE_COLUMNS]
    return F.array(
        *[sum((x - c) ** 2 for x, c in zip(features, centre)) for centre in centres]
    )
