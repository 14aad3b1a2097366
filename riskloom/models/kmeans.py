"""K-means implemented as a sequence of grouped aggregations.

MLlib's k-means supports neither multiple starts nor custom initial centroids, and its initialisation depends
on partitioning. Here all starts share each pass over the data, so ten starts cost about as many passes as
one, and all randomness comes from hashing row ids. Each pass collects only per-cluster aggregates.

``points_df`` is the output of ``to_points`` and should be cached.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    lit,
    log,
    min_by,
    posexplode,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from riskloom.functions.values import array_literal
from riskloom.settings import KMEANS_MAX_ITERATIONS, KMEANS_STARTS, SEED

# Total squared centroid shift, in standardised units, at which starts have converged enough to compare.
COMPARISON_TOLERANCE = 1e-4
# Tolerance for refining the best start, small enough that practically no point still changes cluster.
FINAL_TOLERANCE = 1e-8
SEEDING_TRIALS = 3


@dataclass(frozen=True, eq=False)
class Clustering:
    """Per-cluster state after an iteration: centroid, size, squared error and membership fingerprint."""

    centroids: np.ndarray
    sizes: np.ndarray
    errors: np.ndarray
    members: np.ndarray


def to_points(
    df: DataFrame, id_column: str, coordinates: Sequence[Column]
) -> DataFrame:
    """Project ``df`` to the k-means input schema: a 64-bit id and one column per coordinate."""
    return df.select(xxhash64(id_column), *coordinates).toDF(
        "id", *_coordinate_columns(len(coordinates))
    )


def _coordinate_columns(n_dims: int) -> list[str]:
    return [f"_x{axis}" for axis in range(n_dims)]


def _squared_distance(cluster: int, n_dims: int) -> str:
    diffs = (
        f"({name} - centroids[{cluster}][{axis}])"
        for axis, name in enumerate(_coordinate_columns(n_dims))
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _assign_nearest_centroid(df: DataFrame, n_clusters: int, n_dims: int) -> DataFrame:
    """Add ``cluster``, the index of the nearest of ``centroids`` (lowest on ties), and its ``squared_distance``."""
    distances = ", ".join(
        _squared_distance(cluster, n_dims) for cluster in range(n_clusters)
    )
    return df.selectExpr("*", f"array({distances}) AS distances").selectExpr(
        "* EXCEPT (centroids, distances)",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
        "array_min(distances) AS squared_distance",
    )


def assign(
    df: DataFrame, coordinates: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add each row's nearest ``cluster`` (lowest index on ties) and its ``squared_distance``."""
    coordinate_names = _coordinate_columns(len(coordinates))
    temp_columns = {
        **dict(zip(coordinate_names, coordinates)),
        "centroids": array_literal(centroids, "array<array<double>>"),
    }
    return _assign_nearest_centroid(
        df.withColumns(temp_columns), *np.shape(centroids)
    ).drop(*coordinate_names)


def _assign_clusters_per_start(
    points_df: DataFrame, starts: Sequence[np.ndarray]
) -> DataFrame:
    """Assign each point once per ``start``. Centroids are passed as data so every pass reuses the generated code."""
    centroid_sets = array_literal(
        np.array(starts).tolist(), "array<array<array<double>>>"
    )
    exploded_df = points_df.select(
        "*", posexplode(centroid_sets).alias("start", "centroids")
    )
    return _assign_nearest_centroid(exploded_df, *starts[0].shape)


def _run_lloyd_step(
    points_df: DataFrame, starts: Sequence[np.ndarray]
) -> list[Clustering]:
    """Assign all points and update each centroid to its cluster mean. Empty clusters keep their centroid."""
    old_centroids = np.array(starts)
    sums = ", ".join(
        f"sum({name})" for name in _coordinate_columns(old_centroids.shape[2])
    )
    stats_expr = expr(
        f"struct(count(*), array({sums}), sum(squared_distance), bit_xor(id))"
    )
    new_centroids, errors = old_centroids.copy(), np.zeros(old_centroids.shape[:2])
    sizes, fingerprints = np.zeros((2, *old_centroids.shape[:2]), dtype=np.int64)
    for start, cluster, stats in (
        _assign_clusters_per_start(points_df, starts)
        .groupBy("start", "cluster")
        .agg(stats_expr)
        .collect()
    ):
        index = start, cluster
        sizes[index], coordinate_sums, errors[index], fingerprints[index] = stats
        new_centroids[index] = np.array(coordinate_sums) / sizes[index]
    errors = np.maximum(
        errors - sizes * ((new_centroids - old_centroids) ** 2).sum(axis=2), 0.0
    )
    return [
        Clustering(*state) for state in zip(new_centroids, sizes, errors, fingerprints)
    ]


def run_lloyd(
    points_df: DataFrame,
    starts: Sequence[Sequence[Sequence[float]]],
    tolerance: float = 0.0,
    max_iterations: int = KMEANS_MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each start until assignments are stable or centroid shift is below ``tolerance``."""
    active = {
        start_id: np.array(start, dtype=float) for start_id, start in enumerate(starts)
    }
    states: dict[int, Clustering] = {}
    for _ in range(max_iterations):
        if not active:
            break
        for start_id, state in zip(
            list(active), _run_lloyd_step(points_df, list(active.values()))
        ):
            is_stable = start_id in states and np.array_equal(
                states[start_id].members, state.members
            )
            has_converged = (
                (state.centroids - active.pop(start_id)) ** 2
            ).sum() < tolerance
            states[start_id] = state
            if not (is_stable or has_converged):
                active[start_id] = state.centroids
    return [states[start_id] for start_id in sorted(states)]


def _sample_centroids(
    weighted_df: DataFrame, coordinate_names: Sequence[str], seed: int, step: int
) -> np.ndarray:
    """Sample one point per ``start``, weighted by ``squared_distance``, each as a single-centroid list.

    Weighted sampling is done by taking the point with the smallest exponential variate divided by its weight.
    """
    uniform = (
        shiftrightunsigned(xxhash64("id", "start", lit([seed, step])), 12) + 0.5
    ) / 2**52
    keyed_df = weighted_df.withColumn(
        "time", try_divide(-log(uniform), "squared_distance")
    )
    sampled_df = (
        keyed_df.groupBy("start")
        .agg(*(min_by(name, "time").alias(name) for name in coordinate_names))
        .dropna()
    )
    return np.array([[point] for _, *point in sorted(sampled_df.collect())])


def _init_centroids(
    points_df: DataFrame, n_clusters: int, n_starts: int, seed: int
) -> np.ndarray:
    """Run greedy k-means++ for all starts at once, adding the best of a few distance-weighted samples per step."""
    coordinate_names = points_df.columns[1:]
    equal_weight_df = points_df.selectExpr(
        "*", f"explode(sequence(0, {n_starts - 1})) AS start", "1D AS squared_distance"
    )
    centroids = _sample_centroids(equal_weight_df, coordinate_names, seed, 0)
    for step in range(1, n_clusters):
        repeated = np.repeat(centroids, SEEDING_TRIALS, axis=0)
        sampled = (
            _sample_centroids(
                _assign_clusters_per_start(points_df, repeated),
                coordinate_names,
                seed,
                step,
            )
            if centroids.size
            else centroids
        )
        if not sampled.size:
            raise ValueError(
                f"{n_clusters} clusters need at least {n_clusters} distinct points"
            )
        trials = np.concatenate([repeated, sampled], axis=1)
        errors = np.reshape(
            [state.errors.sum() for state in _run_lloyd_step(points_df, trials)],
            (n_starts, SEEDING_TRIALS),
        )
        centroids = trials[np.arange(n_starts) * SEEDING_TRIALS + errors.argmin(axis=1)]
    return centroids


def fit_kmeans(
    points_df: DataFrame,
    n_clusters: int,
    n_starts: int = KMEANS_STARTS,
    seed: int = SEED,
) -> Clustering:
    """Fit several seeded starts and refine the best: fewest empty clusters, then lowest squared error."""
    candidates = run_lloyd(
        points_df,
        _init_centroids(points_df, n_clusters, n_starts, seed),
        COMPARISON_TOLERANCE,
    )
    best = min(
        candidates, key=lambda state: ((state.sizes == 0).sum(), state.errors.sum())
    )
    return run_lloyd(points_df, [best.centroids], FINAL_TOLERANCE)[0]
