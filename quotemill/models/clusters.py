"""Risk and liquidity clustering, using k-means on each symbol's volatility and volume.

A single k-means run often converges to a poor local optimum, and restarts over all symbols are
expensive. Spark therefore aggregates the points into a bounded grid, and the restarts run on the
weighted cells. The best run only initialises Lloyd's algorithm, which Spark runs over all points.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import ANNUALIZATION_FACTOR
from quotemill.models import store
from quotemill.operators.series import filter_positive_closes
from quotemill.session import materialize
from quotemill.storage.warehouse import Warehouse

MODEL = "risk_clusters"
FEATURES = ("volatility", "mean_volume")
NUM_CLUSTERS = 4
MIN_RETURNS = 20

GRID_RESOLUTION = 32
NUM_RESTARTS = 64
# Squared distances up to this are floating-point error from averaging identical points.
ROUNDING_TOLERANCE = 1e-24


def compute_risk_profiles(prices: DataFrame) -> DataFrame:
    """Compute volatility and mean positive volume for symbols with enough non-constant returns."""
    return (
        filter_positive_closes(prices)
        .groupBy("symbol_id", "symbol")
        .agg(
            F.count("log_return").alias("return_count"),
            (ANNUALIZATION_FACTOR * F.stddev_samp("log_return")).alias("volatility"),
            F.avg(F.when(F.col("volume") > 0, F.col("volume"))).alias("mean_volume"),
        )
        .filter(f"return_count >= {MIN_RETURNS} AND volatility > 0 AND mean_volume > 0")
        .select("symbol", *FEATURES)
    )


def cluster_symbols(
    warehouse: Warehouse, prices: DataFrame, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Fit and save the scaling and centroids, and return each profile with its `cluster_id`."""
    profiles = materialize(compute_risk_profiles(prices))
    moments = [
        F.struct(
            F.avg(F.ln(name)).alias("mean"), F.stddev_pop(F.ln(name)).alias("deviation")
        )
        for name in FEATURES
    ]
    scaling = profiles.agg(*moments).toDF(*FEATURES).first().asDict(recursive=True)
    cells, weights = _aggregate_grid_cells(profiles, _scale_features(scaling))
    seeds = (
        _fit_best_centroids(cells, weights, min(k, len(cells))).tolist()
        if len(cells)
        else []
    )
    centroids = _refine_centroids(profiles, _scale_features(scaling), seeds, k)
    store.save(warehouse, MODEL, {"log_scaling": scaling, "centres": sorted(centroids)})
    return assign_clusters(warehouse, profiles)


def assign_clusters(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Assign each profile to the nearest saved centroid. Cluster IDs increase with volatility."""
    model = store.load(warehouse, MODEL)
    distances = _distances_to_centroids(
        _scale_features(model["log_scaling"]), model["centres"]
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return profiles.withColumn("cluster_id", nearest.cast("int"))


def _refine_centroids(
    profiles: DataFrame, features: list[Column], centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm until the within-cluster sum of squares stops decreasing.

    While there are fewer than `k` clusters, the point farthest from its centroid seeds a new one.
    """
    cost = math.inf
    while centroids:
        distances = _distances_to_centroids(features, centroids)
        min_distance = F.array_min(distances)
        clusters = profiles.groupBy(F.array_position(distances, min_distance)).agg(
            F.array(*map(F.avg, features)).alias("mean"),
            F.sum(min_distance).alias("cost"),
            F.max(F.array(min_distance, *features)).alias("farthest"),
        )
        clusters = sorted(clusters.collect())
        previous_cost = cost
        cost = sum(cluster.cost for cluster in clusters)
        centroids = [cluster.mean for cluster in clusters]
        max_distance, *farthest = max(cluster.farthest for cluster in clusters)
        if len(centroids) < k and max_distance > ROUNDING_TOLERANCE:
            centroids.append(farthest)
        elif cost >= previous_cost * (1 - 1e-12):
            break
    return centroids


def _distances_to_centroids(
    features: list[Column], centroids: list[list[float]]
) -> Column:
    squared_distances = [
        sum(
            (feature - coord) ** 2
            for feature, coord in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    ]
    return F.array(*squared_distances).cast("array<double>")


def _scale_features(scaling: dict[str, dict[str, float]]) -> list[Column]:
    return [
        F.zeroifnull(
            F.try_divide(F.ln(name) - F.lit(stats["mean"]), F.lit(stats["deviation"]))
        )
        for name, stats in scaling.items()
    ]


def _aggregate_grid_cells(
    profiles: DataFrame, features: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of the points in each non-empty grid cell.

    Cells widen away from the origin, which bounds the cell count for any number of symbols.
    """
    cell = F.array(
        *[F.floor(F.asinh(feature) * GRID_RESOLUTION) for feature in features]
    )
    cell_stats = profiles.groupBy(cell).agg(
        F.array(*map(F.avg, features)).alias("mean"), F.count("*").alias("weight")
    )
    cells = sorted(cell_stats.collect())
    return np.array([cell.mean for cell in cells]), np.array(
        [cell.weight for cell in cells]
    )


def _fit_best_centroids(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    runs = [
        _fit_kmeans(points, weights, k, np.random.default_rng(seed))
        for seed in range(NUM_RESTARTS)
    ]
    return min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )


def _fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit weighted k-means using Lloyd's algorithm with k-means++ initialisation."""
    centroids = np.empty((0, points.shape[1]))
    sampling_weights = weights
    while len(centroids) < k:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=1)
    cost = math.inf
    distances = _squared_distances(points, centroids)
    while cost > (cost := weights @ distances.min(axis=1)):
        membership = weights * (distances.argmin(axis=1) == np.c_[:k])
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
        distances = _squared_distances(points, centroids)
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)
