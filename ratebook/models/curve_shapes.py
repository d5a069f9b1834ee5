"""K-means clustering of deposit-rate curves by slope and hump."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.history import is_plausible_rate
from ratebook.scratch import materialize
from ratebook.together import run_concurrently


def fit_shapes(points: DataFrame, k: int, n_init: int) -> list[tuple[float, float]]:
    """Return the centroids of the best of ``n_init`` k-means runs, sorted by ascending slope.

    Rates have low precision, so duplicates are common. Fit on distinct points weighted by count.
    """
    weighted_points = materialize(
        points.groupBy(F.array(F.round("slope", 6), F.round("hump", 6)).alias("point"))
        .agg(F.count("*").alias("weight"))
        .select(array_to_vector("point").alias("features"), "weight")
    )
    sample = weighted_points.take(k + 1)
    if len(sample) <= k:
        return sorted(tuple(point.features.toArray().tolist()) for point in sample) or [
            (0.0, 0.0)
        ]
    estimators = [
        KMeans(k=k, seed=seed, maxIter=200, weightCol="weight")
        for seed in range(n_init)
    ]
    models = run_concurrently(
        points.sparkSession,
        [partial(kmeans.fit, weighted_points) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (float(slope), float(hump)) for slope, hump in best_model.clusterCenters()
    )


def cluster_curves(curves: DataFrame, k: int = 4, n_init: int = 4) -> DataFrame:
    """Assign each curve whose rates are all plausible to the nearest of at most ``k`` centroids."""
    plausible = curves.filter(F.forall("rates", is_plausible_rate))
    points = materialize(plausible.select("source_id", "periodo", "slope", "hump"))
    candidates = [
        F.struct(
            F.hypot(F.col("slope") - slope, F.col("hump") - hump).alias("distance"),
            F.lit(cluster_id).alias("cluster_id"),
            F.lit(slope).alias("centre_slope"),
            F.lit(hump).alias("centre_hump"),
        )
        for cluster_id, (slope, hump) in enumerate(fit_shapes(points, k, n_init))
    ]
    assigned = points.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assigned.select(*points.columns, "nearest.*").drop("distance")
