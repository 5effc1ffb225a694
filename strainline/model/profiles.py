"""Cluster subjects into recovery profiles by their mean daily metrics."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.operators.daily import nullify_non_finite_metrics
from strainline.schemas import METRICS
from strainline.session import cached, run_concurrently
from strainline.sources.scratch import materialize_with_aggregates

_MEAN_COLUMNS = [f"mean_{metric}" for metric in METRICS]

# Relative differences between means below this threshold are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


def profile_subjects(
    daily_df: DataFrame, num_profiles: int = 4, num_starts: int = 8
) -> DataFrame:
    """Assign each subject with all four metrics to a profile, using k-means on standardised means.

    Profiles are numbered by ascending resting heart rate, and ``distance`` is the Euclidean distance
    to the centroid. K-means can converge to a local optimum, so the best of several runs is kept.
    """
    means = [F.avg(metric).alias(name) for metric, name in zip(METRICS, _MEAN_COLUMNS)]
    subjects_df, cohort_stats = materialize_with_aggregates(
        nullify_non_finite_metrics(daily_df).groupBy("subject_id").agg(*means).dropna(),
        "subjects",
        size=F.count("*"),
        centres=F.array(*map(F.avg, _MEAN_COLUMNS)),
        spreads=F.array(*map(F.stddev_pop, _MEAN_COLUMNS)),
    )
    if not cohort_stats["size"]:
        return subjects_df.withColumns({"profile": F.lit(0), "distance": F.lit(0.0)})

    z_scores = list(
        map(
            _standardise,
            _MEAN_COLUMNS,
            cohort_stats["centres"],
            cohort_stats["spreads"],
        )
    )
    features_df = subjects_df.withColumn(
        "features", array_to_vector(F.array(*z_scores))
    )
    clustered_df = _fit_best_kmeans(features_df, num_profiles, num_starts).transform(
        features_df
    )
    clusters = (
        clustered_df.groupBy("prediction")
        .agg(F.array(*map(F.avg, z_scores)).alias("centre"))
        .orderBy("centre")
        .collect()
    )
    ids_by_heart_rate = F.lit([cluster.prediction for cluster in clusters])
    profile = F.array_position(ids_by_heart_rate, F.col("prediction")) - 1
    centroid = F.lit([cluster.centre for cluster in clusters])[profile]
    distance = F.sqrt(
        sum((z_score - centroid[axis]) ** 2 for axis, z_score in enumerate(z_scores))
    )
    return clustered_df.select(
        *subjects_df.columns,
        profile.cast("int").alias("profile"),
        distance.alias("distance"),
    )


def _standardise(name: str, centre: float, spread: float) -> Column:
    return (
        (F.col(name) - centre) / spread
        if spread > _ROUNDING_TOLERANCE * abs(centre)
        else F.lit(0.0)
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_profiles: int, num_starts: int
) -> KMeansModel:
    params = {"k": num_profiles, "initSteps": num_profiles, "maxIter": 300, "tol": 1e-3}
    estimators = [KMeans(seed=seed, **params) for seed in range(num_starts)]
    with cached(features_df.select("features")) as cached_df:
        models = run_concurrently(
            features_df.sparkSession,
            *(partial(kmeans.fit, cached_df) for kmeans in estimators),
        )
    return min(models, key=lambda model: model.summary.trainingCost)
