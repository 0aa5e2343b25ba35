"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from guildhall.analytics.customers import get_rfm_profiles
from guildhall.warehouse.star import Star

_PROFILE_COLUMNS = ("customer_id", "count_order", "spend", "recency_days")
_CONSTANT_FEATURE_TOLERANCE = 1e-9

# k-means can hit a poor local optimum. Retry with a new seed if the unexplained variance ratio exceeds this.
_GOOD_FIT_THRESHOLD = 0.27
_MAX_FIT_ATTEMPTS = 4


def segment_customers(star: Star, num_segments: int = 5) -> DataFrame:
    """Return each customer's RFM profile with a ``segment``, numbered from 1 by ascending mean spend.

    Runs k-means on standardised order count, spend and recency. Order count and spend are
    log-transformed so that the few largest customers do not dominate the clusters.
    """
    profiles_df, num_customers = get_rfm_profiles(star)
    features = _standardise_features(profiles_df) if num_customers else []
    if not features:
        return profiles_df.select(*_PROFILE_COLUMNS, lit(1).alias("segment"))

    features_df = profiles_df.withColumn("features", array_to_vector(array(*features)))
    clustered_df = _fit_kmeans(
        features_df, num_segments, variance=num_customers * len(features)
    ).transform(features_df)
    mean_spends = clustered_df.groupBy("prediction").agg(avg("spend")).collect()
    clusters_by_spend = [
        cluster
        for _, cluster in sorted((spend, cluster) for cluster, spend in mean_spends)
    ]
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return clustered_df.select(*_PROFILE_COLUMNS, segment.alias("segment"))


def _standardise_features(profiles_df: DataFrame) -> list[Column]:
    """Scale the features to zero mean and unit variance, dropping constant ones."""
    features = [
        log1p("count_order"),
        log1p(greatest("spend", lit(0))),
        col("recency_days").cast("double"),
    ]
    stats = profiles_df.agg(*(array(avg(f), stddev_pop(f)) for f in features)).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev > _CONSTANT_FEATURE_TOLERANCE
    ]


def _fit_kmeans(
    features_df: DataFrame, num_clusters: int, variance: float
) -> KMeansModel:
    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        models.append(KMeans(k=num_clusters, seed=seed, tol=0.02).fit(features_df))
        if models[-1].summary.trainingCost <= _GOOD_FIT_THRESHOLD * variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase behaviour, for targeted campaigns.

    Segment 1 has the lowest mean spend and segment 5 the highest.
    """
    return segment_customers(Star.read(spark, data_dir))
