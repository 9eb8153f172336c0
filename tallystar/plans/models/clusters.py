"""Cluster customers by order frequency, average discount and share of loss-making lines."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
)

from tallystar.functions.money import ratio
from tallystar.runtime import checkpoint, run_concurrently, stage


def build_customer_profiles(fact: DataFrame) -> DataFrame:
    """Compute each customer's distinct order count, mean discount per line and share of lines sold at a loss."""
    return fact.groupBy("customer_id").agg(
        count_distinct("order_id").alias("order_count"),
        (F.sum("discount") / count("*")).cast("double").alias("avg_discount"),
        ratio(count_if(col("profit") < 0), count("*")).alias("loss_share"),
    )


def cluster_customers(fact: DataFrame, k: int = 5, num_runs: int = 3) -> DataFrame:
    """Return each customer's profile with its k-means ``cluster``.

    K-means can converge to a poor local optimum, so it is fit with ``num_runs`` seeds and the model with the lowest
    training cost is used.
    """
    profiles = stage(build_customer_profiles(fact))
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", _standardise_features(profiles))
    train_df = checkpoint(features_df.select("features"))
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        fact.sparkSession,
        [partial(estimator.fit, train_df) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _standardise_features(profiles: DataFrame) -> Column:
    """Build a feature vector scaled to zero mean and unit variance across customers. Constant features become 0."""
    features = [log("order_count"), col("avg_discount"), col("loss_share")]
    stats = profiles.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return array_to_vector(array(*scaled))
