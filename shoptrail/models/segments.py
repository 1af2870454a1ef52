"""Behavioural user segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import has_valid_fields, is_action
from shoptrail.schema import FUNNEL_STEPS
from shoptrail.workspace import materialize, materialize_and_measure


def user_segments(events: DataFrame, num_segments: int = 5, seed: int = 7) -> DataFrame:
    """Cluster users by log action counts and return each user's `segment` and `distance` from its centroid.

    Most users have the same counts as many others, so k-means is fitted on distinct points weighted by frequency.
    """
    user_features = materialize(
        events.filter(is_action(*FUNNEL_STEPS) & has_valid_fields("user_id"))
        .groupBy("user_id")
        .agg(
            *(
                F.log1p(F.count_if(is_action(action))).alias(action)
                for action in FUNNEL_STEPS
            )
        )
    )
    weighted_points, metrics = materialize_and_measure(
        user_features.groupBy(*FUNNEL_STEPS).count(), size=F.count("*")
    )
    if metrics["size"] < 2:
        return user_features.select(
            "user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )

    feature_vector = array_to_vector(F.array(*FUNNEL_STEPS))
    # Unlike the block solver, the row solver handles finding fewer than k centroids.
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row", weightCol="count"
    )
    model = kmeans.fit(weighted_points.withColumn("features", feature_vector))
    assignments = model.transform(
        user_features.withColumn("features", feature_vector)
    ).withColumnRenamed("prediction", "segment")
    centroids = assignments.groupBy("segment").agg(
        *(F.avg(action).alias(f"mean_{action}") for action in FUNNEL_STEPS)
    )
    distance = F.sqrt(
        sum((F.col(action) - F.col(f"mean_{action}")) ** 2 for action in FUNNEL_STEPS)
    )
    # The centroids are safe to broadcast: there is only one row per segment.
    return assignments.join(F.broadcast(centroids), "segment").select(
        "user_id", "segment", distance.alias("distance")
    )
