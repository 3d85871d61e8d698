"""Evaluate how well the rule-based segments match the clusters in the customer data."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import literal, literal_frame
from tillmark.functions.segments import ALL_SEGMENT
from tillmark.models import kmeans, silhouette
from tillmark.models.points import AXES, with_standardized_features


def compute_silhouettes(segments: DataFrame) -> DataFrame:
    """Compute the mean silhouette score per rule-based segment and overall."""
    with kmeans.held_in_memory(
        with_standardized_features(segments), "segment"
    ) as customers:
        points = customers.selectExpr("0 AS trial", "segment AS group", *AXES)
        scores = silhouette.group_silhouettes(
            points, silhouette.build_group_grids(points)
        )
    if scores:
        scores[ALL_SEGMENT] = silhouette.combine_silhouettes(list(scores.values()))
    rows = (
        {"segment": segment, "customer_count": size, "mean_silhouette": mean}
        for segment, (size, mean, _) in scores.items()
    )
    schema = "segment STRING, customer_count BIGINT, mean_silhouette DOUBLE"
    return literal_frame(segments.sparkSession, rows, schema)


def run_kmeans_from_segments(segments: DataFrame) -> DataFrame:
    """Run k-means initialized at the segment means to find customers closer to another cluster."""
    customers = with_standardized_features(segments).select(
        "customer_id", "segment", *AXES
    )
    with kmeans.held_in_memory(customers, "segment") as points:
        segment_means = sorted(points.groupBy("segment").avg(*AXES).collect())
        initial_centroids = np.array(
            [mean for _, *mean in segment_means] or np.zeros((1, len(AXES)))
        )
        centroids, iterations = kmeans.fit_centroids(points, initial_centroids)
    segment_names = literal([row.segment for row in segment_means], "ARRAY<STRING>")
    return kmeans.with_nearest_centroid(customers, centroids).select(
        "customer_id",
        "segment",
        F.get(segment_names, "cluster").alias("cluster_name"),
        F.col("cluster_distance").alias("centre_distance"),
        F.lit(iterations).alias("rounds_run"),
    )
