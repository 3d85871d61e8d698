"""K-means customer clustering and comparison with the rule-based segments."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import clusters, segment_fit
from tillmark.models.points import (
    AXES,
    with_standardized_features,
    with_principal_components,
)
from tillmark.operators.scoring import filter_scorable_customers
from tillmark.plans import modelling
from tillmark.queries.inputs import DataFolder
from tillmark.queries.segmentation import RFM_SCORES_SQL


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the RFM values to zero mean and unit variance for clustering."""
    return with_standardized_features(
        filter_scorable_customers(DataFolder(spark, data_dir).values())
    ).select("customer_id", *AXES)


_Z_SCORES_SQL = ", ".join(
    f"coalesce(({m} - avg({m}::DOUBLE) OVER ()) / nullif(stddev_pop({m}) OVER (), 0), 0) AS z_{m}"
    for m in ("recency", "frequency", "monetary")
)
RFM_STANDARDIZED_SQL = f"SELECT customer_id, {_Z_SCORES_SQL} FROM ({RFM_SCORES_SQL})"


def rfm_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer onto two principal components for the segment scatter plot."""
    features = with_standardized_features(DataFolder(spark, data_dir).segments())
    return with_principal_components(features).select(
        "customer_id", "segment", "pc1", "pc2"
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster assignment and cluster name for the best k."""
    return modelling.cluster_customers(
        DataFolder(spark, data_dir).segmented_warehouse()
    )


def kmeans_k_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inertia and silhouette for k from 2 to 10, flagging the selected k and the elbow."""
    return _train(spark, data_dir).selection()


def kmeans_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, mean RFM values, standardized centroid and name."""
    return _train(spark, data_dir).profiles()


def kmeans_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized centroids for the bar chart, with one row per cluster and metric."""
    return _train(spark, data_dir).centres()


def kmeans_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster and coordinates on the two principal components."""
    return _train(spark, data_dir).map()


def kmeans_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the k-means clusters against the rule-based segments."""
    return _train(spark, data_dir).segment_crosstab()


def segment_cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between clusters and segments using the adjusted Rand index."""
    return _train(spark, data_dir).segment_agreement()


def segment_seeded_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialized from the segments to find customers closer to another cluster."""
    return segment_fit.run_kmeans_from_segments(DataFolder(spark, data_dir).segments())


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silhouette scores for the rule-based segments, comparable to the k-means scores."""
    return segment_fit.compute_silhouettes(DataFolder(spark, data_dir).segments())


def _train(spark: SparkSession, data_dir: str) -> clusters.ClusterResult:
    return clusters.train(DataFolder(spark, data_dir).segments())
