"""Cluster customers with k-means and compare the clusters with the rule-based segments."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.errors import AccuracyError
from tillmark.functions.literals import literal, literal_frame
from tillmark.models import kmeans, silhouette
from tillmark.models.metrics import ContingencyTable
from tillmark.models.points import (
    AXES,
    Grid,
    with_standardized_features,
    with_principal_components,
)
from tillmark.models.seeding import initialize_centroids
from tillmark.operators.sampling import SEED
from tillmark.operators.scoring import METRICS, SCORE_COLUMNS

CLUSTER_COUNTS = range(2, 11)
DEFAULT_ELBOW = 5

# Naming rules based on whether a cluster's mean is above (1) or below (-1) the overall mean. The
# first rule that matches on all its metrics applies.
CLUSTER_NAMES = {
    "Best Customers": {"recency": -1, "frequency": 1, "monetary": 1},
    "Lost Customers": {"recency": 1, "frequency": -1, "monetary": -1},
    "Recent/New Customers": {"recency": -1, "frequency": -1},
    "Loyal/Big Spenders": {"frequency": 1, "monetary": 1},
    "Average Customers": {},
}


@dataclass(frozen=True)
class Trial:
    """Evaluation metrics for one candidate number of clusters."""

    k: int
    inertia: float
    silhouette: float


@dataclass(frozen=True)
class ClusterResult:
    """All trials, plus each customer's features and `cluster_id` from the best trial."""

    trials: list[Trial]
    members: DataFrame

    def selection(self) -> DataFrame:
        """Return one row per trial, flagging the chosen k and the elbow of the inertia curve."""
        best_trial = select_best_trial(self.trials)
        elbow_k = find_elbow(self.trials)
        rows = (
            asdict(trial)
            | {"is_chosen": trial is best_trial, "is_elbow": trial.k == elbow_k}
            for trial in self.trials
        )
        schema = "k INT, inertia DOUBLE, silhouette DOUBLE, is_chosen BOOLEAN, is_elbow BOOLEAN"
        return literal_frame(self.members.sparkSession, rows, schema)

    def assignments(self) -> DataFrame:
        """Return each customer with their cluster id and label."""
        labels = literal(
            [profile["cluster_label"] for profile in self._profiles], "ARRAY<STRING>"
        )
        label = F.get(labels, "cluster_id").alias("cluster_label")
        return self.members.select(
            "customer_id", *METRICS, *SCORE_COLUMNS, "segment", "cluster_id", label
        )

    def profiles(self) -> DataFrame:
        """Return the label, size, metric means and standardized centroid of each cluster."""
        mean_fields = (
            f"{prefix}_{metric} DOUBLE"
            for prefix in ("avg", "centre")
            for metric in METRICS
        )
        schema = ", ".join(
            [
                "cluster_id INT, cluster_label STRING, customer_count BIGINT",
                *mean_fields,
            ]
        )
        return literal_frame(self.members.sparkSession, self._profiles, schema)

    def centres(self) -> DataFrame:
        """Unpivot the centroids to one row per cluster and metric for the bar chart."""
        renames = {f"centre_{metric}": metric for metric in METRICS}
        return (
            self.profiles()
            .withColumnsRenamed(renames)
            .unpivot(
                ["cluster_id", "cluster_label"],
                list(METRICS),
                "metric",
                "standardized_mean",
            )
        )

    def map(self) -> DataFrame:
        """Project each customer onto the first two principal components."""
        return with_principal_components(self.members).select(
            "customer_id", "segment", "cluster_id", "pc1", "pc2"
        )

    def segment_crosstab(self) -> DataFrame:
        """Count customers for every segment and cluster combination, including empty ones."""
        table = self._contingency
        rows = (
            {
                "segment": segment,
                "cluster_id": cluster_id,
                "customer_count": table.cells.get((segment, cluster_id), 0),
                "segment_total": segment_total,
                "cluster_total": cluster_total,
            }
            for segment, segment_total in table.first_sizes.items()
            for cluster_id, cluster_total in table.second_sizes.items()
        )
        schema = (
            "segment STRING, cluster_id INT, "
            "customer_count BIGINT, segment_total BIGINT, cluster_total BIGINT"
        )
        return literal_frame(self.members.sparkSession, rows, schema)

    def segment_agreement(self) -> DataFrame:
        """Return one row with the adjusted Rand index of clusters vs. segments and its counts."""
        table = self._contingency
        pair_columns = ("same_segment_pairs", "same_cluster_pairs", "same_both_pairs")
        if max(table.pair_counts()) >= 2**63:
            raise AccuracyError(
                f"the pairs among {table.size} customers are too many for a BIGINT"
            )
        row = {
            "customer_count": table.size,
            "segment_count": len(table.first_sizes),
            "cluster_count": len(table.second_sizes),
            **dict(zip(pair_columns, table.pair_counts())),
            "adjusted_rand": table.adjusted_rand(),
        }
        schema = (
            "customer_count BIGINT, segment_count INT, cluster_count INT, "
            f"{', '.join(f'{name} BIGINT' for name in pair_columns)}, adjusted_rand DOUBLE"
        )
        return literal_frame(self.members.sparkSession, [row], schema)

    @cached_property
    def _contingency(self) -> ContingencyTable:
        return ContingencyTable(self.members, "segment", "cluster_id")

    @cached_property
    def _profiles(self) -> list[dict]:
        """Build one profile per cluster.

        Means are compared as exact fractions, so a cluster that matches the overall means is
        labelled as average.
        """
        sums = (F.sum(column).alias(column) for column in (*METRICS, *AXES))
        totals = self.members.groupBy("cluster_id").agg(
            F.count("*").alias("size"), *sums
        )
        clusters = sorted(totals.collect())
        total_customers = sum(cluster.size for cluster in clusters)
        profiles = []
        for cluster in clusters:
            means = {m: Fraction(cluster[m]) / cluster.size for m in METRICS}
            overall_means = {
                m: Fraction(sum(row[m] for row in clusters)) / total_customers
                for m in METRICS
            }
            profiles.append(
                {
                    "cluster_id": cluster.cluster_id,
                    "cluster_label": cluster_name(
                        {m: means[m] - overall_means[m] for m in METRICS}
                    ),
                    "customer_count": cluster.size,
                    **{f"avg_{m}": float(means[m]) for m in METRICS},
                    **{
                        f"centre_{m}": cluster[f"z_{m}"] / cluster.size for m in METRICS
                    },
                }
            )
        return profiles


def cluster_name(mean_diffs: dict[str, Fraction]) -> str:
    """Return a cluster's name, given the differences between its means and the overall means."""
    return next(
        name
        for name, signs in CLUSTER_NAMES.items()
        if all(mean_diffs[metric] * sign > 0 for metric, sign in signs.items())
    )


def select_best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the trial with the highest silhouette score, breaking ties by the smallest k."""
    return max(trials, key=lambda trial: (trial.silhouette, -trial.k), default=None)


def find_elbow(trials: Sequence[Trial]) -> int:
    """Return the k whose inertia is farthest below the chord from the first trial to the last."""
    if len(trials) < 3:
        return DEFAULT_ELBOW
    first, *interior, last = trials
    slope = (last.inertia - first.inertia) / (last.k - first.k)
    chord_gaps = {
        t.k: first.inertia + slope * (t.k - first.k) - t.inertia for t in interior
    }
    elbow_k = max(chord_gaps, key=chord_gaps.get)
    return elbow_k if chord_gaps[elbow_k] > 0 else DEFAULT_ELBOW


def train(
    segments: DataFrame,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    seed: int = SEED,
) -> ClusterResult:
    """Fit k-means for each cluster count and select the one with the best silhouette score."""
    customers = with_standardized_features(segments)
    with kmeans.held_in_memory(customers) as points:
        clusterings = kmeans.fit(
            points, initialize_centroids(points, cluster_counts, seed)
        )
        trials = evaluate_clusterings(points, clusterings) if clusterings else []
    best_trial = select_best_trial(trials)
    centroids = (
        clusterings[best_trial.k].centres if best_trial else np.zeros((1, len(AXES)))
    )
    members = kmeans.with_nearest_centroid(customers, centroids).withColumnRenamed(
        "cluster", "cluster_id"
    )
    return ClusterResult(trials, members)


def evaluate_clusterings(
    points: DataFrame, clusterings: dict[int, kmeans.Clustering]
) -> list[Trial]:
    """Compute silhouette scores for all clusterings in shared passes over the points."""
    stride = max(clusterings)
    centroids_by_k = {k: clustering.centres for k, clustering in clusterings.items()}
    assignments = kmeans.with_nearest_centroid_per_k(points, cluster=centroids_by_k)
    grids = {
        k * stride + cluster: Grid(mean, radius, silhouette.INITIAL_RESOLUTION)
        for k, clustering in clusterings.items()
        for cluster, (mean, radius) in enumerate(
            zip(clustering.means, clustering.radii)
        )
    }
    groups = assignments.selectExpr(
        "k AS trial", f"k * {stride} + cluster AS group", *AXES
    )
    group_scores = silhouette.group_silhouettes(groups, grids)
    trials = []
    for k, clustering in sorted(clusterings.items()):
        overall_score = silhouette.combine_silhouettes(
            [group_scores[k * stride + cluster] for cluster in range(k)]
        )
        trials.append(Trial(k, clustering.inertia, overall_score.mean))
    return trials
