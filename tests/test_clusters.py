import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force, samples
from tests.comparison import as_pandas, assert_same_rows, get_single_row
from tillmark.errors import AccuracyError
from tillmark.models import clusters, kmeans, points, segment_fit, silhouette
from tillmark.models.clusters import Trial
from tillmark.models.seeding import initialize_centroids
from tillmark.operators.scoring import METRICS
from tillmark.queries import clusters as queries
from tillmark.queries.inputs import DataFolder


@pytest.fixture(scope="module")
def results(results_of):
    return results_of(queries)


@pytest.fixture(scope="module")
def members(results):
    return as_pandas(results["kmeans_clusters"], "customer_id")


def standardize_metrics(members: pd.DataFrame) -> np.ndarray:
    return brute_force.standardize(brute_force.to_matrix(members, METRICS))


def assert_clustering_quality(members: pd.DataFrame, trials: pd.DataFrame):
    features = standardize_metrics(members)
    labels = members.cluster_id.to_numpy()
    (k,) = trials.index[trials.is_chosen]
    distances = brute_force.pairwise_distances(
        features, brute_force.group_means(features, labels)
    )
    assert k == trials.silhouette.idxmax() and set(labels) == set(range(k))
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert trials.inertia[k] == pytest.approx(
        (distances[range(len(labels)), labels] ** 2).sum()
    )
    assert (
        abs(trials.silhouette[k] - brute_force.silhouettes(features, labels).mean())
        < 0.01
    )
    for num_clusters, inertia in trials.inertia.items():
        assert inertia <= 1.3 * brute_force.lowest_inertia(features, num_clusters)


def test_selected_clustering_is_converged_and_near_optimal(results, members):
    trials = as_pandas(results["kmeans_k_selection"], "k")
    assert list(trials.index) == list(range(2, 11)) and trials.is_elbow.sum() == 1
    assert_clustering_quality(members, trials)


@pytest.mark.parametrize("counts", [range(2, 11), [9]])
def test_clustering_handles_extreme_outlier(spark, counts):
    result = clusters.train(samples.skewed_segments(spark, 6000), counts)
    trials = as_pandas(result.selection(), "k")
    assert_clustering_quality(as_pandas(result.assignments(), "customer_id"), trials)


def test_clustering_separates_near_duplicate_points(spark):
    spend = [1e9, *(5 + cent / 100 for cent in range(4) for _ in range(20))]
    result = clusters.train(samples.segments(spark, [1] * 81, [1] * 81, spend))
    trials = as_pandas(result.selection(), "k")
    assert list(trials.index) == [2, 3, 4]
    assert_clustering_quality(as_pandas(result.assignments(), "customer_id"), trials)


@pytest.mark.parametrize("spend", [[], [5], [5, 5, 9, 9]])
def test_too_few_distinct_points_fall_back_to_single_cluster(spark, spend):
    result = clusters.train(
        samples.segments(spark, [3] * len(spend), [1] * len(spend), spend)
    )
    assert result.selection().isEmpty()
    actual = result.assignments().select("cluster_id", "cluster_label").collect()
    assert actual == [(0, "Average Customers")] * len(spend)
    assert result.segment_agreement().first().customer_count == len(spend)
    assert result.map().count() == len(spend)


def test_clusters_do_not_depend_on_row_order(spark):
    segments = samples.skewed_segments(spark, 300)
    first, second = (
        clusters.train(s).assignments() for s in (segments, segments.repartition(3))
    )
    assert_same_rows(first, second)


def test_kmeans_reinitializes_empty_cluster(spark):
    df = points.with_standardized_features(
        samples.values(spark, range(1, 9), [1] * 8, [5] * 8)
    )
    initial_centroids = np.array([[-1.0, 0, 0], [1, 0, 0], [50, 50, 50]])
    assert kmeans.fit(df, {3: initial_centroids})[3].sizes.all()


def test_exceeding_cell_or_iteration_limit_raises(spark, monkeypatch):
    df = points.with_standardized_features(
        samples.values(spark, range(1, 201), [1] * 200, [5] * 200)
    )
    grid = points.Grid(np.zeros(3), 1.0, 40)
    assert points.collect_cells(df, grid).weights.sum() == 200
    monkeypatch.setattr(points, "CELL_LIMIT", 30)
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 2)
    with pytest.raises(AccuracyError, match="30 cells"):
        points.collect_cells(df, grid)
    with pytest.raises(AccuracyError, match="did not settle"):
        kmeans.fit(df, {2: np.array([[-1.7, 0, 0], [-1.6, 0, 0]])})


def test_pair_count_bigint_overflow_raises(spark, monkeypatch):
    monkeypatch.setattr(
        clusters.ContingencyTable, "pair_counts", lambda _: (2**63, 1, 1)
    )
    result = clusters.ClusterResult(
        [], spark.sql("SELECT 'Lost' AS segment, 0 AS cluster_id")
    )
    with pytest.raises(AccuracyError, match="too many"):
        result.segment_agreement()


@pytest.mark.parametrize("customers", ["sample", "lopsided"])
def test_silhouettes_match_brute_force_for_every_k(spark, medium_data, customers):
    if customers == "sample":
        df = points.with_standardized_features(
            DataFolder(spark, medium_data).segments()
        )
    else:
        df = points.with_standardized_features(samples.skewed_segments(spark, 3000))
    features = brute_force.to_matrix(df.toArrow().to_pandas(), points.AXES)
    models = kmeans.fit(df, initialize_centroids(df, clusters.CLUSTER_COUNTS, 42))
    trials = clusters.evaluate_clusterings(df, models)
    assert [trial.k for trial in trials] == list(range(2, 11))
    for trial in trials:
        labels = brute_force.pairwise_distances(
            features, models[trial.k].centres
        ).argmin(axis=1)
        assert (
            abs(trial.silhouette - brute_force.silhouettes(features, labels).mean())
            < 0.01
        )


@pytest.mark.parametrize("max_error", [0.025, 0.001])
def test_silhouette_error_bound_holds_with_skewed_groups_and_outlier(spark, max_error):
    labels = np.repeat(range(5), [1, 2, 7, 300, 2000])
    features = (
        np.random.default_rng(0).lognormal(size=(len(labels), 3)) + labels[:, None]
    )
    features[-1] *= 1e4
    points_pdf = pd.DataFrame(features, columns=points.AXES).assign(
        trial=0, group=labels
    )
    points_df = spark.createDataFrame(pa.Table.from_pandas(points_pdf))
    actual = silhouette.group_silhouettes(
        points_df, silhouette.build_group_grids(points_df), max_error
    )
    exact = brute_force.silhouettes(features, labels)
    for group in range(5):
        size, mean, error = actual[group]
        assert size == (labels == group).sum() and error <= max_error
        assert abs(mean - exact[labels == group].mean()) <= error + 1e-12


def test_silhouettes_do_not_join_or_shuffle_points(spark, monkeypatch, capsys):
    features_df = points.with_standardized_features(
        samples.skewed_segments(spark, 300)
    ).localCheckpoint()
    points_df = features_df.selectExpr("0 AS trial", "segment AS group", *points.AXES)
    grids = silhouette.build_group_grids(points_df)
    collect = type(points_df).collect
    monkeypatch.setattr(
        type(points_df), "collect", lambda df: df.explain() or collect(df)
    )
    actual = silhouette.group_silhouettes(points_df, grids)
    plans = capsys.readouterr().out
    assert sum(group.size for group in actual.values()) == 300
    assert "Physical Plan" in plans and not re.search("Join|Exchange.*z_recency", plans)


def test_profiles_and_centroids_match_cluster_means(results, members):
    profiles = as_pandas(results["kmeans_cluster_profiles"], "cluster_id")
    labels = members.cluster_id.to_numpy()
    means = brute_force.group_means(brute_force.to_matrix(members, METRICS), labels)
    centroids = brute_force.group_means(standardize_metrics(members), labels)
    assert list(profiles.customer_count) == list(np.bincount(labels))
    assert list(members.cluster_label) == list(profiles.cluster_label[labels])
    assert profiles.filter(like="avg_").to_numpy() == pytest.approx(means)
    assert profiles.filter(like="centre_").to_numpy() == pytest.approx(centroids)
    actual = as_pandas(results["kmeans_cluster_centres"], "cluster_id", "metric")
    assert actual.standardized_mean.unstack()[
        list(METRICS)
    ].to_numpy() == pytest.approx(centroids)


@pytest.mark.parametrize(
    ("differences", "name"),
    [
        ((-1, 1, 1), "Best Customers"),
        ((1, -1, -1), "Lost Customers"),
        ((-1, -1, 1), "Recent/New Customers"),
        ((1, 1, 1), "Loyal/Big Spenders"),
        ((0, 1, 1), "Loyal/Big Spenders"),
        ((-1, 1, -1), "Average Customers"),
        ((1, -1, 0), "Average Customers"),
    ],
)
def test_cluster_names(differences, name):
    assert clusters.cluster_name(dict(zip(METRICS, differences))) == name


@pytest.mark.parametrize(
    ("inertias", "k"),
    [([100, 40, 20, 15, 12], 3), ([9, 5, 2, 0], 3), ([9, 8, 0], 5), ([9, 1], 5)],
)
def test_elbow_is_farthest_below_the_chord(inertias, k):
    assert (
        clusters.find_elbow(
            [Trial(i + 2, inertia, 0) for i, inertia in enumerate(inertias)]
        )
        == k
    )


def test_crosstab_includes_zero_count_cells(results, members):
    actual = as_pandas(results["kmeans_segment_crosstab"], "segment", "cluster_id")
    expected = pd.crosstab(members.segment, members.cluster_id).stack()
    assert actual.customer_count.to_dict() == expected.to_dict()
    assert list(actual.segment_total) == list(
        expected.groupby("segment").transform("sum")
    )
    assert list(actual.cluster_total) == list(
        expected.groupby("cluster_id").transform("sum")
    )


def test_adjusted_rand_index_matches_brute_force_pair_counts(results, members):
    left_idx, right_idx = np.triu_indices(len(members), 1)
    same_segment, same_cluster = (
        labels[left_idx] == labels[right_idx]
        for labels in (pd.factorize(members.segment)[0], members.cluster_id.to_numpy())
    )
    baseline = same_segment.mean() * same_cluster.mean()
    ari = ((same_segment & same_cluster).mean() - baseline) / (
        np.mean([same_segment, same_cluster]) - baseline
    )
    actual = get_single_row(results["segment_cluster_agreement"])
    assert actual[3:6] == (
        same_segment.sum(),
        same_cluster.sum(),
        (same_segment & same_cluster).sum(),
    )
    assert actual.adjusted_rand == pytest.approx(ari)


@pytest.mark.parametrize("query", ["rfm_principal_components", "kmeans_cluster_map"])
def test_principal_components_match_numpy_svd(results, members, query):
    axes = np.linalg.svd(standardize_metrics(members), full_matrices=False).Vh[:2]
    axes *= np.sign(axes[range(2), np.abs(axes).argmax(axis=1)])[:, None]
    actual = as_pandas(results[query], "customer_id")
    assert actual[["pc1", "pc2"]].to_numpy() == pytest.approx(
        standardize_metrics(members) @ axes.T, abs=1e-9
    )


def test_seeded_kmeans_matches_reference_lloyd_algorithm(results, members):
    features = standardize_metrics(members)
    segments = members.segment.to_numpy()
    centroids, iterations = brute_force.run_lloyd_kmeans(
        features, brute_force.group_means(features, segments), 1e-4
    )
    distances = brute_force.pairwise_distances(features, centroids)
    actual = as_pandas(results["segment_seeded_kmeans"], "customer_id")
    assert set(actual.rounds_run) == {iterations}
    assert list(actual.cluster_name) == list(
        np.unique(segments)[distances.argmin(axis=1)]
    )
    assert list(actual.centre_distance) == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )


def assert_silhouettes_are_close(actual, members: pd.DataFrame):
    scores = pd.Series(
        brute_force.silhouettes(
            standardize_metrics(members), members.segment.to_numpy()
        )
    )
    expected = scores.groupby(members.segment.to_numpy()).mean().to_dict() | {
        "All": scores.mean()
    }
    actual = as_pandas(actual, "segment")
    assert actual.mean_silhouette.to_dict() == pytest.approx(expected, abs=0.01)
    assert (
        actual.customer_count.drop("All").to_dict()
        == members.segment.value_counts().to_dict()
    )


def test_segment_silhouettes_match_brute_force(results, members):
    assert_silhouettes_are_close(results["segment_silhouette"], members)


def test_segment_silhouettes_match_brute_force_on_large_skewed_data(spark):
    segments = samples.skewed_segments(spark, 12_000)
    members = as_pandas(segments, "customer_id")
    assert_silhouettes_are_close(segment_fit.compute_silhouettes(segments), members)


@pytest.mark.parametrize("size", [0, 1, 8])
def test_identical_customers_have_zero_silhouette_and_converge_in_one_iteration(
    spark, size
):
    segments = samples.segments(spark, [3] * size, [1] * size, [5] * size)
    assert all(
        row.mean_silhouette == 0
        for row in segment_fit.compute_silhouettes(segments).collect()
    )
    assignments = segment_fit.run_kmeans_from_segments(segments).collect()
    first_segment = min((row.segment for row in assignments), default=None)
    assert [row[2:] for row in assignments] == [(first_segment, 0, 1)] * size
