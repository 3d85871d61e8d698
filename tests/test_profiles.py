import numpy as np
import pandas as pd
import pytest

from tests import brute_force, samples
from tests.comparison import as_pandas, assert_same_rows, run_sql
from tillmark.errors import MissingInputError
from tillmark.models import churn, clusters, lifetime_value
from tillmark.operators.scoring import METRICS
from tillmark.plans import modelling
from tillmark.queries import profiles as queries
from tillmark.queries.churn import churn_predictions
from tillmark.queries.clusters import kmeans_clusters
from tillmark.queries.deliveries import MERGE_NEW_TRANSACTIONS_SQL
from tillmark.queries.ingest import CLEAN_TRANSACTIONS_SQL
from tillmark.queries.inputs import DataFolder
from tillmark.queries.lifetime_value import clv_features, clv_predictions


@pytest.fixture(scope="module")
def predictions(spark, awkward_data):
    churn_pdf, clv_pdf, clusters_pdf = (
        as_pandas(query(spark, awkward_data), "customer_id")
        for query in (churn_predictions, clv_predictions, kmeans_clusters)
    )
    return clusters_pdf.join(churn_pdf).join(clv_pdf[["predicted_clv", "clv_tier"]])


@pytest.fixture(scope="module")
def profiles(spark, awkward_data):
    return queries.customer_profiles(spark, awkward_data)


def test_profiles_match_model_predictions(profiles, predictions):
    actual = as_pandas(profiles, "customer_id").drop(columns="rfm_score")
    for column in actual:
        assert actual[column].to_dict() == pytest.approx(
            predictions[column].to_dict()
        ), column


def test_value_at_risk_weights_clv_by_churn_probability(
    spark, awkward_data, predictions
):
    actual = as_pandas(queries.churn_risk_by_segment(spark, awkward_data), "segment")
    expected = predictions.assign(
        loss=predictions.churn_probability * predictions.predicted_clv.clip(lower=0),
        urgent=(predictions.clv_tier == "High") & (predictions.churned_predicted == 1),
    ).groupby("segment")
    assert actual.value_at_risk.to_dict() == pytest.approx(
        expected.loss.sum().to_dict()
    )
    assert actual.high_value_at_risk.to_dict() == expected.urgent.sum().to_dict()
    assert actual.churned_count.to_dict() == expected.churned_actual.sum().to_dict()
    assert actual.total_revenue.to_dict() == expected.monetary.sum().to_dict()


def test_risk_metrics_are_null_without_models(spark, tmp_path):
    one_line = samples.add_line_ids([samples.line()])
    data_dir = samples.write_data_dir(tmp_path, loaded_transactions=one_line)
    (row,) = queries.churn_risk_by_segment(spark, data_dir).collect()
    assert row[1:] == (1, 0, 5, None, None, None)


def test_interrupted_run_resumes_without_retraining(
    spark, awkward_data, profiles, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    warehouse = DataFolder(spark, awkward_data).segmented_warehouse()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(clusters, "train", interrupt)
        modelling.build_profiles(warehouse)
    monkeypatch.setattr(churn, "train", interrupt)
    monkeypatch.setattr(lifetime_value, "train", interrupt)
    assert_same_rows(modelling.build_profiles(warehouse), profiles)
    stored_df = warehouse.read(modelling.CHURN)
    assert_same_rows(
        warehouse.read_csv(f"csv/{modelling.CHURN}", stored_df.schema), stored_df
    )


def test_saved_models_score_new_customers_with_trained_parameters(
    spark, awkward_data, tmp_path
):
    actual = as_pandas(queries.saved_model_scoring(spark, awkward_data), "customer_id")
    merged = run_sql(MERGE_NEW_TRANSACTIONS_SQL, awkward_data).to_pylist()
    merged_dir = samples.write_data_dir(
        tmp_path, loaded_transactions=samples.add_line_ids(merged)
    )
    features = as_pandas(clv_features(spark, merged_dir), "customer_id").astype(float)
    data = DataFolder(spark, awkward_data)
    segments = data.segments()
    clv_model = lifetime_value.train(segments, data.lines())
    train_pdf = as_pandas(segments, "customer_id")

    def predict_linear(importance_df) -> pd.Series:
        rows = importance_df.collect()
        terms = (
            r.coefficient * (features[r.feature] - r.train_mean) / r.train_scale
            for r in rows
        )
        return rows[0].intercept + sum(terms)

    assert (
        list(actual.is_new) == list(~features.index.isin(train_pdf.index))
        and actual.is_new.any()
    )
    probabilities = brute_force.sigmoid(
        predict_linear(churn.train(segments).importance())
    )
    assert list(actual.churn_probability) == pytest.approx(
        list(probabilities), abs=1e-6
    )
    assert list(actual.predicted_clv) == pytest.approx(
        list(predict_linear(clv_model.importance())), rel=1e-4
    )
    q1, q3 = as_pandas(clv_model.predictions, "customer_id").predicted_clv.quantile(
        [0.25, 0.75]
    )
    tiers = [
        "High" if x >= q3 else "Low" if x <= q1 else "Medium"
        for x in actual.predicted_clv
    ]
    assert list(actual.clv_tier) == tiers

    cluster_profiles = as_pandas(clusters.train(segments).profiles(), "cluster_id")
    x_train, x_new = (
        brute_force.to_matrix(pdf, METRICS) for pdf in (train_pdf, features)
    )
    centroids = cluster_profiles.filter(like="centre_").to_numpy()
    nearest = brute_force.pairwise_distances(
        (x_new - x_train.mean(axis=0)) / x_train.std(axis=0), centroids
    ).argmin(1)
    assert list(actual.cluster_id) == list(nearest)
    assert list(actual.cluster_label) == list(cluster_profiles.cluster_label[nearest])


def test_unsaved_models_raise_and_untrained_models_score_null(
    spark, warehouse, tmp_path
):
    with pytest.raises(MissingInputError, match="saved_models is missing"):
        modelling.apply_saved_models(warehouse)
    data_dir = samples.write_data_dir(tmp_path, raw_transactions=[samples.raw_row()])
    (row,) = queries.saved_model_scoring(spark, data_dir).collect()
    assert row.is_new and row[-5:] == (None,) * 5
    assert queries.prediction_backtest(spark, data_dir).isEmpty()


def test_backtest_matches_pairwise_auc_and_spearman_correlation(spark, small_data):
    cutoff_sql = "(SELECT max(invoice_date)::DATE FROM loaded_transactions)"
    holdout_sql = f"""SELECT customer_id, sum(total_price)::DOUBLE AS spend
                FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE invoice_date::DATE > {cutoff_sql}
                GROUP BY ALL"""
    clv_pdf, churn_pdf, spend_pdf = (
        as_pandas(result, "customer_id")
        for result in (
            clv_predictions(spark, small_data),
            churn_predictions(spark, small_data),
            run_sql(holdout_sql, small_data),
        )
    )
    customers = clv_pdf.join(churn_pdf.churn_probability).join(spend_pdf)
    actual = as_pandas(
        queries.prediction_backtest(spark, small_data), "segment"
    ).astype(float)
    groups = dict([*customers.groupby("segment"), ("All", customers)])
    assert set(actual.index) == set(groups)
    for segment, group in groups.items():
        churned = group.spend.isna().to_numpy()
        probabilities = group.churn_probability.to_numpy()
        concordance = pd.Series(
            np.sign(probabilities[churned, None] - probabilities[~churned]).ravel()
        )
        ranks = group[["predicted_clv", "spend"]].fillna(0).rank()
        expected = [
            len(group),
            churned.sum(),
            group.spend.sum(),
            probabilities.mean(),
            (1 + concordance.mean()) / 2,
        ]
        expected.append(ranks.corr().iloc[0, 1])
        assert list(actual.loc[segment]) == pytest.approx(expected, nan_ok=True)
