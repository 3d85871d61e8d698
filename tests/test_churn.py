from math import ceil

import numpy as np
import pytest

from tests import brute_force, samples
from tests.comparison import as_pandas, assert_same_rows, get_single_row, run_sql
from tillmark.models import churn, metrics
from tillmark.queries import churn as queries
from tillmark.queries.segmentation import RFM_SCORES_SQL


@pytest.fixture(scope="module")
def results(results_of):
    return results_of(queries)


@pytest.fixture(scope="module")
def customers(results, medium_data):
    predictions = as_pandas(results["churn_predictions"], "customer_id")
    return as_pandas(run_sql(RFM_SCORES_SQL, medium_data), "customer_id").join(
        predictions
    )


@pytest.fixture(scope="module")
def holdout(customers):
    return customers[customers.is_test]


def max_probability_error(customers) -> float:
    expected = brute_force.logistic_probabilities(
        brute_force.to_matrix(customers, churn.FEATURES),
        customers.churned_actual.to_numpy(),
        ~customers.is_test.to_numpy(),
    )
    return np.abs(customers.churn_probability - expected).max()


def pairwise_auc(holdout) -> float:
    churned, retained = (
        holdout.churn_probability[holdout.churned_actual == c] for c in (1, 0)
    )
    return (np.sign(churned.to_numpy()[:, None] - retained.to_numpy()).mean() + 1) / 2


def test_churn_label_is_recency_above_median(customers):
    assert (
        customers.churned_actual == (customers.recency > customers.recency.median())
    ).all()


def test_holdout_is_stratified_20_percent_split(customers, holdout):
    assert len(holdout) == ceil(len(customers) / 5)
    expected = customers.churned_actual.value_counts() / 5
    assert (holdout.churned_actual.value_counts() - expected).abs().max() <= 1


def test_probabilities_match_reference_regularized_logistic_regression(customers):
    assert max_probability_error(customers) < 1e-4
    assert (customers.churned_predicted == (customers.churn_probability > 0.5)).all()


def test_training_converges_with_extreme_outlier(spark):
    segments = samples.skewed_segments(spark, 50_000)
    predictions = churn.train(segments).predictions
    assert (
        max_probability_error(
            as_pandas(segments.join(predictions, "customer_id"), "customer_id")
        )
        < 1e-4
    )


def test_classification_report_matches_holdout_metrics(results, holdout):
    report = as_pandas(results["churn_classification_report"], "class_label")
    for label in (0, 1):
        actual = holdout.churned_actual == label
        predicted = holdout.churned_predicted == label
        precision = actual[predicted].mean()
        recall = predicted[actual].mean()
        row = report.loc[str(label)]
        assert (row.support, row[f"predicted_{label}"]) == (
            actual.sum(),
            (actual & predicted).sum(),
        )
        assert (row.precision_score, row.recall_score) == pytest.approx(
            (precision, recall)
        )
        assert row.f1_score == pytest.approx(2 / (1 / precision + 1 / recall))
    accuracy = (holdout.churned_actual == holdout.churned_predicted).mean()
    assert report.f1_score["macro avg"] == pytest.approx(
        report.f1_score[["0", "1"]].mean()
    )
    assert report.recall_score["weighted avg"] == pytest.approx(accuracy)
    assert list(report.accuracy) == pytest.approx([accuracy] * 4)
    assert accuracy > 0.6


def test_roc_curve_has_one_point_per_distinct_probability(results, holdout):
    curve = as_pandas(results["churn_roc_curve"], "point_no")
    thresholds = np.unique(holdout.churn_probability)[::-1]
    predicted_positive = holdout.churn_probability.to_numpy() >= thresholds[:, None]
    assert list(curve.index) == list(range(len(thresholds) + 1))
    assert list(curve.threshold[1:]) == pytest.approx(thresholds)
    assert list(curve.true_positives) == [
        0,
        *(predicted_positive @ holdout.churned_actual),
    ]
    assert list(curve.false_positives) == [
        0,
        *(predicted_positive @ (1 - holdout.churned_actual)),
    ]
    assert (curve.tpr.iloc[-1], curve.fpr.iloc[-1]) == (1, 1)
    assert curve.auc[0] == pytest.approx(pairwise_auc(holdout))


def test_roc_rates_are_null_for_missing_class(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 0.5D), (1, 0.5D), (1, 0.9D) AS t(actual, p)"
    )
    curve = metrics.roc_curve(df, "actual", "p").orderBy("point_no").collect()
    assert [(p.true_positives, p.fpr, p.auc) for p in curve] == [
        (n, None, None) for n in (0, 1, 3)
    ]


def test_feature_importance_coefficients_reproduce_probabilities(results, customers):
    model = as_pandas(results["churn_feature_importance"], "rank_no")
    features = brute_force.to_matrix(customers, model.feature)
    scaled = (features - model.train_mean.to_numpy()) / model.train_scale.to_numpy()
    probabilities = brute_force.sigmoid(scaled @ model.coefficient + model.intercept[1])
    assert np.abs(probabilities - customers.churn_probability).max() < 1e-6
    assert model.coefficient.abs().is_monotonic_decreasing


def test_summary_matches_predictions(results, customers, holdout):
    summary = get_single_row(results["churn_summary"])
    assert summary.total_customers == len(customers)
    assert float(summary.churn_percentage) == round(
        100 * customers.churned_actual.mean(), 2
    )
    assert (
        summary.accuracy == (holdout.churned_actual == holdout.churned_predicted).mean()
    )
    assert summary.auc == pytest.approx(pairwise_auc(holdout))
    assert len(set(summary.strongest_features.split(", ")) & set(churn.FEATURES)) == 3


def test_holdout_does_not_depend_on_row_order(spark):
    segments = samples.skewed_segments(spark, 300)
    first, second = (
        churn.train(s).predictions for s in (segments, segments.repartition(3))
    )
    assert_same_rows(first.drop("churn_probability"), second.drop("churn_probability"))


def test_constant_features_predict_base_rate(spark):
    df = spark.range(20).selectExpr(
        "id AS customer_id",
        "int(id) AS recency",
        *(f"3 AS {name}" for name in churn.FEATURES),
    )
    probabilities = [
        row.churn_probability for row in churn.train(df).predictions.collect()
    ]
    assert probabilities == pytest.approx([0.5] * 20)


@pytest.mark.parametrize("size", [0, 1, 6])
def test_predictions_are_null_with_fewer_than_two_classes(spark, size):
    result = churn.train(
        samples.segments(spark, [9] * size, range(size), range(1, size + 1))
    )
    assert [row.churn_probability for row in result.predictions.collect()] == [
        None
    ] * size
    assert result.importance().isEmpty()
    assert [row.accuracy for row in result.classification_report().collect()] == [0] * 4
    assert result.roc_curve().collect() == [(0, None, 0, 0, None, None, None)]
    assert result.summary().first().auc is None
