"""Predict churn, defined as recency above the median, from order frequency and spend."""

from dataclasses import dataclass
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.money import percentage
from tillmark.models import linear, metrics
from tillmark.operators.order_statistics import (
    MEDIAN,
    OrderStatistics,
    unpivot_to_series,
)
from tillmark.operators.sampling import SEED, with_holdout

# The label is defined by recency, so recency-derived features are excluded to avoid target leakage.
FEATURES = ("f_score", "m_score", "frequency", "monetary")
THRESHOLD = 0.5
FEATURES_REPORTED = 3


@dataclass(frozen=True)
class ChurnResult:
    """A trained model (None if the training set lacked a class) and per-customer predictions."""

    model: linear.LinearModel | None
    predictions: DataFrame

    def holdout(self) -> DataFrame:
        """Return the non-null predictions for customers in the holdout set."""
        return self.predictions.filter("is_test AND churn_probability IS NOT NULL")

    def classification_report(self) -> DataFrame:
        """Return the confusion matrix and derived metrics on the holdout set."""
        return metrics.classification_report(
            self.holdout(), "churned_actual", "churned_predicted"
        )

    def roc_curve(self) -> DataFrame:
        """Return the exact ROC curve on the holdout set."""
        return metrics.roc_curve(self.holdout(), "churned_actual", "churn_probability")

    def importance(self) -> DataFrame:
        """Return the signed coefficients, ranked by magnitude."""
        return linear.importance(self.predictions.sparkSession, self.model)

    def summary(self) -> DataFrame:
        """Return one row with the churn rate, holdout accuracy and ROC AUC, and top features."""
        auc = self.roc_curve().filter("point_no = 0").select("auc")
        top_features = (
            self.model.strongest_first()[:FEATURES_REPORTED] if self.model else ()
        )
        is_correct = F.when(
            F.col("is_test"), F.expr("int(churned_predicted = churned_actual)")
        )
        return self.predictions.agg(
            F.count("*").alias("total_customers"),
            percentage(F.sum("churned_actual"), F.count("*")).alias("churn_percentage"),
            F.avg(is_correct).alias("accuracy"),
        ).withColumns(
            {"auc": auc.scalar(), "strongest_features": F.lit(", ".join(top_features))}
        )


def train(scores: DataFrame, seed: int = SEED) -> ChurnResult:
    """Fit a logistic regression on a stratified 80% training split and score all customers."""
    median_recency = _compute_medians(scores, "recency").get("recency", 0)
    labelled = scores.withColumn(
        "churned_actual", F.expr(f"int(recency > {floor(median_recency)})")
    )
    customers = with_holdout(
        labelled, "customer_id", stratum="churned_actual", seed=seed
    )
    model = linear.fit_logistic(
        customers.filter("NOT is_test"), FEATURES, "churned_actual"
    )
    probability = predict_churn_probability(model) if model else F.expr("double(NULL)")
    predictions = customers.select(
        "customer_id",
        "is_test",
        "churned_actual",
        (probability > THRESHOLD).cast("int").alias("churned_predicted"),
        probability.alias("churn_probability"),
    )
    return ChurnResult(model, predictions)


def predict_churn_probability(model: linear.LinearModel) -> Column:
    """Return a column expression for the probability that a customer has churned."""
    return 1 / (1 + F.exp(-model.value()))


def label_summary(scores: DataFrame) -> DataFrame:
    """Return the churn threshold, class balance and count of low-frequency churned customers."""
    medians = _compute_medians(scores, "recency", "frequency")
    median_recency, median_frequency = (
        F.lit(medians.get(m)).cast("double") for m in ("recency", "frequency")
    )
    is_churned = F.col("recency") > median_recency
    return scores.agg(
        F.count("*").alias("total_customers"),
        median_recency.alias("median_recency"),
        median_frequency.alias("median_frequency"),
        F.count_if(is_churned).alias("churned_count"),
        F.count_if(~is_churned).alias("retained_count"),
        percentage(F.count_if(is_churned), F.count("*")).alias("churn_percentage"),
        F.count_if(is_churned & (F.col("frequency") < median_frequency)).alias(
            "lapsed_rare_count"
        ),
    )


def _compute_medians(scores: DataFrame, *columns: str) -> dict[str, float]:
    unpivoted = scores.select(
        unpivot_to_series(**{column: F.col(column).cast("long") for column in columns})
    )
    quantiles = OrderStatistics(unpivoted).quantiles([MEDIAN])
    return {column: float(median) for column, (median,) in quantiles.items()}
