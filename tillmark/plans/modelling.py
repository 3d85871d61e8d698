"""Train the churn, lifetime value and clustering models on stored segments and publish predictions.

With `diagnostics` enabled, each job also writes its model's chart datasets.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillmark.models import churn, clusters, lifetime_value, profiles
from tillmark.models.saved import PREDICTION_TYPES, SavedModels
from tillmark.operators.keys import require_unique
from tillmark.operators.sampling import SEED
from tillmark.operators.scoring import METRICS
from tillmark.plans.reporting import report
from tillmark.plans.resume import run_unless_finished
from tillmark.session import run_concurrently
from tillmark.sources.warehouse import LINES, SEGMENTS, Warehouse

CHURN = "churn_predictions"
LIFETIME_VALUE = "clv_predictions"
CLUSTERS = "kmeans_clusters"
PROFILES = "customer_profiles"
SAVED_MODELS = "saved_models"
SAVED_PREDICTIONS = "saved_model_predictions"
DIAGNOSTICS = "diagnostics"

DatasetBuilders = Mapping[str, Callable[[], DataFrame]]


def predict_churn(
    warehouse: Warehouse, seed: int = SEED, diagnostics: bool = False
) -> DataFrame:
    """Write each customer's churn probability and log the model's holdout metrics."""
    result = churn.train(warehouse.read(SEGMENTS), seed)
    summaries = {
        "Churn model on its holdout": result.classification_report,
        "Churn model in short": result.summary,
    }
    charts = {
        "churn_roc_curve": result.roc_curve,
        "churn_classification_report": result.classification_report,
        "churn_feature_importance": result.importance,
    }
    return _publish(
        warehouse, CHURN, result.predictions, summaries, charts if diagnostics else {}
    )


def predict_lifetime_value(
    warehouse: Warehouse, seed: int = SEED, diagnostics: bool = False
) -> DataFrame:
    """Write each customer's predicted CLV and tier, and log accuracy and segment means."""
    result = lifetime_value.train(warehouse.read(SEGMENTS), warehouse.read(LINES), seed)
    tiers = result.with_tiers()
    summaries = {
        "Lifetime value model on its holdout": result.accuracy,
        "Value tiers per segment": partial(lifetime_value.tier_crosstab, tiers),
        "Predicted value per segment": partial(lifetime_value.segment_ranking, tiers),
    }
    charts = {
        "clv_actual_vs_predicted": result.holdout,
        "clv_feature_importance": result.importance,
        "clv_residual_histogram": result.residual_histogram,
        "clv_residual_density": result.residual_density,
    }
    return _publish(
        warehouse, LIFETIME_VALUE, tiers, summaries, charts if diagnostics else {}
    )


def cluster_customers(
    warehouse: Warehouse, seed: int = SEED, diagnostics: bool = False
) -> DataFrame:
    """Write cluster assignments, and log k selection, cluster profiles and segment agreement."""
    result = clusters.train(warehouse.read(SEGMENTS), seed=seed)
    summaries = {
        "Numbers of clusters tried": result.selection,
        "Cluster profiles": result.profiles,
        "Agreement of clusters and segments": result.segment_agreement,
    }
    charts = {
        "kmeans_k_selection": result.selection,
        "kmeans_cluster_map": result.map,
        "kmeans_cluster_centres": result.centres,
        "kmeans_segment_crosstab": result.segment_crosstab,
    }
    assignments = result.assignments()
    return _publish(
        warehouse, CLUSTERS, assignments, summaries, charts if diagnostics else {}
    )


def build_profiles(
    warehouse: Warehouse, seed: int = SEED, diagnostics: bool = False
) -> DataFrame:
    """Run any model whose output is missing or stale, then write one profile per customer."""
    model_jobs = {
        CHURN: (predict_churn, [SEGMENTS]),
        LIFETIME_VALUE: (predict_lifetime_value, [SEGMENTS, LINES]),
        CLUSTERS: (cluster_customers, [SEGMENTS]),
    }

    def get_or_compute_predictions(name: str) -> DataFrame:
        job, input_tables = model_jobs[name]
        input_versions = [
            f"{seed=} {diagnostics=}",
            *map(warehouse.version, input_tables),
        ]
        step = partial(job, warehouse, seed, diagnostics)
        run_unless_finished(warehouse, name, step, input_versions, [name])
        return warehouse.read(name)

    segments = warehouse.read(SEGMENTS)
    predictions = run_concurrently(
        warehouse.spark,
        *(partial(get_or_compute_predictions, name) for name in model_jobs),
    )
    warehouse.replace(PROFILES, profiles.customer_profiles(segments, *predictions))
    stored_df = warehouse.read(PROFILES)
    require_unique(stored_df, "customer_id", PROFILES)
    return stored_df


def save_models(warehouse: Warehouse, seed: int = SEED) -> None:
    """Train all three models and save them as JSON in the label of a known-customers table."""
    segments = warehouse.read(SEGMENTS)
    models = SavedModels.train(segments, warehouse.read(LINES), seed)
    warehouse.replace(
        SAVED_MODELS, segments.select("customer_id"), label=models.to_json()
    )


def apply_saved_models(warehouse: Warehouse) -> DataFrame:
    """Write predictions for the current customers using the saved models, without retraining."""
    known_customers = warehouse.read(SAVED_MODELS).selectExpr(
        "customer_id", "false AS is_new"
    )
    models = SavedModels.from_json(warehouse.label(SAVED_MODELS))
    predictions = (
        models.predict(warehouse.read(SEGMENTS), warehouse.read(LINES))
        .join(known_customers, "customer_id", "left")
        .fillna({"is_new": True})
        .select("customer_id", "is_new", *METRICS, "segment", *PREDICTION_TYPES)
    )
    warehouse.replace(SAVED_PREDICTIONS, predictions)
    stored_df = warehouse.read(SAVED_PREDICTIONS)
    require_unique(stored_df, "customer_id", SAVED_PREDICTIONS)
    warehouse.replace_csv(f"csv/{SAVED_PREDICTIONS}", stored_df)
    return stored_df


def _publish(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    summaries: DatasetBuilders,
    charts: DatasetBuilders,
) -> DataFrame:
    """Write predictions as a table and as CSV, log the summaries and write the chart datasets."""

    def log_summary(title: str) -> None:
        report(title, summaries[title]())

    def write_chart_dataset(chart_name: str) -> None:
        warehouse.replace(f"{DIAGNOSTICS}/{chart_name}", charts[chart_name]())

    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, name, predictions),
        partial(warehouse.replace_csv, f"csv/{name}", predictions),
        *(partial(log_summary, title) for title in summaries),
        *(partial(write_chart_dataset, chart_name) for chart_name in charts),
    )
    return warehouse.read(name)
