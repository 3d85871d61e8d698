"""Serializable parameters of the churn, CLV and clustering models, for scoring new customers."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.literals import literal
from tillmark.models import churn, clusters, kmeans, lifetime_value
from tillmark.models.linear import LinearModel
from tillmark.operators.sampling import SEED
from tillmark.operators.scaling import Scaler
from tillmark.operators.scoring import METRICS
from tillmark.session import run_concurrently

PREDICTION_TYPES = {
    "churn_probability": "double",
    "predicted_clv": "double",
    "clv_tier": "string",
    "cluster_id": "int",
    "cluster_label": "string",
}


@dataclass(frozen=True)
class SavedModels:
    """Parameters for scoring. A model that could not be trained is None or has no centroids."""

    churn_model: LinearModel | None
    value_model: LinearModel | None
    tier_limits: list[float]
    cluster_scaler: Scaler
    cluster_centres: list[list[float]]
    cluster_labels: list[str]

    @classmethod
    def train(
        cls, segments: DataFrame, lines: DataFrame, seed: int = SEED
    ) -> "SavedModels":
        churn_result, clv_result, profiles, scaler = run_concurrently(
            segments.sparkSession,
            lambda: churn.train(segments, seed),
            lambda: lifetime_value.train(segments, lines, seed),
            lambda: clusters.train(segments, seed=seed).profiles().collect(),
            lambda: Scaler.fit(segments, METRICS),
        )
        centroids = [
            [profile[f"centre_{metric}"] for metric in METRICS] for profile in profiles
        ]
        labels = [profile.cluster_label for profile in profiles]
        return cls(
            churn_result.model,
            clv_result.model,
            clv_result.tier_limits(),
            scaler,
            centroids,
            labels,
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> "SavedModels":
        def decode_object(fields: dict):
            target_cls = (
                Scaler
                if "means" in fields
                else LinearModel if "intercept" in fields else cls
            )
            return target_cls(**fields)

        return json.loads(text, object_hook=decode_object)

    def predict(self, segments: DataFrame, lines: DataFrame) -> DataFrame:
        """Add the `PREDICTION_TYPES` columns, using training-time scaling and tier thresholds."""
        null_cols = {
            name: F.lit(None).cast(dtype) for name, dtype in PREDICTION_TYPES.items()
        }
        customers = lifetime_value.with_purchase_features(segments, lines)
        prediction_cols = {}
        if self.churn_model:
            prediction_cols["churn_probability"] = churn.predict_churn_probability(
                self.churn_model
            )
        if self.value_model:
            prediction_cols["predicted_clv"] = self.value_model.value()
            prediction_cols["clv_tier"] = lifetime_value.tier(
                self.value_model.value(), *self.tier_limits
            )
        if self.cluster_centres:
            points = self.cluster_scaler.transform(customers)
            customers = kmeans.with_nearest_centroid(
                points, np.array(self.cluster_centres)
            )
            prediction_cols["cluster_id"] = F.col("cluster")
            prediction_cols["cluster_label"] = F.get(
                literal(self.cluster_labels, "ARRAY<STRING>"), "cluster"
            )
        return customers.withColumns(null_cols | prediction_cols).select(
            *segments.columns, *PREDICTION_TYPES
        )
