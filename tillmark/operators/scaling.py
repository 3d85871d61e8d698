"""Feature standardization using the mean and population standard deviation.

Spark's `StandardScaler` divides by the sample standard deviation, which would shift the optimum
of a regularized model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


def sql_double(number: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"({float(number)!r}D)"


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and scales, and the number of rows they were fitted on."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute means and scales in one pass. A constant feature gets scale 1 and maps to 0."""
        feature_exprs = [f"double({feature})" for feature in features]
        # Detect constant features by min and max: a distributed stddev is rarely exactly 0.
        moment_exprs = (
            f"if(min({x}) < max({x}), array(avg({x}), stddev_pop({x})), array(nvl(min({x}), 0), 1))"
            for x in feature_exprs
        )
        row_count, *feature_stats = df.selectExpr("count(*)", *moment_exprs).first()
        means, scales = zip(*feature_stats)
        return cls(tuple(features), means, scales, row_count)

    def expressions(self) -> list[str]:
        """Return SQL expressions for the standardized features, imputing nulls with the mean."""
        return [
            f"coalesce((double({feature}) - {sql_double(mean)}) / {sql_double(scale)}, 0D)"
            for feature, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a standardized `z_<feature>` column for each feature."""
        z_exprs = (
            f"{z} AS z_{feature}"
            for z, feature in zip(self.expressions(), self.features)
        )
        return df.selectExpr("*", *z_exprs)
