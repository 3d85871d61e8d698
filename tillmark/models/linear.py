"""L2-regularized logistic and linear regression on standardized features, using Spark ML.

A trained model stores only its fitted parameters and is applied as a native column expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.literals import literal_frame
from tillmark.operators.scaling import Scaler, sql_double

MAX_ITERATIONS = 1000
TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Coefficients and intercept of a linear model on standardized features."""

    scaler: Scaler
    coefficients: tuple[float, ...]
    intercept: float

    def value(self) -> Column:
        """Return the linear predictor: a regression's prediction or a classifier's log-odds."""
        terms = zip(self.coefficients, self.scaler.expressions())
        products = (f"{sql_double(weight)} * {feature}" for weight, feature in terms)
        return F.expr(" + ".join([sql_double(self.intercept), *products]))

    def strongest_first(self) -> list[str]:
        """Return the feature names in descending order of coefficient magnitude."""
        weights = dict(zip(self.scaler.features, self.coefficients))
        return sorted(weights, key=lambda feature: (-abs(weights[feature]), feature))


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label_col: str, penalty: float = 1.0
) -> LinearModel | None:
    """Fit a logistic regression, minimizing summed log loss + `penalty` / 2 * ||weights||^2.

    Return None unless both classes are present.
    """
    scaler, label_mean, _ = _compute_scaling_stats(train_df, features, label_col)
    if label_mean in (0, 1):
        return None
    # Spark averages the loss over the rows, so divide the penalty by the row count.
    estimator = LogisticRegression(
        regParam=penalty / scaler.row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return _fit(estimator, train_df, scaler, label_col)


def fit_ridge(
    train_df: DataFrame, features: Sequence[str], label_col: str, penalty: float = 1.0
) -> LinearModel | None:
    """Fit a ridge regression, minimizing summed squared error + `penalty` * ||weights||^2.

    The solver needs a single pass. Return None if the training set is empty.
    """
    scaler, _, label_scale = _compute_scaling_stats(train_df, features, label_col)
    if not scaler.row_count:
        return None
    # Spark averages the error over rows and divides the penalty by the label's standard deviation.
    estimator = LinearRegression(
        solver="normal", regParam=penalty * label_scale / scaler.row_count
    )
    return _fit(estimator, train_df, scaler, label_col)


def importance(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return signed coefficients ranked by magnitude, with scaling statistics and the intercept."""
    rows = []
    if model:
        scaler = model.scaler
        ranking = model.strongest_first()
        feature_params = zip(
            scaler.features, model.coefficients, scaler.means, scaler.scales
        )
        rows = [
            {
                "feature": feature,
                "rank_no": ranking.index(feature) + 1,
                "coefficient": coefficient,
                "train_mean": mean,
                "train_scale": scale,
                "intercept": model.intercept,
            }
            for feature, coefficient, mean, scale in feature_params
        ]
    schema = (
        "feature STRING, rank_no INT, coefficient DOUBLE, "
        "train_mean DOUBLE, train_scale DOUBLE, intercept DOUBLE"
    )
    return literal_frame(spark, rows, schema)


def _compute_scaling_stats(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> tuple[Scaler, float, float]:
    """Compute the feature scaler and the label's mean and scale in a single pass."""
    stats = Scaler.fit(train_df, [*features, label_col])
    scaler = Scaler(
        stats.features[:-1], stats.means[:-1], stats.scales[:-1], stats.row_count
    )
    return scaler, stats.means[-1], stats.scales[-1]


def _fit(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    scaler: Scaler,
    label_col: str,
) -> LinearModel:
    vector = array_to_vector(F.expr(f"array({', '.join(scaler.expressions())})"))
    examples = train_df.select(
        vector.alias("features"), F.expr(f"double({label_col}) AS label")
    )
    fitted = estimator.fit(examples)
    return LinearModel(
        scaler, tuple(fitted.coefficients.toArray().tolist()), fitted.intercept
    )
