"""Exact evaluation metrics for classification, regression and clustering."""

from fractions import Fraction
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.money import ratio
from tillmark.operators.ranking import sort_summary, number_rows, summary_total


def classification_report(
    rows: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the confusion matrix with per-class, macro and weighted precision, recall and F1.

    A metric with a zero denominator is reported as 0.
    """
    confusion_matrix = rows.selectExpr(
        *(
            f"count_if({label_col} = {a} AND {prediction_col} = {p}) AS is_{a}_called_{p}"
            for a in (0, 1)
            for p in (0, 1)
        )
    )
    class_counts = confusion_matrix.selectExpr(
        "stack(2, '0', is_0_called_0, is_0_called_1, is_0_called_0, is_1_called_0, "
        "'1', is_1_called_0, is_1_called_1, is_1_called_1, is_0_called_1) "
        "AS (own_label, predicted_0, predicted_1, hits, false_alarms)"
    ).withColumn("support", F.expr("predicted_0 + predicted_1"))
    accuracy = _share(summary_total("hits"), summary_total("support"))
    # Expand each class into three weighted rows: per-class, macro average and weighted average.
    weighted = class_counts.withColumn("accuracy", accuracy).selectExpr(
        "*",
        "stack(3, own_label, 1L, 'macro avg', 1L, 'weighted avg', support) "
        "AS (class_label, weight)",
    )
    true_positives = F.col("hits")
    support = F.col("support")
    weight = F.col("weight")
    predicted_positives = true_positives + F.col("false_alarms")
    scores = {
        "precision_score": _share(true_positives, predicted_positives),
        "recall_score": _share(true_positives, support),
        "f1_score": _share(2 * true_positives, support + predicted_positives),
    }
    report = weighted.groupBy("class_label").agg(
        *(
            F.sum(name).alias(name)
            for name in ("support", "predicted_0", "predicted_1")
        ),
        *(
            _share(F.sum(weight * s), F.sum(weight)).alias(name)
            for name, s in scores.items()
        ),
        F.max("accuracy").alias("accuracy"),
    )
    return sort_summary(report, "class_label")


def _share(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(ratio(numerator, denominator))


def roc_curve(rows: DataFrame, label_col: str, probability_col: str) -> DataFrame:
    """Return the ROC curve (the origin plus one point per distinct probability) and exact AUC."""
    counts = rows.groupBy(F.col(probability_col).alias("threshold")).agg(
        F.expr(f"count_if({label_col} = 1) AS positives"),
        F.expr(f"count_if({label_col} = 0) AS negatives"),
    )
    numbered = number_rows(
        counts, [F.desc("threshold")], running=["positives", "negatives"]
    )
    positives = numbered.totals["positives"]
    negatives = numbered.totals["negatives"]
    # For each negative, count the positives with a higher probability. Ties count as half.
    area = numbered.rows.selectExpr(
        "sum(negatives * (running_positives - positives / 2))"
    )
    origin = rows.sparkSession.sql("SELECT 0L, double(NULL), 0L, 0L")
    points = numbered.rows.selectExpr(
        "row_no AS point_no",
        "threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
    )
    return points.union(origin).withColumns(
        {
            "tpr": F.expr(f"try_divide(true_positives, {positives}D)"),
            "fpr": F.expr(f"try_divide(false_positives, {negatives}D)"),
            "auc": F.try_divide(
                F.lit(area.first()[0]), F.lit(float(positives * negatives))
            ),
        }
    )


def regression_metrics(
    rows: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute R squared, MAE, RMSE and the combined range of labels and predictions."""
    y = f"double({label_col})"
    mse = f"avg(pow({y} - {prediction_col}, 2))"
    return rows.selectExpr(
        "count(*) AS test_count",
        f"if(min({y}) < max({y}), 1 - try_divide({mse}, var_pop({y})), NULL) AS r2",
        f"avg(abs({y} - {prediction_col})) AS mae",
        f"sqrt({mse}) AS rmse",
        f"min(least({y}, {prediction_col})) AS min_value",
        f"max(greatest({y}, {prediction_col})) AS max_value",
    )


class ContingencyTable:
    """Row counts for each pair of labels in two low-cardinality columns."""

    def __init__(self, rows: DataFrame, first: str, second: str):
        self.cells = {
            (a, b): n for a, b, n in rows.groupBy(first, second).count().collect()
        }
        self.first_sizes, self.second_sizes = {}, {}
        for (a, b), size in sorted(self.cells.items()):
            self.first_sizes[a] = self.first_sizes.get(a, 0) + size
            self.second_sizes[b] = self.second_sizes.get(b, 0) + size
        self.size = sum(self.cells.values())

    def pair_counts(self) -> tuple[int, ...]:
        """Count the row pairs that share the first label, the second label, and both."""
        groupings = (self.first_sizes, self.second_sizes, self.cells)
        return tuple(
            sum(comb(size, 2) for size in sizes.values()) for sizes in groupings
        )

    def adjusted_rand(self) -> float:
        """Return the adjusted Rand index (Hubert and Arabie).

        It is 1 for identical clusterings and about 0 for independent ones.
        """
        first_pairs, second_pairs, shared_pairs = self.pair_counts()
        expected = Fraction(first_pairs * second_pairs, comb(self.size, 2) or 1)
        denominator = Fraction(first_pairs + second_pairs, 2) - expected
        return float((shared_pairs - expected) / denominator) if denominator else 1.0
