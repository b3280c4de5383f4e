"""Model evaluation metrics. Classification metrics use the ``label`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetape.functions.information import harmonic_mean
from tastetape.operators.ranking import Order, number_rows


def _is_correct(label_col: str = "label", prediction_col: str = "prediction") -> Column:
    return F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int")


def accuracy(label_col: str = "label", prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg(_is_correct(label_col, prediction_col)).alias("accuracy")


def regression_metrics(label_col: str, prediction_col: str) -> list[Column]:
    """Return aggregate expressions for ``mse``, ``rmse``, ``mae``, ``mape`` (in percent) and ``r2``."""
    error = F.col(prediction_col) - F.col(label_col)
    mse = F.avg(error * error)
    return [
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (100 * F.avg(F.abs(F.try_divide(error, label_col)))).alias("mape"),
        (1 - F.try_divide(mse, F.var_pop(label_col))).alias("r2"),
    ]


def precision_recall_f1(
    correct_count: Column | str,
    predicted_count: Column | str,
    support: Column | str,
    silent_precision: float = 1.0,
) -> list[Column]:
    """Compute scores from counts. Recall is 1 with no support; precision is ``silent_precision`` with no predictions."""
    precision = F.coalesce(
        F.try_divide(correct_count, predicted_count), F.lit(silent_precision)
    )
    recall = F.coalesce(F.try_divide(correct_count, support), F.lit(1.0))
    f1 = harmonic_mean(precision, recall)
    return [
        precision.alias("precision_score"),
        recall.alias("recall_score"),
        f1.alias("f1"),
    ]


def classification_report(
    predictions: DataFrame, classes: Sequence, keys: Sequence[str] = ()
) -> DataFrame:
    """Return per-class ``support``, confusion matrix row (``predicted_as``), precision, recall and F1."""
    indices = range(len(classes))
    counts = [
        F.array(
            *[
                F.count_if(
                    (F.col("label") == actual) & (F.col("prediction") == predicted)
                )
                for predicted in classes
            ]
        )
        for actual in classes
    ]
    confusion = predictions.groupBy(*keys).agg(
        F.array(*counts).alias("cells"), accuracy()
    )
    matrix = F.col("cells")

    def build_class_metrics(index: int) -> Column:
        support = sum(matrix[index][j] for j in indices)
        predicted_count = sum(matrix[j][index] for j in indices)
        return F.struct(
            F.lit(classes[index]).alias("label"),
            support.alias("support"),
            matrix[index].alias("predicted_as"),
            *precision_recall_f1(matrix[index][index], predicted_count, support),
        )

    return confusion.select(
        *keys, F.inline(F.array(*map(build_class_metrics, indices))), "accuracy"
    )


def threshold_curve(
    scored: DataFrame, score_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Compute ROC and precision-recall points, predicting label 1 for scores at or above each threshold."""
    sorted_thresholds = F.lit(sorted(thresholds))
    num_thresholds_met = F.size(
        F.filter(sorted_thresholds, lambda threshold: F.col(score_col) >= threshold)
    )
    bins = scored.groupBy("label", num_thresholds_met.alias("passed")).count()

    def count_rows(label: int, condition: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when((F.col("label") == label) & condition, F.col("count")))
        )

    # Add a placeholder bin so that every threshold gets a row even if the input is empty.
    bins = bins.unionByName(
        scored.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    is_predicted_positive = F.col("place") < F.col("passed")
    exploded = bins.select(
        "*", F.posexplode(sorted_thresholds).alias("place", "threshold")
    )
    counts = exploded.groupBy("threshold").agg(
        count_rows(1, is_predicted_positive).alias("true_positives"),
        count_rows(0, is_predicted_positive).alias("false_positives"),
        count_rows(1, ~is_predicted_positive).alias("false_negatives"),
        count_rows(0, ~is_predicted_positive).alias("true_negatives"),
    )
    tp, fp, fn, tn = (F.col(name) for name in counts.columns[1:])
    return counts.withColumns(
        {
            "precision_score": F.try_divide(tp, tp + fp),
            "recall_score": F.try_divide(tp, tp + fn),
            "false_positive_rate": F.try_divide(fp, fp + tn),
            "flagged_percent": F.try_divide(100 * (tp + fp), tp + fp + fn + tn),
        }
    )


def compute_calibration_bins(
    scores: DataFrame, classes: DataFrame, num_bins: int
) -> DataFrame:
    """Compute per-class precision (the ``is_right`` rate) in ``num_bins`` equal-width ``score`` bins over [0, 1].

    ``classes`` must have a single column that also exists in ``scores``. ``threshold_precision`` is cumulative over
    the current bin and all higher bins.
    """
    (label_col,) = classes.columns
    bin_index = F.least(
        F.floor(F.round(F.col("score") * num_bins, 9)), F.lit(num_bins - 1)
    ).cast("int")
    bin_stats = scores.groupBy(label_col, bin_index.alias("band")).agg(
        F.count("*").alias("rows"),
        F.count_if("is_right").alias("correct"),
        F.avg("score").alias("mean_score"),
    )
    all_bins = classes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    window = Window.partitionBy(label_col).orderBy(F.desc("band"))
    return (
        all_bins.join(bin_stats, [label_col, "band"], "left")
        .fillna(0, ["rows", "correct"])
        .select(
            label_col,
            "band",
            "rows",
            "correct",
            F.try_divide("correct", "rows").alias("band_precision"),
            "mean_score",
            F.try_divide(
                F.sum("correct").over(window), F.sum("rows").over(window)
            ).alias("threshold_precision"),
        )
    )


def accuracy_by_coverage(predictions: DataFrame, confidence_order: Order) -> DataFrame:
    """Compute accuracy for the most confident 1%, 2%, ... 100% of predictions, and the ``area`` under that curve.

    ``confidence_order`` must sort the most confident predictions first.
    """
    ranked, total = number_rows(predictions, confidence_order, "place", start=1)

    def int_divide(dividend: Column, divisor: int) -> Column:
        return F.call_function("div", dividend, F.lit(divisor))

    # The smallest coverage percentage whose row count, rounded half up, includes this rank.
    min_coverage = int_divide(F.col("place") * 100 - 50 + total - 1, max(total, 1))
    correct = ranked.groupBy(min_coverage.alias("percent")).agg(
        F.sum(_is_correct()).alias("right")
    )
    curve = (
        predictions.sparkSession.range(1, 101, numPartitions=1)
        .toDF("percent")
        .join(correct, "percent", "left")
    )

    cumulative_window = Window.orderBy("percent")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    curve = curve.withColumn("covered", int_divide(F.col("percent") * total + 50, 100))
    curve = curve.withColumn(
        "accuracy", F.try_divide(F.sum("right").over(cumulative_window), "covered")
    )
    endpoint_mean = (
        F.first("accuracy").over(full_window) + F.last("accuracy").over(full_window)
    ) / 2
    area = (F.sum("accuracy").over(full_window) - endpoint_mean).alias("area")
    return curve.select(
        F.col("percent").cast("int").alias("coverage_percent"),
        "covered",
        "accuracy",
        area,
    )
