"""Gaussian naive Bayes on sparse counts.

Every feature contributes to a document's score, even when its value is zero. To avoid densifying the counts, each
class starts from the baseline score of an all-zero document, which is then corrected for the nonzero features.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.aggregates import vector_sum
from tastetape.operators.lexicon import count_words, explode_words
from tastetape.plans.bounds import collect_class_sizes, nested_literal
from tastetape.plans.workspace import materialize

# Fraction of the largest feature variance that is added to every variance to keep it above zero.
VARIANCE_SMOOTHING = 1e-9


def _mean_and_variance(value: Column, num_documents: int) -> tuple[Column, Column]:
    """Return mean and population variance aggregates over ``num_documents`` documents, treating missing rows as 0."""
    total = F.sum(value)
    return total / num_documents, (
        F.sum(value * value) * num_documents - total * total
    ) / float(num_documents**2)


def _feature_moments(word_counts: DataFrame, class_sizes: Mapping) -> DataFrame:
    """Compute the per-class ``means`` and ``variances`` and the ``overall_variance`` of each word's count."""
    count = F.col("count").cast("double")
    count_by_class = {
        label: F.when(F.col("label") == label, count).otherwise(0.0)
        for label in class_sizes
    }
    means, variances = zip(
        *(
            _mean_and_variance(count_by_class[label], size)
            for label, size in class_sizes.items()
        )
    )
    _, overall_variance = _mean_and_variance(count, sum(class_sizes.values()))
    return word_counts.groupBy("word").agg(
        F.array(*means).alias("means"),
        F.array(*variances).alias("variances"),
        overall_variance.alias("overall_variance"),
    )


def fit_predict_gaussian_bayes(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a model for ``label`` on ``train_df`` and return ``test_df`` with ``words`` replaced by a ``prediction``.

    Ties go to the smallest label.
    """
    key_cols = [name for name in test_df.columns if name != "words"]
    class_sizes = collect_class_sizes(train_df, "label")
    if not class_sizes:
        return test_df.select(*key_cols, F.col("label").alias("prediction")).limit(0)
    moments_df = materialize(
        _feature_moments(count_words(explode_words(train_df)), class_sizes)
    )
    smoothing = VARIANCE_SMOOTHING * (
        moments_df.agg(F.max("overall_variance")).first()[0] or 1.0
    )
    variances = F.transform("variances", lambda variance: variance + smoothing)

    zero_log_density = F.zip_with(
        "means", variances, lambda mean, var: -(F.log(var) + mean * mean / var) / 2
    )
    zero_scores = (
        moments_df.select(zero_log_density.alias("at_zero"))
        .agg(vector_sum("at_zero", len(class_sizes)))
        .first()[0]
    )
    baselines = [
        math.log(size) + (score or 0.0)
        for size, score in zip(class_sizes.values(), zero_scores)
    ]

    count = F.col("count")
    correction = F.zip_with(
        "means", variances, lambda mean, var: count * (mean - count / 2) / var
    )
    corrections_df = (
        count_words(explode_words(test_df, keep_empty=True))
        .join(moments_df, "word", "left")
        .withColumn("correction", correction)
        .groupBy(*key_cols)
        .agg(vector_sum("correction", len(class_sizes)).alias("correction"))
    )
    scores = F.zip_with(
        nested_literal(baselines, "array<double>"),
        "correction",
        lambda base, delta: base + F.zeroifnull(delta),
    )
    return corrections_df.select(
        *key_cols,
        F.get(F.lit(list(class_sizes)), vectors.argmax(scores)).alias("prediction")
    )
