"""Logistic regression (maximum entropy) models, with regularisation expressed as a prior on the weights."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetape.plans.bounds import collect_class_sizes
from tastetape.plans.fitting import repartition_for_training


def fit_logistic(
    train_df: DataFrame,
    prior_variance: float = 1.0,
    l1_ratio: float = 0.0,
    max_iterations: int = 100,
    tolerance: float = 1e-4,
    **options,
) -> LogisticRegressionModel:
    """Fit a logistic regression of ``label`` on ``features`` with a Gaussian prior on the unscaled weights.

    ``l1_ratio`` is the elastic net mixing parameter: the L1 fraction of the penalty, which makes the weights sparse.
    Additional options are passed to Spark's ``LogisticRegression``.
    """
    train_df, num_rows = repartition_for_training(train_df)
    return LogisticRegression(
        regParam=1 / (prior_variance * num_rows),
        elasticNetParam=l1_ratio,
        standardization=False,
        maxIter=max_iterations,
        tol=tolerance,
        **options,
    ).fit(train_df)


def positive_probability(probability_col: str = "probability") -> Column:
    """Extract the probability of label 1 from the output of a binary Spark ML classifier."""
    return 1 - vector_to_array(probability_col)[0]


def balanced_class_weight(train_df: DataFrame) -> Column:
    """Return a weight column, based on ``label``, that gives every class in ``train_df`` the same total weight."""
    class_sizes = collect_class_sizes(train_df, "label")
    mean_class_size = sum(class_sizes.values()) / max(len(class_sizes), 1)
    weights = [
        F.when(F.col("label") == label, mean_class_size / size)
        for label, size in class_sizes.items()
    ]
    return F.coalesce(*weights, F.lit(None).cast("double"))
