"""Ridge and lasso regression. Means and covariances are collected in one pass and reused for every penalty."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.workspace import (
    materialize,
    resolve_output_table_path,
    store_table,
)
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_reviews, read_table

FEATURES = ("stars", "funny", "cool", "text_length")
TERMS = (*FEATURES, "intercept")


@dataclass(frozen=True)
class Moments:
    """Means and population covariances of the features and the target, with the target last."""

    rows: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, feature_cols: Sequence[str], target_col: str) -> Self:
        columns = [*feature_cols, target_col]
        cov_exprs = [
            F.covar_pop(left, right)
            for left, right in itertools.product(columns, repeat=2)
        ]
        num_rows, means, covariances = df.agg(
            F.count("*"), F.array(*map(F.avg, columns)), F.array(*cov_exprs)
        ).first()
        means, covariances = (
            np.nan_to_num(np.array(values, float)) for values in (means, covariances)
        )
        return cls(num_rows, means, covariances.reshape(len(columns), -1))

    def ridge(self, penalty: float) -> list[float]:
        """Return the unscaled ridge coefficients followed by the intercept, which is also penalised.

        The intercept is eliminated first, which leaves centred, well-conditioned equations.
        """
        means = self.means[:-1]
        target_mean = self.means[-1]
        shrinkage = self.rows / (self.rows + penalty)
        scatter = self.rows * self.covariances + penalty * shrinkage * np.outer(
            self.means, self.means
        )
        slopes = np.linalg.solve(
            scatter[:-1, :-1] + penalty * np.eye(len(means)), scatter[:-1, -1]
        )
        return [*slopes.tolist(), float(shrinkage * (target_mean - means @ slopes))]

    def lasso(self, penalty: float, max_iterations: int = 100_000) -> list[float]:
        """Fit by coordinate descent and return the standardised features' coefficients followed by the intercept."""
        stddevs = np.sqrt(np.diag(self.covariances)[:-1])
        scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
        correlations = self.covariances[:-1, :-1] * np.outer(scale, scale)
        target_cov = self.covariances[:-1, -1] * scale
        weights = np.zeros_like(target_cov)
        for _ in range(max_iterations):
            prev_weights = weights.copy()
            for feature in np.flatnonzero(scale):
                unpenalised = (
                    target_cov[feature]
                    - correlations[feature] @ weights
                    + weights[feature]
                )
                weights[feature] = unpenalised - np.clip(unpenalised, -penalty, penalty)
            if np.allclose(weights, prev_weights, rtol=1e-13, atol=1e-15):
                break
        return [*weights.tolist(), float(self.means[-1])]


def _load_complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews").withColumn(
        "text_length", F.length("text")
    )
    return deduplicate_reviews(
        reviews.select("review_id", "useful", *FEATURES).dropna()
    )


@job
def useful_votes_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression of useful votes on stars, other votes and text length, and write the residuals."""
    reviews = materialize(_load_complete_reviews(spark, data_dir))
    moments = Moments.of(reviews, FEATURES, "useful")
    coefficients = moments.ridge(penalty)
    prediction = (
        sum(F.col(name) * slope for name, slope in zip(FEATURES, coefficients))
        + coefficients[-1]
    )
    residuals = reviews.select(
        "review_id", (F.col("useful") - prediction).alias("residual")
    )
    residuals = store_table(
        residuals, resolve_output_table_path(spark, output_dir, "residuals")
    )
    sum_squared_errors = residuals.agg(F.sum(F.pow("residual", 2))).first()[0]
    dof = moments.rows - len(TERMS)
    rows = [
        (*term, dof, sum_squared_errors / dof if dof > 0 else None)
        for term in zip(TERMS, coefficients)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "term string, coefficient double, degrees_of_freedom bigint, mse double",
    )


@job
def useful_votes_lasso(
    spark: SparkSession, data_dir: str, penalty_percents: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """Compute the lasso path for useful votes, showing which features remain as the L1 penalty increases."""
    moments = Moments.of(_load_complete_reviews(spark, data_dir), FEATURES, "useful")
    rows = [
        (percent, *term)
        for percent in penalty_percents
        for term in zip(TERMS, moments.lasso(percent / 100))
    ]
    return create_local_dataframe(
        spark, rows, "penalty_percent int, term string, coefficient double"
    )
