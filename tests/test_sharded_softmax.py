"""Test that sharded softmax training matches Spark ML's unsharded fit."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tastetape.learning.linear import fit_logistic
from tastetape.learning.softmax import SoftmaxWeights
from tastetape.plans.workspace import materialize


def test_sharded_probabilities_match_spark_ml(spark, tmp_path):
    rng = np.random.default_rng(4)
    counts = rng.poisson(0.4, (60, 5))
    labels = (counts @ rng.normal(size=(5, 3)) + rng.gumbel(size=(60, 3))).argmax(
        axis=1
    )
    features = [Vectors.sparse(5, np.flatnonzero(row), row[row > 0]) for row in counts]
    training_df = materialize(
        spark.createDataFrame(
            zip(labels.tolist(), features), ["label", "features"]
        ).coalesce(1)
    )
    SoftmaxWeights.fit(
        training_df, words=5, labels=3, prior_variance=0.5, shard_numbers=9
    ).save(str(tmp_path / "model"))
    sharded_probabilities = SoftmaxWeights.load(
        spark, str(tmp_path / "model")
    ).probabilities("features")
    reference_model = fit_logistic(
        training_df, prior_variance=0.5, tolerance=1e-9, family="multinomial"
    )
    for actual, expected in (
        reference_model.transform(training_df)
        .select(sharded_probabilities, "probability")
        .collect()
    ):
        assert actual == pytest.approx(expected.toArray(), abs=1e-4)
