"""Balanced Winnow (Littlestone, 1988), with one batch update per pass over the documents.

Each word has one weight per class. A misclassification multiplies the true class's weights for the document's words by
a factor and divides the other class's by it, so one exponent per word represents both. The exponents are kept in a
DataFrame, and the fitted model does not depend on the number of tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.aggregates import vector_sum
from tastetape.operators.skew import join_word_table
from tastetape.plans.parallel import repartition_by_document
from tastetape.plans.workspace import materialize, release

NUM_PASSES = 4
# Update factor for a word whose documents were all misclassified in the same direction.
PROMOTION_FACTOR = 1.5
# Pseudocount of correctly classified documents that smooths each word's error rate.
DAMPING = 10
# Added to every document so that the threshold is learned like any other weight.
_BIAS_FEATURE = ""


def _features_with_bias() -> Column:
    return F.array_append("words", _BIAS_FEATURE)


def _find_misclassified(
    examples: DataFrame, exponents: DataFrame, key: str, num_models: int
) -> DataFrame:
    """Return the examples that any model misclassifies, with ``targets`` set to 0 for the other models."""

    def zero_if_correct(target: Column, margin: Column) -> Column:
        return F.when(target * margin < 1e-9, target).otherwise(0)

    weights = exponents.select(
        "word",
        F.transform("exponents", lambda exponent: F.sinh(exponent)).alias("weights"),
    )
    tokens = repartition_by_document(examples, key).select(
        key, "targets", F.explode("features").alias("word")
    )
    tokens = join_word_table(tokens, weights, num_models)
    scored = tokens.groupBy(key, "targets").agg(
        vector_sum("weights", num_models).alias("margins")
    )
    errors = scored.select(
        key, F.zip_with("targets", "margins", zero_if_correct).alias("targets")
    )
    return examples.drop("targets").join(
        errors.filter(vectors.is_nonzero("targets")), key
    )


def fit_winnow(
    documents: DataFrame,
    key: str,
    train_filters: Sequence[Column],
    passes: int = NUM_PASSES,
) -> DataFrame:
    """Fit one model per filter and return the materialized ``exponents`` of each ``word``, one per model.

    ``train_filters`` selects each model's training documents, which have a ``label`` of 0 or 1 and distinct ``words``.
    """
    num_models = len(train_filters)
    targets = F.array(
        *[
            F.when(is_train, 2 * F.col("label") - 1).otherwise(0)
            for is_train in train_filters
        ]
    )
    examples = documents.select(
        key, targets.alias("targets"), _features_with_bias().alias("features")
    )

    def sum_targets_by_word(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        tokens = df.withColumn("word", F.explode("features"))
        return tokens.groupBy("word").agg(
            vector_sum("targets", num_models).alias("pushes"), *extra_aggs
        )

    # All weights start equal, so the first pass treats every document as misclassified.
    flagged = examples.withColumn("seen", vectors.multiply("targets", "targets"))
    step_sizes = F.transform(
        vector_sum("seen", num_models),
        lambda count: math.log(PROMOTION_FACTOR) / (count + DAMPING),
    )
    delta = vectors.multiply("pushes", "steps")
    state = materialize(
        sum_targets_by_word(flagged, step_sizes.alias("steps")).select(
            "word", "steps", delta.alias("exponents")
        )
    )
    for _ in range(passes - 1):
        with_updates = state.join(
            sum_targets_by_word(_find_misclassified(examples, state, key, num_models)),
            "word",
            "left",
        )
        exponents = F.coalesce(vectors.add("exponents", delta), "exponents").alias(
            "exponents"
        )
        state, previous_state = (
            materialize(with_updates.select("word", "steps", exponents)),
            state,
        )
        release(previous_state)
    return state.drop("steps")


def predict_winnow(
    documents: DataFrame, exponents: DataFrame, model_index: Column
) -> DataFrame:
    """Replace ``words`` with the ``prediction`` of the model at ``model_index``."""
    keys = [name for name in documents.columns if name != "words"]
    num_models = exponents.agg(F.zeroifnull(F.max(F.size("exponents")))).first()[0]
    tokens = join_word_table(
        documents.select(*keys, F.explode(_features_with_bias()).alias("word")),
        exponents,
        num_models,
        "left",
    )
    margin = F.zeroifnull(F.sum(F.sinh(F.get("exponents", model_index))))
    return tokens.groupBy(*keys).agg((margin > 0).cast("int").alias("prediction"))
