"""Score candidate words by how much they could improve a fitted classifier.

In addition to ``words``, documents have two arrays with one entry per class: ``truth``, the true class distribution,
and ``model``, the predicted probabilities.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.information import logistic
from tastetape.learning.datasets import load_tokenized_polarity_reviews
from tastetape.learning.linear import fit_logistic, positive_probability
from tastetape.operators.lexicon import as_word_sets, explode_words
from tastetape.operators.lookup import WordList
from tastetape.operators.ranking import number_rows, top_k
from tastetape.operators.skew import join_word_table
from tastetape.operators.vocabulary import Vocabulary, compute_word_statistics
from tastetape.plans.workspace import materialize
from tastetape.registry import job

_PROBABILITY_EPSILON = 1e-9
_BANDS_PER_LOGIT = 8
_MAX_WEIGHT = 32.0
_BISECTION_STEPS = 20


def binary_class_shares(positive_share: Column) -> Column:
    """Return the class distribution over labels 0 and 1 as an array."""
    return F.array(1.0 - positive_share, positive_share)


def compute_gradient_gains(documents: DataFrame, limit: int = 1_000) -> DataFrame:
    """Return the top words by ``gain``, the model's absolute error summed over each word's ``occurrences``."""
    errors = documents.select(
        "words", vectors.minkowski("truth", "model", 1).alias("error")
    )
    words = (
        explode_words(errors)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"), F.sum("error").alias("gain"))
    )
    top_words = top_k(words, [F.round("gain", 6).desc(), "word"], limit, "word_rank")
    return top_words.select("word", "word_rank", "occurrences", "gain")


def _best_weight(prior_variance: float) -> Column:
    """Find the weight that maximizes the penalized likelihood over a word's ``bands`` by bisection on the gradient."""

    def bisect_step(weight: Column, step: Column) -> Column:
        expected = vectors.total(
            F.transform(
                "bands",
                lambda bucket: bucket["size"] * logistic(bucket["logit"] + weight),
            )
        )
        gradient = F.col("true") - expected - weight / prior_variance
        return weight + F.signum(gradient) * _MAX_WEIGHT / F.pow(2, step)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(0.0), bisect_step
    )


def _explode_class_words(documents: DataFrame) -> DataFrame:
    """Explode by ``class`` and distinct ``word``, keeping the ``true`` and predicted (``chance``) probabilities."""
    classes = documents.select(
        "words", "model", F.posexplode("truth").alias("class", "true")
    )
    probability = F.least(
        F.greatest(F.col("model")[F.col("class")], F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    scored = classes.withColumns(
        {"chance": probability, "logit": F.log(probability / (1 - probability))}
    )
    return explode_words(as_word_sets(scored))


def _candidate_weights(class_words: DataFrame, prior_variance: float) -> DataFrame:
    """Compute the optimal ``weight`` and the ``size``, ``true`` and predicted (``said``) totals per word and class."""
    buckets = class_words.groupBy(
        "word", "class", F.floor(F.col("logit") * _BANDS_PER_LOGIT)
    ).agg(
        F.count("*").alias("size"),
        F.avg("logit").alias("logit"),
        F.sum("true").alias("true"),
        F.sum("chance").alias("said"),
    )
    features = buckets.groupBy("word", "class").agg(
        F.collect_list(F.struct("size", "logit")).alias("bands"),
        *[F.sum(name).alias(name) for name in ("size", "true", "said")],
    )
    return features.withColumn("weight", _best_weight(prior_variance)).drop("bands")


def compute_likelihood_gains(
    documents: DataFrame, prior_variance: float = 10.0
) -> DataFrame:
    """Compute the gain from adding a per-class weight for each word's presence, holding the rest of the model fixed.

    ``kl_gain`` is the closed form of Della Pietra et al. (1997), per document. ``expected_gain`` is the increase in
    penalized conditional log-likelihood. Its weight is fitted on a bounded histogram of the model's logits to avoid
    collecting each word's documents, and the gain is then summed over the materialized documents.
    """
    class_words = _explode_class_words(documents)
    num_documents = documents.count()
    features = materialize(_candidate_weights(class_words, prior_variance))
    weight = F.col("weight")
    likelihood_deltas = (
        join_word_table(
            class_words,
            features.select("word", "class", "weight"),
            width=2,
            keys=["word", "class"],
        )
        .groupBy("word")
        .agg(
            F.sum(
                weight * F.col("true") - F.log1p(F.col("chance") * F.expm1(weight))
            ).alias("rise")
        )
    )

    # Smooth with one pseudo-document, spread over all words and classes, to avoid zero probabilities.
    pseudocount = 1 / max(features.count(), 2)
    observed, predicted = (
        (F.col(name) + pseudocount) / (num_documents + 1) for name in ("true", "said")
    )
    log_odds_ratio = F.log(observed * (1 - predicted) / (predicted * (1 - observed)))
    kl_gain = F.when(
        log_odds_ratio > 0,
        log_odds_ratio * observed
        - F.log1p(F.col("said") / num_documents * F.expm1(log_odds_ratio)),
    ).otherwise(0.0)
    words = features.groupBy("word").agg(
        F.max("size").alias("doc_count"),
        F.sum(kl_gain).alias("kl_gain"),
        F.sum(weight * weight / (2 * prior_variance)).alias("penalty"),
    )
    expected_gain = F.greatest(F.col("rise") - F.col("penalty"), F.lit(0.0)).alias(
        "expected_gain"
    )
    return words.join(likelihood_deltas, "word").select(
        "word", "doc_count", "kl_gain", expected_gain
    )


@job
def word_expected_gain(
    spark: SparkSession, data_dir: str, base_words: int = 50
) -> DataFrame:
    """Rank review words by expected gain over a baseline sentiment classifier trained on the most frequent words."""
    documents = load_tokenized_polarity_reviews(spark, data_dir)
    base_vocabulary = Vocabulary.of(
        compute_word_statistics(documents)
        .orderBy(F.desc("term_count"), "word")
        .limit(base_words)
    )
    examples = materialize(
        base_vocabulary.vectorise(documents.select("label", "words"))
    )
    distributions = {
        "truth": binary_class_shares(F.col("label")),
        "model": binary_class_shares(positive_probability()),
    }
    scored = fit_logistic(examples).transform(examples).withColumns(distributions)

    gains = compute_likelihood_gains(
        WordList(base_vocabulary.table.select("word")).remove(scored, "words")
    )
    ranked = number_rows(
        gains, [F.round("expected_gain", 9).desc(), "word"], "word_rank", start=1
    ).rows
    return ranked.select(
        "word_rank",
        "word",
        F.col("doc_count").alias("review_total"),
        "kl_gain",
        "expected_gain",
    )
