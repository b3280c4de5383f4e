"""Cross-validation and ensembles of review sentiment classifiers."""

from collections.abc import Callable
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.evaluation.measures import accuracy
from tastetape.functions import draws, vectors
from tastetape.functions.aggregates import class_counts
from tastetape.functions.information import logistic
from tastetape.learning.boosting import fit_boosted_stumps
from tastetape.learning.datasets import load_tokenized_polarity_reviews
from tastetape.learning.linear import fit_logistic, positive_probability
from tastetape.learning.naive_bayes import NaiveBayes, label_shares
from tastetape.learning.winnow import fit_winnow, predict_winnow
from tastetape.learning.word_trees import grow_word_trees
from tastetape.operators.lexicon import as_word_sets
from tastetape.operators.vocabulary import Corpus
from tastetape.plans.parallel import map_concurrently, run_concurrently
from tastetape.plans.workspace import materialize
from tastetape.registry import job

LABELS = (0, 1)
TREE_DEPTH = 4
HOLDOUT_FRACTION = 0.25

# Adds an out-of-fold ``prediction`` to each document. The list holds one boolean mask per ``fold``, selecting the
# training rows for that fold's model. The models for all folds share their passes over the data.
Trainer = Callable[[DataFrame, list[Column]], DataFrame]


def _fit_bayes_ensemble(documents: DataFrame, weights: list[Column]) -> NaiveBayes:
    weighted_df = documents.withColumn("shares", label_shares("label", LABELS, weights))
    return NaiveBayes.fit(weighted_df, LABELS, members=len(weights))


def _fit_predict_naive_bayes(documents: DataFrame, trains: list[Column]) -> DataFrame:
    ensemble = _fit_bayes_ensemble(documents, [mask.cast("double") for mask in trains])
    return ensemble.log_scores(documents).withColumn(
        "prediction", ensemble.vote(F.col("fold"))
    )


def _fit_predict_decision_tree(documents: DataFrame, trains: list[Column]) -> DataFrame:
    trees = grow_word_trees(
        as_word_sets(documents),
        LABELS,
        [mask.cast("double") for mask in trains],
        TREE_DEPTH,
    )
    return documents.withColumn(
        "prediction", F.get(F.array(*[tree.predict(LABELS) for tree in trees]), "fold")
    )


def _fit_predict_winnow(documents: DataFrame, trains: list[Column]) -> DataFrame:
    word_sets = as_word_sets(documents)
    return predict_winnow(
        word_sets, fit_winnow(word_sets, "review_id", trains), F.col("fold")
    )


def _predict_majority(documents: DataFrame, trains: list[Column]) -> DataFrame:
    counts_by_fold = documents.agg(
        *[class_counts("label", LABELS, mask.cast("int")) for mask in trains]
    ).first()
    majority_labels = [LABELS[counts.index(max(counts))] for counts in counts_by_fold]
    return documents.withColumn("prediction", F.get(F.lit(majority_labels), "fold"))


def _predict_random(documents: DataFrame, _: list[Column]) -> DataFrame:
    return documents.withColumn(
        "prediction", draws.random_int(len(LABELS), "random label", "review_id")
    )


TRAINERS: dict[str, Trainer] = {
    "naive_bayes": _fit_predict_naive_bayes,
    "decision_tree": _fit_predict_decision_tree,
    "winnow": _fit_predict_winnow,
    "majority": _predict_majority,
    "random": _predict_random,
}


@job
def classifier_trials(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 123
) -> DataFrame:
    """Cross-validate naive Bayes, a decision tree, Winnow and two baselines on the same folds of reviews.

    Change ``seed`` to repeat the trial with a different fold assignment.
    """
    fold = draws.random_int(folds, f"{seed} trial fold", "review_id")
    documents = (
        load_tokenized_polarity_reviews(spark, data_dir)
        .drop("is_test")
        .withColumn("fold", fold)
    )
    train_masks = [F.col("fold") != test_fold for test_fold in range(folds)]

    def cross_val_predict(trainer_name: str) -> DataFrame:
        predicted_df = TRAINERS[trainer_name](documents, train_masks)
        return predicted_df.select(
            F.lit(trainer_name).alias("trainer"), "fold", "label", "prediction"
        )

    predictions = reduce(
        DataFrame.union, map_concurrently(spark, cross_val_predict, TRAINERS)
    )
    results = predictions.groupBy("trainer", "fold").agg(
        F.count("*").alias("test_rows"), accuracy()
    )
    trainer_window = Window.partitionBy("trainer")
    return results.select(
        "trainer",
        "fold",
        F.sum("test_rows").over(trainer_window).alias("total_rows"),
        "test_rows",
        "accuracy",
        F.avg("accuracy").over(trainer_window).alias("mean_accuracy"),
        F.stddev_pop("accuracy").over(trainer_window).alias("sd_accuracy"),
    )


@job
def bagging_boosting_sentiment(
    spark: SparkSession, data_dir: str, bags: int = 10, stumps: int = 100
) -> DataFrame:
    """Classify the test year's reviews with both bagged naive Bayes and boosted stumps."""
    documents = load_tokenized_polarity_reviews(spark, data_dir)
    train_df = documents.filter(~F.col("is_test"))
    test_df = documents.filter("is_test")

    def run_bagging() -> DataFrame:
        bootstrap_weights = [
            draws.bootstrap_copies(f"bag {bag}", "review_id") for bag in range(bags)
        ]
        ensemble = _fit_bayes_ensemble(train_df, bootstrap_weights)
        score = (
            vectors.total(
                F.transform(F.lit(list(range(bags))), lambda bag: ensemble.vote(bag))
            )
            / bags
        )
        return ensemble.log_scores(test_df).select(
            F.lit("bagging"), "review_id", "label", score
        )

    def run_boosting() -> DataFrame:
        score = fit_boosted_stumps(as_word_sets(train_df), [1], stumps).support()[0]
        return test_df.select(F.lit("boosting"), "review_id", "label", score)

    bagging_df, boosting_df = run_concurrently(spark, run_bagging, run_boosting)
    scores = bagging_df.union(boosting_df).toDF("method", "review_id", "label", "score")
    return scores.withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def weighted_ensemble_probability(scores: list[Column], weights: list[float]) -> Column:
    """Return the probability of label 1 from a softmax over the two labels' weighted sums of member scores."""
    return logistic(
        sum(
            weight * (2 * score - 1)
            for score, weight in zip(scores, weights, strict=True)
        )
    )


def _with_confidence(ensemble_df: DataFrame, member_scores: list[Column]) -> DataFrame:
    """Return the test rows with a ``confidence`` that ``prediction`` is correct, from a model fit on the other rows."""
    # Features: each member's probability for the ensemble's predicted label, and the log of its smoothed complement.
    member_probs = [
        F.when(F.col("prediction") == 1, score).otherwise(1 - score)
        for score in member_scores
    ]
    features = array_to_vector(
        F.array(*member_probs, *[F.log(1.001 - prob) for prob in member_probs])
    )
    is_correct = (F.col("prediction") == F.col("label")).cast("int")
    meta_df = ensemble_df.withColumns({"features": features, "is_right": is_correct})
    meta_model = fit_logistic(
        meta_df.filter(~F.col("is_test")), labelCol="is_right", predictionCol="trusted"
    )
    return meta_model.transform(meta_df.filter("is_test")).withColumn(
        "confidence", positive_probability()
    )


@job
def ensemble_confidence(
    spark: SparkSession,
    data_dir: str,
    bayes_weight: float = 0.5,
    logistic_weight: float = 0.5,
) -> DataFrame:
    """Blend naive Bayes and logistic regression by weight, and fit a confidence model on held-out reviews."""
    documents = load_tokenized_polarity_reviews(spark, data_dir)
    is_train = ~F.col("is_test") & (
        draws.uniform("withheld", "review_id") >= HOLDOUT_FRACTION
    )

    def run_naive_bayes() -> DataFrame:
        model = _fit_bayes_ensemble(documents.filter(is_train), [F.lit(1.0)])
        log_odds = F.col("scores")[1] - F.col("scores")[0]
        return (
            model.log_scores(documents.filter(~is_train))
            .withColumn("bayes_score", logistic(log_odds))
            .drop("scores")
        )

    def run_logistic_regression() -> DataFrame:
        examples = Corpus.of(documents, is_training=is_train).vectors
        scored_df = fit_logistic(examples.filter(is_train)).transform(
            examples.filter(~is_train)
        )
        return scored_df.select(
            "review_id", positive_probability().alias("logistic_score")
        )

    bayes_df, logistic_df = run_concurrently(
        spark, run_naive_bayes, run_logistic_regression
    )
    member_scores = [F.col("bayes_score"), F.col("logistic_score")]
    score = weighted_ensemble_probability(
        member_scores, [bayes_weight, logistic_weight]
    )
    ensemble_df = bayes_df.join(logistic_df, "review_id").withColumn(
        "ensemble_score", score
    )
    ensemble_df = materialize(
        ensemble_df.withColumn(
            "prediction", (F.col("ensemble_score") > 0.5).cast("int")
        )
    )
    confidence_df = _with_confidence(ensemble_df, member_scores)
    return confidence_df.select(
        "review_id",
        "label",
        *member_scores,
        "ensemble_score",
        "prediction",
        "confidence",
    )
