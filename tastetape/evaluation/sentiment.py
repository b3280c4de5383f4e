"""Evaluate lexicon-based sentiment scores against review star ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.evaluation.measures import (
    accuracy_by_coverage,
    classification_report,
    threshold_curve,
)
from tastetape.learning.datasets import polarity
from tastetape.news.sentiment import polarity_name
from tastetape.operators.lexicon import Lexicon
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import read_table

CLASSES = ("negative", "neutral", "positive")


def _load_labelled_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", polarity().alias("label"), "text"
    )
    return Lexicon.read(spark, data_dir).valences(
        reviews.dropna(subset="label"), "text"
    )


@job
def sentiment_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics comparing the sign of each review's lexicon score with its star rating."""
    rated = read_table(spark, data_dir, "reviews").filter(F.col("stars").between(1, 5))
    scored = Lexicon.read(spark, data_dir).valences(
        rated.select("review_id", "stars", "text"), "text"
    )
    class_cols = {
        "label": polarity_name(F.col("stars") - 3),
        "prediction": polarity_name(F.col("valence")),
    }
    return classification_report(scored.withColumns(class_cols), CLASSES).select(
        "label",
        "support",
        *[
            F.col("predicted_as")[index].alias(f"as_{name}")
            for index, name in enumerate(CLASSES)
        ],
        "precision_score",
        "recall_score",
        "f1",
        "accuracy",
    )


@job
def sentiment_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lexicon score from -10 to 10 as the threshold for predicting a five-star review."""
    return threshold_curve(
        _load_labelled_valences(spark, data_dir), "valence", range(-10, 11)
    )


@job
def sentiment_accuracy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon's accuracy-coverage curve, using the absolute score as confidence."""
    scored = materialize(_load_labelled_valences(spark, data_dir))
    predictions = scored.withColumn("prediction", (F.col("valence") > 0).cast("int"))
    return accuracy_by_coverage(predictions, [F.abs("valence").desc(), "review_id"])
