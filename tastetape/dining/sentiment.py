"""Train a sentiment classifier on reviews with unambiguous star ratings and score each business."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import draws
from tastetape.functions.text import WORD_PATTERN
from tastetape.learning.datasets import polarity
from tastetape.learning.linear import fit_logistic, positive_probability
from tastetape.plans.workspace import materialize, resolve_output_folder
from tastetape.registry import job
from tastetape.sources.files import write_json_lines
from tastetape.sources.tables import deduplicate_reviews, read_table

HOLDOUT_FRACTION = 0.2
NUM_HASH_FEATURES = 2**16


def build_hashing_pipeline(num_features: int = NUM_HASH_FEATURES) -> PipelineModel:
    """Build the text feature pipeline. Feature hashing keeps the model size independent of the vocabulary."""
    tokenizer = RegexTokenizer(
        inputCol="filled_text", outputCol="words", pattern=WORD_PATTERN, gaps=False
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    return PipelineModel([tokenizer, hashing_tf])


def featurize_reviews(reviews: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Compute ``features`` for deduplicated reviews and materialize them for reuse in training and scoring."""
    featurized = pipeline.transform(
        deduplicate_reviews(reviews).withColumn(
            "filled_text", F.coalesce("text", F.lit(""))
        )
    )
    derived_cols = {
        "label": polarity(),
        "held_out": draws.uniform("sentiment holdout", "review_id") < HOLDOUT_FRACTION,
        "has_text": F.col("text").isNotNull(),
    }
    return materialize(
        featurized.withColumns(derived_cols).select(
            "business_id", *derived_cols, "features"
        )
    )


def fit_sentiment(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model on the labelled examples, excluding the holdout set."""
    return fit_logistic(
        examples.filter(F.col("label").isNotNull() & ~F.col("held_out")).select(
            "label", "features"
        )
    )


def score_business_sentiment(
    examples: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Return each business's mean positive-class probability, along with the model's overall holdout accuracy."""
    score = F.when(F.col("has_text"), positive_probability()).otherwise(0.0)
    scored = model.transform(examples).withColumn("score", score)
    is_correct = F.when(
        F.col("held_out"), (F.col("score") > 0.5) == (F.col("label") == 1)
    )
    business_stats = materialize(
        scored.groupBy("business_id").agg(
            F.count("*").alias("reviews_scored"),
            F.avg("score").alias("sentiment_score"),
            F.count(is_correct).alias("tested"),
            F.count_if(is_correct).alias("right"),
        )
    )
    accuracy = business_stats.agg(
        F.try_divide(F.sum("right"), F.sum("tested"))
    ).first()[0]
    business_scores = business_stats.filter(F.col("business_id").isNotNull()).drop(
        "tested", "right"
    )
    return business_scores.withColumn(
        "holdout_accuracy", F.lit(accuracy).cast("double")
    )


@job
def review_sentiment_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files: int = 1,
) -> DataFrame:
    """Score the sentiment of each review's text and write the mean score per business as JSON Lines.

    The model is trained and saved to ``output_dir/model``, unless ``model_dir`` points to a previously saved model.
    """
    reviews = read_table(spark, data_dir, "reviews")
    output_path = resolve_output_folder(spark, output_dir, "review-sentiment")
    if model_dir:
        *feature_stages, model = PipelineModel.load(model_dir).stages
        examples = featurize_reviews(reviews, PipelineModel(feature_stages))
    else:
        examples = featurize_reviews(reviews, build_hashing_pipeline())
        model = fit_sentiment(examples)
        PipelineModel(
            [*build_hashing_pipeline().stages, model]
        ).write().overwrite().save(f"{output_path}/model")
    scores = score_business_sentiment(examples, model)
    write_json_lines(scores, f"{output_path}/scores", files)
    return scores
