"""Pairwise learning to rank: fit a linear score that ranks each group's preferred document above the others."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import draws
from tastetape.functions.vectors import sparse_vector
from tastetape.learning.datasets import STAR_CLASSES
from tastetape.learning.linear import fit_logistic
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.vocabulary import Vocabulary
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_reviews, read_table


def softmax_by_group(df: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """Add ``probability``, the softmax of ``score_col`` within each group, using aggregations rather than a sort."""
    max_df = materialize(df.groupBy(group_col).agg(F.max(score_col).alias("_peak")))
    exp_df = materialize(
        df.join(max_df, group_col).withColumn(
            "_odds", F.exp(F.col(score_col) - F.col("_peak"))
        )
    )
    totals_df = materialize(
        exp_df.groupBy(group_col).agg(F.sum("_odds").alias("_total"))
    )
    return exp_df.join(totals_df, group_col).select(
        *df.columns, (F.col("_odds") / F.col("_total")).alias("probability")
    )


def _filter_users_with_favourite(reviews: DataFrame) -> DataFrame:
    """Return the deduplicated reviews of users who have at least two reviews and a single highest-rated one."""
    rated_reviews = reviews.filter(
        F.col("user_id").isNotNull() & F.col("stars").isin(*STAR_CLASSES)
    )
    eligible_users = (
        deduplicate_reviews(rated_reviews)
        .groupBy("user_id", "stars")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("group_size"),
            F.max(F.struct("stars", "count")).alias("top"),
        )
        .filter((F.col("group_size") >= 2) & (F.col("top.count") == 1))
    )
    return deduplicate_reviews(
        rated_reviews.join(materialize(eligible_users), "user_id")
    ).select(
        "review_id",
        "user_id",
        F.col("group_size").cast("int"),
        (F.col("stars") == F.col("top.stars")).alias("is_favourite"),
        draws.choice({"train": 0.8, "test": 0.2}, "ranking split", "user_id").alias(
            "split"
        ),
        "text",
    )


def _build_pairwise_differences(
    documents: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Subtract each non-favourite's word counts from the favourite's. A random half are negated and labelled 0.

    Each user's pair weights sum to 1, so users with many reviews do not dominate.
    """
    favourites = documents.filter("is_favourite").select(
        "user_id", F.col("words").alias("winning")
    )
    label = draws.random_int(2, "pair direction", "review_id")
    sign = 2.0 * label - 1
    non_favourites = documents.filter(~F.col("is_favourite")).join(
        favourites, "user_id"
    )
    pairs = non_favourites.select(
        label.alias("label"),
        (1 / (F.col("group_size") - 1)).alias("weight"),
        F.concat("winning", "words").alias("words"),
        F.concat(
            F.array_repeat(sign, F.size("winning")),
            F.array_repeat(-sign, F.size("words")),
        ).alias("signs"),
    )
    indexed_df = vocabulary.id_map.translate(pairs, "words", "places")
    return indexed_df.select(
        "label",
        "weight",
        sparse_vector(vocabulary.features, "places", "signs").alias("features"),
    )


@job
def favourite_review_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker on review text to predict which of a user's reviews has their highest rating."""
    reviews = _filter_users_with_favourite(read_table(spark, data_dir, "reviews"))
    documents = materialize(Lexicon.read(spark, data_dir).with_words(reviews, "text"))
    train_df = documents.filter(F.col("split") == "train")
    vocabulary = Vocabulary.fit(train_df)
    if vocabulary.size == 0:
        scored_df = documents.withColumn("score", F.lit(0.0))
    else:
        pairs = materialize(_build_pairwise_differences(train_df, vocabulary))
        model = fit_logistic(
            pairs, fitIntercept=False, weightCol="weight", family="binomial"
        )
        predictions = model.transform(vocabulary.vectorise(documents))
        scored_df = predictions.withColumn("score", vector_to_array("rawPrediction")[1])
    scored_df = materialize(
        scored_df.select(
            "review_id", "user_id", "group_size", "is_favourite", "split", "score"
        )
    )
    return softmax_by_group(scored_df, "user_id", "score").drop("score")
