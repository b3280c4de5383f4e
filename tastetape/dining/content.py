"""Content-based business recommendations using the similarity of review word embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.dining.documents import get_review_texts
from tastetape.dining.profile import with_business_details
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.neighbours import PROBES, nearest_neighbours
from tastetape.operators.ranking import top_k_per_group
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import read_table

NUM_NEIGHBOURS = 10
LIKED_STARS_THRESHOLD = 3


def find_business_neighbours(
    reviews: DataFrame,
    lexicon: Lexicon,
    probes: int = PROBES,
    query_businesses: DataFrame | None = None,
) -> DataFrame:
    """Find each business's ten nearest neighbours by the mean word vector of all its reviews."""
    embeddings = lexicon.mean_vectors(get_review_texts(reviews), "text")
    return nearest_neighbours(
        embeddings, "business_id", NUM_NEIGHBOURS, query_businesses, probes
    )


def recommend_from_neighbours(
    likes: DataFrame, neighbours: DataFrame, top_k: int = 3
) -> DataFrame:
    """Return the top neighbours of each user's liked businesses by maximum similarity, excluding existing likes."""
    candidates = likes.join(neighbours, "business_id").groupBy(
        "user_id", F.col("neighbour_id").alias("business_id")
    )
    scored = candidates.agg(F.max("similarity").alias("score")).join(
        likes, ["user_id", "business_id"], "left_anti"
    )
    recommendations = top_k_per_group(
        scored, ["user_id"], [F.desc("score"), "business_id"], top_k, "pick_rank"
    )
    return recommendations.select("user_id", "pick_rank", "business_id", "score")


@job
def similar_businesses(
    spark: SparkSession, data_dir: str, probes: int = PROBES
) -> DataFrame:
    """List the ten most similar businesses for each business, based on review text.

    Each query searches its own index cell and up to ``probes`` others; more probes improve recall but cost more compute.
    """
    return find_business_neighbours(
        read_table(spark, data_dir, "reviews"), Lexicon.read(spark, data_dir), probes
    )


@job
def content_recommendations(
    spark: SparkSession, data_dir: str, user_id: str | None = None, probes: int = PROBES
) -> DataFrame:
    """Recommend three businesses similar to those a user rated three stars or more, for all users or one ``user_id``."""
    reviews = read_table(spark, data_dir, "reviews")
    positive_reviews = (
        reviews.filter(F.col("stars") >= LIKED_STARS_THRESHOLD)
        .select("user_id", "business_id")
        .dropna()
    )
    likes = materialize(
        (
            positive_reviews
            if user_id is None
            else positive_reviews.filter(F.col("user_id") == user_id)
        ).distinct()
    )
    query_businesses = None if user_id is None else likes
    neighbours = materialize(
        find_business_neighbours(
            reviews, Lexicon.read(spark, data_dir), probes, query_businesses
        )
    )
    recommendations = recommend_from_neighbours(likes, neighbours)
    return with_business_details(
        recommendations, read_table(spark, data_dir, "businesses"), "name"
    )
