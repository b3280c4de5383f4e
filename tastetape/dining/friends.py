"""Friend graph jobs: recommendations from friends' ratings and network exports for the most active users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.dining.profile import with_business_details
from tastetape.functions.text import split_comma_list
from tastetape.operators.ranking import (
    top_k,
    top_k_per_group,
    with_running_totals_and_lags,
)
from tastetape.plans.parallel import spread
from tastetape.plans.workspace import materialize, resolve_output_table_path
from tastetape.registry import job
from tastetape.sources.files import write_json_lines
from tastetape.sources.tables import SCHEMAS, deduplicate_reviews, read_table

MIN_POSITIVE_STARS = 4
# A friend is a skewed join key if their follower count times their liked business count exceeds this.
SKEW_PAIR_THRESHOLD = 500_000
MAX_SKEWED_FRIENDS = 12


def friend_ids() -> Column:
    """Parse ``friends`` into an array of distinct IDs. The dump encodes an empty list as 'None'."""
    return F.array_distinct(split_comma_list(F.nullif("friends", F.lit("None"))))


def _sum_friend_reviews(edges: DataFrame, likes: DataFrame, key: str) -> DataFrame:
    by_business = edges.join(likes, "friend_id").groupBy(key, "business_id")
    return by_business.agg(F.sum("good_reviews").alias("friend_reviews"))


def _explode_friends(
    target_users: DataFrame, friends_col: Column | str = "friend_ids"
) -> DataFrame:
    return target_users.select("user_id", F.explode(friends_col).alias("friend_id"))


def _find_skewed_friends(
    target_users: DataFrame, likes: DataFrame, pair_threshold: int
) -> list[str]:
    """Return up to ``MAX_SKEWED_FRIENDS`` friend IDs with the largest join fan-out above ``pair_threshold``."""
    follower_counts = (
        _explode_friends(target_users)
        .groupBy("friend_id")
        .agg(F.count("*").alias("followers"))
    )
    friend_stats = likes.groupBy("friend_id").count().join(follower_counts, "friend_id")
    fan_out = F.col("count") * F.col("followers")
    skewed = (
        friend_stats.filter(fan_out > pair_threshold)
        .orderBy(fan_out.desc(), "friend_id")
        .limit(MAX_SKEWED_FRIENDS)
    )
    return [row["friend_id"] for row in skewed.collect()]


def _score_with_skewed_friends(
    target_users: DataFrame,
    likes: DataFrame,
    reviewed: DataFrame,
    skewed_ids: list[str],
    k: int,
) -> DataFrame:
    """Score each user's top-k candidates without joining every like of a skewed friend to every follower.

    Users with the same set of skewed friends (a ``circle``) share one ranking of those friends' likes. A business
    liked only by skewed friends can reach a user's top ``k`` only from the first ``k + n`` positions of that ranking,
    where ``n`` is the number of businesses the user has reviewed. Businesses liked by non-skewed friends are always
    candidates, and their shared score is looked up in the ranking.
    """
    circle_key = F.array_join(F.array_intersect(F.lit(skewed_ids), "friend_ids"), ",")
    followers = materialize(
        target_users.select("user_id", circle_key.alias("circle")).filter(
            F.col("circle") != ""
        )
    )
    circle_friends = (
        followers.select("circle")
        .distinct()
        .withColumn("friend_id", F.explode(F.split("circle", ",")))
    )
    # Safe to broadcast: there are fewer than 2 ** MAX_SKEWED_FRIENDS circles.
    circle_scores = _sum_friend_reviews(F.broadcast(circle_friends), likes, "circle")
    circle_scores = with_running_totals_and_lags(
        circle_scores,
        ["circle"],
        [F.desc("friend_reviews"), "business_id"],
        totals={"place": F.lit(1)},
    )
    circle_scores = materialize(
        circle_scores.withColumnRenamed("friend_reviews", "shared_reviews")
    )

    top_candidates = (
        followers.join(reviewed.groupBy("user_id").count(), "user_id", "left")
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.zeroifnull("count") + k - 1))
        )
        .join(circle_scores, ["circle", "place"])
        .select("user_id", "business_id")
    )
    score = F.zeroifnull("friend_reviews") + F.zeroifnull("shared_reviews")
    return (
        _sum_friend_reviews(
            _explode_friends(
                target_users, F.array_except("friend_ids", F.lit(skewed_ids))
            ),
            likes,
            "user_id",
        )
        .join(top_candidates, ["user_id", "business_id"], "full")
        .join(followers, "user_id", "left")
        .join(circle_scores, ["circle", "business_id"], "left")
        .select("user_id", "business_id", score.alias("friend_reviews"))
    )


def recommend_from_friends(
    users: DataFrame,
    reviews: DataFrame,
    k: int = 3,
    user_id: str | None = None,
    prolific_pairs: int = SKEW_PAIR_THRESHOLD,
) -> DataFrame:
    """Return each user's top ``k`` businesses by friends' positive review count, excluding any the user has reviewed.

    Only friends present in ``users`` are counted. Friends whose join fan-out exceeds ``prolific_pairs`` are eligible
    for skew handling, which does not change the result.
    """
    target_users = spread(users, "user_id").select(
        "user_id", friend_ids().alias("friend_ids")
    )
    relevant_users = users
    if user_id is not None:
        target_users = target_users.filter(F.col("user_id") == user_id)
        user_and_friends = target_users.select(
            F.explode(F.array_append("friend_ids", user_id)).alias("user_id")
        )
        relevant_users = users.join(user_and_friends, "user_id", "left_semi")

    valid_reviews = reviews.dropna(subset=["user_id", "business_id"]).join(
        relevant_users, "user_id", "left_semi"
    )
    positive_count = F.count_if(F.col("stars") >= MIN_POSITIVE_STARS).alias(
        "good_reviews"
    )
    reviewed = materialize(
        deduplicate_reviews(valid_reviews)
        .groupBy("user_id", "business_id")
        .agg(positive_count)
    )
    likes = reviewed.filter(F.col("good_reviews") > 0).withColumnRenamed(
        "user_id", "friend_id"
    )
    if skewed_ids := _find_skewed_friends(target_users, likes, prolific_pairs):
        scores = _score_with_skewed_friends(
            target_users, likes, reviewed, skewed_ids, k
        )
    else:
        scores = _sum_friend_reviews(_explode_friends(target_users), likes, "user_id")
    unreviewed = scores.join(
        reviewed.select("user_id", "business_id"),
        ["user_id", "business_id"],
        "left_anti",
    )
    ranked = top_k_per_group(
        unreviewed,
        ["user_id"],
        [F.desc("friend_reviews"), "business_id"],
        k,
        "pick_rank",
    )
    return ranked.select("user_id", "pick_rank", "business_id", "friend_reviews")


def build_hub_edges(users: DataFrame, num_hubs: int = 5) -> DataFrame:
    """Build friend edges in both directions for the users with the most reviews, with labels such as 'B-12'."""
    friend_lists = users.select(
        "user_id", "review_count", F.sort_array(friend_ids()).alias("friend_ids")
    )
    friend_lists = friend_lists.filter(F.size("friend_ids") > 0)
    hubs = top_k(
        friend_lists,
        [F.desc_nulls_last("review_count"), "user_id"],
        num_hubs,
        "hub_rank",
    )
    friends = hubs.select(
        "hub_rank", "user_id", F.posexplode("friend_ids").alias("place", "friend_id")
    )

    def build_edge(direction: str, source_col: str, target_col: str) -> Column:
        endpoints = F.col(source_col).alias("source_id"), F.col(target_col).alias(
            "target_id"
        )
        return F.struct(F.lit(direction).alias("direction"), *endpoints)

    friend_index = F.col("place") + 1
    return friends.select(
        "hub_rank",
        friend_index.alias("friend_index"),
        F.inline(
            F.array(
                build_edge("out", "user_id", "friend_id"),
                build_edge("in", "friend_id", "user_id"),
            )
        ),
        F.concat_ws("-", F.char(F.col("hub_rank") + ord("A") - 1), friend_index).alias(
            "relationship"
        ),
    )


def _write_hub_edges(users: DataFrame, output_dir: str | None) -> DataFrame:
    edges = build_hub_edges(users)
    path = resolve_output_table_path(users.sparkSession, output_dir, "edges")
    write_json_lines(edges, path, files=1)
    return users.sparkSession.read.schema(edges.schema).json(path)


@job
def friend_recommendations(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Recommend three businesses that friends rated highly, for all users or only for ``user_id``."""
    users = read_table(spark, data_dir, "reviewers")
    reviews = read_table(spark, data_dir, "reviews")
    recommendations = recommend_from_friends(users, reviews, user_id=user_id)
    businesses = read_table(spark, data_dir, "businesses")
    return with_business_details(
        recommendations, businesses, "name", "categories", "latitude", "longitude"
    )


@job
def friend_network_from_dump(
    spark: SparkSession, users_path: str, output_dir: str | None = None
) -> DataFrame:
    """Export the friend edges of the five most active users directly from a JSON Lines user dump."""
    return _write_hub_edges(
        spark.read.schema(SCHEMAS["reviewers"]).json(users_path), output_dir
    )


@job
def friend_network_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the friend ``edges`` of the five most active users as one JSON Lines file for graph visualization."""
    return _write_hub_edges(read_table(spark, data_dir, "reviewers"), output_dir)
