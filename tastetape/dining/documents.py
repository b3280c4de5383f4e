"""TF-IDF and topic models that treat each business's reviews as a single document.

Review texts are never concatenated. Words are counted per review, so even for a heavily skewed business
the per-task cost is bounded by its vocabulary size.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.skew import join_word_table
from tastetape.operators.vocabulary import Corpus, Vocabulary, smoothed_idf
from tastetape.plans.parallel import (
    COUNTED_BYTES_SETTING,
    DEFAULT_COUNTED_BYTES,
    repartition_fixed,
    spread,
)
from tastetape.plans.workspace import (
    materialize,
    resolve_output_folder,
    resolve_output_table_path,
    store_table,
)
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_reviews, read_table
from tastetape.topics.model import TopicModel

MIN_DOCUMENTS = 2
# Keep salt buckets smaller than a partition, since several may hash to the same partition.
PARTS_PER_TASK = 4


def get_review_texts(reviews: DataFrame) -> DataFrame:
    """Return ``business_id`` and ``text`` for deduplicated reviews with a non-null business ID."""
    return deduplicate_reviews(reviews.filter(F.col("business_id").isNotNull())).select(
        "business_id", "text"
    )


def partition_texts_by_business(reviews: DataFrame) -> DataFrame:
    """Repartition review texts by business and ``part``, targeting ``spark.tastetape.maxCountedBytes`` per partition.

    ``part`` is a salt for skewed businesses and null for all others. Computing the business sizes takes one scan.
    """
    conf = reviews.sparkSession.conf
    target_bytes = int(conf.get(COUNTED_BYTES_SETTING, str(DEFAULT_COUNTED_BYTES)))
    business_sizes = materialize(
        reviews.groupBy("business_id")
        .agg(F.sum(F.octet_length("text")).alias("bytes"))
        .dropna()
    )
    total_bytes = business_sizes.agg(F.zeroifnull(F.sum("bytes"))).first()[0]
    num_partitions = max(
        math.ceil(total_bytes / target_bytes),
        int(conf.get("spark.sql.shuffle.partitions")),
    )

    num_salts = F.ceil(
        F.col("bytes") / max(1, total_bytes) * num_partitions * PARTS_PER_TASK
    )
    # Safe to broadcast: each skewed business exceeds the average partition size, so there are fewer than num_partitions.
    skewed_businesses = F.broadcast(
        business_sizes.filter(num_salts > PARTS_PER_TASK).select(
            "business_id", num_salts.alias("parts")
        )
    )
    # Deduplication leaves each partition sorted by review ID, so salts are stable across task retries.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "parts")
    texts = (
        get_review_texts(reviews)
        .join(skewed_businesses, "business_id", "left")
        .select("business_id", salt.alias("part"), "text")
    )
    return texts.repartition(num_partitions, "business_id", "part")


def count_business_words(
    reviews: DataFrame, lexicon: Lexicon, by_business: bool = False
) -> DataFrame:
    """Return materialized word counts per business document, including empty documents.

    Setting ``by_business`` bounds per-task memory and shuffles only the partial counts of skewed businesses. It returns
    the same rows in a different order, which would cause small floating-point differences in a fitted topic model.
    """
    if not by_business:
        return materialize(
            lexicon.word_counts(get_review_texts(reviews), "text", keep_empty=True)
        )
    counts = materialize(
        lexicon.word_counts(
            partition_texts_by_business(reviews), "text", keep_empty=True
        )
    )
    is_unsalted = F.col("part").isNull()
    merged_counts = (
        counts.filter(~is_unsalted)
        .groupBy("business_id", "word")
        .agg(F.sum("count").alias("count"))
    )
    return (
        counts.filter(is_unsalted).drop("part").unionByName(materialize(merged_counts))
    )


def compute_idf_weights(counts: DataFrame) -> DataFrame:
    """Compute ``term_count``, ``doc_count`` and ``idf`` for words that occur in at least two business documents."""
    num_documents = counts.select("business_id").distinct().count()
    return (
        counts.filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum("count").alias("term_count"), F.count("*").alias("doc_count"))
        .filter(F.col("doc_count") >= MIN_DOCUMENTS)
        .withColumn("idf", smoothed_idf(num_documents))
    )


def with_tfidf(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``doc_count`` and ``tfidf`` to word counts, keeping only words in the materialized ``weights``."""
    matched_counts = join_word_table(
        counts, weights.select("word", "doc_count", "idf"), width=2
    )
    return matched_counts.select(
        *counts.columns, "doc_count", (F.col("count") * F.col("idf")).alias("tfidf")
    )


def build_tfidf_vectors(
    counts: DataFrame, key: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return ``word_count`` and TF-IDF ``features`` for each document with at least one in-vocabulary word."""
    tfidf = (F.col("count") * F.col("idf")).alias("tfidf")
    matched_counts = join_word_table(
        counts, vocabulary.table.select("word", "word_id", "idf"), width=2
    )
    # Repartition first: a document's entries span many partitions, so partial aggregation would only add a second sort.
    entries = repartition_fixed(
        matched_counts.select(key, F.col("word_id").cast("int"), "count", tfidf), key
    )
    documents = entries.groupBy(key).agg(
        F.sum("count").alias("word_count"),
        F.collect_list(F.struct("word_id", "tfidf")).alias("cells"),
    )
    features = vectors.sparse_vector(
        vocabulary.features, "cells.word_id", "cells.tfidf"
    )
    return documents.select(key, "word_count", features.alias("features"))


def fit_business_topics(counts: DataFrame, topics: int) -> tuple[TopicModel, DataFrame]:
    """Fit a topic model on the businesses' TF-IDF vectors and return it with each business's topic mixture."""
    vocabulary = Vocabulary.of(compute_idf_weights(counts))
    corpus = Corpus(
        vocabulary, materialize(build_tfidf_vectors(counts, "business_id", vocabulary))
    )
    model = TopicModel.fit(corpus, topics)
    return model, model.mixtures(spread(corpus.vectors))


@job
def business_tfidf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF for the words in each business's reviews, and save the IDF weights for scoring new text."""
    reviews = read_table(spark, data_dir, "reviews")
    lexicon = Lexicon.read(spark, data_dir)
    counts = count_business_words(reviews, lexicon, by_business=True)
    weights = store_table(
        compute_idf_weights(counts),
        resolve_output_table_path(spark, output_dir, "vocabulary"),
    )
    return with_tfidf(counts, weights).withColumnRenamed("count", "term_count")


@job
def business_topic_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    topics: int = 20,
) -> DataFrame:
    """Infer each business's topic mixture from its reviews.

    Loads a saved model from ``model_dir`` if given; otherwise trains one and saves it to ``output_dir``.
    """
    counts = count_business_words(
        read_table(spark, data_dir, "reviews"), Lexicon.read(spark, data_dir)
    )
    if model_dir:
        model = TopicModel.load(spark, model_dir)
        mixtures = model.mixtures(
            build_tfidf_vectors(counts, "business_id", model.vocabulary)
        )
    else:
        model, mixtures = fit_business_topics(counts, topics)
        model.save(resolve_output_folder(spark, output_dir, "business-topics"))
    return mixtures.withColumn("top_topic", vectors.argmax("mixture"))
