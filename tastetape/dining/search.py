"""Keyword-based business search and recommendations for cold-start users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.dining.documents import (
    count_business_words,
    fit_business_topics,
    get_review_texts,
    build_tfidf_vectors,
    with_tfidf,
    compute_idf_weights,
)
from tastetape.dining.profile import with_business_details
from tastetape.dining.sentiment import (
    score_business_sentiment,
    fit_sentiment,
    build_hashing_pipeline,
    featurize_reviews,
)
from tastetape.functions import vectors
from tastetape.learning.word_vectors import WordVectors, fit_skip_gram_vectors
from tastetape.operators.lexicon import Lexicon, count_words, explode_words
from tastetape.operators.ranking import top_k_per_group
from tastetape.plans.bounds import nested_literal, create_local_dataframe
from tastetape.plans.parallel import run_concurrently
from tastetape.plans.workspace import materialize, resolve_output_folder, store_table
from tastetape.registry import job
from tastetape.sources.tables import read_table
from tastetape.topics.model import TopicModel

SHORTLIST_SIZE = 20


def tokenize_keywords(lexicon: Lexicon, keywords: Sequence[str]) -> DataFrame:
    """Return each distinct query as ``keywords``, tokenized into ``words`` in the same way as reviews."""
    rows = [(query, query) for query in dict.fromkeys(keywords)]
    return lexicon.with_words(
        create_local_dataframe(
            lexicon.table.sparkSession, rows, "keywords string, text string"
        ),
        "text",
    )


def count_keywords(lexicon: Lexicon, keywords: Sequence[str]) -> DataFrame:
    """Return the word counts for each keyword query."""
    return count_words(explode_words(tokenize_keywords(lexicon, keywords)))


def search_by_tfidf(
    word_counts: DataFrame, idf_weights: DataFrame, query_counts: DataFrame, picks: int
) -> DataFrame:
    """Return the top businesses per query by TF-IDF cosine similarity. Only pairs sharing a word are scored."""

    def compute_l2_norms(tfidf: DataFrame, key: str) -> DataFrame:
        return tfidf.groupBy(key).agg(
            F.sqrt(F.sum(F.pow("tfidf", 2))).alias(f"{key}_length")
        )

    doc_tfidf = with_tfidf(word_counts, idf_weights)
    query_tfidf = materialize(with_tfidf(query_counts, idf_weights))
    matches = doc_tfidf.join(
        query_tfidf.select("keywords", "word", F.col("tfidf").alias("asked")), "word"
    )
    dot_products = matches.groupBy("keywords", "business_id").agg(
        F.sum(F.col("tfidf") * F.col("asked")).alias("dot")
    )
    scored = (
        dot_products.filter(F.col("dot") > 0)
        .join(compute_l2_norms(doc_tfidf, "business_id"), "business_id")
        .join(compute_l2_norms(query_tfidf, "keywords"), "keywords")
        .withColumn(
            "score",
            F.col("dot") / (F.col("business_id_length") * F.col("keywords_length")),
        )
    )
    ranked = top_k_per_group(
        scored,
        ["keywords"],
        [F.round("score", 9).desc(), "business_id"],
        picks,
        "pick_rank",
    )
    return ranked.select("keywords", "pick_rank", "business_id", "score")


@job
def keyword_search_tfidf(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = (
        "chicken cheese burger",
        "breakfast omelet",
        "Taco Lunch",
    ),
) -> DataFrame:
    """Find the twenty businesses whose reviews best match each keyword query by TF-IDF cosine similarity."""
    lexicon = Lexicon.read(spark, data_dir)
    word_counts = count_business_words(
        read_table(spark, data_dir, "reviews"), lexicon, by_business=True
    )
    return search_by_tfidf(
        word_counts,
        materialize(compute_idf_weights(word_counts)),
        count_keywords(lexicon, keywords),
        SHORTLIST_SIZE,
    )


@job
def keyword_search_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    keywords: str = "breakfast omelet",
) -> DataFrame:
    """Score every business against the keywords using word vectors trained on the reviews.

    Unlike the TF-IDF search, this also matches reviews that use synonyms of the keywords. The ``word_vectors`` and
    their ``stopwords`` are saved to ``output_dir``, unless ``model_dir`` points to a previously saved model.
    """
    model_path = model_dir or resolve_output_folder(
        spark, output_dir, "review-word-vectors"
    )
    if not model_dir:
        Lexicon.read(spark, data_dir).save_stopwords(f"{model_path}/stopwords")
    lexicon = Lexicon(spark.read.parquet(f"{model_path}/stopwords"))
    sentences = materialize(
        lexicon.with_words(
            get_review_texts(read_table(spark, data_dir, "reviews")), "text"
        )
    )
    if not model_dir:
        fit_skip_gram_vectors(sentences, dimensions=100, min_count=5).save(
            f"{model_path}/word_vectors"
        )

    model = WordVectors.load(spark, f"{model_path}/word_vectors")
    query_row = model.embed(tokenize_keywords(lexicon, [keywords])).first()
    similarity = vectors.cosine(
        "vector", nested_literal(query_row and query_row["vector"], "array<double>")
    )
    scored = model.embed(sentences).withColumn("similarity", similarity)
    enriched = with_business_details(
        scored, read_table(spark, data_dir, "businesses"), "categories"
    )
    return enriched.select("business_id", "word_count", "categories", "similarity")


@job
def recommend_from_keywords(
    spark: SparkSession, model_dir: str, keywords: Sequence[str], picks: int = 6
) -> DataFrame:
    """Shortlist twenty businesses per query by topic similarity using a saved model, then rerank by sentiment.

    Queries with no in-vocabulary words fall back to a uniform topic distribution.
    """
    model = TopicModel.load(spark, f"{model_dir}/topics")
    lexicon = Lexicon(spark.read.parquet(f"{model_dir}/stopwords"))
    query_topics = model.mixtures(
        build_tfidf_vectors(
            count_keywords(lexicon, keywords), "keywords", model.vocabulary
        )
    )
    mixtures = dict(query_topics.select("keywords", "mixture").collect())
    uniform = [1 / model.topics] * model.topics
    query_rows = [
        {"keywords": query, "asked": mixtures.get(query, uniform)}
        for query in dict.fromkeys(keywords)
    ]
    queries = nested_literal(
        query_rows, "array<struct<keywords: string, asked: array<double>>>"
    )
    scored = spark.read.parquet(f"{model_dir}/businesses").select(
        "*", F.inline(queries)
    )
    scored = scored.withColumn("score", vectors.cosine("mixture", "asked")).drop(
        "mixture", "asked"
    )
    shortlist = top_k_per_group(
        scored,
        ["keywords"],
        [F.desc("score"), "business_id"],
        SHORTLIST_SIZE,
        "closeness",
    )
    reranked = top_k_per_group(
        shortlist,
        ["keywords"],
        [F.desc("sentiment_score"), "business_id"],
        picks,
        "pick_rank",
    )
    return reranked.select(
        "keywords",
        "pick_rank",
        "business_id",
        "score",
        "sentiment_score",
        "name",
        "categories",
    )


@job
def keyword_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keywords: Sequence[str] = ("chicken cheese burger", "Taco Lunch"),
) -> DataFrame:
    """Compute and save each business's topics and sentiment, then recommend six businesses per keyword query."""
    reviews = read_table(spark, data_dir, "reviews")
    lexicon = Lexicon.read(spark, data_dir)
    model_path = resolve_output_folder(spark, output_dir, "keyword-model")

    def compute_topic_mixtures() -> DataFrame:
        model, mixtures = fit_business_topics(
            count_business_words(reviews, lexicon), topics=15
        )
        model.save(f"{model_path}/topics")
        return mixtures

    def compute_sentiment_scores() -> DataFrame:
        examples = featurize_reviews(reviews, build_hashing_pipeline())
        return score_business_sentiment(examples, fit_sentiment(examples))

    mixtures, sentiment, _ = run_concurrently(
        spark,
        compute_topic_mixtures,
        compute_sentiment_scores,
        lambda: lexicon.save_stopwords(f"{model_path}/stopwords"),
    )
    profiles = mixtures.join(
        sentiment.select("business_id", "sentiment_score"), "business_id"
    )
    businesses = read_table(spark, data_dir, "businesses")
    store_table(
        with_business_details(profiles, businesses, "name", "categories"),
        f"{model_path}/businesses",
    )
    return recommend_from_keywords(spark, model_path, keywords)
