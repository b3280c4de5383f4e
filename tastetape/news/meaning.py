"""Compute embeddings for words, articles and daily headlines."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.aggregates import vector_sum
from tastetape.learning.least_squares import MAX_TASK_RATINGS, alternate, crowded_ids
from tastetape.learning.word_vectors import WordVectors, fit_lsa_vectors
from tastetape.operators.calendar import roll_forward
from tastetape.operators.lexicon import Lexicon, explode_words
from tastetape.operators.ranking import number_rows, top_k_per_group
from tastetape.plans.bounds import nested_literal, create_local_dataframe
from tastetape.plans.fitting import choose_task_count, count_training_examples
from tastetape.plans.parallel import with_pushdown_barrier, spread, run_concurrently
from tastetape.plans.workspace import (
    materialize,
    resolve_output_folder,
    resolve_output_table_path,
    store_table,
    store_tables,
)
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_articles, read_table

DIMENSIONS = 10
ITERATIONS = 10
REGULARISATION = 0.1


def lemmatise_articles(
    articles: DataFrame, text_col: str, lexicon: Lexicon
) -> DataFrame:
    """Return ``article_id`` and the lemmas of ``text_col`` as ``words`` for each deduplicated article."""
    documents = lexicon.with_words(
        deduplicate_articles(articles).select("article_id", text_col), text_col
    )
    return with_pushdown_barrier(lexicon.lemmatise(documents), "words")


def compute_window_cooccurrence(
    documents: DataFrame, window_size: int = 10
) -> DataFrame:
    """Count unordered pairs of distinct ``words`` at most ``window_size`` apart, weighting occurrences by 1/distance.

    ``lift`` is the ratio of a pair's weight to the weight expected if the two words were independent.
    """
    context_words = F.slice("words", F.col("position") + 2, window_size)
    pairs = materialize(
        documents.select("words", F.posexplode("words").alias("position", "word"))
        .select("word", F.posexplode(context_words).alias("gap", "other"))
        .filter(F.col("word") != F.col("other"))
        .groupBy(
            F.least("word", "other").alias("word_a"),
            F.greatest("word", "other").alias("word_b"),
        )
        .agg(
            F.count("*").alias("pair_count"),
            F.sum(1 / (F.col("gap") + 1)).alias("weight"),
        )
    )

    word_weights = pairs.select(
        F.explode(F.array("word_a", "word_b")).alias("word"), "weight"
    )
    totals = materialize(
        word_weights.groupBy("word").agg(F.sum("weight").alias("total"))
    )
    grand_total = totals.agg(F.zeroifnull(F.sum("total"))).first()[0]
    joined = pairs.join(totals.toDF("word_a", "total_a"), "word_a").join(
        totals.toDF("word_b", "total_b"), "word_b"
    )
    lift = F.col("weight") * grand_total / (F.col("total_a") * F.col("total_b"))
    return joined.select(*pairs.columns, lift.alias("lift"))


def factorise_cooccurrence(
    pairs: DataFrame,
    words: DataFrame,
    dimensions: int,
    seed: int = 123,
    iterations: int = ITERATIONS,
    most: int = MAX_TASK_RATINGS,
) -> DataFrame:
    """Add a ``vector`` to each ``word`` that appears in a pair by factorising the log-lift matrix with implicit ALS.

    Unobserved pairs count as weak negative feedback, and the factors stay distributed throughout. Spark ML processes
    all of a word's pairs in one task, so if a word has more than ``most``, the same equations are summed across tasks.
    """
    vocabulary = number_rows(words, ["word"], "id", data_type="int").rows
    word_ids = vocabulary.select("word", "id")
    ratings = pairs.join(word_ids.toDF("word_a", "a"), "word_a").join(
        word_ids.toDF("word_b", "b"), "word_b"
    )
    symmetric_pairs = [
        F.struct(F.col(src).alias("user"), F.col(dst).alias("item"))
        for src, dst in ("ab", "ba")
    ]
    ratings = materialize(
        ratings.select(
            F.inline(F.array(*symmetric_pairs)), F.log1p("lift").alias("rating")
        )
    )
    rating_count = count_training_examples(ratings)
    if rating_count > most and (skewed_ids := crowded_ids(ratings, "user", most)):
        skewed_ids_by_side = {"user": skewed_ids, "item": skewed_ids}
        factors, _ = alternate(
            ratings,
            skewed_ids_by_side,
            dimensions,
            iterations,
            REGULARISATION,
            implicit=True,
        )
    else:
        block_count = choose_task_count(
            words.sparkSession, rating_count, least=100_000, most=most
        )
        als = ALS(
            rank=dimensions,
            maxIter=iterations,
            regParam=REGULARISATION,
            implicitPrefs=True,
            seed=seed,
        )
        factors = als.setNumBlocks(block_count).fit(ratings).userFactors
    word_factors = vocabulary.join(factors.toDF("id", "features"), "id")
    return word_factors.select(
        *words.columns, F.col("features").cast("array<double>").alias("vector")
    )


def compute_daily_embeddings(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the mean pretrained ``vector`` and the ``word_count`` over all headlines for each ``news_date``."""
    deduped = deduplicate_articles(
        articles.filter(
            F.col("published_at").isNotNull() & F.col("headline").isNotNull()
        )
    )
    headlines = deduped.select(
        F.col("published_at").cast("date").alias("news_date"), "headline"
    )
    return lexicon.mean_vectors(headlines, "headline")


def find_nearest_words(
    embeddings: DataFrame, queries: list[dict], neighbours: int
) -> DataFrame:
    """Find the nearest words by cosine similarity for a small list of queries.

    Each query has a label (``probe``), a vector (``target``) and a list of words to exclude (``own``).
    """
    query_array = nested_literal(
        queries,
        "array<struct<probe: string, target: array<double>, own: array<string>>>",
    )
    pairs = embeddings.select("word", "vector", F.inline(query_array)).filter(
        ~F.array_contains("own", F.col("word"))
    )
    scored = pairs.withColumns(
        {"neighbour": F.col("word"), "similarity": vectors.cosine("vector", "target")}
    )
    sort_order = [F.round("similarity", 9).desc_nulls_last(), "neighbour"]
    nearest = top_k_per_group(
        scored, ["probe"], sort_order, neighbours, "neighbour_rank"
    ).dropna()
    return nearest.select("probe", "neighbour_rank", "neighbour", "similarity")


@job
def headline_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence weights and positive pointwise mutual information (PPMI) for headline word pairs."""
    headlines = lemmatise_articles(
        read_table(spark, data_dir, "news_articles"),
        "headline",
        Lexicon.read(spark, data_dir),
    )
    return (
        compute_window_cooccurrence(headlines)
        .withColumn("ppmi", F.greatest(F.log("lift"), F.lit(0.0)))
        .drop("lift")
    )


@job
def headline_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save word embeddings from headline co-occurrences."""
    articles = read_table(spark, data_dir, "news_articles")
    headlines = materialize(
        lemmatise_articles(articles, "headline", Lexicon.read(spark, data_dir))
    )
    word_counts = (
        explode_words(headlines).groupBy("word").agg(F.count("*").alias("occurrences"))
    )
    word_vectors = factorise_cooccurrence(
        compute_window_cooccurrence(headlines), word_counts, DIMENSIONS
    )
    return store_table(
        word_vectors, resolve_output_table_path(spark, output_dir, "word_vectors")
    )


@job
def daily_headline_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the daily headline embeddings of each trading day and the non-trading days immediately before it."""
    lexicon = Lexicon.read(spark, data_dir)
    daily_embeddings = materialize(
        compute_daily_embeddings(read_table(spark, data_dir, "news_articles"), lexicon)
    )
    aligned = roll_forward(
        daily_embeddings,
        "news_date",
        read_table(spark, data_dir, "index_prices"),
        "trade_date",
    )
    sums = aligned.groupBy("trade_date").agg(
        F.count("*").cast("int").alias("news_days"),
        F.sum("word_count").alias("word_count"),
        vector_sum("vector", lexicon.dimensions).alias("day_vector"),
    )
    return sums.withColumn(
        "day_vector", vectors.divide("day_vector", F.col("news_days"))
    )


@job
def article_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an LSA model and embed each article as the mean of its lemma vectors, giving rare lemmas more weight.

    Saves the model as ``word_vectors``, along with the ``lexicon`` needed to tokenise new text.
    """
    lexicon = Lexicon.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "article-vectors")
    articles = materialize(
        lemmatise_articles(
            read_table(spark, data_dir, "news_articles"), "content", lexicon
        )
    )
    model = fit_lsa_vectors(articles, "article_id", DIMENSIONS, min_count=10)
    store_tables(
        {"word_vectors": model.table, "lexicon": lexicon.table.drop("embedding")},
        folder,
    )
    embeddings = WordVectors.load(spark, f"{folder}/word_vectors").embed(articles)
    return embeddings.withColumn("word_count", F.col("word_count").cast("int"))


@job
def embed_texts(spark: SparkSession, model_dir: str, texts: Sequence[str]) -> DataFrame:
    """Embed new texts using a model saved by ``article_vectors``."""
    lexicon = Lexicon(spark.read.parquet(f"{model_dir}/lexicon"))
    texts_df = create_local_dataframe(
        spark, [(text, text) for text in set(texts)], "text string, content string"
    )
    documents = lexicon.lemmatise(lexicon.with_words(texts_df, "content"))
    return WordVectors.load(spark, f"{model_dir}/word_vectors").embed(documents)


@job
def word_neighbours_analogies(
    spark: SparkSession,
    data_dir: str,
    analogy: Sequence[str] = ("burger", "fries", "salsa"),
    probe_words: int = 70,
) -> DataFrame:
    """Find the five nearest neighbours of the most frequent negative-headline words and the analogy ``a - b + c``."""
    lexicon = Lexicon.read(spark, data_dir)
    embeddings = lexicon.embeddings()
    articles = deduplicate_articles(read_table(spark, data_dir, "news_articles"))
    headlines = articles.select(
        "article_id", "headline", F.col("headline").alias("text")
    )
    negative_headlines = lexicon.valences(
        headlines, "text", skip_stopwords=True
    ).filter(F.col("valence") < 0)
    counts = lexicon.word_counts(
        negative_headlines.select("headline"), "headline"
    ).join(embeddings, "word")
    top_words, analogy_vectors = run_concurrently(
        spark,
        counts.orderBy(F.desc("count"), "word").limit(probe_words).collect,
        lambda: dict(embeddings.filter(F.col("word").isin(*analogy)).collect()),
    )
    queries = [
        {"probe": row["word"], "target": row["vector"], "own": [row["word"]]}
        for row in top_words
    ]
    if set(analogy_vectors) == set(analogy):
        vector_a, vector_b, vector_c = (
            np.array(analogy_vectors[word]) for word in analogy
        )
        target = (vector_a - vector_b + vector_c).tolist()
        queries.append(
            {
                "probe": "{}-{}+{}".format(*analogy),
                "target": target,
                "own": list(analogy),
            }
        )
    return find_nearest_words(spread(embeddings), queries, neighbours=5)
