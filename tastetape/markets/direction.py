"""Predict the direction of the index's next move from daily headlines."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.evaluation.measures import accuracy, classification_report
from tastetape.functions.aggregates import collect_in_order
from tastetape.functions.text import ASCII_LETTERS_PATTERN, word_ngrams
from tastetape.learning.gaussian_bayes import fit_predict_gaussian_bayes
from tastetape.learning.linear import (
    balanced_class_weight,
    fit_logistic,
    positive_probability,
)
from tastetape.markets.prices import compute_index_changes
from tastetape.news.meaning import compute_daily_embeddings
from tastetape.operators.calendar import time_split
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.ranking import top_k_per_group
from tastetape.operators.vocabulary import Corpus
from tastetape.plans.fitting import repartition_for_training
from tastetape.plans.parallel import map_concurrently
from tastetape.plans.workspace import materialize, resolve_output_folder, store_table
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_articles, read_table

MARKET_SECTIONS = ("Business", "World", "Technology", "Opinion", "Property")
HEADLINES_PER_DAY = 25
# Train/test cutoff date. It is excluded from both splits because its label depends on the test period.
GAP_DAY = "2018-05-31"
NGRAM_SIZES = (1, 2, 3)
SVM_COST = 0.1


def get_earliest_headlines(articles: DataFrame, headlines_per_day: int) -> DataFrame:
    """Return the earliest market-section headlines for each ``trade_date``, with their rank in ``place``."""
    is_relevant = (
        F.col("section").isin(*MARKET_SECTIONS) & F.col("headline").isNotNull()
    )
    headlines = deduplicate_articles(
        articles.filter(is_relevant & F.col("published_at").isNotNull())
    ).select(
        F.col("published_at").cast("date").alias("trade_date"),
        "published_at",
        "article_id",
        "headline",
    )
    return top_k_per_group(
        headlines,
        ["trade_date"],
        ["published_at", "article_id"],
        headlines_per_day,
        "place",
    )


def build_daily_documents(
    articles: DataFrame, index_prices: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Build one document per trading day from its earliest headlines, labelled with the index's next move."""
    earliest = get_earliest_headlines(articles, HEADLINES_PER_DAY)
    daily = earliest.groupBy("trade_date").agg(
        collect_in_order("headline", "place").alias("headlines")
    )
    daily = lexicon.with_words(
        daily.withColumn("text", F.array_join("headlines", " ")),
        "text",
        ASCII_LETTERS_PATTERN,
    )
    trade_date = F.col("trade_date")
    gap_date = F.lit(GAP_DAY).cast("date")
    return daily.join(compute_index_changes(index_prices), "trade_date").select(
        "trade_date",
        "headlines",
        F.array_join("words", " ").alias("document"),
        "next_change",
        F.signum("next_change").cast("int").alias("label"),
        F.when(trade_date < gap_date, "train")
        .when(trade_date > gap_date, "test")
        .otherwise("gap")
        .alias("split"),
    )


@job
def daily_headline_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each trading day's first 25 market headlines into one document labelled with the next move."""
    articles, index_prices = (
        read_table(spark, data_dir, name) for name in ("news_articles", "index_prices")
    )
    return build_daily_documents(articles, index_prices, Lexicon.read(spark, data_dir))


@job
def daily_headline_columns(
    spark: SparkSession, data_dir: str, columns: int = HEADLINES_PER_DAY
) -> DataFrame:
    """Pivot each day's earliest market headlines into columns (``headline_1``, ...) for use in a spreadsheet."""
    earliest = get_earliest_headlines(
        read_table(spark, data_dir, "news_articles"), columns
    )
    ranks = list(range(1, columns + 1))
    pivoted = (
        earliest.groupBy("trade_date").pivot("place", ranks).agg(F.max("headline"))
    )
    return pivoted.toDF("news_date", *[f"headline_{rank}" for rank in ranks])


def _train_split(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "train")


def _test_split(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "test")


def _vectorise_days(documents: DataFrame) -> DataFrame:
    """Build n-gram count vectors using the training vocabulary, and add ``rises``, the 0/1 label Spark ML requires."""
    corpus = Corpus.of(documents, is_training=F.col("split") == "train")
    return corpus.vectors.withColumn("rises", (F.col("label") == 1).cast("int"))


def predict_direction_svm(documents: DataFrame) -> DataFrame:
    """Fit a linear SVM with balanced class weights and return its margins and predictions."""
    df = _vectorise_days(documents)
    df = df.withColumn(
        "class_weight",
        F.when(F.col("split") == "train", balanced_class_weight(_train_split(df))),
    )
    train_df, row_count = repartition_for_training(_train_split(df))
    svm = LinearSVC(
        labelCol="rises",
        weightCol="class_weight",
        regParam=1 / (SVM_COST * row_count),
        standardization=False,
        tol=1e-4,
    )
    scored = (
        svm.fit(train_df)
        .transform(df)
        .withColumn("margin", vector_to_array("rawPrediction")[1])
    )
    prediction = F.when(F.col("margin") > 0, 1).otherwise(-1).alias("prediction")
    return scored.select(
        "trade_date", "split", "label", "class_weight", "margin", prediction
    )


def predict_direction_forest(documents: DataFrame, trees: int) -> DataFrame:
    """Predict the probability of a rise with a random forest of shallow trees using entropy impurity."""
    df = _vectorise_days(documents)
    train_df, _ = repartition_for_training(_train_split(df))
    forest = RandomForestClassifier(
        labelCol="rises", numTrees=trees, maxDepth=3, impurity="entropy", seed=123
    )
    scored = (
        forest.fit(train_df)
        .transform(df)
        .withColumn("probability_up", positive_probability())
    )
    prediction = (
        F.when(F.col("probability_up") > 0.5, 1).otherwise(-1).alias("prediction")
    )
    return scored.select("trade_date", "split", "label", "probability_up", prediction)


def _compare_ngram_sizes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    predict: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Run ``predict`` for each n-gram size, and write the ``predictions`` and a test-set ``report``."""
    documents = daily_headline_dataset(spark, data_dir).filter(F.col("split") != "gap")
    tokens = F.array_remove(F.split("document", " "), "").alias("words")
    documents = materialize(documents.select("trade_date", "split", "label", tokens))

    def predict_for_ngram_size(ngram_size: int) -> DataFrame:
        ngrams = documents.withColumn("words", word_ngrams("words", ngram_size))
        return predict(ngrams, ngram_size).select(
            F.lit(ngram_size).alias("gram_size"), "*"
        )

    folder = resolve_output_folder(spark, output_dir, "market-direction")
    predictions = reduce(
        DataFrame.union, map_concurrently(spark, predict_for_ngram_size, NGRAM_SIZES)
    )
    predictions = store_table(predictions, f"{folder}/predictions")
    test_predictions = (
        _test_split(predictions) if "split" in predictions.columns else predictions
    )
    store_table(
        classification_report(test_predictions, classes=(-1, 1), keys=["gram_size"]),
        f"{folder}/report",
    )
    return predictions


@job
def market_direction_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the index's next move from headline n-grams with linear support vector machines."""
    return _compare_ngram_sizes(
        spark,
        data_dir,
        output_dir,
        lambda documents, _: predict_direction_svm(documents),
    )


@job
def market_direction_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the index's next move from headline n-grams with small random forests."""

    def predict(documents: DataFrame, ngram_size: int) -> DataFrame:
        return predict_direction_forest(documents, trees=20 if ngram_size == 1 else 5)

    return _compare_ngram_sizes(spark, data_dir, output_dir, predict)


@job
def market_direction_gaussian_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the index's next move from headline n-grams with Gaussian naive Bayes."""

    def predict(documents: DataFrame, _: int) -> DataFrame:
        return fit_predict_gaussian_bayes(
            _train_split(documents), _test_split(documents).drop("split")
        )

    return _compare_ngram_sizes(spark, data_dir, output_dir, predict)


@job
def market_direction_from_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_days: Sequence[int] = (5, 15),
) -> DataFrame:
    """Predict the index's next move from a sliding window of daily mean headline embeddings."""
    folder = resolve_output_folder(spark, output_dir, "market-vectors")
    embeddings = compute_daily_embeddings(
        read_table(spark, data_dir, "news_articles"), Lexicon.read(spark, data_dir)
    )
    index_changes = compute_index_changes(read_table(spark, data_dir, "index_prices"))
    daily = embeddings.join(index_changes, F.col("news_date") == F.col("trade_date"))
    daily = materialize(
        daily.select(
            "trade_date",
            "vector",
            (F.col("next_change") > 0).cast("int").alias("label"),
        )
    )

    def predict_for_window_size(window_size: int) -> DataFrame:
        recent_vectors = F.collect_list("vector").over(
            Window.orderBy("trade_date").rowsBetween(1 - window_size, 0)
        )
        full_windows = daily.withColumn("recent", recent_vectors).filter(
            F.size("recent") == window_size
        )
        features = array_to_vector(F.flatten("recent")).alias("features")
        split = time_split([], "trade_date").alias("split")
        examples = materialize(
            full_windows.select("trade_date", split, "label", features)
        )
        model_path = f"{folder}/model-{window_size}"
        fit_logistic(_train_split(examples)).write().session(spark).overwrite().save(
            model_path
        )
        scored = (
            LogisticRegressionModel.read()
            .session(spark)
            .load(model_path)
            .transform(examples)
        )
        probability_up = positive_probability().alias("probability_up")
        return scored.select(
            F.lit(window_size).alias("window_days"),
            "trade_date",
            "split",
            "label",
            probability_up,
        )

    predictions = reduce(
        DataFrame.union, map_concurrently(spark, predict_for_window_size, window_days)
    )
    predictions = predictions.withColumn(
        "prediction", (F.col("probability_up") > 0.5).cast("int")
    )
    store_table(
        _test_split(predictions).groupBy("window_days").agg(accuracy()),
        f"{folder}/accuracy",
    )
    return predictions
