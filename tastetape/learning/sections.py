"""Text classification jobs that predict a news article's section."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.evaluation.measures import accuracy, compute_calibration_bins
from tastetape.functions import vectors
from tastetape.learning.boosting import fit_boosted_stumps
from tastetape.learning.datasets import NEWS_CUTOFF, before, tokenize_articles
from tastetape.learning.naive_bayes import NaiveBayes, fit_semi_supervised, label_shares
from tastetape.learning.text_classifier import TextClassifier
from tastetape.operators.lexicon import Lexicon, as_word_sets
from tastetape.plans.bounds import (
    collect_class_sizes,
    nested_literal,
    create_local_dataframe,
)
from tastetape.plans.parallel import run_concurrently
from tastetape.plans.workspace import materialize, resolve_output_folder, store_table
from tastetape.registry import job
from tastetape.sources.tables import read_table


def _load_section_documents(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Load and materialise ``words``, ``section`` and ``is_early`` for articles with non-null ``required_cols``."""
    articles = read_table(spark, data_dir, "news_articles").dropna(
        subset=["article_id", *required_cols]
    )
    articles = articles.withColumn("is_early", before("published_at", NEWS_CUTOFF))
    return materialize(
        tokenize_articles(
            articles, Lexicon.read(spark, data_dir), "section", "is_early"
        )
    )


@job
def naive_bayes_sections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    normal_length: int | None = None,
) -> DataFrame:
    """Train naive Bayes on labelled pre-cutoff articles, save the model, and predict the section of all others.

    If ``normal_length`` is set, each training article's word counts are normalised to sum to that length.
    """
    documents = _load_section_documents(spark, data_dir)
    is_train = (
        F.col("is_early") & F.col("section").isNotNull() & (F.size("words") > 0)
    ).eqNullSafe(True)
    train_df = documents.filter(is_train)
    sections = list(collect_class_sizes(train_df, "section"))
    if not sections:
        return create_local_dataframe(
            spark,
            [],
            "article_id bigint, section string, predicted string, probability double",
        )
    weights = [normal_length / F.size("words")] if normal_length else []
    model = NaiveBayes.fit(
        train_df.withColumn("shares", label_shares("section", sections, weights)),
        sections,
    )
    model.save(resolve_output_folder(spark, output_dir, "section-bayes"))
    return model.predict(documents.filter(~is_train).drop("is_early"))


@job
def predict_sections(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Predict every article's section using a model saved by ``naive_bayes_sections``."""
    documents = tokenize_articles(
        read_table(spark, data_dir, "news_articles"),
        Lexicon.read(spark, data_dir),
        "section",
    )
    return NaiveBayes.load(spark, model_dir).predict(documents)


@job
def naive_bayes_semi_supervised(
    spark: SparkSession, data_dir: str, unlabelled_weight: float = 1.0
) -> DataFrame:
    """Predict missing sections with naive Bayes trained on both labelled and unlabelled articles."""
    documents = _load_section_documents(spark, data_dir).filter(F.size("words") > 0)
    sections = list(collect_class_sizes(documents, "section"))
    if not sections:
        return create_local_dataframe(
            spark,
            [],
            "article_id bigint, predicted string, probability double, rounds int",
        )
    result = fit_semi_supervised(
        documents,
        "article_id",
        "section",
        sections,
        unlabelled_weight=unlabelled_weight,
    )
    return result.model.decide(result.scored).withColumn("rounds", F.lit(result.refits))


@job
def maxent_sections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prior_variance: float = 1.0,
    l1_share: float = 0.0,
) -> DataFrame:
    """Train a maximum entropy classifier on pre-cutoff articles and rank the true section of each later article.

    Writes the classifier, which ``label_text_files`` can apply to new text, and a test ``report``.
    """
    documents = _load_section_documents(spark, data_dir, "section", "published_at")
    is_early = F.col("is_early")
    lexicon = Lexicon.read(spark, data_dir)
    classifier = TextClassifier.fit(
        documents.filter(is_early), "section", lexicon, prior_variance, l1_share
    )
    labels = nested_literal(classifier.labels, "array<string>")
    true_prob = F.get(
        "probabilities", F.array_position(labels, F.col("section")).cast("int") - 1
    )
    predictions = materialize(
        classifier.with_probabilities(documents.filter(~is_early))
    ).select(
        "article_id",
        "section",
        F.get(labels, vectors.argmax("probabilities")).alias("predicted"),
        "probabilities",
        F.when(
            true_prob.isNotNull(),
            F.size(F.filter("probabilities", lambda p: p > true_prob)),
        ).alias("true_rank"),
    )
    folder = resolve_output_folder(spark, output_dir, "section-maxent")
    report = predictions.agg(
        accuracy("section", "predicted"), F.avg("true_rank").alias("mean_true_rank")
    )
    run_concurrently(
        spark,
        lambda: classifier.save(folder),
        lambda: store_table(report, f"{folder}/report"),
    )
    return predictions


@job
def section_score_calibration(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Measure naive Bayes calibration: how often each section is the true label in each probability bin."""
    documents = _load_section_documents(spark, data_dir, "section", "published_at")
    train_df = documents.filter(F.col("is_early") & (F.size("words") > 0))
    sections = list(collect_class_sizes(train_df, "section"))
    scores = create_local_dataframe(
        spark, [], "section string, score double, is_right boolean"
    )
    if sections:
        model = NaiveBayes.fit(
            train_df.withColumn("shares", label_shares("section", sections)), sections
        )
        posteriors = F.arrays_zip(
            nested_literal(sections, "array<string>"), vectors.softmax("scores")
        )
        test_scores = model.log_scores(
            documents.filter(~F.col("is_early")).withColumnRenamed("section", "truth")
        )
        scores = test_scores.select(
            "truth", F.inline(posteriors).alias("section", "score")
        )
        scores = scores.withColumn("is_right", F.col("truth") == F.col("section"))
    sections_df = create_local_dataframe(
        spark, [(section,) for section in sections], "section string"
    )
    return compute_calibration_bins(scores, sections_df, bands).withColumnRenamed(
        "rows", "articles"
    )


@job
def boosted_sections(
    spark: SparkSession, data_dir: str, stumps: int = 100
) -> DataFrame:
    """Train multiclass boosted single-word decision stumps on pre-cutoff articles and classify the later ones.

    ``support`` is the weighted one-vs-rest vote for the predicted section, from 0 to 1.
    """
    documents = as_word_sets(
        _load_section_documents(spark, data_dir, "section", "published_at")
    )
    train_df = documents.filter("is_early")
    sections = list(collect_class_sizes(train_df, "section"))
    if not sections:
        return create_local_dataframe(
            spark,
            [],
            "article_id bigint, section string, predicted string, support double",
        )
    model = fit_boosted_stumps(
        train_df.withColumnRenamed("section", "label"), sections, stumps
    )
    scored_df = documents.filter(~F.col("is_early")).withColumn(
        "supports", model.support()
    )
    predicted = F.get(
        nested_literal(sections, "array<string>"), vectors.argmax("supports")
    ).alias("predicted")
    return scored_df.select(
        "article_id", "section", predicted, F.array_max("supports").alias("support")
    )
