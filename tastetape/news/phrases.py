"""Phrase detection and merging using the collocation score of Mikolov et al. (2013)."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.text import words
from tastetape.operators.lookup import WordList
from tastetape.plans.workspace import materialize, release
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_articles, read_table


def _following_words() -> Column:
    return F.slice("words", 2, F.size("words"))


def find_phrases(
    documents: DataFrame, discount: int = 5, threshold: float = 100.0
) -> DataFrame:
    """Return a materialized table of the bigrams in ``words`` whose collocation score exceeds ``threshold``."""
    bigrams = documents.select(
        F.inline(F.arrays_zip("words", _following_words()))
    ).toDF("left_word", "right_word")
    bigram_counts = materialize(
        bigrams.groupBy("left_word", "right_word").agg(F.count("*").alias("pair_count"))
    )
    # A document's last word pairs with null, so unigram counts can be derived from the bigram counts.
    unigram_counts = materialize(
        bigram_counts.groupBy("left_word").agg(
            F.sum("pair_count"), F.count("right_word").alias("partners")
        )
    )
    vocab_size = unigram_counts.agg(
        F.count("*") + F.zeroifnull(F.sum("partners"))
    ).first()[0]

    candidates = bigram_counts.filter(F.col("pair_count") > discount)
    for side in ("left", "right"):
        candidates = candidates.join(
            unigram_counts.drop("partners").toDF(f"{side}_word", f"{side}_count"),
            f"{side}_word",
        )
    count_product = F.col("left_count").cast("double") * F.col("right_count")
    scored = candidates.withColumn(
        "score", (F.col("pair_count") - discount) * float(vocab_size) / count_product
    )
    phrases = materialize(
        scored.filter(F.col("score") > threshold).select(
            *bigram_counts.columns, "score"
        )
    )
    release(bigram_counts, unigram_counts)
    return phrases


def merge_phrases(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Merge each phrase in the documents into a single token, matching greedily from left to right.

    Each word is followed by a separator: '_' within a phrase, otherwise a space. When consecutive phrases overlap,
    a single regex replacement over the separator string keeps every other phrase.
    """
    phrase_lookup = WordList(
        phrases.select(F.concat_ws(" ", "left_word", "right_word"))
    )
    bigrams = F.zip_with(
        "words",
        _following_words(),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    with_bigrams = documents.withColumn("joints", bigrams)
    with_separators = phrase_lookup.rewrite(
        with_bigrams, "joints", lambda _, is_phrase: F.when(is_phrase, "_")
    )
    separators = F.regexp_replace(
        F.array_join("joints", "", null_replacement=" "), "__", "_ "
    )
    text = F.array_join(
        F.zip_with(
            "words", F.split(separators, ""), lambda word, sep: F.concat(word, sep)
        ),
        "",
    )
    return with_separators.withColumn(
        "words", F.array_remove(F.split(text, " "), "")
    ).drop("joints")


@job
def news_phrase_detection(
    spark: SparkSession, data_dir: str, passes: int = 2
) -> DataFrame:
    """Detect bigram phrases in news articles, merging them between passes to find longer phrases."""
    articles = deduplicate_articles(read_table(spark, data_dir, "news_articles"))
    documents = articles.select(words("content").alias("words"))
    phrases_by_pass = []
    for pass_no in range(1, passes + 1):
        phrases = find_phrases(documents)
        phrases_by_pass.append(phrases.select(F.lit(pass_no).alias("pass_no"), "*"))
        if pass_no < passes:
            documents = merge_phrases(documents, phrases)
    return reduce(DataFrame.union, phrases_by_pass)
