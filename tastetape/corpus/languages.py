"""Stopword filtering for multilingual corpora."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.text import words
from tastetape.operators.ranking import top_k_per_group
from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.parallel import spread
from tastetape.registry import job
from tastetape.sources.tables import read_table

# Maps language codes to the names of Spark's built-in stopword lists.
STOPLISTS = {
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fi": "finnish",
    "fr": "french",
}


def load_language_stopwords(spark: SparkSession) -> DataFrame:
    """Return ``lang`` and ``word`` for every stopword of the supported languages."""
    rows = [
        (code, word)
        for code, name in STOPLISTS.items()
        for word in StopWordsRemover.loadDefaultStopWords(name)
    ]
    return create_local_dataframe(spark, rows, "lang string, word string")


@job
def language_word_frequencies(
    spark: SparkSession,
    data_dir: str,
    stoplist_paths: Sequence[str] = (),
    limit: int = 100,
) -> DataFrame:
    """List the most frequent words per language, excluding that language's stopwords.

    Words in the text files at ``stoplist_paths`` are excluded for all languages.
    """
    texts = spread(read_table(spark, data_dir, "documents"), "doc_id")
    tokens = texts.select("lang", F.explode(words("text")).alias("word"))
    counts = tokens.groupBy("lang", "word").agg(F.count("*").alias("occurrences"))
    filtered_counts = counts.join(
        load_language_stopwords(spark), ["lang", "word"], "left_anti"
    )
    if stoplist_paths:
        custom_stopwords = spark.read.text(list(stoplist_paths)).select(
            F.explode(words("value", r"\S+")).alias("word")
        )
        filtered_counts = filtered_counts.join(custom_stopwords, "word", "left_anti")
    top_words = top_k_per_group(
        filtered_counts, ["lang"], [F.desc("occurrences"), "word"], limit, "word_rank"
    )
    return top_words.select("lang", "word_rank", "word", "occurrences")
