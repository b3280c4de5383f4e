"""Text feature extraction: n-grams, word pairs, conjunctions and predefined phrases."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.text import char_ngrams, word_ngrams, words
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.vocabulary import compute_word_statistics
from tastetape.plans.parallel import spread
from tastetape.registry import job
from tastetape.sources.tables import (
    deduplicate_articles,
    deduplicate_reviews,
    read_table,
)

# Multi-word dish names to treat as single tokens. If several match at one position, the first listed takes precedence.
DISH_PHRASES = (
    "chicken cheese burger",
    "chicken cheese",
    "cheese burger",
    "breakfast omelet",
    "taco salsa",
    "pizza crust",
)
STOP_PHRASES = ("of the", "it was")
PHRASE_TOKEN_PATTERN = r"[\p{L}\p{N}'-]+"
# Every term in a conjunction must appear in the text, except those prefixed with '!', which must be absent.
SENTIMENT_CONJUNCTIONS = (
    "good&!not",
    "good&not",
    "bad&!good&!great",
    "chicken&cheese&burger",
)


def count_word_ngrams(
    texts: DataFrame, lexicon: Lexicon, sizes: Sequence[int]
) -> DataFrame:
    """Compute ``occurrences`` and ``doc_count`` per n-gram of ``text``; n-grams never span stopwords or non-words."""
    documents = lexicon.stopwords.blank(
        texts.select(words("text").alias("words")), "words"
    )
    letters_only = F.transform(
        "words", lambda word: F.when(~word.rlike(r"[\p{N}_]"), word)
    )
    ngrams = F.concat(*[word_ngrams("words", size) for size in sizes])
    counts = compute_word_statistics(
        documents.withColumn("words", letters_only).withColumn("words", ngrams)
    )
    return counts.select(
        F.col("word").alias("gram"),
        F.size(F.split("word", "_")).alias("gram_size"),
        F.col("term_count").alias("occurrences"),
        "doc_count",
    )


def match_conjunctions(conjunctions: Sequence[str]) -> Column:
    """Return an array of the conjunctions, such as ``good&!not``, that a document's ``words`` satisfy."""

    def matches_term(term: str) -> Column:
        return F.array_contains("words", term.removeprefix("!")) != term.startswith("!")

    matched = [
        F.when(
            reduce(operator.and_, map(matches_term, conjunction.split("&"))),
            conjunction,
        )
        for conjunction in conjunctions
    ]
    return F.array_compact(F.array(*matched))


def expand_word_pairs(
    documents: DataFrame, key: str, max_distance: int | None = None
) -> DataFrame:
    """Count each document's ``words`` and ordered pairs ``a+b`` as features, optionally within ``max_distance``."""
    tokens = documents.select(
        key, "words", F.posexplode_outer("words").alias("position", "word")
    ).dropna(subset="word")
    following_words = F.slice(
        "words",
        F.col("position") + 2,
        F.size("words") if max_distance is None else max_distance,
    )
    pairs = tokens.select(
        key, "word", F.explode(F.array_prepend(following_words, None)).alias("partner")
    )
    feature = F.concat_ws("+", "word", "partner").alias("feature")
    return pairs.groupBy(key, feature).agg(
        F.count("*").cast("int").alias("occurrences")
    )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    alternation = "|".join(map(re.escape, phrases)) or "(?!)"
    return f"(?<![^ ])(?:{alternation})(?![^ ])"


def rewrite_phrases(
    documents: DataFrame, joined: Sequence[str], deleted: Sequence[str]
) -> DataFrame:
    """Tokenize ``text``, merge each ``joined`` phrase into a single token and remove ``deleted`` phrases."""
    merge_pattern = _build_phrase_pattern(joined)
    delete_pattern = _build_phrase_pattern(deleted)

    def append_phrase_token(prefix: Column, phrase: Column) -> Column:
        return F.concat_ws("", prefix, F.translate(phrase, " ", "_"))

    tokenized = documents.withColumn(
        "text", F.array_join(words("text", PHRASE_TOKEN_PATTERN), " ")
    )
    tokenized = tokenized.withColumn(
        "found", F.regexp_extract_all("text", F.lit(merge_pattern), 0)
    )
    merged = tokenized.withColumn(
        "text",
        F.array_join(
            F.zip_with(F.split("text", merge_pattern), "found", append_phrase_token), ""
        ),
    )
    return merged.withColumns(
        {
            "rewritten": F.rtrim(F.regexp_replace("text", f"{delete_pattern} ?", "")),
            "replacements": F.size("found"),
            "deletions": F.regexp_count("text", F.lit(delete_pattern)),
        }
    ).drop("text", "found")


@job
def word_ngram_counts(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Count the unigrams, bigrams and trigrams that occur at least ``min_count`` times in reviews."""
    reviews = deduplicate_reviews(read_table(spark, data_dir, "reviews"))
    counts = count_word_ngrams(reviews, Lexicon.read(spark, data_dir), sizes=(1, 2, 3))
    return counts.filter(F.col("occurrences") >= min_count).withColumnRenamed(
        "doc_count", "review_total"
    )


@job
def char_ngram_counts(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Count character n-grams per language, with '>' and '<' marking the start and end of each text."""
    texts = spread(
        read_table(spark, data_dir, "documents").filter(F.col("text").isNotNull()),
        "doc_id",
    )
    ngrams = char_ngrams(F.concat(F.lit(">"), "text", F.lit("<")), size)
    counts = compute_word_statistics(
        texts.select("lang", ngrams.alias("words")), ["lang"]
    )
    return counts.withColumnsRenamed({"word": "gram", "term_count": "occurrences"})


@job
def review_conjunction_counts(
    spark: SparkSession,
    data_dir: str,
    conjunctions: Sequence[str] = SENTIMENT_CONJUNCTIONS,
) -> DataFrame:
    """Count the reviews matching each hand-crafted conjunction, such as ``good&!not``, by star rating."""
    reviews = deduplicate_reviews(read_table(spark, data_dir, "reviews")).select(
        "stars", words("text").alias("words")
    )
    matched = reviews.select(
        F.explode(match_conjunctions(conjunctions)).alias("conjunction"), "stars"
    )
    return matched.groupBy("conjunction", "stars").agg(
        F.count("*").alias("review_total")
    )


@job
def word_pair_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the words and all ordered word pairs of each headline as features."""
    headlines = deduplicate_articles(
        read_table(spark, data_dir, "news_articles")
    ).select("article_id", "headline")
    return expand_word_pairs(
        Lexicon.read(spark, data_dir).with_words(headlines, "headline"), "article_id"
    )


@job
def phrase_rewrite(
    spark: SparkSession,
    data_dir: str,
    joined: Sequence[str] = DISH_PHRASES,
    deleted: Sequence[str] = STOP_PHRASES,
) -> DataFrame:
    """Rewrite reviews by merging the given phrases into single tokens and removing stop phrases."""
    reviews = deduplicate_reviews(
        read_table(spark, data_dir, "reviews").filter(F.col("text").isNotNull())
    )
    return rewrite_phrases(reviews.select("review_id", "text"), joined, deleted)
