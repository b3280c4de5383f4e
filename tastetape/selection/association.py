"""Word co-occurrence scores and divergences between the word distributions of news sections."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.information import LN2, js_term, kl_term, xlogx
from tastetape.operators.cooccurrence import count_shared_documents
from tastetape.operators.lexicon import Lexicon, as_word_sets, explode_words
from tastetape.operators.pairing import matrix_cells
from tastetape.operators.ranking import top_k_per_group
from tastetape.operators.vocabulary import Vocabulary
from tastetape.plans.workspace import (
    materialize,
    resolve_output_table_path,
    store_table,
)
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_articles, read_table

# Added to each cell of a contingency table.
CELL_SMOOTHING = 0.01
# A word is specific enough to link if its inverse document frequency exceeds this.
IDF_CUTOFF = 3.0
MIN_LINKING_DOCUMENTS = 6
MIN_LINK_WEIGHT = 0.05
DIVERGENCES = {"kl_bits": kl_term, "js_bits": js_term}


def _materialize_word_sets(
    spark: SparkSession, data_dir: str, text_col: str
) -> DataFrame:
    """Materialize the distinct ``words`` of each deduplicated article with a non-null ``text_col``."""
    articles_df = deduplicate_articles(
        read_table(spark, data_dir, "news_articles").filter(F.col(text_col).isNotNull())
    )
    return materialize(
        as_word_sets(
            Lexicon.read(spark, data_dir).with_words(
                articles_df.select(text_col), text_col
            )
        )
    )


def _section_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the word counts of article content for each section."""
    articles_df = read_table(spark, data_dir, "news_articles").filter(
        F.col("section").isNotNull()
    )
    content_df = deduplicate_articles(articles_df).select("section", "content")
    return materialize(Lexicon.read(spark, data_dir).word_counts(content_df, "content"))


def _document_frequencies(word_sets_df: DataFrame) -> DataFrame:
    return (
        explode_words(word_sets_df).groupBy("word").agg(F.count("*").alias("doc_count"))
    )


def _find_cooccurring_pairs(word_sets_df: DataFrame, words: DataFrame) -> DataFrame:
    """Return co-occurring ``words`` as structs ``a`` and ``b``, in both orders, with their ``shared`` document count."""
    vocabulary = Vocabulary.of(words, order=[F.desc("doc_count"), "word"])
    entries_df = vocabulary.table.select("word_id", F.struct(*words.columns))
    symmetric_ids = F.stack(F.lit(2), "id_a", "id_b", "id_b", "id_a").alias(
        "id_a", "id_b"
    )
    pairs_df = count_shared_documents(word_sets_df, vocabulary).select(
        symmetric_ids, "shared"
    )
    return pairs_df.join(entries_df.toDF("id_a", "a"), "id_a").join(
        entries_df.toDF("id_b", "b"), "id_b"
    )


def log_likelihood_ratio(
    count_a: Column, count_b: Column, count_both: Column, num_documents: int
) -> Column:
    """Return half of Dunning's G-squared statistic for a smoothed contingency table."""
    smoothed_total = num_documents + 4 * CELL_SMOOTHING
    prob_a, prob_b = (
        (count + 2 * CELL_SMOOTHING) / smoothed_total for count in (count_a, count_b)
    )
    cells = [
        (count_both + CELL_SMOOTHING, prob_a * prob_b),
        (count_a - count_both + CELL_SMOOTHING, prob_a * (1 - prob_b)),
        (count_b - count_both + CELL_SMOOTHING, (1 - prob_a) * prob_b),
        (
            num_documents - count_a - count_b + count_both + 2 * CELL_SMOOTHING,
            (1 - prob_a) * (1 - prob_b),
        ),
    ]
    return sum(
        observed * F.log(observed / (smoothed_total * expected_prob))
        for observed, expected_prob in cells
    )


def _class_count_histograms(
    counts_df: DataFrame, label_col: str, vocab_size: int
) -> DataFrame:
    """Return each class's ``name``, smoothed unseen-word probability (``unit``) and count histogram (``spectrum``)."""
    histogram_df = counts_df.groupBy(F.col(label_col).alias("name"), "count").agg(
        F.count("*").alias("words")
    )
    unseen_prob = (1 / (F.sum(F.col("count") * F.col("words")) + vocab_size)).alias(
        "unit"
    )
    return materialize(
        histogram_df.groupBy("name").agg(
            unseen_prob, F.collect_list(F.struct("count", "words")).alias("spectrum")
        )
    )


def _shared_word_terms(
    counts_df: DataFrame, label_col: str, classes_df: DataFrame
) -> DataFrame:
    """Compute the shared-word correction to each divergence for each class pair, beyond the single-class terms."""
    entries_df = counts_df.join(
        classes_df.select(F.col("name").alias(label_col), "unit"), label_col
    )
    profile = F.sort_array(
        F.collect_list(F.struct(F.col(label_col).alias("name"), "count", "unit"))
    ).alias("profile")
    # Most words are rare and share their per-class counts with many others, so evaluate each distinct profile once.
    profiles_df = (
        entries_df.groupBy("word")
        .agg(profile)
        .filter(F.size("profile") > 1)
        .groupBy("profile")
        .count()
    )
    pairs_df = profiles_df.withColumn("a", F.explode("profile")).withColumn(
        "b", F.explode("profile")
    )
    unseen_p = F.col("a.unit")
    unseen_q = F.col("b.unit")
    p = unseen_p * (F.col("a.count") + 1)
    q = unseen_q * (F.col("b.count") + 1)
    corrections = [
        F.sum(
            F.col("count")
            * (
                term(p, q)
                - term(p, unseen_q)
                - term(unseen_p, q)
                + term(unseen_p, unseen_q)
            )
        ).alias(name)
        for name, term in DIVERGENCES.items()
    ]
    return pairs_df.groupBy(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")
    ).agg(*corrections)


def compute_class_divergences(counts_df: DataFrame, label_col: str) -> DataFrame:
    """Compute entropy, KL and Jensen-Shannon divergence for each ordered class pair in a materialized count table.

    Each sum over the vocabulary is split into a baseline that treats every word as unseen, a correction for each
    class's observed words, and a correction for shared words. Only the last needs word-level data, and only for
    class pairs that share words.
    """
    vocab_size = counts_df.select("word").distinct().count()
    classes_df = _class_count_histograms(counts_df, label_col, vocab_size)
    unseen_p = F.col("a.unit")
    unseen_q = F.col("b.unit")

    def compute_correction(side: str, term: Callable[[Column], Column]) -> Column:
        unseen_prob = F.col(f"{side}.unit")
        histogram = F.col(f"{side}.spectrum")
        corrections = F.transform(
            histogram,
            lambda bucket: bucket["words"]
            * (term((bucket["count"] + 1) * unseen_prob) - term(unseen_prob)),
        )
        return vectors.total(corrections)

    def compute_divergence(
        name: str, term: Callable[[Column, Column], Column]
    ) -> Column:
        class_corrections = compute_correction(
            "a", lambda p: term(p, unseen_q)
        ) + compute_correction("b", lambda q: term(unseen_p, q))
        return F.greatest(
            (
                vocab_size * term(unseen_p, unseen_q)
                + class_corrections
                + F.zeroifnull(name)
            )
            / LN2,
            F.lit(0.0),
        ).alias(name)

    pairs_df = matrix_cells(classes_df, "name").withColumns(
        {"name_a": F.col("a.name"), "name_b": F.col("b.name")}
    )
    shared_terms_df = _shared_word_terms(counts_df, label_col, classes_df)
    pairs_df = pairs_df.filter("name_a != name_b").join(
        shared_terms_df, ["name_a", "name_b"], "left"
    )
    return pairs_df.select(
        F.col("name_a").alias(f"{label_col}_a"),
        F.col("name_b").alias(f"{label_col}_b"),
        (-vocab_size * xlogx(unseen_p) - compute_correction("a", xlogx)).alias(
            "entropy_a"
        ),
        *[compute_divergence(name, term) for name, term in DIVERGENCES.items()],
    )


@job
def word_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each word pair's co-occurrence in headlines deviates from chance."""
    word_sets_df = _materialize_word_sets(spark, data_dir, "headline")
    pairs_df = _find_cooccurring_pairs(
        word_sets_df, _document_frequencies(word_sets_df)
    ).filter(F.col("a.word") < F.col("b.word"))
    count_cols = [F.col("a.doc_count"), F.col("b.doc_count"), F.col("shared")]
    scored_df = pairs_df.select(
        "a.word",
        "b.word",
        *count_cols,
        log_likelihood_ratio(*count_cols, word_sets_df.count()),
    )
    return scored_df.toDF("word_a", "word_b", "count_a", "count_b", "count_both", "g2")


@job
def word_link_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, links: int = 10
) -> DataFrame:
    """Link each high-IDF word to the rare words that most often co-occur with it in articles.

    Words that are too common to link are written to ``common_words``, which serves as a stop word list for the corpus.
    """
    word_sets_df = _materialize_word_sets(spark, data_dir, "content")
    excess_idf = F.log(word_sets_df.count() / F.col("doc_count")) - IDF_CUTOFF
    words_df = materialize(
        _document_frequencies(word_sets_df).withColumn("excess", excess_idf)
    )
    store_table(
        words_df.filter(F.col("excess") < 0).select("word"),
        resolve_output_table_path(spark, output_dir, "common_words"),
    )

    pairs_df = _find_cooccurring_pairs(
        word_sets_df, words_df.filter(F.col("excess") > 0)
    )
    weighted_df = pairs_df.filter(F.col("a.doc_count") >= MIN_LINKING_DOCUMENTS).select(
        "a.word",
        F.col("b.word").alias("linked_word"),
        F.col("shared").alias("shared_articles"),
        (
            F.col("b.excess")
            / F.col("a.excess")
            * F.col("shared")
            / F.col("a.doc_count")
        ).alias("weight"),
    )
    quantized_weight = F.rint(F.col("weight") * 1e9)
    strong_links_df = weighted_df.filter(
        quantized_weight >= round(MIN_LINK_WEIGHT * 1e9)
    )
    top_links_df = top_k_per_group(
        strong_links_df,
        ["word"],
        [quantized_weight.desc(), "linked_word"],
        links,
        "link_rank",
    )
    return top_links_df.select(
        "word", "link_rank", "linked_word", "shared_articles", "weight"
    )


@job
def section_word_profiles(
    spark: SparkSession, data_dir: str, limit: int = 100, pseudo_count: float = 1.0
) -> DataFrame:
    """List each section's most frequent words and their probabilities, with additive smoothing by ``pseudo_count``."""
    counts_df = _section_word_counts(spark, data_dir).withColumnRenamed(
        "count", "occurrences"
    )
    vocab_size = counts_df.select("word").distinct().count()
    section_totals_df = counts_df.groupBy("section").agg(
        (F.sum("occurrences") + pseudo_count * vocab_size).alias("size")
    )
    top_words_df = top_k_per_group(
        counts_df, ["section"], [F.desc("occurrences"), "word"], limit, "word_rank"
    )
    probability = ((F.col("occurrences") + pseudo_count) / F.col("size")).alias(
        "probability"
    )
    return top_words_df.join(section_totals_df, "section").select(
        "section", "word_rank", "word", "occurrences", probability
    )


@job
def section_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the divergence between the add-one smoothed word distributions of each pair of sections."""
    return compute_class_divergences(_section_word_counts(spark, data_dir), "section")
