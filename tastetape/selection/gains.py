"""Score words, word pairs and numeric splits by how well they separate classes."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import vectors
from tastetape.functions.aggregates import class_counts, vector_sum
from tastetape.functions.batches import list_lengths, matrix_to_lists, slice_batches
from tastetape.functions.information import (
    entropy_bits,
    normal_quantile,
    information_gain,
)
from tastetape.learning.datasets import (
    STAR_CLASSES,
    VOTE_FEATURES,
    tokenize_articles,
    load_tokenized_polarity_reviews,
    extract_vote_features,
)
from tastetape.operators.lexicon import (
    Lexicon,
    as_word_sets,
    count_words,
    explode_words,
)
from tastetape.operators.ranking import top_k, with_running_totals_and_lags
from tastetape.plans.bounds import (
    collect_class_sizes,
    nested_literal,
    create_local_dataframe,
)
from tastetape.plans.workspace import (
    materialize,
    resolve_output_table_path,
    store_table,
)
from tastetape.registry import job
from tastetape.selection.class_gains import ALL_CLASSES, ClassCounts, order_by_gain
from tastetape.sources.tables import read_table

# Clip rates to this distance from 0 and 1, where the normal quantile is infinite.
RATE_MARGIN = 0.0005
MIN_INDUCTION_DOCUMENTS = 20
MIN_SPLIT_ROWS = 2
_MATRIX_ROWS = 2_048


def _class_sizes_literal(class_sizes: Mapping) -> Column:
    return nested_literal(list(class_sizes.values()), "array<bigint>")


def count_class_presence(documents: DataFrame, labels: Sequence) -> DataFrame:
    """Count the documents containing each ``word``, in total (``doc_count``) and per ``label`` (array ``inside``)."""
    counts_by_class = class_counts("label", labels).cast("array<bigint>")
    by_word = explode_words(as_word_sets(documents)).groupBy("word")
    return by_word.agg(counts_by_class.alias("inside"), F.count("*").alias("doc_count"))


def binormal_separation(
    documents: DataFrame, num_positives: int, num_negatives: int
) -> DataFrame:
    """Compute the distance between the normal quantiles of each word's rates under labels 1 and 0 (Forman, 2003)."""

    def rate_quantile(count: Column, class_size: int) -> Column:
        rate = count / class_size if class_size else F.lit(0.5)
        return normal_quantile(
            F.least(F.greatest(rate, F.lit(RATE_MARGIN)), F.lit(1 - RATE_MARGIN))
        )

    positive = F.col("inside")[0]
    negative = F.col("inside")[1]
    separation = F.abs(
        rate_quantile(positive, num_positives) - rate_quantile(negative, num_negatives)
    )
    counts = count_class_presence(documents, [1, 0])
    return counts.select(
        "word",
        positive.alias("positive"),
        negative.alias("negative"),
        separation.alias("separation"),
    )


def compute_conjunction_gains(
    documents: DataFrame,
    class_sizes: Mapping,
    ranked_words: Sequence[str],
    beam_width: int,
) -> DataFrame:
    """Compute the information gain of each of the top ``beam_width`` words co-occurring with any other ranked word.

    Each task counts all pairs at once by multiplying presence matrices, which avoids exploding pairs into rows.
    """
    vocabulary = pa.array(ranked_words, pa.string())
    labels = list(class_sizes)
    beam_width = min(beam_width, len(vocabulary))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((len(labels), beam_width, len(vocabulary)), np.int64)
        for batch in slice_batches(batches, _MATRIX_ROWS):
            word_indices = (
                pc.index_in(pc.list_flatten(batch["words"]), vocabulary)
                .fill_null(len(vocabulary))
                .to_numpy()
            )
            presence = np.zeros((batch.num_rows, len(vocabulary) + 1), np.float32)
            presence[
                np.repeat(np.arange(batch.num_rows), list_lengths(batch["words"])),
                word_indices,
            ] = 1
            for class_index, label in enumerate(labels):
                class_presence = presence[
                    batch["label"].to_numpy(zero_copy_only=False) == label, :-1
                ]
                pair_counts[class_index] += (
                    class_presence[:, :beam_width].T @ class_presence
                ).astype(np.int64)
        first, second = np.nonzero(np.triu(pair_counts.any(axis=0), 1))
        counts_by_class = matrix_to_lists(pair_counts[:, first, second].T)
        yield pa.record_batch(
            {
                "first": vocabulary.take(first),
                "second": vocabulary.take(second),
                "inside": counts_by_class,
            }
        )

    pairs = (
        documents.select("label", "words")
        .mapInArrow(count_pairs, "first string, second string, inside array<bigint>")
        .groupBy(
            F.least("first", "second").alias("word_a"),
            F.greatest("first", "second").alias("word_b"),
        )
        .agg(vector_sum("inside", len(labels)).alias("inside"))
    )
    doc_count = vectors.total("inside").cast("bigint")
    return pairs.withColumns(
        {
            "doc_count": doc_count,
            "gain": information_gain("inside", _class_sizes_literal(class_sizes)),
        }
    ).drop("inside")


def _candidate_splits(
    df: DataFrame, label_col: str, classes: Sequence, features: Sequence[str]
) -> DataFrame:
    """Compute ``gain`` and ``gain_ratio`` for the ``split_point`` between consecutive values of each ``feature``."""
    unpivoted = df.unpivot(label_col, list(features), "feature", "value")
    value_counts = materialize(
        unpivoted.groupBy("feature", "value").agg(
            class_counts(label_col, classes).alias("counts")
        )
    )
    class_totals = (
        value_counts.filter(F.col("feature") == features[0])
        .agg(vector_sum("counts", len(classes)))
        .first()[0]
    )
    class_totals = nested_literal(class_totals, "array<double>")

    running_totals = {
        f"below_{class_index}": F.col("counts")[class_index]
        for class_index in range(len(classes))
    }
    splits = with_running_totals_and_lags(
        value_counts,
        ["feature"],
        ["value"],
        running_totals,
        previous={"lower": F.col("value")},
    )
    left_counts = F.array(*running_totals)
    branch_sizes = F.array(
        vectors.total(left_counts),
        vectors.total(class_totals) - vectors.total(left_counts),
    )
    scored = splits.filter(F.array_min(branch_sizes) >= MIN_SPLIT_ROWS).withColumn(
        "gain", information_gain(left_counts, class_totals)
    )
    return scored.select(
        "feature",
        ((F.col("lower") + F.col("value")) / 2).alias("split_point"),
        "gain",
        (F.col("gain") / entropy_bits(branch_sizes)).alias("gain_ratio"),
    )


def find_best_numeric_splits(
    df: DataFrame, label_col: str, classes: Sequence, features: Sequence[str]
) -> DataFrame:
    """Find each feature's split with the highest gain ratio among those with at least average gain (Quinlan, 1993)."""
    candidates = materialize(_candidate_splits(df, label_col, classes, features))
    min_gain = (candidates.agg(F.avg("gain")).first()[0] or 0.0) - 1e-14
    sort_key = F.struct(
        F.round("gain_ratio", 13), F.round("gain", 13), -F.col("split_point")
    )
    best_split = F.max_by(
        F.struct("split_point", "gain", "gain_ratio"),
        F.when(F.col("gain") >= min_gain, sort_key),
    )
    all_features = create_local_dataframe(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    return (
        candidates.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(F.count("gain").alias("candidates"), best_split.alias("best"))
        .select("feature", "candidates", "best.*")
    )


@job
def word_information_gain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 100
) -> DataFrame:
    """Select words by information gain for the article section, and write per-article counts to ``pruned_counts``."""
    articles = (
        read_table(spark, data_dir, "news_articles")
        .withColumnRenamed("section", "label")
        .dropna(subset="label")
    )
    documents = materialize(
        tokenize_articles(articles, Lexicon.read(spark, data_dir), "label")
    )
    counts = ClassCounts.of(documents)
    top_words = materialize(
        counts.best_overall(limit).unionByName(counts.best_by_class(limit))
    )
    selected = explode_words(documents).join(
        top_words.filter(F.col("target") == ALL_CLASSES), "word", "left_semi"
    )
    store_table(
        count_words(selected),
        resolve_output_table_path(spark, output_dir, "pruned_counts"),
    )
    return top_words.select("target", "word_rank", "word", "gain", "doc_count")


@job
def word_binormal_separation(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Select the words that distinguish five-star reviews from low-rated ones by bi-normal separation."""
    documents = load_tokenized_polarity_reviews(spark, data_dir)
    class_sizes = collect_class_sizes(documents, "label")
    selected = binormal_separation(
        documents, class_sizes.get(1, 0), class_sizes.get(0, 0)
    ).filter(F.col("separation") > threshold)
    return selected.withColumnsRenamed(
        {"positive": "positive_reviews", "negative": "negative_reviews"}
    )


@job
def conjunction_induction(
    spark: SparkSession,
    data_dir: str,
    narrow_beam: int = 300,
    wide_beam: int = 1_000,
    limit: int = 100,
) -> DataFrame:
    """Pair the words with the highest information gain for review polarity, and return the top pairs by gain."""
    documents = load_tokenized_polarity_reviews(spark, data_dir)
    class_sizes = collect_class_sizes(documents, "label")
    words = count_class_presence(documents, list(class_sizes)).withColumn(
        "gain", information_gain("inside", _class_sizes_literal(class_sizes))
    )
    word_limit = (
        wide_beam if sum(class_sizes.values()) >= MIN_INDUCTION_DOCUMENTS else 0
    )
    ranked_words = [
        row["word"]
        for row in words.orderBy(*order_by_gain("word")).limit(word_limit).collect()
    ]
    pairs = compute_conjunction_gains(documents, class_sizes, ranked_words, narrow_beam)
    top_pairs = top_k(pairs, order_by_gain("word_a", "word_b"), limit, "pair_rank")
    return top_pairs.select(
        "pair_rank",
        "word_a",
        "word_b",
        F.col("doc_count").alias("review_total"),
        "gain",
    )


@job
def numeric_gain_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split of each vote count and of review length that best predicts the star rating, by gain ratio."""
    reviews = extract_vote_features(read_table(spark, data_dir, "reviews"))
    return find_best_numeric_splits(reviews, "stars", STAR_CLASSES, VOTE_FEATURES)
