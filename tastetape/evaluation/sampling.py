"""Dataset splits, sampling and label noise for experiments. Results are deterministic for a given seed."""

import itertools
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions import draws
from tastetape.operators.ranking import number_rows
from tastetape.plans.parallel import spread, run_concurrently
from tastetape.plans.workspace import (
    materialize,
    resolve_output_table_path,
    store_table,
)
from tastetape.registry import job
from tastetape.sources.tables import (
    deduplicate_articles,
    deduplicate_reviews,
    read_table,
)


def split_by_counts(row_index: Column, counts: Mapping[str, int]) -> Column:
    """Assign a zero-based row index to one of the consecutive splits sized by ``counts``, or null past the last."""
    boundaries = itertools.accumulate(counts.values())
    return F.coalesce(
        *[F.when(row_index < end, name) for name, end in zip(counts, boundaries)]
    )


def split_by_fractions(
    row_index: Column, total: int, weights: Mapping[str, float]
) -> Column:
    """Assign ``total`` rows to consecutive splits in proportion to ``weights``, rounding each boundary down."""
    cum_weights = list(
        itertools.accumulate(
            Fraction(weight).limit_denominator(10**9) for weight in weights.values()
        )
    )
    boundaries = [
        0,
        *(total * cum_weight // cum_weights[-1] for cum_weight in cum_weights),
    ]
    counts = [end - start for start, end in itertools.pairwise(boundaries)]
    return split_by_counts(row_index, dict(zip(weights, counts)))


def in_fold_range(
    fold: Column, start_fold: int | Column, length: int | Column, folds: int
) -> Column:
    """Check whether ``fold`` is among ``length`` consecutive folds from ``start_fold``, wrapping modulo ``folds``."""
    return F.pmod(fold - start_fold, F.lit(folds)) < length


def resample(
    df: DataFrame,
    key: str,
    label_col: str,
    seed: int,
    sample_fraction: float = 0.2,
    mask_fraction: float = 0.5,
    noise_fraction: float = 0.1,
) -> DataFrame:
    """Generate independent sampling and label noise columns for each labelled row.

    The output has a Bernoulli sample flag, copy counts for an unweighted bootstrap and one weighted by ``weight``,
    a randomly masked label, and a noisy label that may be redrawn from all distinct labels.
    """
    labels, label_count = number_rows(
        df.select(F.col(label_col).alias("any_label")).distinct(), ["any_label"], "draw"
    )
    mean_weight = df.agg(F.avg("weight")).first()[0] or 1.0

    def draw_bernoulli(probability: float, salt: str) -> Column:
        return draws.uniform(f"{seed} {salt}", key) < probability

    label_index = draws.random_int(label_count, f"{seed} label", key).cast("bigint")
    random_label = F.col("any_label")
    return (
        df.withColumn("draw", label_index)
        .join(labels, "draw")
        .select(
            key,
            label_col,
            draw_bernoulli(sample_fraction, "sample").alias("in_sample"),
            draws.bootstrap_copies(f"{seed} bootstrap", key).alias("bootstrap_copies"),
            draws.poisson(F.col("weight") / mean_weight, f"{seed} weighted", key).alias(
                "weighted_copies"
            ),
            F.when(~draw_bernoulli(mask_fraction, "hide"), F.col(label_col)).alias(
                f"hidden_{label_col}"
            ),
            F.when(draw_bernoulli(noise_fraction, "noise"), random_label)
            .otherwise(F.col(label_col))
            .alias(f"noisy_{label_col}"),
        )
    )


@job
def review_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 123,
    random_shares: Sequence[float] = (0.8, 0.1, 0.1),
    train_share: float = 0.8,
    train_count: int | None = None,
    every: int = 10,
    folds: int = 10,
) -> DataFrame:
    """Assign each review to chronological, systematic, random and user-level splits, and to a cross-validation fold.

    ``random_shares`` sets the train, validation and test fractions of the random split. ``train_share`` applies to the
    user-level and chronological splits; ``train_count`` overrides it with a row count for the latter. ``is_tenth``
    flags every n-th review, where n is ``every``. Reviews are also written to ``splits``, partitioned by random split.
    """
    random_weights = dict(zip(("train", "valid", "test"), random_shares, strict=True))
    random_split = draws.choice(random_weights, f"{seed} split", "review_id")
    reviews = deduplicate_reviews(read_table(spark, data_dir, "reviews"))
    writer = (
        reviews.withColumn("split", random_split)
        .write.mode("overwrite")
        .partitionBy("split")
    )
    review_keys = reviews.select("review_id", "user_id", "review_date")
    (indexed, total), _ = run_concurrently(
        spark,
        lambda: number_rows(
            review_keys, [F.asc_nulls_last("review_date"), "review_id"], "row_index"
        ),
        lambda: writer.parquet(resolve_output_table_path(spark, output_dir, "splits")),
    )
    row_index = F.col("row_index")
    train_test_weights = {"train": train_share, "test": 1 - train_share}
    if train_count is None:
        ordered_split = split_by_fractions(row_index, total, train_test_weights)
    else:
        ordered_split = split_by_counts(
            row_index, {"train": train_count, "test": total}
        )
    return indexed.select(
        "review_id",
        "user_id",
        "row_index",
        ordered_split.alias("ordered_split"),
        (row_index % every == 0).alias("is_tenth"),
        random_split.alias("random_split"),
        draws.random_int(folds, f"{seed} fold", "review_id").alias("fold"),
        draws.choice(train_test_weights, f"{seed} user", "user_id").alias("user_split"),
    )


@job
def article_resampling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 123
) -> DataFrame:
    """Resample the labelled articles and mask or add noise to their section labels to test training robustness.

    The fraction of labels actually changed by the noise is written to ``label_noise``.
    """
    labelled = read_table(spark, data_dir, "news_articles").filter(
        F.col("section").isNotNull()
    )
    weighted = labelled.select(
        "article_id",
        "section",
        (1 + F.zeroifnull(F.length("headline"))).alias("weight"),
    )
    resampled = resample(
        spread(materialize(deduplicate_articles(weighted))),
        "article_id",
        "section",
        seed,
    )
    noise_rate = F.avg((F.col("noisy_section") != F.col("section")).cast("int")).alias(
        "changed_share"
    )
    store_table(
        resampled.agg(F.count("*").alias("articles"), noise_rate),
        resolve_output_table_path(spark, output_dir, "label_noise"),
    )
    return resampled
