"""Learning curves: classifier accuracy as a function of training set size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.evaluation.sampling import in_fold_range
from tastetape.learning.datasets import load_tokenized_polarity_reviews
from tastetape.learning.naive_bayes import NaiveBayes, label_shares
from tastetape.operators.ranking import number_rows
from tastetape.plans.bounds import create_local_dataframe
from tastetape.registry import job

LABELS = (0, 1)


@job
def sentiment_learning_curve(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    train_folds: Sequence[int] | None = None,
) -> DataFrame:
    """Train naive Bayes on each range of consecutive review folds and evaluate it on the remaining folds.

    Reviews are assigned to folds round-robin in ID order. ``train_folds`` lists the training sizes in folds and
    defaults to 1 through ``folds - 1``. All models share one training pass and one evaluation pass.
    """
    train_sizes = sorted(set(train_folds or range(1, folds)))
    if not train_sizes or not 0 < train_sizes[0] <= train_sizes[-1] < folds:
        raise ValueError("a run must have at least one fold and leave at least one")
    splits = [(size, start) for size in train_sizes for start in range(folds)]
    numbered, _ = number_rows(
        load_tokenized_polarity_reviews(spark, data_dir).drop("is_test"),
        ["review_id"],
        "fold",
    )
    documents = numbered.withColumn("fold", F.col("fold") % folds)
    fold = F.col("fold")
    weights = label_shares(
        "label",
        LABELS,
        [in_fold_range(fold, start, n, folds).cast("int") for n, start in splits],
    )
    train_df = documents.filter(F.size("words") > 0).withColumn("shares", weights)
    scored_df = NaiveBayes.fit(train_df, LABELS, members=len(splits)).log_scores(
        documents
    )

    log_odds = (
        F.col("scores")[2 * F.col("member") + 1] - F.col("scores")[2 * F.col("member")]
    )
    is_correct = (F.rint(log_odds * 1e9) > 0) == (F.col("label") == 1)
    by_member = scored_df.withColumn(
        "member", F.explode(F.sequence(F.lit(0), F.lit(len(splits) - 1)))
    )
    counts = by_member.groupBy("member", "fold").agg(
        F.count("*").alias("rows"), F.count_if(is_correct).alias("right")
    )
    members = [(member, *split) for member, split in enumerate(splits)]
    members = create_local_dataframe(
        spark, members, "member int, train_folds int, first_fold int"
    ).join(counts, "member", "left")
    is_train = in_fold_range(fold, F.col("first_fold"), F.col("train_folds"), folds)
    test_rows = F.sum(F.when(~is_train, F.col("rows")))
    results = members.groupBy("train_folds", "first_fold").agg(
        F.zeroifnull(F.sum(F.when(is_train, F.col("rows")))).alias("train_rows"),
        F.zeroifnull(test_rows).alias("test_rows"),
        (F.sum(F.when(~is_train, F.col("right"))) / test_rows).alias("accuracy"),
    )
    return results.withColumn(
        "mean_accuracy", F.avg("accuracy").over(Window.partitionBy("train_folds"))
    )
