"""Evaluate predicted tags against ground truth at the token, span and field value levels.

The input is a token table with ``passage_id``, ``token_no``, ``token``, ``true_tag`` and ``predicted_tag``,
which matches the taggers' output schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.evaluation.measures import precision_recall_f1
from tastetape.functions.aggregates import collect_in_order
from tastetape.plans.parallel import repartition_by_document
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import read_table
from tastetape.tagging.markup import bio_to_label, spans, parse_tagged_tokens

ALL_LABELS = "(all)"


def align_taggings(passages: DataFrame) -> DataFrame:
    """Align ``markup`` (truth) and ``second_markup`` (prediction) by token, dropping passages whose tokens differ."""
    annotated = repartition_by_document(
        passages.select("passage_id", "markup", "second_markup").dropna(), "passage_id"
    )
    pair = F.struct(
        parse_tagged_tokens("markup").alias("truth"),
        parse_tagged_tokens("second_markup").alias("prediction"),
    )
    tokens_match = F.col("truth.token") == F.col("prediction.token")
    parsed = annotated.select("passage_id", F.inline(F.array(pair))).filter(
        tokens_match
    )
    tokens = parsed.select(
        "passage_id",
        F.posexplode(F.arrays_zip("truth", "prediction")).alias("token_no", "pair"),
    )
    return tokens.select(
        "passage_id",
        "token_no",
        "pair.truth.token",
        F.col("pair.truth.bio").alias("true_tag"),
        F.col("pair.prediction.bio").alias("predicted_tag"),
    )


def _unpivot_tags(tokens: DataFrame) -> DataFrame:
    """Unpivot the true and predicted tags into ``bio``, two rows per token, with ``is_true`` flagging the true tag."""
    tag_structs = [
        F.struct(F.lit(name == "true_tag").alias("is_true"), F.col(name).alias("bio"))
        for name in ("true_tag", "predicted_tag")
    ]
    return tokens.select("*", F.inline(F.array(*tag_structs)))


def _totals(items: DataFrame, group_key: str, count_cols: list[str]) -> DataFrame:
    """Sum ``count_cols`` by ``group_key`` and label, including a subtotal across all labels."""
    rows = items.withColumn("label", F.explode(F.array("label", F.lit(ALL_LABELS))))
    return rows.groupBy(group_key, "label").agg(
        *[F.sum(F.col(name).cast("bigint")).alias(name) for name in count_cols]
    )


def score_segments(tokens: DataFrame) -> DataFrame:
    """Compute span-level and token-level precision, recall and F1, per label and overall."""
    unpivoted = _unpivot_tags(tokens)
    is_true = F.col("is_true")
    segments = spans(unpivoted, ["passage_id", "is_true"]).groupBy(
        "passage_id", "label", "first_token", "last_token"
    )
    segments = segments.agg(
        F.bool_or(is_true).alias("true"), F.bool_or(~is_true).alias("said")
    )
    by_span = segments.select(
        F.lit("segment"),
        "label",
        F.col("true"),
        F.col("said"),
        F.col("true") & F.col("said"),
    )
    labels_match = bio_to_label("true_tag") == bio_to_label("predicted_tag")
    by_token = unpivoted.select(
        F.lit("token"), bio_to_label("bio"), is_true, ~is_true, is_true & labels_match
    )
    count_cols = ["true_items", "predicted_items", "correct_items"]
    totals = _totals(
        by_span.union(by_token).toDF("level", "label", *count_cols), "level", count_cols
    )
    return totals.select("*", *precision_recall_f1(*reversed(count_cols)))


def score_labels(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute token-level F1 for each of ``labels``, plus ``macro_f1`` and passage-level exact-match accuracy.

    Here ``tokens`` must have ``passage_id``, the true ``label`` and the ``predicted`` label.
    """
    is_correct = F.col("label") == F.col("predicted")
    passages = tokens.groupBy("passage_id").agg(
        F.min(is_correct.cast("int")).alias("is_right")
    )
    passage_accuracy = F.lit(passages.agg(F.avg("is_right")).first()[0]).cast("double")
    exploded_labels = F.posexplode(F.array("label", "predicted")).alias("side", "label")
    unpivoted = tokens.select(exploded_labels, is_correct.alias("is_right"))
    is_true = F.col("side") == 0
    counts = unpivoted.groupBy("label").agg(
        F.count_if(is_true).alias("true_tokens"),
        F.count_if(~is_true).alias("predicted_tokens"),
        F.count_if(is_true & F.col("is_right")).alias("correct_tokens"),
    )
    f1 = F.zeroifnull(
        F.try_divide(
            2 * F.col("correct_tokens"),
            F.col("true_tokens") + F.col("predicted_tokens"),
        )
    )
    scored = materialize(
        labels.join(counts, "label", "left").fillna(0).withColumn("f1", f1)
    )
    macro_f1 = F.lit(scored.agg(F.avg("f1")).first()[0]).cast("double")
    return scored.withColumns(
        {"macro_f1": macro_f1, "passage_accuracy": passage_accuracy}
    )


def score_fields(
    tokens: DataFrame, ignore_pattern: str | None = r"[^\p{L}\p{N}_]"
) -> DataFrame:
    """Score spans as field values, regardless of position, after removing characters matching ``ignore_pattern``.

    Mode 'all' counts every value; mode 'first' counts only the first value per passage and label.
    """
    value = (
        F.regexp_replace("text", ignore_pattern, "")
        if ignore_pattern
        else F.col("text")
    )
    fields = (
        spans(_unpivot_tags(tokens), ["passage_id", "is_true"])
        .groupBy("passage_id", "label")
        .agg(
            F.collect_list(F.when(F.col("is_true"), value)).alias("truth"),
            collect_in_order(F.when(~F.col("is_true"), value), "first_token").alias(
                "said"
            ),
        )
    )
    count_cols = ["true_values", "predicted_values", "correct_values"]

    def count(mode: str, truth: Column, predicted: Column) -> Column:
        sizes = (
            F.size(truth),
            F.size(predicted),
            F.size(F.filter(predicted, lambda x: F.array_contains("truth", x))),
        )
        return F.struct(
            F.lit(mode).alias("mode"),
            *[size.alias(name) for size, name in zip(sizes, count_cols)]
        )

    modes = F.array(
        count("all", F.col("truth"), F.col("said")),
        count("first", F.slice("truth", 1, 1), F.slice("said", 1, 1)),
    )
    totals = _totals(fields.select("label", F.inline(modes)), "mode", count_cols)
    scored = totals.select(
        "*", *precision_recall_f1(*reversed(count_cols), silent_precision=0.0)
    )
    is_total = F.col("label") == ALL_LABELS
    macro_f1 = F.avg(F.when(~is_total, F.col("f1"))).over(Window.partitionBy("mode"))
    return scored.withColumn("macro_f1", F.when(is_total, macro_f1))


@job
def segment_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure span-level and token-level inter-annotator agreement, using the first annotator as ground truth."""
    return score_segments(
        align_taggings(read_table(spark, data_dir, "tagged_passages"))
    )


@job
def field_extraction_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the second annotator's extracted values against the first annotator's, ignoring punctuation."""
    return score_fields(align_taggings(read_table(spark, data_dir, "tagged_passages")))
