"""Model-independent diagnostics for word-to-topic assignments.

The input is an *assignment table* with one row per token: ``doc_id``, ``position``, ``word`` and ``topic``.
Metrics are computed per topic from partial sums, so no single task has to collect a whole topic.
"""

from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetape.functions.aggregates import collect_in_order
from tastetape.functions.information import js_term, xlogx
from tastetape.operators.pairing import matrix_cells
from tastetape.operators.ranking import (
    Order,
    top_k_per_group,
    with_running_totals_and_lags,
)
from tastetape.plans.parallel import repartition_for_word_count, run_concurrently
from tastetape.plans.workspace import materialize

TOP_WORDS = 20
TITLE_PHRASES = 3
WORD_SMOOTHING = 0.01


class TopicCounts(NamedTuple):
    """Materialized counts from an assignment table, shared by the word diagnostics.

    ``cells`` holds counts by topic, document and word. ``topic_words`` holds ``occurrences`` and ``documents`` by
    topic and word. ``leading`` holds the same for each topic's most frequent words, ranked by ``word_rank``.
    """

    cells: DataFrame
    topic_words: DataFrame
    leading: DataFrame

    @classmethod
    def of(cls, assignments: DataFrame, top_words: int = TOP_WORDS) -> Self:
        cells = materialize(assignments.groupBy("topic", "doc_id", "word").count())
        aggs = [F.sum("count").alias("occurrences"), F.count("*").alias("documents")]
        topic_words = materialize(cells.groupBy("topic", "word").agg(*aggs))
        ranked_words = top_k_per_group(
            topic_words,
            ["topic"],
            [F.desc("occurrences"), "word"],
            top_words,
            "word_rank",
        )
        return cls(cells, topic_words, materialize(ranked_words))


def _entropy(count_col: str) -> Column:
    return F.log(F.sum(count_col)) - F.sum(xlogx(F.col(count_col))) / F.sum(count_col)


def word_diagnostics(counts: TopicCounts) -> DataFrame:
    """Compute topic specificity metrics, including document entropy and divergence from the corpus distribution."""
    corpus_counts = materialize(
        counts.topic_words.groupBy("word").agg(F.sum("occurrences").alias("overall"))
    )
    vocab_size, total_tokens = corpus_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("overall"))
    ).first()

    document_metrics = (
        counts.cells.groupBy("topic", "doc_id")
        .agg(F.sum("count").alias("count"))
        .groupBy("topic")
        .agg(
            F.sum("count").alias("tokens"), _entropy("count").alias("document_entropy")
        )
    )
    count = F.col("occurrences")
    topic_size = F.sum("occurrences")
    word_counts = counts.topic_words.join(corpus_counts, "word")
    distribution_metrics = word_counts.groupBy("topic").agg(
        (F.log(F.lit(vocab_size)) - _entropy("occurrences")).alias("uniform_dist"),
        (
            F.sum(count * F.log(count / F.col("overall"))) / topic_size
            + F.log(total_tokens / topic_size)
        ).alias("corpus_dist"),
        (F.pow(topic_size, 2) / F.sum(F.pow(count, 2))).alias("effective_words"),
    )
    topic_window = Window.partitionBy("topic")
    proportions = {
        name: F.col(name) / F.sum(name).over(topic_window)
        for name in ("occurrences", "documents")
    }
    normalized_top_words = counts.leading.withColumns(proportions)
    top_word_metrics = normalized_top_words.groupBy("topic").agg(
        F.avg(F.length("word")).alias("word_length"),
        F.sum(js_term(count, F.col("documents"))).alias("token_doc_diff"),
    )
    return document_metrics.join(distribution_metrics, "topic").join(
        top_word_metrics, "topic"
    )


def word_length_scores(counts: TopicCounts) -> DataFrame:
    """Sum the length z-scores of each topic's top words, relative to the top words of all topics."""
    length = F.length("word")
    mean, stddev = counts.leading.agg(F.avg(length), F.stddev_samp(length)).first()
    z_score = F.try_divide(length - F.lit(mean), F.lit(stddev))
    return counts.leading.groupBy("topic").agg(
        F.sum(z_score).alias("word_length_score")
    )


def _coherence(counts: TopicCounts) -> DataFrame:
    """Compute coherence by scoring all top-word pairs as if they never co-occur, then correcting those that do."""
    num_later_words = F.count("*").over(Window.partitionBy("topic")) - F.col(
        "word_rank"
    )
    baseline_score = num_later_words * F.log(
        WORD_SMOOTHING / (F.col("documents") + WORD_SMOOTHING)
    )
    later_ranks = F.slice("ranks", F.col("place") + 2, F.size("ranks"))
    # Encode each document's top words as bitmasks, because collecting lists makes Spark sort all rows in a task.
    max_rank = counts.leading.agg(F.max("word_rank")).first()[0] or 1
    masks = [
        F.expr(
            f"bit_or(if(word_rank div 64 = {mask_index}, shiftleft(1L, word_rank % 64), 0L))"
        )
        for mask_index in range(max_rank // 64 + 1)
    ]
    ranks = F.expr(
        f"filter(sequence(1, {max_rank}), rank -> bit_get(masks[int(rank div 64)], rank % 64) = 1)"
    )
    cooccurrence_scores = (
        counts.cells.join(counts.leading, ["topic", "word"])
        .groupBy("topic", "doc_id")
        .agg(F.array(*masks).alias("masks"))
        .groupBy("topic", "masks")
        .count()
        .withColumn("ranks", ranks)
        .select(
            "topic",
            "count",
            "ranks",
            F.posexplode_outer("ranks").alias("place", "first"),
        )
        .select("topic", "count", "first", F.explode(later_ranks).alias("second"))
        .groupBy("topic", "first", "second")
        .agg(F.log1p(F.sum("count") / WORD_SMOOTHING).alias("part"))
    )
    partial_scores = cooccurrence_scores.select("topic", "part").union(
        counts.leading.select("topic", baseline_score)
    )
    return partial_scores.groupBy("topic").agg(F.sum("part").alias("coherence"))


def _exclusivity(counts: TopicCounts) -> DataFrame:
    topic_words = counts.topic_words
    top_words = counts.leading
    vocab_size = topic_words.select("word").distinct().count()
    topic_sizes = topic_words.groupBy("topic").agg(
        (F.sum("occurrences") + WORD_SMOOTHING * vocab_size).alias("size")
    )
    smoothing_mass = topic_sizes.agg(
        F.zeroifnull(F.sum(WORD_SMOOTHING / F.col("size")))
    ).first()[0]
    word_totals = (
        topic_words.join(top_words, "word", "left_semi")
        .join(topic_sizes, "topic")
        .groupBy("word")
        .agg(
            (F.sum(F.col("occurrences") / F.col("size")) + smoothing_mass).alias(
                "in_all_topics"
            )
        )
    )
    word_exclusivity = (
        (F.col("occurrences") + WORD_SMOOTHING) / F.col("size") / F.col("in_all_topics")
    )
    word_stats = top_words.join(topic_sizes, "topic").join(word_totals, "word")
    return word_stats.groupBy("topic").agg(F.avg(word_exclusivity).alias("exclusivity"))


def coherence_and_exclusivity(counts: TopicCounts) -> DataFrame:
    """Return each topic's top words with their coherence (co-occurrence) and exclusivity (topic specificity)."""
    top_words = counts.leading.groupBy("topic").agg(
        collect_in_order("word", "word_rank").alias("top_words")
    )
    return top_words.join(_coherence(counts), "topic").join(
        _exclusivity(counts), "topic"
    )


def allocation_diagnostics(
    assignments: DataFrame, topics: int, concentration: float = 5.0
) -> DataFrame:
    """Measure whether each topic dominates some documents or makes up a small proportion of many.

    Document-topic proportions are smoothed by ``concentration``, divided evenly among all ``topics``.
    """
    doc_window = Window.partitionBy("doc_id")
    proportion = (F.col("count") + concentration / topics) / (
        F.sum("count").over(doc_window) + concentration
    )
    rank = F.row_number().over(doc_window.orderBy(F.desc("count"), "topic"))
    doc_topics = (
        assignments.groupBy("doc_id", "topic")
        .count()
        .withColumns({"proportion": proportion, "place": rank})
    )

    def count_at_least(threshold: float) -> Column:
        return F.count_if(F.col("proportion") >= threshold)

    return doc_topics.groupBy("topic").agg(
        F.count("*").alias("documents"),
        (F.count_if(F.col("place") == 1) / F.count("*")).alias("rank_one_share"),
        (count_at_least(0.3) / F.count("*")).alias("allocation_count"),
        F.try_divide(count_at_least(0.5), count_at_least(0.02)).alias(
            "allocation_ratio"
        ),
    )


def find_top_phrases(assignments: DataFrame, limit: int = TOP_WORDS) -> DataFrame:
    """Return each topic's most frequent phrases: runs of two or more consecutive words assigned to that topic."""
    window = Window.partitionBy("doc_id").orderBy("position")
    matches_prev, matches_next = (
        shift("topic").over(window).eqNullSafe(F.col("topic"))
        for shift in (F.lag, F.lead)
    )
    phrase_counts = materialize(
        assignments.withColumns({"continues": matches_prev, "goes_on": matches_next})
        .filter(F.col("continues") | F.col("goes_on"))
        .withColumn("run", F.count_if(~F.col("continues")).over(window))
        .groupBy("doc_id", "run", "topic")
        .agg(F.array_join(collect_in_order("word", "position"), " ").alias("phrase"))
        .groupBy("topic", "phrase")
        .agg(F.count("*").alias("occurrences"))
    )
    totals = phrase_counts.groupBy("topic").agg(F.sum("occurrences").alias("runs"))
    top_phrases = top_k_per_group(
        phrase_counts,
        ["topic"],
        [F.desc("occurrences"), "phrase"],
        limit,
        "phrase_rank",
    )
    weight = (F.col("occurrences") / F.col("runs")).alias("weight")
    return top_phrases.join(totals, "topic").select(
        "topic", "phrase_rank", "phrase", "occurrences", weight
    )


def build_topic_report(assignments: DataFrame, topics: int) -> DataFrame:
    """Return one row per topic with all diagnostics and its top phrases as a title. Expects materialized input."""
    counts = TopicCounts.of(repartition_for_word_count(assignments, "doc_id", "word"))
    title = collect_in_order("phrase", "phrase_rank").alias("top_phrases")
    diagnostic_dfs = run_concurrently(
        assignments.sparkSession,
        lambda: coherence_and_exclusivity(counts),
        lambda: word_diagnostics(counts),
        lambda: word_length_scores(counts),
        lambda: allocation_diagnostics(assignments, topics),
        lambda: find_top_phrases(assignments, TITLE_PHRASES)
        .groupBy("topic")
        .agg(title),
    )
    return reduce(lambda report, df: report.join(df, "topic", "left"), diagnostic_dfs)


def transition_matrix(
    documents: DataFrame, sequence_col: str, order: Order
) -> DataFrame:
    """Compute add-one smoothed ``topic`` transition probabilities between consecutive documents in a sequence."""
    lagged = with_running_totals_and_lags(
        documents, [sequence_col], order, previous={"from_topic": F.col("topic")}
    )
    counts = lagged.groupBy("from_topic", F.col("topic").alias("to_topic")).agg(
        F.count("*").alias("transitions")
    )
    counts = materialize(counts)
    outgoing_totals = counts.groupBy(F.col("from_topic").alias("topic")).agg(
        F.sum("transitions").alias("leaving")
    )
    topics = (
        counts.select(F.col("to_topic").alias("topic"))
        .distinct()
        .join(outgoing_totals, "topic", "left")
    )
    cells = matrix_cells(topics, "topic").withColumns(
        {"from_topic": F.col("a.topic"), "to_topic": F.col("b.topic")}
    )
    transitions = F.zeroifnull("transitions")
    return cells.join(counts, ["from_topic", "to_topic"], "left").select(
        "from_topic",
        "to_topic",
        transitions.alias("transitions"),
        ((transitions + 1) / (F.zeroifnull("a.leaving") + F.col("axis_size"))).alias(
            "probability"
        ),
    )
