"""Articles are shuffled once, into partitions small enough for word counting."""

from tastetape.operators.lexicon import count_words, explode_words
from tastetape.sources.tables import prepare_articles_for_word_count


def test_word_count_deduplicates_articles_and_uses_all_shuffle_partitions(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "37"})
    articles_df = spark.range(400).selectExpr(
        "id % 200 AS article_id", "array('a', 'b', 'a', 'b') AS words"
    )
    counts_df = count_words(explode_words(prepare_articles_for_word_count(articles_df)))
    assert counts_df.rdd.getNumPartitions() == 37
    assert [row["count"] for row in counts_df.collect()] == [2] * 400
