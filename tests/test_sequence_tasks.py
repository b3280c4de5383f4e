"""Test that word counts are expanded into tokens within the size-bounded tasks that computed them."""

from tastetape.corpus.encoding import counts_to_shuffled_tokens
from tastetape.learning.datasets import count_article_words
from tastetape.operators.lexicon import Lexicon
from tastetape.plans.bounds import create_local_dataframe
from tastetape.plans.parallel import COUNTED_BYTES_SETTING


def test_token_expansion_partition_count_scales_with_text_size(spark, settings):
    settings({COUNTED_BYTES_SETTING: "50"})
    articles_df = spark.range(200).selectExpr(
        "id % 100 AS article_id", "'a b a' AS content"
    )
    counts_df = count_article_words(
        articles_df,
        Lexicon(create_local_dataframe(spark, [], "word string, is_stop boolean")),
    )
    sequences_df = counts_to_shuffled_tokens(counts_df, "article_id")
    assert sequences_df.rdd.getNumPartitions() == 20
    assert [sorted(row["tokens"]) for row in sequences_df.collect()] == [
        list("aab")
    ] * 100
