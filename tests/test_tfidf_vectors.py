"""TF-IDF vectors are built with a single shuffle, keyed by document rather than by word."""

from tastetape.dining.documents import build_tfidf_vectors
from tastetape.operators.vocabulary import Vocabulary
from tastetape.plans.bounds import create_local_dataframe


def test_tfidf_vectors_are_built_with_single_shuffle(spark, like_a_cluster, capsys):
    vocab_df = create_local_dataframe(
        spark, [("a", 0, 0.5), ("b", 1, 2.0)], "word string, word_id bigint, idf double"
    )
    rows = [(1, "b", 1), (1, "a", 3), (1, "q", 9), (2, None, 0)]
    counts_df = create_local_dataframe(spark, rows, "id int, word string, count bigint")
    vectors_df = build_tfidf_vectors(counts_df, "id", Vocabulary(vocab_df, 2))
    vectors_df.explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
    assert [
        (key, size, list(vector.toArray()))
        for key, size, vector in vectors_df.collect()
    ] == [(1, 4, [1.5, 2])]
