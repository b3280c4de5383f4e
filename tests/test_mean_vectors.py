"""Test that word vectors are pre-aggregated within each text, so Spark sums one row per text, not one per word."""

from tastetape.learning.word_vectors import WordVectors
from tastetape.plans.bounds import create_local_dataframe


def test_embed_does_not_explode_words(spark, capsys):
    rows = [("a", [1.0, 0.0], 1.0), ("b", [0.0, 4.0], 2.0)]
    model = WordVectors(
        create_local_dataframe(
            spark, rows, "word string, vector array<double>, weight double"
        ),
        2,
    )
    texts = [
        (1, ["a", "q", "b"]),
        (1, []),
        (1, ["a"]),
        (2, ["q"]),
        (3, None),
        (None, ["b"]),
    ]
    embeddings_df = model.embed(
        create_local_dataframe(spark, texts, "id int, words array<string>")
    )
    embeddings_df.explain()
    assert "explode" not in capsys.readouterr().out
    assert embeddings_df.orderBy("id").collect() == [
        (None, 1, [0, 4]),
        (1, 3, [0.5, 2]),
    ]
