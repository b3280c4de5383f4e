"""Per-document word counts need far more memory than the input text, so partitions must not be coalesced by size."""

from tastetape.corpus.importing import parse_vector_lines


def test_vector_line_aggregation_does_not_coalesce_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "37"})
    matrix = parse_vector_lines(
        spark.range(200, numPartitions=1).selectExpr("'+1 a:1 b:2 a:1' AS value")
    )
    assert matrix.rdd.getNumPartitions() == 37
    assert matrix.groupBy("value").count().collect() == [(2, 400)]
