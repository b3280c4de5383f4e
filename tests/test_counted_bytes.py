"""The input size of each word count task must stay bounded as the corpus grows."""

import pytest

from tastetape.plans.parallel import COUNTED_BYTES_SETTING
from tastetape.sources.tables import prepare_articles_for_word_count


@pytest.mark.parametrize("rows, tasks", [(10, 8), (100, 10), (300, 30)])
def test_partition_count_scales_with_text_size(spark, settings, rows, tasks):
    settings({"spark.sql.shuffle.partitions": "8", COUNTED_BYTES_SETTING: "50"})
    articles = spark.range(rows).selectExpr(
        "id div 2 AS article_id", "'a b a' AS content"
    )
    repartitioned = prepare_articles_for_word_count(articles, "content")
    assert (repartitioned.rdd.getNumPartitions(), repartitioned.count()) == (
        tasks,
        rows // 2,
    )
