"""Tests for query plan properties that matter at scale but go unnoticed on small datasets."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from tastetape.news.cleaning import clean_articles
from tastetape.operators.lexicon import Lexicon
from tastetape.registry import discover_jobs
from tastetape.sources.tables import read_table


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def steps(plan: str) -> list[str]:
    """Return the plan's operator names, from the scans up to the root."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_query_plan(discover_jobs()["review_length_summary"](spark, odd_dir))
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "ReadSchema: struct<review_id:string,stars:bigint,text:string>" in plan


def test_cleaning_shuffles_and_tokenizes_each_article_once(spark, odd_dir):
    plan = get_query_plan(
        clean_articles(
            read_table(spark, odd_dir, "news_articles"), Lexicon.read(spark, odd_dir)
        )
    )
    assert steps(plan).count("Exchange") == 1
    assert plan.count("regexp_extract_all") == 1
    assert "INSET" in plan


def test_daily_headline_limit_is_applied_before_shuffle(spark, odd_dir):
    operators = steps(
        get_query_plan(discover_jobs()["daily_headline_columns"](spark, odd_dir))
    )
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("business_attributes_flatten", 0),
        ("phrase_rewrite", 1),
        ("headline_sentiment_daily", 2),
        ("word_ngram_counts", 2),
        ("price_baseline_regression", 2),
        ("token_context_features", 1),
    ],
)
def test_jobs_avoid_extra_shuffles_python_udfs_and_cross_joins(
    spark, odd_dir, name, shuffles
):
    operators = steps(get_query_plan(discover_jobs()[name](spark, odd_dir)))
    assert operators.count("Exchange") == shuffles
    assert not [
        operator
        for operator in operators
        if re.search("Python|Cartesian|NestedLoop", operator)
    ]


def test_inverted_index_scans_and_tokenizes_corpus_once(spark, odd_dir):
    plan = get_query_plan(discover_jobs()["inverted_index_segments"](spark, odd_dir))
    assert steps(plan).count("Scan") == plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "name",
    [
        "sentiment_classification_report",
        "sentiment_threshold_curve",
        "headline_sentiment_daily",
    ],
)
def test_text_is_scored_and_dropped_before_shuffle(spark, odd_dir, name):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        get_query_plan(discover_jobs()[name](spark, odd_dir)),
    )
    assert shuffle_inputs and not any(
        re.search(r"\b(text|headline)#", columns) for columns in shuffle_inputs
    )
