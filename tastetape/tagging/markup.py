"""Parse inline markup such as ``met <org>Vusk Corp.</org> today`` into BIO-tagged tokens and spans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetape.functions.aggregates import collect_in_order
from tastetape.functions.text import matches
from tastetape.plans.parallel import repartition_by_document

OUTSIDE_TAG = "O"
_TAG_PATTERN = r"<([^<> ]+)>"


def parse_tagged_tokens(markup: Column | str) -> Column:
    """Parse markup into (``token``, ``bio``) structs. A span runs from an opening tag to the next tag of any kind."""

    def tag_segment(segment: Column, preceding_tag: Column) -> Column:
        def tag_token(token: Column, index: Column) -> Column:
            span_tag = F.concat(F.when(index == 0, "B-").otherwise("I-"), preceding_tag)
            bio = F.when(preceding_tag.startswith("/"), OUTSIDE_TAG).otherwise(span_tag)
            return F.struct(token.alias("token"), bio.alias("bio"))

        return F.transform(matches(segment, "[^ ]+"), tag_token)

    return F.flatten(
        F.zip_with(
            F.split(markup, _TAG_PATTERN),
            F.array_prepend(matches(markup, _TAG_PATTERN, 1), "/"),
            tag_segment,
        )
    )


def bio_to_label(bio: Column | str) -> Column:
    """Extract the label from a BIO tag, returning 'O' for tokens outside spans."""
    return F.when(F.length(bio) == 1, OUTSIDE_TAG).otherwise(F.substr(bio, F.lit(3)))


def build_token_table(passages: DataFrame) -> DataFrame:
    """Explode ``markup`` into one row per token: ``passage_id``, ``token_no``, ``token``, ``label`` and ``bio``.

    Passages are repartitioned first, so per-passage windows and aggregations need no further shuffle.
    """
    partitioned = repartition_by_document(
        passages.select("passage_id", "markup"), "passage_id"
    )
    tokens = partitioned.select(
        "passage_id",
        F.posexplode(parse_tagged_tokens("markup")).alias("token_no", "tagged"),
    )
    return tokens.select(
        "passage_id",
        "token_no",
        "tagged.token",
        bio_to_label("tagged.bio").alias("label"),
        "tagged.bio",
    )


def spans(tokens: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate a token table into one row per span: ``label``, ``first_token``, ``last_token`` and ``text``.

    A span starts at a 'B-' tag or wherever the label changes. ``extra_aggs`` are additional aggregates over its tokens.
    """
    window = Window.partitionBy(*keys).orderBy("token_no")
    is_start = F.col("bio").startswith("B-") | ~F.lag("label").over(window).eqNullSafe(
        F.col("label")
    )
    flagged = tokens.withColumn("label", bio_to_label("bio")).withColumn(
        "start", F.when(is_start, F.col("token_no"))
    )
    span_tokens = flagged.withColumn("first_token", F.max("start").over(window)).filter(
        F.col("bio") != OUTSIDE_TAG
    )
    return span_tokens.groupBy(*keys, "label", "first_token").agg(
        F.max("token_no").alias("last_token"),
        F.array_join(collect_in_order("token", "token_no"), " ").alias("text"),
        *extra_aggs,
    )
