"""Detect personal data (PII), using known formats as seeds to learn additional identifiers from context.

``mentions`` extracts the strings and ``bootstrapping`` classifies those that match no known format. Only DataFrame
functions are used, and document text is not shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.llm.bootstrapping import BootstrapConfig, learn_identifiers
from tastetape.llm.expressions import bind, prefix_scan
from tastetape.llm.mentions import IDENTIFIER, MENTION_KINDS, is_candidate, mentions
from tastetape.llm.rows import (
    pack_row,
    column,
    ensure_min_partitions,
    read_documents,
    unpack_row,
)
from tastetape.plans.workspace import materialize
from tastetape.registry import job

# Field names that mark the following value as sensitive, regardless of its format.
SEED_LABELS = r"(?i)\b(?:password|passwd|passport|ssn|iban)\W{1,4}\z"


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
    keep_text: bool = False,
) -> DataFrame:
    """Add ``spans``, a sorted array of personal data matches with ``kind``, ``start``, ``end`` and ``confidence``.

    The kinds are email, ip, card and phone, which may overlap, and ``identifier`` for every occurrence of any other
    string that is a seed or is supported by trusted patterns. Seeds are matches of the first four kinds, values after a
    label such as "password=", and the single-column DataFrame ``seeds``. Offsets are zero-based and count code points.

    Null or empty text has no spans. Duplicate rows each get spans but do not count as additional instances. The text
    column is dropped unless ``keep_text`` is set, an existing ``spans`` column is overwritten, and empty input produces
    empty output.
    """
    docs = ensure_min_partitions(docs)
    rows = docs.select(
        pack_row(docs) if keep_text else pack_row(docs, text),
        mentions(text).alias("mentions"),
    )
    rows = materialize(rows.withColumn("place", F.monotonically_increasing_id()))
    mention_rows = rows.select("place", F.explode("mentions").alias("mention"))
    mention_rows = mention_rows.select(
        "place", is_candidate(F.col("mention")).alias("is_candidate"), "mention.*"
    )
    seed_values = mention_rows.filter(
        ~F.col("is_candidate") | F.col("before").rlike(SEED_LABELS)
    ).select("value")
    seed_values = seed_values if seeds is None else seed_values.union(seeds)
    identifiers = learn_identifiers(
        docs.select(column(text)), mention_rows, seed_values, settings
    )

    learned_mentions = mention_rows.filter("is_candidate").join(identifiers, "value")
    accepted = learned_mentions.unionByName(
        mention_rows.filter("NOT is_candidate").withColumn("confidence", F.lit(1.0))
    )
    sorted_mentions = F.sort_array(
        F.collect_list(F.struct("start", "rank", "end", "confidence"))
    )

    def to_span(mention: Column) -> Column:
        fields = [mention[name].alias(name) for name in ("start", "end", "confidence")]
        return F.struct(
            F.lit(list(MENTION_KINDS))[mention["rank"]].alias("kind"), *fields
        )

    spans = accepted.groupBy("place").agg(
        F.transform(sorted_mentions, to_span).alias("spans")
    )
    has_mentions = F.size("mentions") > 0
    annotated = rows.filter(has_mentions).join(spans, "place", "left")
    annotated = annotated.unionByName(
        rows.filter(~has_mentions), allowMissingColumns=True
    )
    return unpack_row(
        annotated.withColumn("spans", F.coalesce("spans", F.array())), "spans"
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, such as ``<email>``. Overlapping spans are merged; null text stays null."""

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(
                F.slice(characters, (start + 1).cast("int"), length.cast("int")), ""
            )

        def render_span(span: Column, index: Column) -> Column:
            previous_end = F.zeroifnull(F.get(max_ends, index - 1))
            fragment = F.concat(
                slice_text(previous_end, span["start"]),
                F.lit("<"),
                span["kind"],
                F.lit(">"),
            )
            return F.when(span["start"] >= previous_end, fragment).otherwise("")

        return F.concat(
            F.array_join(F.transform(spans, render_span), ""),
            slice_text(F.array_max(max_ends), F.size(characters)),
        )

    running_max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = bind(
        F.split(text, ""),
        lambda characters: bind(
            running_max_ends, lambda max_ends: replace_spans(characters, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


@job
def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts by kind, a digest of known-format spans, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind) for kind in MENTION_KINDS if kind != IDENTIFIER],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != IDENTIFIER)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(IDENTIFIER),
    )
