"""Segment texts into smaller records: line groups, regex matches and bracketed spans."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastetape.functions.aggregates import collect_in_order
from tastetape.functions.text import matches
from tastetape.plans.parallel import repartition_by_document, spread
from tastetape.registry import job
from tastetape.sources.tables import read_table

# A line with no letters or digits, such as an empty line or a row of dashes.
WORDLESS_LINE_PATTERN = r"[^\p{L}\p{N}\n]*"
QUOTATION_PATTERN = r'"([^"\n]+)"'
BLANK_LINE_PATTERN = r"\h*"
# A paragraph element ends at its closing tag or, if that is missing, at the next paragraph or the end of the file.
PARAGRAPH_PATTERN = r"(?is)<p(?:\s[^<>]*)?>(.*?)(?=</?p[\s>]|\z)"


def split_line_groups(
    text: Column | str, boundary: str = WORDLESS_LINE_PATTERN
) -> Column:
    """Split ``text`` on lines that fully match ``boundary`` and return an array of the non-empty line groups."""
    groups = F.split(text, f"(?md)^(?:{boundary})$")
    return F.array_remove(
        F.transform(groups, lambda group: F.btrim(group, F.lit("\n"))), ""
    )


def extract_bracketed_segments(
    texts: DataFrame, key: str, opening: str = "(", closing: str = ")"
) -> DataFrame:
    """Return ``segment_no`` and ``text`` for each outermost bracketed span, including its brackets and nested content.

    Unmatched closing brackets are ignored, and an unclosed span extends to the end of the text.
    """
    brackets = rf"\Q{opening}{closing}\E"
    exploded_tokens = F.posexplode(
        matches("text", f"[{brackets}]|[^{brackets}]+")
    ).alias("place", "piece")
    tokens = repartition_by_document(
        texts.filter(F.col("text").contains(opening)), key
    ).select(key, exploded_tokens)

    token = F.col("piece")
    window = Window.partitionBy(key).orderBy("place")
    balance = F.sum(
        F.when(token == opening, 1).when(token == closing, -1).otherwise(0)
    ).over(window)
    # Each unmatched closing bracket sets a new negative minimum balance; subtract it to get the nesting depth.
    depth = F.col("balance") - F.least(F.min("balance").over(window), F.lit(0))
    is_inside = (F.col("depth") > 0) | (F.lag("depth").over(window) > 0)
    segment_count = F.count_if((token == opening) & (F.col("depth") == 1)).over(window)
    return (
        tokens.withColumn("balance", balance)
        .withColumn("depth", depth)
        .withColumns(
            {"is_inside": is_inside, "segment_no": segment_count.cast("int") - 1}
        )
        .filter("is_inside")
        .groupBy(key, "segment_no")
        .agg(F.array_join(collect_in_order("piece", "place"), "").alias("text"))
    )


@job
def document_segments(
    spark: SparkSession,
    data_dir: str,
    boundary: str = WORDLESS_LINE_PATTERN,
    pattern: str = QUOTATION_PATTERN,
) -> DataFrame:
    """Extract three kinds of segments from each document so they can be imported as separate texts.

    Kind 'lines' is a group of lines between ``boundary`` lines, 'match' is the first capture group of a ``pattern``
    match, and 'brackets' is an outermost span in parentheses. ``segment_no`` starts at 0 for each document and kind.
    """
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    repartitioned = spread(texts, "doc_id")
    segments_by_kind = {
        "lines": repartitioned.select(
            "doc_id",
            F.posexplode(split_line_groups("text", boundary)).alias(
                "segment_no", "text"
            ),
        ),
        "match": repartitioned.select(
            "doc_id",
            F.posexplode(matches("text", pattern, 1)).alias("segment_no", "text"),
        ),
        "brackets": extract_bracketed_segments(texts, "doc_id"),
    }
    labelled = (
        df.select("doc_id", F.lit(kind).alias("kind"), "segment_no", "text")
        for kind, df in segments_by_kind.items()
    )
    return reduce(DataFrame.union, labelled)


@job
def corpus_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split multi-record files into one row per record, according to each file's layout.

    Records are separated by blank lines in layout 'lines', are paragraph elements in 'pattern', and are bracketed
    trees in 'brackets'. Files with any other layout yield no rows. All line endings are converted to LF.
    """
    text = F.regexp_replace("body", r"\r\n?", "\n").alias("text")
    layout = F.col("layout")
    files = read_table(spark, data_dir, "corpus_files").select(
        "file_id", "layout", text
    )
    records = F.when(
        layout == "lines", split_line_groups("text", BLANK_LINE_PATTERN)
    ).otherwise(matches("text", PARAGRAPH_PATTERN, 1))
    flat_records = files.filter(layout.isin("lines", "pattern")).select(
        "file_id", F.posexplode(records)
    )
    return flat_records.union(
        extract_bracketed_segments(files.filter(layout == "brackets"), "file_id")
    ).toDF("file_id", "record_no", "text")
