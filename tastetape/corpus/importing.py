"""Import a corpus from line-delimited text, folders of files, sparse vector files or web pages."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.html import plain_text
from tastetape.functions.text import LETTERS_PATTERN, matches, words
from tastetape.functions.vectors import running_totals
from tastetape.operators.lexicon import Lexicon
from tastetape.operators.lookup import WordList
from tastetape.operators.ranking import number_rows
from tastetape.operators.vocabulary import Vocabulary
from tastetape.plans.parallel import (
    AMPLE_SPLITS_PER_CORE,
    repartition_fixed,
    spread,
    run_concurrently,
)
from tastetape.plans.workspace import (
    materialize,
    resolve_output_folder,
    resolve_output_table_path,
    store_table,
    store_tables,
)
from tastetape.registry import job
from tastetape.sources.tables import read_table

Step = Callable[[DataFrame], DataFrame]

# Three or more characters that start and end with a letter; inner punctuation is preserved.
INNER_PUNCTUATION_WORD_PATTERN = r"\p{L}[\p{L}\p{P}]+\p{L}"
# A single letter, or any letter three times in a row.
STOP_PATTERNS = (r"\A\p{L}\z", r"(\p{L})\1\1")
# A full line of a uuencoded attachment.
UUENCODED_LINE_PATTERN = r"(?md)^M.{60}$"
# Captures the name of a file's parent folder.
FOLDER_LABEL_PATTERN = r"([^/]*)/[^/]*\z"
# Spark packs at most 32 files into a split, however small they are, so task overhead outweighs the read time.
FILE_SPLITS_PER_TASK = 64
# Extensions of the files that Spark's text reader decompresses.
COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\z"


class LineFormat(NamedTuple):
    """A full-line regex and the capture group index of each field; an index of 0 leaves the field null."""

    pattern: str = r"(?s)\A([^\t]*)\t([^\t]*)\t(.*)\z"
    instance_name: int = 1
    label: int = 2
    text: int = 3

    def fields(self, line_col: str) -> list[Column]:
        groups = {
            "instance_name": self.instance_name,
            "label": self.label,
            "text": self.text,
        }
        null_string = F.lit(None).cast("string")
        return [
            (
                F.regexp_extract(line_col, self.pattern, group)
                if group
                else null_string
            ).alias(name)
            for name, group in groups.items()
        ]


def with_token_offsets(texts: DataFrame, pattern: str) -> DataFrame:
    """Replace ``text`` with ``words``, the matches of ``pattern``, and their start ``offsets`` in code points."""
    strides = F.zip_with(
        F.split("text", pattern),
        "words",
        lambda gap, word: F.length(gap) + F.length(word),
    )
    start_offsets = F.zip_with(
        "offsets", "words", lambda end, word: (end - F.length(word)).cast("int")
    )
    return (
        texts.withColumn("words", matches("text", pattern))
        .withColumn("offsets", running_totals(F.array_compact(strides)))
        .withColumn("offsets", start_offsets)
        .drop("text")
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _write_instances(documents: DataFrame, path: str) -> None:
    """Write materialized documents as ``instances`` encoded with dense IDs, plus ``vocabulary`` and ``labels``."""
    vocabulary, labels = run_concurrently(
        documents.sparkSession,
        lambda: Vocabulary.fit(documents),
        lambda: number_rows(
            documents.select("label").dropna().distinct(), ["label"], "label_id"
        ).rows,
    )
    encoded = vocabulary.encode(documents).join(labels, "label", "left")
    instances = encoded.select(
        "instance_id", "instance_name", "label_id", "word_ids", "offsets"
    )
    store_tables(
        {"instances": instances, "vocabulary": vocabulary.table, "labels": labels}, path
    )


def import_lines(
    lines: DataFrame,
    stopwords: WordList,
    path: str,
    line_format: LineFormat = LineFormat(),
    token_pattern: str = INNER_PUNCTUATION_WORD_PATTERN,
    text_step: Step = _identity,
    token_step: Step = _identity,
) -> DataFrame:
    """Parse one instance per line and write ``instances``, ``vocabulary``, ``labels`` and ``rejected`` under ``path``.

    ``text_step`` can transform ``text`` before it is lowercased and tokenized. ``token_step`` can transform the
    elements of the ``words`` array and drops a token by setting it to null. Stopwords are already null at that point.
    """
    is_valid = F.col("value").rlike(line_format.pattern)
    lines.filter(~is_valid).write.mode("overwrite").text(f"{path}/rejected")

    texts = text_step(
        spread(lines).filter(is_valid).select(*line_format.fields("value"))
    )
    tokenized = with_token_offsets(
        texts.withColumn("text", F.lower("text")), token_pattern
    )
    masked_offsets = F.zip_with(
        "words", "offsets", lambda word, offset: F.when(word.isNotNull(), offset)
    )
    compacted_columns = {
        "words": F.array_compact("words"),
        "offsets": F.array_compact(masked_offsets),
    }
    filtered = token_step(stopwords.blank(tokenized, "words")).withColumns(
        compacted_columns
    )

    documents = number_rows(filtered, [], "instance_id").rows
    _write_instances(documents, path)
    return documents.select(
        "instance_name", "label", F.col("words").alias("tokens"), "offsets"
    )


def _read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each file as ``file_path`` and ``text``. The text reader opens files slowly, so use it only to decompress."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    if files.filter(
        F.col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)
    ).isEmpty():
        return files.select(
            "_metadata.file_path", F.col("content").cast("string").alias("text")
        )
    files = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
    return files.select("_metadata.file_path", F.col("value").alias("text"))


def read_labelled_files(
    spark: SparkSession, paths: Sequence[str], label_pattern: str = FOLDER_LABEL_PATTERN
) -> DataFrame:
    """Read ``paths`` recursively and return the ``name``, ``label`` and ``text`` of every file.

    The label is the first capture group of ``label_pattern`` in the file's path.
    """
    files = _read_whole_files(spark, list(paths))
    min_partitions = AMPLE_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    num_partitions = max(
        min_partitions, files.rdd.getNumPartitions() // FILE_SPLITS_PER_TASK
    )
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    return files.select(
        F.substring_index(path, "/", -1).alias("name"),
        F.regexp_extract(path, label_pattern, 1).alias("label"),
        "text",
    ).coalesce(num_partitions)


def tokenize_message(
    text: Column | str, stop_patterns: Sequence[str] = STOP_PATTERNS
) -> Column:
    """Tokenize a message, skipping its header, uuencoded lines and words that match a stop pattern."""
    body = F.regexp_replace(
        F.regexp_replace(text, r"(?s)\A(?:.*?\n)??\n", ""), UUENCODED_LINE_PATTERN, ""
    )

    def is_valid_word(word: Column) -> Column:
        return reduce(
            operator.and_,
            [~word.rlike(pattern) for pattern in stop_patterns],
            F.lit(True),
        )

    return F.filter(words(body, LETTERS_PATTERN), is_valid_word)


def _parse_feature_entry(entry: Column, separator: str) -> tuple[Column, Column]:
    """Split an entry at its last separator into a name and a numeric value. Without a separator, the value is 1."""
    raw_value = F.substring_index(entry, separator, -1)
    has_value = entry.contains(separator)
    name = F.when(
        has_value, F.left(entry, F.length(entry) - F.length(raw_value) - len(separator))
    ).otherwise(entry)
    return name, F.when(has_value, raw_value.try_cast("double")).when(
        entry.isNotNull(), 1.0
    )


def parse_vector_lines(lines: DataFrame, separator: str = ":") -> DataFrame:
    """Parse lines like ``+1 a:2 b:0.5 # note`` into ``instance``, ``comment``, ``label``, ``feature`` and ``value``.

    Duplicate features are summed, and a line without features yields one row with a null feature and value. With an
    empty ``separator``, entries are plain numbers and features are named by position: V0, V1 and so on.
    """
    content = F.btrim(F.substring_index("value", "#", 1), F.lit(" \t"))
    label = F.regexp_extract(content, r"\A\S+", 0)
    instances = lines.filter(content != "").select(
        # Files are read in a deterministic order, so these IDs are stable across task retries.
        F.monotonically_increasing_id().alias("instance"),
        F.trim(F.get(F.split("value", "#", 2), 1)).alias("comment"),
        F.when(label == "+1", "1").otherwise(label).alias("label"),
        F.substring(content, F.length(label) + 1, F.length(content)).alias("entries"),
    )
    group_keys = ["instance", "comment", "label"]
    exploded_entries = F.posexplode_outer(matches("entries", r"\S+"))
    entries = repartition_fixed(instances, "instance").select(
        *group_keys, exploded_entries.alias("place", "entry")
    )
    if separator:
        feature, value = _parse_feature_entry(F.col("entry"), separator)
    else:
        feature = F.concat(F.lit("V"), F.col("place").cast("string"))
        value = F.col("entry").try_cast("double")
    return entries.groupBy(*group_keys, feature.alias("feature")).agg(
        F.sum(value).alias("value")
    )


def log_scale(value: Column) -> Column:
    """Scale values to ``ln(value) + 1``, leaving those below 1 unchanged."""
    return F.when(value >= 1, F.log(value) + 1).otherwise(value)


def compute_feature_moments(matrix: DataFrame) -> DataFrame:
    """Compute each feature's mean and sample variance per label, treating missing features as 0."""
    label_counts = materialize(
        matrix.groupBy("label").agg(F.count_distinct("instance").alias("instances"))
    )
    nonzero_stats = (
        matrix.filter(F.col("value") != 0)
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("nonzero"),
            F.avg("value").alias("centre"),
            F.var_pop("value").alias("spread"),
        )
    )
    num_instances = F.col("instances")
    num_nonzero = F.col("nonzero")
    nonzero_mean = F.col("centre")
    sum_sq_deviations = num_nonzero * (
        F.col("spread")
        + nonzero_mean * nonzero_mean * (num_instances - num_nonzero) / num_instances
    )
    return nonzero_stats.join(label_counts, "label").select(
        "label",
        "feature",
        "nonzero",
        (nonzero_mean * num_nonzero / num_instances).alias("mean_value"),
        F.try_divide(sum_sq_deviations, num_instances - 1).alias("variance"),
    )


@job
def import_line_corpus(
    spark: SparkSession,
    input_path: str,
    data_dir: str,
    output_dir: str | None = None,
    line_pattern: str = LineFormat().pattern,
    groups: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Import text files with one instance per line; ``groups`` are the capture groups for name, label and text."""
    stopwords = Lexicon.read(spark, data_dir).stopwords
    folder = resolve_output_folder(spark, output_dir, "line-corpus")
    return import_lines(
        spark.read.text(input_path),
        stopwords,
        folder,
        LineFormat(line_pattern, *groups),
    )


@job
def read_line_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a corpus written by ``import_line_corpus``, decoding its word and label IDs."""
    instances, labels = (
        spark.read.parquet(f"{corpus_dir}/{name}") for name in ("instances", "labels")
    )
    decoded = (
        Vocabulary.load(spark, f"{corpus_dir}/vocabulary")
        .decode(instances)
        .join(labels, "label_id", "left")
    )
    return decoded.select(
        "instance_name", "label", F.col("words").alias("tokens"), "offsets"
    )


@job
def import_folder_corpus(
    spark: SparkSession,
    input_paths: Sequence[str],
    label_pattern: str = FOLDER_LABEL_PATTERN,
) -> DataFrame:
    """Import one document per file and count its words, taking the ID from the file name and the label from its folder.

    ``input_paths`` are folders or single files. Override ``label_pattern`` to extract the label from another part of
    the path; its first capture group is used.
    """
    files = read_labelled_files(spark, input_paths, label_pattern).withColumn(
        "words", tokenize_message("text")
    )
    return files.select(
        F.substring_index("name", ".", 1).try_cast("bigint").alias("doc_id"),
        "label",
        F.size("words").alias("token_count"),
        F.size(F.array_distinct("words")).alias("distinct_words"),
    )


@job
def import_sparse_vectors(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    separator: str = ":",
) -> DataFrame:
    """Import labelled vectors, write them log-scaled to the long-format ``matrix`` table, and summarise each feature.

    ``separator`` delimits a feature's name and value; pass an empty string for lines of plain numbers.
    """
    matrix = parse_vector_lines(spark.read.text(input_path), separator).withColumn(
        "value", log_scale(F.col("value"))
    )
    return compute_feature_moments(
        store_table(matrix, resolve_output_table_path(spark, output_dir, "matrix"))
    )


@job
def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text of each web page, along with a copy that has ampersands escaped for XML."""
    pages = spread(read_table(spark, data_dir, "pages").select("page_id", "html"))
    return pages.withColumn("plain_text", plain_text("html")).select(
        "page_id",
        "plain_text",
        F.length("plain_text").alias("text_length"),
        F.replace("plain_text", F.lit("&"), F.lit("&amp;")).alias("xml_text"),
    )
