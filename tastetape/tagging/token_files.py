"""Read and write tagger input files: one token and its features per line, with a blank line after each passage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastetape.functions.aggregates import collect_in_order
from tastetape.plans.workspace import resolve_output_table_path
from tastetape.registry import job
from tastetape.sources.tables import read_table
from tastetape.tagging.features import with_token_features
from tastetape.tagging.markup import build_token_table

# Percent-encoding for the field and line delimiters and the escape character itself.
_ESCAPES = (("%", "%25"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D"))


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write all columns of a token table as tab-separated fields, with nulls as empty fields."""

    def escape_column(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        for character, escape in _ESCAPES:
            text = F.replace(text, F.lit(character), F.lit(escape))
        return text

    lines = collect_in_order(
        F.concat_ws("\t", *map(escape_column, tokens.columns)), "token_no"
    )
    records = tokens.groupBy("passage_id").agg(
        F.array_join(lines, "\n").alias("record")
    )
    records.select("record").write.mode("overwrite").text(path, lineSep="\n\n")


def read_token_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one row per passage, with a ``tokens`` array. Large files are split at passage boundaries."""

    def parse_token(fields: Column) -> Column:
        values = []
        for index, column in enumerate(schema):
            text = F.get(fields, index)
            text = F.when(text != "", text)
            for character, escape in reversed(_ESCAPES):
                text = F.replace(text, F.lit(escape), F.lit(character))
            values.append(text.cast(column.dataType).alias(column.name))
        return F.struct(*values)

    lines = F.transform(
        F.array_remove(F.split("value", "\n"), ""), lambda line: F.split(line, "\t")
    )
    return spark.read.text(path, lineSep="\n\n").select(
        F.transform(lines, parse_token).alias("tokens")
    )


@job
def tagged_token_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tagged passages as ``tagger_input`` files, then read back and return their tokens and features."""
    features = with_token_features(
        build_token_table(read_table(spark, data_dir, "tagged_passages"))
    )
    path = resolve_output_table_path(spark, output_dir, "tagger_input")
    write_token_files(features, path)
    return read_token_files(spark, path, features.schema).select(
        F.inline_outer("tokens")
    )
