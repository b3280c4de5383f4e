"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the ``documents`` schema. Run it with ``spark-submit corpus_pipeline.py DATA_DIR RESULT_DIR``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tastetape.llm.duplicates import drop_exact_duplicates
from tastetape.llm.language import fit_languages
from tastetape.llm.mixing import Mixture
from tastetape.llm.near_duplicates import drop_near_duplicates
from tastetape.llm.packing import pack_pieces, tokenize_documents
from tastetape.llm.rows import ensure_min_partitions
from tastetape.llm.training import is_held_out
from tastetape.plans.workspace import intermediates_released, materialize, release
from tastetape.session import build_session
from tastetape.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the languages labelled in the corpus."""
    return ensure_min_partitions(docs).filter(
        fit_languages(docs.filter(~is_held_out())).accepts("text")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count with source weights cycling through 1, 2 and 3, returning one row per draw."""
    return Mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences of up to 4,096 tokens, returning each piece's ids and position."""
    packed = pack_pieces(tokenize_documents(docs.select("doc_id", "text")))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with intermediates_released() as keep:
            result = keep(materialize(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs


if __name__ == "__main__":
    data_dir, result_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(result_dir)
