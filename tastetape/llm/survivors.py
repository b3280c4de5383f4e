"""Deduplicate a corpus to one row per duplicate group without shuffling documents that have no duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetape.llm.bloom import BloomFilter
from tastetape.llm.rows import pack_row, identity, unpack_row
from tastetape.plans.workspace import materialize


def keep_group_representatives(
    docs: DataFrame, key: str, text: str, members: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` that belong to no duplicate group, plus one row per group representative.

    ``members`` lists the grouped rows by ``identity``, with a ``kept`` flag marking the representatives.
    """
    keep_flags = materialize(
        members.groupBy("identity").agg(F.bool_or("kept").alias("kept"))
    )
    rows = docs.select(pack_row(docs), identity(key, text))
    candidates, non_members = BloomFilter(keep_flags.select("identity")).split(
        rows, F.col("identity")
    )
    flagged = candidates.join(keep_flags, "identity", "left")
    representatives = flagged.filter("kept").dropDuplicates(["identity"])
    false_positives = flagged.filter(F.col("kept").isNull())
    return unpack_row(
        non_members.select("row")
        .union(false_positives.select("row"))
        .union(representatives.select("row"))
    )
