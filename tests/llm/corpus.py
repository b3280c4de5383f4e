"""Helpers for building small test corpora. All texts, including corrupted and duplicated ones, are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.plans.bounds import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "identity",
    "place",
    "Size",
    "length",
    "count",
    "kept",
    "spans",
    "verdict",
    "offset",
    "rank",
    "a.b",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return create_local_dataframe(spark, list(rows), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_on_whitespace(text)
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def generate_random_text(
    rng: random.Random, words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)
