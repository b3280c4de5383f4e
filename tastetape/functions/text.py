"""Text tokenization, normalization and n-gram extraction."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, digits and underscores. The ASCII class comes first because it is much faster to match.
WORD_PATTERN = r"[\w\p{L}\p{N}]+"
LETTERS_PATTERN = r"\p{L}+"
ASCII_LETTERS_PATTERN = r"[A-Za-z]+"


def matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into lowercased matches of ``pattern``."""
    return F.transform(matches(text, pattern), lambda word: F.lower(word))


def split_comma_list(text: Column | str) -> Column:
    """Split a comma-separated string into trimmed, non-empty entries. Null input returns null."""
    return F.array_remove(
        F.transform(F.split(text, ","), lambda entry: F.trim(entry)), ""
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace, including non-breaking spaces, to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def word_ngrams(tokens: Column | str, n: int) -> Column:
    """Build underscore-joined word n-grams, dropping any that contain a null token."""
    ngrams = tokens
    for offset in range(1, n):
        shifted_tokens = F.slice(tokens, offset + 1, F.size(tokens))
        ngrams = F.zip_with(
            ngrams,
            shifted_tokens,
            lambda ngram, token: F.concat(ngram, F.lit("_"), token),
        )
    return F.array_compact(ngrams)


def char_ngrams(text: Column | str, n: int) -> Column:
    """Extract all character n-grams of ``n`` code points in a single scan of the text."""
    return matches(text, f"(?s)(?=(.{{{n}}})).", 1)


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two arrays, or null if both are empty."""
    return F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return ``text`` if it contains a match for ``pattern``, otherwise null. Evaluates ``text`` only once."""
    return F.get(F.filter(F.array(text), lambda value: value.rlike(pattern)), 0)


def strip_accents(text: Column | str) -> Column:
    """Apply Unicode NFKD normalization and remove combining marks."""

    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKD")

    # ASCII strings need no normalization, so avoid serializing them to the Python worker.
    return F.coalesce(
        F.regexp_replace(
            decompose(null_unless_matches(text, r"[^\x00-\x7F]")), r"\p{M}", ""
        ),
        text,
    )
