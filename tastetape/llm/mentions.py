"""Column expressions that detect PII in known formats and other candidate identifiers.

Matching is linear in text length: possessive quantifiers prevent backtracking, and no search restarts inside a run
of characters that has already failed to match.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastetape.llm.expressions import bind, prefix_scan
from tastetape.llm.rows import text_or_empty

IDENTIFIER = "identifier"
CONTEXT_CHARACTERS = 60
MIN_IDENTIFIER_LENGTH = 6

_MENTIONS_SCHEMA = "array<struct<start: bigint, rank: int, end: bigint, value: string, before: string, after: string>>"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DATE_OR_AMOUNT_PATTERN = r"^(?:\d{4}[-/.]\d\d?[-/.]\d\d?|\d\d?[-/.]\d\d?[-/.]\d{2,4}|\d{4}-\d{4}|\d++\.\d\d?)$"
# Candidates are digit groups (e.g. local phone numbers) or alphanumeric strings with a digit (e.g. account codes).
_DIGIT_GROUPS_PATTERN = (
    r"[+(]?[0-9]++(?![\p{L}_@])(?:(?:\) | \(|[ ()./-])[0-9]++(?![\p{L}_@]))++"
)
_CODE_PATTERN = (
    r"(?<![._@+-])(?=[A-Za-z._@+-]*+[0-9])[A-Za-z0-9]++(?:[._@+-][A-Za-z0-9]++)*+"
)


class MentionFormat(NamedTuple):
    """A mention kind with its regex ``pattern`` and validator. ``sign`` names a prefilter all matching texts pass."""

    kind: str
    pattern: str
    sign: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 14 to 19 digits and a valid Luhn checksum."""

    def to_luhn_value(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), to_luhn_value),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


MENTION_FORMATS = (
    MentionFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at",
        lambda value: F.lit(True),
    ),
    MentionFormat(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "digit",
        lambda value: value.rlike(rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
    ),
    MentionFormat("card", r"[0-9](?:[ -]?[0-9])++", "digit", _is_card_number),
    MentionFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    MentionFormat(
        IDENTIFIER,
        rf"(?<![\p{{L}}\p{{N}}])(?:{_DIGIT_GROUPS_PATTERN}|{_CODE_PATTERN})",
        "digit",
        lambda value: (F.length(value) >= MIN_IDENTIFIER_LENGTH)
        & value.rlike("[0-9]")
        & ~value.rlike(_DATE_OR_AMOUNT_PATTERN),
    ),
)
MENTION_KINDS = tuple(fmt.kind for fmt in MENTION_FORMATS)


def is_candidate(mention: Column) -> Column:
    """Check whether a mention is a generic identifier, which can only be classified as PII from its context."""
    return mention["rank"] == MENTION_KINDS.index(IDENTIFIER)


def _locate_matches(text: Column, rank: int) -> Column:
    """Find the valid matches of one format, deriving their offsets from a prefix sum of match and gap lengths."""
    fmt = MENTION_FORMATS[rank]

    def build_mentions(values: Column, gaps: Column) -> Column:
        def build_mention(end: Column, i: Column) -> Column:
            context_length = F.lit(CONTEXT_CHARACTERS)
            contexts = F.right(gaps[i], context_length), F.left(
                gaps[i + 1], context_length
            )
            return F.struct(
                end - F.length(values[i]), F.lit(rank), end, values[i], *contexts
            )

        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            lambda a, b: a + b,
        )
        return F.filter(
            F.transform(ends, build_mention).cast(_MENTIONS_SCHEMA),
            lambda found: fmt.is_valid(found["value"]),
        )

    def build_if_matched(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind(F.split(text, fmt.pattern), lambda gaps: build_mentions(values, gaps)),
        )

    return bind(F.regexp_extract_all(text, F.lit(fmt.pattern), 0), build_if_matched)


def _drop_overlapping_candidates(found: Column) -> Column:
    """Filter a sorted array of mentions, dropping candidates that overlap a mention of a known format."""

    def get_known_offsets(field: str) -> Column:
        return F.transform(
            found, lambda mention: F.when(~is_candidate(mention), mention[field])
        )

    def should_keep(item: Column) -> Column:
        mention = item["mention"]
        overlaps = (item["last_end"] > mention["start"]) | (
            item["next_start"] < mention["end"]
        )
        return ~(is_candidate(mention) & overlaps.eqNullSafe(True))

    last_ends = prefix_scan(get_known_offsets("end"), F.greatest).alias("last_end")
    next_starts = F.reverse(
        prefix_scan(F.reverse(get_known_offsets("start")), F.least)
    ).alias("next_start")
    return F.filter(
        F.arrays_zip(found.alias("mention"), last_ends, next_starts), should_keep
    )["mention"]


def mentions(text: Column | str) -> Column:
    """Return all mentions in a text, sorted by ``start`` and then ``rank``, their kind's index in ``MENTION_KINDS``.

    Offsets are zero-based, in code points, and ``end`` is exclusive. Each mention also has its ``value`` and the
    context ``before`` and ``after`` it. Each kind yields its leftmost non-overlapping matches; a match that fails
    validation is dropped and its span is not rescanned. Null text yields an empty array.
    """

    def match_formats(content: Column, prefilters: Column) -> Column:
        found = [
            F.when(prefilters[fmt.sign], _locate_matches(content, rank))
            for rank, fmt in enumerate(MENTION_FORMATS)
        ]
        found = F.flatten(
            F.filter(F.array(*found), lambda matches: matches.isNotNull())
        )
        return bind(F.sort_array(found), _drop_overlapping_candidates)

    def search(content: Column) -> Column:
        prefilters = F.struct(
            content.contains("@").alias("at"), content.rlike("[0-9]").alias("digit")
        )
        return bind(prefilters, lambda bound: match_formats(content, bound))

    return bind(text_or_empty(text), search)
