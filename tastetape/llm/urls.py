"""Classify URLs using a few host and path rules and an arbitrarily large blocklist of canonical URLs.

Every task probes a Bloom filter built from the blocklist. Only candidate matches are shuffled into an exact hash join
with the blocklist, which removes false positives. The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.llm.bloom import MAX_BLOCKS, BloomFilter
from tastetape.llm.rows import pack_row, column, text_or_empty, unpack_row
from tastetape.plans.parallel import with_pushdown_barrier
from tastetape.plans.workspace import materialize
from tastetape.registry import job
from tastetape.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)(?<![^&])(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&]*"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule for a lower-case host and its subdomains, applied to paths starting with ``path``."""

    verdict: str
    host: str
    path: str


def _extract_url_part(url: Column | str, group_idx: int) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group_idx)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lower-cased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and the next ``?`` or ``#``; empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, ``www.``, fragment, tracking parameters, ``.`` path segments, and
    duplicate or trailing slashes. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(
        url_host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = F.regexp_replace(url_path(url), r"/\.?(?=/|\z)", "")
    parameters = F.sort_array(
        F.array_remove(
            F.split(
                F.regexp_replace(
                    _extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""
                ),
                "&",
            ),
            "",
        )
    )
    query = F.regexp_replace(
        F.concat(F.lit("?"), F.array_join(parameters, "&")), r"^\?\z", ""
    )
    return F.concat(F.nullif(host, F.lit("")), path, query)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` (host plus path) and its ``verdict``, or null if none match."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bits_per_url: float = 16,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``is_listed`` to every row of ``pages``.

    The longest matching rule applies, with block rules taking precedence on ties. If no rule matches, a URL is blocked
    when its canonical form matches that of a URL in the single-column ``blocklist``, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed; such blocklist entries are ignored.
    Duplicate pages are preserved, while the blocklist is deduplicated. Output columns replace input columns of the same
    name, and either table may be empty. The Bloom filter size affects only how many rows reach the join.
    """
    entries = blocklist.toDF("url").select(canonical_url("url").alias("canonical"))
    entries = materialize(
        with_pushdown_barrier(entries, "canonical").dropna().distinct()
    )
    page_url = column(url_col)
    parsed_df = pages.select(
        pack_row(pages),
        url_host(page_url).alias("host"),
        url_path(page_url).alias("path"),
        canonical_url(page_url).alias("canonical"),
    )
    bloom = BloomFilter(entries, bits_per_url, max_blocks)
    candidates_df, unmatched_df = bloom.split(
        with_pushdown_barrier(parsed_df, "canonical"), F.col("canonical")
    )
    joined_df = candidates_df.join(
        entries.withColumn("is_listed", F.lit(True)).hint("shuffle_hash"),
        "canonical",
        "left",
    )
    parsed_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True).fillna(
        False, "is_listed"
    )

    matched_rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(
        matched_rule["verdict"], F.when(F.col("is_listed"), BLOCK).otherwise(ALLOW)
    )
    classified_df = parsed_df.withColumns(
        {"rule": matched_rule["rule"], "verdict": verdict}
    )
    return unpack_row(classified_df, "host", "path", "rule", "verdict", "is_listed")


@job
def unlisted_pages(spark: SparkSession, data_dir: str, list_path: str) -> DataFrame:
    """Keep the pages whose URL is not on a blocklist, read from text files with one URL per line."""
    pages = read_table(spark, data_dir, "pages")
    return (
        classify_urls(pages, spark.read.text(list_path))
        .filter(F.col("verdict") == ALLOW)
        .select(*pages.columns)
    )
