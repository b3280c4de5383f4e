"""Learn context patterns that indicate an identifier, using mutual bootstrapping (Riloff and Jones, 1999).

An instance is a distinct candidate identifier. A pattern is a cue of one or two tokens before or after it. Patterns
are scored by the seeds they co-occur with, confidence propagates from trusted patterns to their other instances, and
those count as evidence in the next pass. Patterns, instances and the edges between them stay in DataFrames throughout.
"""

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetape.llm.bloom import BloomFilter
from tastetape.llm.rows import text_or_empty
from tastetape.plans.parallel import with_pushdown_barrier
from tastetape.plans.workspace import materialize, release

# Matches words and single punctuation marks. Quotation marks are skipped because values are quoted inconsistently.
_TOKEN_PATTERN = r"""[\w\p{L}\p{N}]++|[^\s"'‘’“”«»]"""
# Weight of an unknown instance as evidence against a pattern, relative to a known positive (Batista et al., 2015).
UNKNOWN_WEIGHT = 0.1
CONFIDENCE_SMOOTHING = 0.5


@dataclasses.dataclass(frozen=True)
class BootstrapConfig:
    """The minimum confidence and support (known instances) of a trusted pattern, and the maximum number of passes."""

    min_confidence: float = 0.8
    min_support: int = 3
    passes: int = 5


def _tokens(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(_TOKEN_PATTERN), 0)


def _build_pattern_edges(mentions: DataFrame) -> DataFrame:
    """Count the co-occurrences (``uses``) of each pattern, a ``side`` and a hashed ``cue``, with each ``value``."""

    def build_pattern(side: str, *positions: int) -> Column:
        cue = F.xxhash64(
            *[F.try_element_at(side, F.lit(position)) for position in positions]
        )
        return F.struct(
            F.lit(side).alias("side"),
            F.when(F.size(side) >= len(positions), cue).alias("cue"),
        )

    patterns = (
        build_pattern("before", -1),
        build_pattern("before", -2, -1),
        build_pattern("after", 1),
        build_pattern("after", 1, 2),
    )
    tokenized = mentions.select(
        "value", _tokens("before").alias("before"), _tokens("after").alias("after")
    )
    cooccurrences = tokenized.select("value", F.inline(F.array(*patterns))).dropna(
        subset="cue"
    )
    return cooccurrences.groupBy("side", "cue", "value").agg(F.count("*").alias("uses"))


def _count_cue_occurrences(texts: DataFrame, cues: DataFrame) -> DataFrame:
    """Count all occurrences of ``cues`` in the single-column ``texts``, whether or not next to an identifier."""
    tokenized = with_pushdown_barrier(
        texts.toDF("text").select(_tokens("text").alias("tokens")), "tokens"
    )
    tokens = tokenized.select("tokens", F.posexplode("tokens").alias("place", "token"))
    bigram_hash = F.when(
        F.col("place") > 0, F.xxhash64(F.get("tokens", F.col("place") - 1), "token")
    )
    all_cues = tokens.select(
        F.explode(F.array(F.xxhash64("token"), bigram_hash)).alias("cue")
    )
    return (
        BloomFilter(cues)
        .possible(all_cues, F.col("cue"))
        .groupBy("cue")
        .agg(F.count("*").alias("occurrences"))
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the edges of patterns that could meet the trust thresholds, each with its pattern's ``purity``.

    Purity is the fraction of a cue's occurrences that are next to an instance. It distinguishes "tel :" from "the".
    """
    edges = materialize(_build_pattern_edges(mentions))
    patterns = edges.groupBy("side", "cue").agg(
        F.sum("uses").alias("uses"), F.count("*").alias("instances")
    )
    patterns = materialize(patterns.filter(F.col("instances") >= config.min_support))
    purity = F.least(F.col("uses") / F.col("occurrences"), F.lit(1.0)).alias("purity")
    pure_patterns = patterns.join(
        _count_cue_occurrences(texts, patterns.select("cue")), "cue"
    ).select("side", "cue", purity)
    pure_patterns = materialize(
        pure_patterns.filter(F.col("purity") >= config.min_confidence)
    )
    graph = materialize(edges.join(pure_patterns, ["side", "cue"]).drop("uses"))
    release(edges, patterns, pure_patterns)
    return graph


def _select_trusted_patterns(
    graph: DataFrame, known_instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    evidence = F.sum("confidence")
    support = F.count("confidence")
    precision = evidence / (
        evidence + UNKNOWN_WEIGHT * (F.count("*") - evidence) + CONFIDENCE_SMOOTHING
    )
    scored = graph.join(known_instances, "value", "left").groupBy(
        "side", "cue", "purity"
    )
    scored = scored.agg(
        (F.col("purity") * precision).alias("trust"), support.alias("support")
    )
    return scored.filter(
        (F.col("trust") >= config.min_confidence)
        & (F.col("support") >= config.min_support)
    )


def learn_identifiers(
    texts: DataFrame, mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the ``value`` and ``confidence`` of all seeds (confidence 1) and all instances bootstrapped from them.

    ``mentions`` has the ``value`` of each mention in ``texts`` and the text ``before`` and ``after`` it. An instance's
    confidence is the probability that at least one of its trusted patterns is correct (noisy-OR).
    """
    graph = _build_pattern_graph(texts, mentions, config)
    seed_instances = seeds.toDF("value").dropna().withColumn("confidence", F.lit(1.0))
    known_instances = materialize(seed_instances.distinct())
    known_count = known_instances.count()
    for _ in range(config.passes):
        trusted_patterns = materialize(
            _select_trusted_patterns(graph, known_instances, config)
        )
        confidence = 1 - F.exp(F.sum(F.log1p(-F.col("trust"))))
        inferred = (
            graph.join(trusted_patterns, ["side", "cue"])
            .groupBy("value")
            .agg(confidence.alias("confidence"))
        )
        expanded = materialize(
            seed_instances.union(inferred)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        release(known_instances, trusted_patterns)
        known_instances, known_count, previous_count = (
            expanded,
            expanded.count(),
            known_count,
        )
        if known_count == previous_count:
            break
    release(graph)
    return known_instances
