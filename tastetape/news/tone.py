"""Lexicon sentiment with negation, degree, contrast and emphasis rules, based on VADER (Hutto and Gilbert, 2014)."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetape.functions.text import WORD_PATTERN, matches
from tastetape.news.sentiment import select_dated_headlines, normalise_valence
from tastetape.operators.lexicon import Lexicon
from tastetape.plans.bounds import collect_if_small, nested_literal
from tastetape.registry import job
from tastetape.sources.tables import deduplicate_articles, read_table

# Matches a word. The "t" of "isn't" keeps its apostrophe to distinguish it from the "T" of "AT&T".
TOKEN_PATTERN = rf"(?:(?<=[nN])['’](?=[tT](?!{WORD_PATTERN})))?{WORD_PATTERN}"
CONTRACTED_NOT = "'t"
MAX_MODIFIERS = 10_000

# Published valence adjustments for each rule.
NEGATION_FACTOR = -0.74
DEGREE_BOOST = 0.293
DEGREE_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
ALL_CAPS_BOOST = 0.733
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_STEP, MAX_EXCLAMATIONS = 0.292, 4


class Modifiers(NamedTuple):
    """Sentiment modifiers: negations, degree modifiers (intensifiers and dampeners) and contrastive conjunctions."""

    negations: list[str]
    degrees: dict[str, float]
    contrasts: list[str]

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Collect modifiers from a small table with ``word``, ``role`` and ``strength`` columns."""
        rows = collect_if_small(
            table.dropna(subset="word").fillna(0, "strength"), MAX_MODIFIERS
        )
        if rows is None:
            raise ValueError(f"more than {MAX_MODIFIERS} modifier words")
        negations, contrasts = (
            [row.word for row in rows if row.role == role]
            for role in ("negation", "contrast")
        )
        return cls(
            negations,
            {row.word: row.strength for row in rows if row.role == "degree"},
            contrasts,
        )


ENGLISH_MODIFIERS = Modifiers(
    negations=[
        "cannot",
        "neither",
        "never",
        "no",
        "none",
        "nor",
        "not",
        "nothing",
        "without",
    ],
    degrees=dict.fromkeys(
        ["completely", "extremely", "highly", "more", "most", "really", "so", "very"],
        DEGREE_BOOST,
    )
    | dict.fromkeys(
        [
            "almost",
            "barely",
            "hardly",
            "less",
            "partly",
            "scarcely",
            "slightly",
            "somewhat",
        ],
        -DEGREE_BOOST,
    ),
    contrasts=["but"],
)


def _modifier_effects(modifiers: Modifiers) -> dict[str, Column]:
    """Return the ``boost`` added to each token's valence magnitude and the ``factor`` that scales the result."""
    position = F.col("position")
    token = F.col("token")
    negations = nested_literal([*modifiers.negations, CONTRACTED_NOT], "array<string>")
    degrees = nested_literal(modifiers.degrees, "map<string, double>")
    boost = F.when(
        F.col("has_lower_case") & (token == F.upper(token)), ALL_CAPS_BOOST
    ).otherwise(0.0)
    factor = (
        F.when(F.col("turn") == 0, 1.0)
        .when(position < F.col("turn"), BEFORE_CONTRAST)
        .otherwise(AFTER_CONTRAST)
    )
    for distance, weight in DEGREE_BY_DISTANCE.items():
        preceding_word = F.get("words", position - distance)
        boost += F.zeroifnull(F.try_element_at(degrees, preceding_word)) * weight
        factor *= F.when(
            F.array_contains(negations, preceding_word), NEGATION_FACTOR
        ).otherwise(1.0)
    return {"boost": boost, "factor": factor}


def compute_rule_valences(
    documents: DataFrame, lexicon: Lexicon, modifiers: Modifiers = ENGLISH_MODIFIERS
) -> DataFrame:
    """Replace ``text`` with its raw summed ``valence`` and adjusted ``rule_valence``. Input rows must be distinct."""
    contrasts = nested_literal(modifiers.contrasts, "array<string>")
    keys = [name for name in documents.columns if name != "text"]
    exclamations = F.least(
        F.zeroifnull(F.regexp_count("text", F.lit("!"))), F.lit(MAX_EXCLAMATIONS)
    )
    tokens = (
        documents.withColumns(
            {
                "exclamations": exclamations,
                "has_lower_case": F.col("text").rlike(r"\p{Ll}"),
            }
        )
        .withColumn("tokens", matches("text", TOKEN_PATTERN))
        .withColumn(
            "words",
            F.transform("tokens", lambda token: F.translate(F.lower(token), "’", "'")),
        )
        .withColumn(
            "turn",
            F.zeroifnull(
                F.array_position(
                    "words", F.get(F.array_intersect("words", contrasts), 0)
                )
            ),
        )
        .select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .withColumn("word", F.ltrim(F.get("words", "position"), F.lit("'")))
        .join(lexicon.charged_words().select("word", "valence"), "word", "left")
        .withColumns(_modifier_effects(modifiers))
    )
    adjusted_valence = (
        F.col("valence") + F.signum("valence") * F.col("boost")
    ) * F.col("factor")
    sums = tokens.groupBy(*keys, "exclamations").agg(
        F.zeroifnull(F.sum("valence")).alias("valence"),
        # Round off floating-point error so that valences that cancel out get no exclamation emphasis.
        F.round(F.zeroifnull(F.sum(adjusted_valence)), 12).alias("adjusted"),
    )
    emphasis = F.signum("adjusted") * F.col("exclamations") * EXCLAMATION_STEP
    return sums.select(
        *keys, "valence", (F.col("adjusted") + emphasis).alias("rule_valence")
    )


@job
def headline_rule_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every dated headline from -1 to 1, with and without rules such as negation ('not good' is negative)."""
    headlines = deduplicate_articles(
        select_dated_headlines(read_table(spark, data_dir, "news_articles"))
    )
    modifiers = Modifiers.of(read_table(spark, data_dir, "sentiment_modifiers"))
    return compute_rule_valences(
        headlines, Lexicon.read(spark, data_dir), modifiers
    ).select(
        "article_id",
        "news_date",
        normalise_valence(F.col("valence")).alias("plain_score"),
        normalise_valence(F.col("rule_valence")).alias("rule_score"),
    )
