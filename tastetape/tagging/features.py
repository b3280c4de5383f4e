"""Token shape and context features for sequence taggers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tastetape.functions.text import char_ngrams
from tastetape.operators.lexicon import Lexicon
from tastetape.registry import job
from tastetape.sources.tables import read_table
from tastetape.tagging.markup import OUTSIDE_TAG, build_token_table

AFFIX_LENGTH = 3
BEFORE_START, AFTER_END = "<START>", "<END>"
# Regexes matched against the whole token, keyed by feature name.
TOKEN_PATTERNS = {
    "capitalised": r"\p{Lu}.*",
    "all_capitals": r"\p{Lu}+",
    "has_digit": r".*[0-9].*",
    "punctuation": r"\p{P}+",
}
# Offsets relative to the current token; each group defines one conjunction feature.
CONTEXT_OFFSETS = ((-2, -1), (-1, 0), (0, 1), (1, 2))


def _passage_window() -> WindowSpec:
    return Window.partitionBy("passage_id").orderBy("token_no")


def word_shape(token: Column | str) -> Column:
    """Return the token's word shape, e.g. 'Aa' for 'Vusk' and '0.0' for '3.50'."""
    for pattern, replacement in (
        (r"\p{Lu}+", "A"),
        (r"\p{Ll}+", "a"),
        (r"\p{N}+", "0"),
    ):
        token = F.regexp_replace(token, pattern, replacement)
    return token


def value_at_offset(value: Column | str, offset: int) -> Column:
    """Return the string ``value`` at a relative token ``offset``, or a start/end marker outside the passage."""
    return F.lead(value, offset, BEFORE_START if offset < 0 else AFTER_END).over(
        _passage_window()
    )


def offset_conjunction(value: Column | str, offsets: Sequence[int]) -> Column:
    """Concatenate the values at the given offsets into a single feature."""
    return F.concat_ws("_&_", *[value_at_offset(value, offset) for offset in offsets])


def value_at_first_mention(column: str) -> Column:
    """Return the value of ``column`` at the token's first occurrence in the passage."""
    return F.min_by(column, "token_no").over(Window.partitionBy("passage_id", "token"))


def with_token_features(
    tokens: DataFrame, include_current_label: bool = False
) -> DataFrame:
    """Add shape, context, first-mention and last-label features; the last label can include the current token's."""
    token = F.col("token")
    has_affixes = F.length(token) > AFFIX_LENGTH
    label_window = _passage_window().rowsBetween(
        Window.unboundedPreceding, 0 if include_current_label else -1
    )
    last_label = F.last(F.nullif("label", F.lit(OUTSIDE_TAG)), ignorenulls=True).over(
        label_window
    )
    return tokens.withColumns(
        {
            "prefix": F.when(has_affixes, F.left(token, F.lit(AFFIX_LENGTH))),
            "suffix": F.when(has_affixes, F.right(token, F.lit(AFFIX_LENGTH))),
            "is_capitalised": token.rlike(r"\A\p{Lu}"),
            "digit_count": F.regexp_count(token, F.lit("[0-9]")),
            "context": offset_conjunction(token, (-1, 1)),
            "first_mention_no": value_at_first_mention("token_no"),
            "last_label": F.coalesce(last_label, F.lit(OUTSIDE_TAG)),
        }
    )


def with_named_features(
    tokens: DataFrame,
    offsets: Sequence[Sequence[int]] = CONTEXT_OFFSETS,
    window_size: int = 3,
    ngram_size: int = 3,
) -> DataFrame:
    """Add ``features``, a sorted array of each token's active feature names, for use in sparse models.

    Features include matched patterns, character n-grams, word conjunctions at ``offsets``, words within
    ``window_size`` tokens on either side and, for a repeated capitalised token, the context of its first mention.
    """

    def encode(prefix: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{prefix}="), value)

    left = _passage_window().rowsBetween(-window_size, -1)
    right = _passage_window().rowsBetween(1, window_size)
    conjunctions = [
        encode("@" + ",".join(map(str, group)), offset_conjunction("word", group))
        for group in offsets
    ]
    enriched = tokens.withColumn("word", F.lower("token")).withColumns(
        {
            "nearby": F.concat(
                F.collect_list("word").over(left), F.collect_list("word").over(right)
            ),
            "conjunctions": F.array(*conjunctions),
            "context": offset_conjunction("word", (-1, 1)),
        }
    )
    token = F.col("token")
    is_repeated_name = token.rlike(r"\A\p{Lu}") & (
        value_at_first_mention("token_no") < F.col("token_no")
    )
    features = F.concat(
        F.array(
            *[
                F.when(token.rlike(rf"(?s)\A(?:{pattern})\z"), name)
                for name, pattern in TOKEN_PATTERNS.items()
            ]
        ),
        F.transform(
            char_ngrams("word", ngram_size), lambda ngram: encode("gram", ngram)
        ),
        "conjunctions",
        F.transform("nearby", lambda word: encode("near", word)),
        F.array(
            F.when(
                is_repeated_name,
                encode("first_mention", value_at_first_mention("context")),
            )
        ),
    )
    distinct_features = F.array_distinct(F.array_compact(features))
    return enriched.select(
        *tokens.columns, F.sort_array(distinct_features).alias("features")
    )


@job
def token_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each token's shape and context features and join its pretrained embedding, if available."""
    tokens = with_named_features(
        build_token_table(read_table(spark, data_dir, "tagged_passages")).drop("label")
    )
    embeddings = Lexicon.read(spark, data_dir).embeddings()
    return tokens.join(embeddings, F.lower("token") == F.col("word"), "left").drop(
        "word"
    )
