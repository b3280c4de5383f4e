"""Classifier that predicts whether two similar business names refer to the same place.

Training labels come from how each pair was generated, not from the names themselves:

- Positive: two records with similar names at the same address; or a name paired with a copy that has a typo in a long
  word, a missing space, or an added digit.
- Negative: names of records in different postal codes; or a name paired with a copy that has another business's first
  word, a different street or branch number, or a different short leading word.
"""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetape.functions import draws
from tastetape.functions.text import WORD_PATTERN, matches
from tastetape.learning.linear import fit_logistic, positive_probability
from tastetape.operators.ranking import with_running_totals_and_lags
from tastetape.plans.workspace import materialize

MAX_SAMPLED_RECORDS = 20_000
# Words that do not distinguish one business from another.
NAME_STOPWORDS = ("co", "inc", "llc", "ltd", "the")


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add ``features`` computed from ``name_a`` and ``name_b`` after removing their common words."""

    def extract_tokens(name_col: str) -> Column:
        return F.array_except(
            matches(F.regexp_replace(name_col, "['’]", ""), WORD_PATTERN),
            F.lit(list(NAME_STOPWORDS)),
        )

    tokenised = pairs.withColumns(
        {"words_a": extract_tokens("name_a"), "words_b": extract_tokens("name_b")}
    )
    diff_cols = {
        f"rest_{a}": F.array_join(F.array_except(f"words_{a}", f"words_{b}"), "")
        for a, b in ("ab", "ba")
    }
    lengths = [F.length(col) for col in diff_cols]
    digits = [F.regexp_replace(col, "[^0-9]", "") for col in diff_cols]
    max_length = F.greatest(*lengths)
    both_nonempty = F.least(*lengths) > 0
    edit_distance = F.when(both_nonempty, F.levenshtein(*diff_cols))
    feature_exprs = [
        F.when(both_nonempty, F.least(edit_distance, F.lit(4))),
        10 * F.try_divide(edit_distance, max_length),
        F.when(~both_nonempty, max_length),
        ((digits[0] != "") & (digits[1] != "") & (digits[0] != digits[1])).cast("int"),
    ]
    features = array_to_vector(
        F.array(*[F.zeroifnull(value).cast("double") for value in feature_exprs])
    )
    return tokenised.withColumns(diff_cols).select(
        *pairs.columns, features.alias("features")
    )


def _same_address_pairs(records: DataFrame, candidates: DataFrame) -> DataFrame:
    addresses = records.select(
        "postal_code", "name", F.lower(F.trim("address")).alias("site")
    )
    addresses = addresses.filter("site != ''").distinct()
    with_address = candidates.join(
        addresses.withColumnRenamed("name", "name_a"), ["postal_code", "name_a"]
    )
    matched = with_address.join(
        addresses.withColumnRenamed("name", "name_b"),
        ["postal_code", "name_b", "site"],
        "left_semi",
    )
    return matched.select("name_a", "name_b", F.lit(1).alias("label")).distinct()


def _sample_training_pairs(records: DataFrame, max_records: int) -> DataFrame:
    """Pair each sampled name with a name from another postal code and with perturbed copies of itself."""
    order_by = [draws.uniform("pair sample", "business_id"), "business_id"]
    lag_cols = {"other_name": F.col("name"), "other_code": F.col("postal_code")}
    sample = with_running_totals_and_lags(
        materialize(records.orderBy(*order_by).limit(max_records)),
        [],
        order_by,
        previous=lag_cols,
    )
    name = F.col("name")
    postal_code_differs = F.col("other_code") != F.col("postal_code")

    def random_choice(choices: list[str], salt: str) -> Column:
        return F.get(
            F.lit(list(choices)), draws.random_int(len(choices), salt, "business_id")
        )

    def make_pair(label: int, variant: Column, original: Column = name) -> Column:
        return F.struct(
            original.alias("name_a"),
            variant.alias("name_b"),
            F.lit(label).alias("label"),
        )

    def add_prefix(prefix: Column | str) -> Column:
        return F.concat(F.lit(prefix), F.lit(" "), name)

    pairs = [
        make_pair(
            1,
            F.regexp_replace(
                name,
                r"\A(.*?\p{L}{3})(\p{L})(?=\p{L}{2})",
                random_choice(["$1", "$1$2$2", "$1e"], "slip"),
            ),
        ),
        make_pair(1, F.regexp_replace(name, r"\A([^ ]+) ", "$1")),
        make_pair(1, add_prefix(random_choice(["1", "2", "3"], "digit"))),
        make_pair(0, F.when(postal_code_differs, F.col("other_name"))),
        make_pair(
            0,
            F.concat(
                F.substring_index("other_name", " ", 1),
                F.regexp_replace(name, r"\A[^ ]+", ""),
            ),
        ),
        make_pair(
            0, F.concat(F.substring_index("other_name", " ", 1), F.lit(" "), name)
        ),
        make_pair(
            0, add_prefix(random_choice(["7", "13", "112"], "number")), add_prefix("12")
        ),
        make_pair(
            0,
            add_prefix(random_choice(["bens", "dons", "sams"], "short word")),
            add_prefix("dans"),
        ),
    ]
    return sample.select(F.inline(F.array(*pairs))).filter("name_a != name_b")


def fit_pair_classifier(
    records: DataFrame, candidates: DataFrame, max_records: int = MAX_SAMPLED_RECORDS
) -> LogisticRegressionModel:
    """Train on ``candidates`` that share an address and on synthetic pairs from up to ``max_records`` records."""
    training_pairs = _sample_training_pairs(records, max_records).union(
        _same_address_pairs(records, candidates)
    )
    return fit_logistic(
        materialize(_with_features(training_pairs).select("label", "features"))
    )


def score_pairs(pairs: DataFrame, classifier: LogisticRegressionModel) -> DataFrame:
    """Add ``score``, the probability that ``name_a`` and ``name_b`` refer to the same place."""
    return classifier.transform(_with_features(pairs)).select(
        *pairs.columns, positive_probability().alias("score")
    )
