"""Deterministic random sampling based on a hash of the seed and row key.

Unlike ``rand()``, results are stable across task retries and changes in input partitioning.
Different seeds produce independent samples.
"""

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastetape.plans.bounds import nested_literal


def uniform(seed: str, *key: Column | str) -> Column:
    """Sample a double uniformly from [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / float(2**53)


def random_int(limit: int | Column, seed: str, *key: Column | str) -> Column:
    """Sample an integer uniformly from [0, ``limit``)."""
    return F.floor(uniform(seed, *key) * limit).cast("int")


def choice(weights: Mapping[str, float], seed: str, *key: Column | str) -> Column:
    """Sample a name from ``weights`` with probability proportional to its weight."""
    draw = uniform(seed, *key) * sum(weights.values())
    thresholds = itertools.accumulate(weights.values())
    cases = [
        F.when(draw < threshold, name) for name, threshold in zip(weights, thresholds)
    ]
    return F.coalesce(*cases, F.lit(list(weights)[-1]))


def bootstrap_copies(seed: str, *key: Column | str) -> Column:
    """Sample a row's bootstrap count from Poisson(1) by inverse CDF lookup."""
    pmf = [math.exp(-1) / math.factorial(count) for count in range(20)]
    cdf = nested_literal(list(itertools.accumulate(pmf)), "array<double>")
    draw = uniform(seed, *key)
    return (F.array_position(F.sort_array(F.array_append(cdf, draw)), draw) - 1).cast(
        "int"
    )


def poisson(mean: Column, seed: str, *key: Column | str) -> Column:
    """Sample a row's count in a weighted bootstrap from Poisson(``mean``).

    Uses inverse transform sampling, tracking the probability mass in log space to avoid underflow for large means.
    """

    def make_state(remaining: Column, log_mass: Column, count: Column) -> Column:
        return F.struct(
            remaining.alias("left"), log_mass.alias("log_mass"), count.alias("count")
        )

    def update_state(acc: Column, k: Column) -> Column:
        remaining = acc["left"] - F.exp(acc["log_mass"])
        count = F.when(remaining >= 0, k).otherwise(acc["count"])
        return make_state(remaining, acc["log_mass"] + F.log(mean / k), count)

    candidate_counts = F.sequence(
        F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 9).cast("int")
    )
    return F.aggregate(
        candidate_counts, make_state(uniform(seed, *key), -mean, F.lit(0)), update_state
    )["count"]
