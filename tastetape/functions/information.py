"""Entropy, information gain and related measures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastetape.functions import vectors

LN2 = math.log(2)
_SERIES_TERMS = 55
_NEWTON_STEPS = 7


def xlogx(value: Column) -> Column:
    """Compute ``value * ln(value)``, defined as 0 when ``value`` is 0."""
    return F.when(value > 0, value * F.log(value)).otherwise(0.0)


def _total_entropy(counts: Column | str) -> Column:
    """Compute the entropy of an array of counts in nats, multiplied by the total count."""
    xlogx_of_total = F.aggregate(
        counts, F.lit(0.0), lambda acc, count: acc + count, xlogx
    )
    return xlogx_of_total - F.aggregate(
        counts, F.lit(0.0), lambda acc, count: acc + xlogx(count)
    )


def entropy_bits(counts: Column | str) -> Column:
    """Compute the entropy, in bits, of the distribution given by an array of counts."""
    return F.try_divide(_total_entropy(counts), vectors.total(counts) * LN2)


def information_gain(child_counts: Column | str, parent_counts: Column | str) -> Column:
    """Compute a binary split's information gain in bits from the class counts of one child and its parent."""
    split_entropy = _total_entropy(child_counts) + _total_entropy(
        vectors.subtract(parent_counts, child_counts)
    )
    gain = F.try_divide(
        _total_entropy(parent_counts) - split_entropy,
        vectors.total(parent_counts) * LN2,
    )
    return F.greatest(gain, F.lit(0.0))


def kl_term(p: Column, q: Column) -> Column:
    """Compute one outcome's contribution, in nats, to the Kullback-Leibler divergence of ``p`` from ``q``."""
    return (
        F.when(p <= 0, 0.0)
        .when(q <= 0, math.inf)
        .otherwise(p * F.log(F.try_divide(p, q)))
    )


def js_term(p: Column, q: Column) -> Column:
    """Compute one outcome's contribution, in nats, to the Jensen-Shannon divergence."""
    mixture = (p + q) / 2
    return (kl_term(p, mixture) + kl_term(q, mixture)) / 2


def normal_quantile(probability: Column) -> Column:
    """Compute the inverse standard normal CDF, accurate to at least ten digits from 1e-6 to 1 - 1e-6.

    Refines Polya's approximation with Newton's method on the power series of the CDF.
    """
    centered = probability - 0.5
    initial_guess = F.signum(centered) * F.sqrt(
        -math.pi / 2 * F.log1p(-4 * centered * centered)
    )

    def newton_step(x: Column, _: Column) -> Column:
        divisors = F.sequence(F.lit(2 * _SERIES_TERMS + 1), F.lit(3), F.lit(-2))
        series = x * F.aggregate(
            divisors, F.lit(1.0), lambda acc, divisor: 1 + acc * x * x / divisor
        )
        return x - series + centered * math.sqrt(2 * math.pi) * F.exp(x * x / 2)

    return F.aggregate(
        F.array_repeat(F.lit(0), _NEWTON_STEPS), initial_guess, newton_step
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def harmonic_mean(left: Column, right: Column) -> Column:
    """Compute the harmonic mean, returning 0 if both inputs are 0 and null if either is null."""
    return F.when(left + right == 0, 0.0).otherwise(
        F.try_divide(2 * left * right, left + right)
    )
