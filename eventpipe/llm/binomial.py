"""The exact binomial test, as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

_LARGEST_EXACT_FACTORIAL = 20


def lower_tail_p_value(successes: Column, trials: Column, rate: float) -> Column:
    """Return ``P(X <= successes)`` for ``X ~ Binomial(trials, rate)``, or 1 above the mean.

    Below the mean, the ``j``-th term before the last is at most ``exp(-j(j-1) / (2 * successes))``
    times the last term. Summing ``10 * sqrt(successes)`` terms is therefore accurate to double
    precision for any number of trials.
    """
    failures = trials - successes
    log_pmf = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(failures)
        + successes * math.log(rate)
        + failures * math.log1p(-rate)
    )
    start = greatest(successes - ceil(10 * sqrt(successes)) - 1, lit(0))
    failure_odds = (1 - rate) / rate
    cdf_to_pmf_ratio = aggregate(
        sequence(start, successes),
        lit(0.0),
        lambda acc, k: 1 + acc * failure_odds * k / (trials - k + 1),
    )
    return when(successes <= trials * rate, exp(log_pmf) * cdf_to_pmf_ratio).otherwise(
        1.0
    )


def _log_factorial(number: Column) -> Column:
    """Compute ``log(n!)`` exactly for small n, otherwise by Stirling's series to 12 decimals."""
    n = number.cast("double")
    correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = n * log(n) - n + log(2 * math.pi * n) / 2 + correction
    exact = log(factorial(number.cast("int")))
    return when(number <= _LARGEST_EXACT_FACTORIAL, exact).otherwise(stirling)
