"""Two parsers for abbreviated counts such as ``25k``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    floor,
    lit,
    replace,
    right,
    substring_index,
    when,
)

# The number of zeros that each suffix represents. Suffixes are case-sensitive.
SUFFIX_ZEROS = {"k": 3, "M": 6, "B": 9}

_SIGNED_DECIMAL = r"\A\s*[+-]?[0-9]*(\.[0-9]*)?\z"
_ABBREVIATED_COUNT = r"\A[0-9]{1,18}(\.[0-9]{1,9})?[kMB]?\z"

CountParser = Callable[[Column], Column]


def standard_count(text: Column) -> Column:
    """Parse a 32-bit count using the original semantics of the serving and speed tables.

    Every occurrence of the suffix is expanded to zeros and the fraction is truncated. This is
    correct for ``25k`` but lossy elsewhere: ``1.5k`` gives 1, and ``532`` and ``3B`` give null.
    """
    expanded = replace(
        text, right(text, lit(1)), _map_suffix(text, lambda zeros: "0" * zeros)
    )
    integer_part = substring_index(expanded, ".", 1)
    zero_if_no_digits = when(~integer_part.rlike("[0-9]"), 0)
    return when(
        expanded.rlike(_SIGNED_DECIMAL),
        coalesce(integer_part.try_cast("int"), zero_if_no_digits),
    )


def true_count(text: Column) -> Column:
    """Parse a count such as ``532``, ``1.5k`` or ``3B`` to its actual 64-bit value, rounded down.

    Returns null on overflow, or unless the input is digits with an optional fraction and suffix.
    """
    number = btrim(text, lit("".join(SUFFIX_ZEROS))).try_cast("decimal(27, 9)")
    multiplier = coalesce(_map_suffix(text, lambda zeros: 10**zeros), lit(1))
    return when(
        text.rlike(_ABBREVIATED_COUNT), floor(number * multiplier).try_cast("bigint")
    )


def _map_suffix(text: Column, value_fn: Callable[[int], str | int]) -> Column:
    """Apply ``value_fn`` to the suffix's number of zeros, or return null if there is no suffix."""
    return coalesce(
        *(
            when(text.endswith(suffix), value_fn(zeros))
            for suffix, zeros in SUFFIX_ZEROS.items()
        )
    )
