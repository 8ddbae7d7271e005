"""Numeric expressions that safely handle NaN and infinity."""

from feedwright.functions.sql import literal


def is_finite(number: str) -> str:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above infinity. Null for null input."""
    return f"(abs({number}) < {literal(float('inf'))})"


def finite_or_null(number: str) -> str:
    """Replace non-finite values with null so that aggregates skip them."""
    return f"IF({is_finite(number)}, {number}, NULL)"


def finite_sum(number: str) -> str:
    """Sum a group's finite values, returning 0 if there are none."""
    return f"coalesce(sum({finite_or_null(number)}), 0D)"


def uniform(key: str, seed: int) -> str:
    """Return a deterministic pseudorandom number in [0, 1) by hashing ``key`` and ``seed``.

    Unlike ``rand``, a row's value is stable across repartitioning and task retries.
    """
    return f"(shiftrightunsigned(xxhash64({int(seed)}L, {key}), 11) / {2**53}D)"
