"""Null- and NaN-safe arithmetic expressions.

A value is missing if it is null or NaN. Spark orders NaN above every other double, so an unguarded ``x > 1``
is true for NaN; with these helpers, a missing value never satisfies a comparison.
"""

INFINITY = "double('inf')"
NAN = "double('nan')"


def is_present(value: str) -> str:
    """Check that the value is neither null nor NaN."""
    return f"({value} IS NOT NULL AND NOT isnan({value}))"


def is_finite(value: str) -> str:
    """Check that the value is finite: false for NaN and infinities, null for null."""
    return f"(abs({value}) < {INFINITY})"


def nan_to_null(value: str) -> str:
    """Cast the value to double and replace NaN with null."""
    return f"nanvl(double({value}), NULL)"


def non_negative(value: str) -> str:
    """Clamp negative values to 0. Unlike ``greatest``, this returns null for missing values."""
    return f"IF({value} < 0, 0D, {nan_to_null(value)})"


def safe_divide(numerator: str, denominator: str, default: str = "NULL") -> str:
    """Divide if the denominator is positive, as sums of signed weights require; otherwise return ``default``."""
    return f"IF(({denominator}) > 0, ({numerator}) / ({denominator}), {default})"


def root(value: str) -> str:
    """Return the square root, with null instead of NaN for negative input."""
    return nan_to_null(f"sqrt({value})")


def sum_where(condition: str, value: str) -> str:
    """Sum the value over rows matching the condition, giving 0 if none match."""
    return f"sum(IF({condition}, {value}, 0))"
