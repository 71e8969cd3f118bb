"""Exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_RATIO_PRECISION = 16


def ratio(
    numerator: str, denominator: str, precision: int, scale: int, factor: int = 1
) -> Column:
    """Return `factor * numerator / denominator` as decimal(precision, scale), rounded half away from zero.

    The operands are SQL expressions of integer or decimal type. Returns null on null input, division by
    zero or overflow. Decimal division followed by a cast would round twice, so the quotient is instead
    truncated one digit past the scale, which keeps the final rounding exact.
    """
    if precision > MAX_RATIO_PRECISION:
        raise ValueError(f"A ratio holds at most {MAX_RATIO_PRECISION} digits")
    estimate = f"try_divide(double({numerator}) * {factor}, double({denominator}))"
    truncated = f"({numerator}) * {factor * 10 ** (scale + 1)}BD div ({denominator})"
    rescale_factor = f"0.{'0' * scale}1BD"
    return expr(
        f"CASE WHEN abs({estimate}) < 1e{precision - scale + 1} "
        f"THEN try_cast(({truncated}) * {rescale_factor} AS decimal({precision},{scale})) END"
    )


def percentage(part: str, whole: str) -> Column:
    """Return `100 * part / whole` as decimal(5,2), the warehouse's percentage type."""
    return ratio(part, whole, 5, 2, factor=100)


def ratio_of_sums(
    numerator: str, denominator: str, precision: int, scale: int, factor: int = 1
) -> Column:
    """Return an aggregate expression for the `ratio` of two sums, over rows where both values are non-null."""
    not_null_filter = (
        f"FILTER (WHERE {numerator} IS NOT NULL AND {denominator} IS NOT NULL)"
    )
    return ratio(
        f"sum({numerator}) {not_null_filter}",
        f"sum({denominator}) {not_null_filter}",
        precision,
        scale,
        factor,
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]
