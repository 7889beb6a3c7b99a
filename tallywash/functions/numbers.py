"""Numeric expressions that stay exact for large sums and handle division by zero safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywash.functions.columns import ColumnOrName, as_column

# Wide enough for any 64-bit integer.
_INTEGRAL_DECIMAL_TYPE = "decimal(19,0)"


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def magnitude_bucket(value: ColumnOrName) -> Column:
    """Bucket an integer by sign and digit count: '+3' for 100 to 999, '-1' for -5, '0' for 0."""
    number = as_column(value)
    length = F.length(number.cast("string"))
    positive_label = F.concat(F.lit("+"), length.cast("string"))
    return F.when(number > 0, positive_label).otherwise((1 - length).cast("string"))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int, scale: int = 1
) -> Column:
    """Compute `scale * numerator / denominator` for integers, rounded half away from zero.

    Returns null if `denominator` is 0. Uses decimal division because floating-point error can
    round ties in the wrong direction.
    """
    scaled = as_column(numerator).cast(_INTEGRAL_DECIMAL_TYPE) * scale
    return F.round(
        F.try_divide(scaled, as_column(denominator).cast(_INTEGRAL_DECIMAL_TYPE)),
        places,
    ).cast("double")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, rounded to one decimal place."""
    return rounded_ratio(numerator, denominator, places=1, scale=100)


def format_currency(amount: Column, symbol: str) -> Column:
    """Format an amount in whole units with a currency symbol and thousands separators: '-$1,250'."""
    rounded = F.bround(amount)
    sign = F.when(rounded < 0, "-").otherwise("")
    return F.concat(sign, F.lit(symbol), F.format_number(F.abs(rounded), 0))
