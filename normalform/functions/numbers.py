"""Numeric string parsing, type inference, and means that are independent of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    isnan,
    lit,
    nullif,
    substring_index,
    when,
    zeroifnull,
)

# Strings that parse as each type. Eighteen digits always fit in a 64-bit integer.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z"
BOOLEAN_STRINGS = ("True", "TRUE", "true", "False", "FALSE", "false")

_INTEGER, _FRACTION, _BOOLEAN, _OTHER = 1, 2, 4, 8


def infer_type_flag(text: Column) -> Column:
    """Return a bit flag for the narrowest type of `text`, or 0 for null. Combine with `bit_or`."""
    return (
        when(text.isNull(), 0)
        .when(
            text.rlike(NUMBER_PATTERN),
            when(text.contains("."), _FRACTION).otherwise(_INTEGER),
        )
        .when(text.isin(*BOOLEAN_STRINGS), _BOOLEAN)
        .otherwise(_OTHER)
    )


def resolve_type_flags(flags: Column) -> Column:
    """Return the narrowest Spark type for the combined `flags`, or double if none are set."""
    return (
        when(flags == _INTEGER, "long")
        .when(flags <= (_INTEGER | _FRACTION), "double")
        .when(flags == _BOOLEAN, "boolean")
        .otherwise("string")
    )


def integer_part(number_text: Column) -> Column:
    """Truncate a numeric string to a long with no intermediate rounding: '7.9' -> 7."""
    return substring_index(number_text, ".", 1).try_cast("long")


def nan_to_null(number: Column) -> Column:
    return when(~isnan(number), number)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def decimal_mean_in_cents(amount: Column, adjustment: Column | None = None) -> Column:
    """Compute a group's exact decimal mean, rounded half away from zero to two places.

    Decimal division also rounds, and double rounding can be off by a cent. To avoid this, the total
    is first truncated so that the quotient has at most three decimal places. `adjustment` is added
    to the total without affecting the count.
    """
    total = F.sum(amount)
    count = nullif(F.count(amount), lit(0))
    if adjustment is not None:
        total += zeroifnull(F.sum(adjustment))
    truncation_step = count * lit("0.001").cast("decimal(3,3)")
    return F.round((total - total % truncation_step) / count, 2)


def double_mean_in_cents(amount: Column) -> Column:
    """Compute `decimal_mean_in_cents` over doubles cast to six decimal places, returning a double.

    Falls back to an approximate mean if any amount is infinite or too large for a decimal.
    """
    is_too_large = F.abs(amount) >= 1e21
    approx_mean = avg(when(is_too_large, amount).otherwise(amount * 0))
    exact = when(is_too_large, 0).otherwise(amount).cast("decimal(28,6)")
    return when(approx_mean != 0, approx_mean).otherwise(
        decimal_mean_in_cents(exact).cast("double")
    )
