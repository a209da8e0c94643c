"""Helpers for exact means of numbers that exceed the precision of Spark's numeric types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    rpad,
    rtrim,
    shiftright,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

# Each number is split into a value truncated to six decimal places and its residual digits.
_DECIMALS = 6
_LEADING_TYPE = "decimal(25,7)"
_LIMB_DIGITS = 9


def truncated_value(number_text: Column) -> Column:
    """Parse a numeric string as a decimal, truncated to six decimal places."""
    return substr(
        number_text, lit(1), _decimal_point_position(number_text) + _DECIMALS
    ).cast(_LEADING_TYPE)


def residual_digits(number_text: Column) -> Column:
    """Return the digits dropped by `truncated_value`, with the number's sign, or null if all zero.

    Two numbers are equal if and only if their truncated values and residual digits both match.
    """
    digits = rtrim(
        substr(number_text, _decimal_point_position(number_text) + _DECIMALS + 1),
        lit("0"),
    )
    sign = when(number_text.startswith("-"), "-").otherwise("")
    return when(digits != "", concat(sign, digits))


def compute_carries(
    df: DataFrame, keys: Sequence[str], digits_column: str
) -> DataFrame:
    """Compute `carried`, the amount that `residual_digits` add to a key's sum of truncated values.

    Keys without residual digits are omitted. The digits are summed in fixed-width limbs with carry
    propagation. Any remainder below the sixth decimal place counts as half a unit in that place,
    which rounds the same way as the exact value.
    """
    sign = when(col(digits_column).startswith("-"), -1).otherwise(1)
    limbs = regexp_extract_all(digits_column, lit(f"[0-9]{{1,{_LIMB_DIGITS}}}"), 0)
    limb_sums = (
        df.where(col(digits_column).isNotNull())
        .select(*keys, digits_column, posexplode(limbs).alias("place", "limb"))
        .groupBy(*keys, "place")
        .agg(
            F.sum(rpad("limb", _LIMB_DIGITS, "0").cast("decimal(9,0)") * sign).alias(
                "total"
            )
        )
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("place", "total")), asc=False).alias("limbs")
        )
    )

    def propagate_carry(acc: Column, limb: Column) -> Column:
        """Return twice the carry, plus a sticky bit that is set once any remainder is nonzero."""
        total = limb.total + shiftright(acc, 1)
        remainder = pmod(total, 10**_LIMB_DIGITS)
        carry = call_function("div", total - remainder, lit(10**_LIMB_DIGITS))
        return 2 * carry + ((remainder != 0) | (acc % 2 != 0)).cast("int")

    num_half_units = aggregate("limbs", lit(0).cast("bigint"), propagate_carry)
    half_unit = lit(f"5e-{_DECIMALS + 1}").cast("decimal(7,7)")
    return limb_sums.select(
        *keys, (num_half_units * half_unit).cast(_LEADING_TYPE).alias("carried")
    )


def _decimal_point_position(number_text: Column) -> Column:
    return length(substring_index(number_text, ".", 1)) + 1
