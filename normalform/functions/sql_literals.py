"""Format column values as SQL literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, isnan, lit, replace, when
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, NumericType


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Format `value` as a standard SQL literal. The result is never null.

    Numbers and booleans are unquoted, and null and NaN become NULL. Everything else, including
    infinities, is single-quoted. Only embedded single quotes are escaped, by doubling them.
    """
    text = value.cast("string")
    if isinstance(data_type, (DoubleType, FloatType)):
        literal = when(F.abs(value) == float("inf"), _quote_string(text)).when(
            ~isnan(value), text
        )
    elif isinstance(data_type, (NumericType, BooleanType)):
        literal = text
    else:
        literal = _quote_string(text)
    return coalesce(literal, lit("NULL"))


def _quote_string(text: Column) -> Column:
    quote = lit("'")
    return concat(quote, replace(text, quote, lit("''")), quote)
