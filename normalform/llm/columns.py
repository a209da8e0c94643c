"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline_outer,
    length,
    lit,
    lower,
    md5,
    octet_length,
    struct,
    translate,
    unhex,
    when,
)

# ASCII whitespace characters used as word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    slow_path = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(slow_path)


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would collide at a trillion texts."""
    return unhex(md5(text))


def document_key() -> Column:
    """Hash `doc_id` and `text` into a key that distinguishes rows with null or duplicate IDs."""
    doc_id = null_to_empty(col("doc_id").cast("string"))
    return digest(concat(doc_id, lit(":"), null_to_empty("text")))


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `columns`."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unnest_row(nested_df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct created by `nest_row`, adding or replacing the given `columns`."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return nested_df.select(row.alias("row")).select("row.*")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    Catalyst inlines projected expressions into downstream filters and lambdas, re-evaluating them
    per reference or per array element. It does not inline generator output.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(values)))
