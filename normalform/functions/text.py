"""String helpers for placeholders, whitespace, delimited lists and text normalization."""

import re
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    upper,
    when,
)

NOT_AVAILABLE = "N/A"
LIST_SEPARATOR = ", "

# All Unicode whitespace characters; Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_present(text: Column) -> Column:
    """Check that `text` is neither null nor the N/A placeholder. Empty strings count as present."""
    return text.isNotNull() & (text != NOT_AVAILABLE)


def is_present_and_nonempty(text: Column) -> Column:
    """Check that `text` is present and non-empty, and therefore usable as a name."""
    return is_present(text) & (text != "")


def split_list(cell: Column, separator: str = LIST_SEPARATOR) -> Column:
    """Split a delimited cell without trimming or dropping empty items. Null and N/A return null."""
    text = cell.cast("string")
    return when(is_present(text), split(text, re.escape(separator)))


def words(text: Column) -> Column:
    """Tokenize `text` into runs of Unicode letters, numbers and underscores."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}_]+"), 0)


def fold_spelling(text: Column) -> Column:
    """Normalize `text` by stripping accents, uppercasing and collapsing whitespace."""

    # Spark has no Unicode decomposition. The UDF is nested so that it is pickled by value.
    @arrow_udf("string")
    def unaccent_upper(values: pa.Array) -> pa.Array:
        def normalize(value: str) -> str:
            decomposed = unicodedata.normalize("NFD", value)
            return "".join(
                c for c in decomposed if unicodedata.category(c) != "Mn"
            ).upper()

        normalized = pa.array(
            map(normalize, values.drop_null().to_pylist()), values.type
        )
        return pc.replace_with_mask(values, values.is_valid(), normalized)

    # Send only non-ASCII text to the Python UDF; the rest stays in the JVM.
    non_ascii = when(octet_length(text) > length(text), text)
    uppercased = coalesce(unaccent_upper(non_ascii), upper(text))
    return regexp_replace(uppercased, f"[{WHITESPACE}]+", " ")
