"""CSV parsing with column expressions.

Spark's CSV reader requires the same schema and encoding for all files, and exposes neither record
numbers nor field counts. These expressions provide both and run entirely in the JVM.

Records end in LF or CRLF and empty lines are skipped. A field that starts with a double quote may
contain commas, line breaks and doubled quotes; a quote anywhere else is a literal character. All
repetition in the patterns is possessive, so matching is linear and needs no backtracking stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    format_string,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from normalform.functions.names import UNNAMED

UTF_8 = "UTF-8"
FALLBACK_ENCODING = "ISO-8859-1"

# Field values treated as null, whether quoted or not.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_TYPICAL_RECORD_BYTES = 100

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'(?s)"({_QUOTED_CONTENT})"?(.*)'
_FIELD = rf'(?:"{_QUOTED_CONTENT})?+[^,]*+'
# Plain text, a quoted part at the start of a field, a quote elsewhere, or a lone carriage return.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n])"{_QUOTED_CONTENT}"?+|"|\r(?!\n))++'


def is_utf8(content: Column) -> Column:
    return is_valid_utf8(content.cast("string"))


def decode(content: Column) -> Column:
    """Decode a whole file as UTF-8, stripping the BOM, or as Latin-1 if it is not valid UTF-8."""
    text = content.cast("string")
    return (
        when(~is_utf8(content), F.decode(content, FALLBACK_ENCODING))
        .when(text.startswith("\ufeff"), substr(text, lit(2)))
        .otherwise(text)
    )


def split_records(text: Column) -> Column:
    """Split `text` into records, dropping the line terminators."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_blocks(text: Column, block_size: int) -> Column:
    """Split `text` into blocks of exactly `block_size` records; the last may have fewer.

    Short text is returned as a single block.
    """
    pattern = rf"(?:{_RECORD}(?:\r?\n)*+){{1,{block_size}}}+"
    is_short = octet_length(text) <= block_size * _TYPICAL_RECORD_BYTES
    return when(is_short, array(text)).otherwise(
        regexp_extract_all(text, lit(pattern), 0)
    )


def first_record(text: Column) -> Column:
    """Return the first record of `text`, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def has_unclosed_quote(record: Column) -> Column:
    """Check for an unclosed quote, the only case in which `record` retains its line terminator."""
    return record.endswith("\n")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
        )
        unescaped = concat(replace(quoted, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(quoted_fields, unquote)).otherwise(
        split(record, ",")
    )


def fill_blank_headers(header: Column) -> Column:
    """Replace blank header fields with 'Unnamed: i', where i is the zero-based position."""
    return transform(
        header,
        lambda name, i: when(name == "", format_string(f"{UNNAMED}: %d", i)).otherwise(
            name
        ),
    )


def rename_duplicate_headers(header: Column) -> Column:
    """Add numeric suffixes to duplicate header fields: a, a.1, a.2 and so on."""

    def add_suffix(name: Column, position: Column) -> Column:
        repeats = position - size(array_remove(F.slice(header, 1, position), name))
        return when(repeats > 0, format_string("%s.%d", name, repeats)).otherwise(name)

    return transform(header, add_suffix)


def null_if_missing(field: Column) -> Column:
    return when(~field.isin(*MISSING_TOKENS), field)
