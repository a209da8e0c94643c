"""Convert column names from file headers to SQL identifiers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_join, btrim, col, lit, lower

from normalform.functions.text import words

# Marker used in names generated for blank headers. Columns that have it are treated as junk.
UNNAMED = "Unnamed"

# Keywords that PostgreSQL does not accept as unquoted column names.
_RESERVED_WORDS = frozenset("""
    all analyse analyze and any array as asc asymmetric authorization binary both case cast
    check collate collation column concurrently constraint create cross current_catalog
    current_date current_role current_schema current_time current_timestamp current_user default
    deferrable desc distinct do else end except false fetch for foreign freeze from full grant
    group having ilike in initially inner intersect into is isnull join lateral leading left
    like limit localtime localtimestamp natural not notnull null offset on only or order outer
    overlaps placing primary references returning right select session_user similar some
    symmetric system_user table tablesample then to trailing true union unique user using
    variadic verbose when where window with
    """.split())


def sql_safe_name(name: str) -> str:
    """Lowercase the words of `name` and join them with underscores: 'Total (kg)' -> total_kg."""
    return "_".join(re.findall(r"\w+", name)).lower().strip("_")


def sql_safe_names(names: Column) -> Column:
    """Apply the `sql_safe_name` normalization to a column of names."""
    return btrim(lower(array_join(words(names), "_")), lit("_"))


def sql_identifier(name: str) -> str:
    """Format `name` as an SQL identifier, double-quoting it only when required."""
    if name.isidentifier() and name.lower() not in _RESERVED_WORDS:
        return name
    return '"' + name.replace('"', '""') + '"'


def backticked(name: str) -> str:
    """Quote `name` as a Spark identifier so that it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return col(backticked(name))
