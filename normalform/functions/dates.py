"""Strict date and time parsing, independent of the session time zone."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    regexp_replace,
    substring_index,
    try_to_date,
    when,
)

_YEAR = r"(?!0000)\d{4}"

# Maps each date format token to its capture group name and digit pattern.
_FORMAT_TOKENS = {
    "yyyy": ("year", _YEAR),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "d": ("day", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "mm": ("minute", r"\d\d"),
    "ss": ("second", r"\d\d"),
}

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


def build_iso_rewrites(*formats: str) -> dict[str, str]:
    """Per format, such as M/d/yyyy H:mm, a pattern and the replacement that gives ISO order."""
    rewrites = {}
    for date_format in formats:
        pattern = ""
        groups = dict.fromkeys(["hour", "minute", "second"], "0")
        for token in re.findall(f"{'|'.join(_FORMAT_TOKENS)}|.", date_format):
            if token in _FORMAT_TOKENS:
                name, digits = _FORMAT_TOKENS[token]
                pattern, groups[name] = f"{pattern}(?<{name}>{digits})", f"${{{name}}}"
            else:
                pattern += re.escape(token)
        if not groups.keys() >= {"year", "month", "day"}:
            raise ValueError(f"the date format {date_format} lacks yyyy, M or d")
        rewrites[pattern] = "{year}-{month}-{day} {hour}:{minute}:{second}".format(
            **groups
        )
    return rewrites


TIMESTAMP_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")
TIMESTAMP_REWRITES = build_iso_rewrites(*TIMESTAMP_FORMATS)


def parse_moment(
    text: Column, spellings: Mapping[str, str] = TIMESTAMP_REWRITES
) -> Column:
    """Parse `text` as timestamp_ntz; null if it is invalid or matches no format in `spellings`."""
    # Text in any other format matches the second alternative and is replaced by empty groups.
    iso_candidates = [
        regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.+)", replacement)
        for pattern, replacement in spellings.items()
    ]
    return coalesce(
        *(candidate.try_cast("timestamp_ntz") for candidate in iso_candidates)
    )


def day_of(timestamp: Column) -> Column:
    return timestamp.cast("date")


def format_time_of_day(timestamp: Column) -> Column:
    """Format the time of day as HH:mm:ss, with fractional seconds if present."""
    return substring_index(timestamp.cast("string"), " ", -1)


def parse_long_date(text: Column) -> Column:
    """Parse a date like 'May 1, 2020', returning null for other formats and invalid dates."""
    well_formed = text.rlike(rf"\A(?:{_MONTHS}) \d\d?, {_YEAR}\z")
    return when(well_formed, try_to_date(text, "MMMM d, yyyy"))
