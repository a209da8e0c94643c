"""Edge-case tests for column expressions."""

import math
import random
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from normalform.functions import dates, names, numbers, text
from normalform.functions.csv_syntax import null_if_missing
from normalform.functions.sql_literals import sql_literal
from tests import made_up
from tests import plain_python as plain


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame(list(zip(values)), f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_strip_removes_exactly_unicode_whitespace(apply):
    assert set(text.WHITESPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )
    padded = [f"{space}a b{space}" for space in text.WHITESPACE + "\u200b\ufeffà"]
    assert apply(text.strip, padded) == [value.strip() for value in padded]


def test_split_list_splits_only_on_exact_delimiter(apply):
    cases = {
        "a, b,c": ["a", "b,c"],
        ", a, ": ["", "a", ""],
        "": [""],
        "N/A": None,
        None: None,
    }
    assert apply(text.split_list, cases) == list(cases.values())
    assert apply(lambda col: text.split_list(col, "|"), ["a|b"]) == [["a", "b"]]


def test_fold_spelling_normalizes_case_accents_and_whitespace(apply):
    values = [*made_up.NAMES, "ǆ", "한", "İı"]
    assert apply(text.fold_spelling, [*values, None]) == [
        *map(plain.folded, values),
        None,
    ]


def test_null_tokens_require_exact_match(apply):
    assert apply(null_if_missing, ["", "NA", "#N/A N/A", "None", "-nan"]) == [None] * 5
    assert None not in apply(null_if_missing, [" NA", "none", "Null", " "])


def test_timestamp_parsing_is_strict_and_ignores_dst(apply, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert apply(dates.parse_moment, ["3/10/2024 2:30"]) == [
        datetime(2024, 3, 10, 2, 30)
    ]
    assert apply(
        lambda col: dates.format_time_of_day(dates.parse_moment(col)),
        ["3/10/2024 2:30"],
    ) == ["02:30:00"]
    invalid_values = [
        "2/29/2023 1:00",
        "1/1/0000 1:00",
        " 1/1/2024 1:00",
        "1/1/2024 1:5",
    ]
    invalid_values += ["٣/1/2024 1:00", "1/1/2024 1:00\n", "2024-01-01", ""]
    assert apply(dates.parse_moment, invalid_values) == [None] * len(invalid_values)


def test_timestamp_parsing_supports_custom_formats(apply):
    day_first = {r"(\d\d)\.(\d\d)\.(\d{4})": "$3-$2-$1"}
    parsed = apply(lambda col: dates.parse_moment(col, day_first), ["02.01.2024"])
    assert parsed == [datetime(2024, 1, 2)]


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        ([1.005], 1.01),
        ([-1.0, -1.01], -1.01),
        ([1.005, 1.005, 1.004999], 1.0),
        ([1e30, -1e30, 3.0], 1.0),
        ([math.inf, 1.0], math.inf),
        ([None], None),
    ],
)
def test_mean_is_rounded_to_cents_only_once(apply, amounts, mean):
    assert apply(numbers.double_mean_in_cents, amounts, "double") == [mean]


def test_sql_name_sanitization_matches_in_python_and_spark(apply):
    cases = {
        "Total (kg)": "total_kg",
        "Año-2": "año_2",
        "a_ b": "a__b",
        "#": "",
        "_m²_": "m²",
    }
    assert list(map(names.sql_safe_name, cases)) == list(cases.values())
    assert apply(names.sql_safe_names, cases) == list(cases.values())


def test_identifiers_are_quoted_only_where_needed():
    quoted = map(names.sql_identifier, ["año", "Date", "order", "2nd", 'a"b'])
    assert list(quoted) == ["año", "Date", '"order"', '"2nd"', '"a""b"']


@pytest.mark.parametrize(
    ("data_type", "literals"),
    [
        (
            "string",
            {"O'Hara": "'O''Hara'", "a\\\n": "'a\\\n'", "nan": "'nan'", None: "NULL"},
        ),
        ("bigint", {-5: "-5", None: "NULL"}),
        ("double", {80.0: "80.0", math.nan: "NULL", -math.inf: "'-Infinity'"}),
        ("decimal(10,2)", {Decimal("2.5"): "2.50"}),
        ("boolean", {True: "true"}),
        ("date", {date(2010, 12, 1): "'2010-12-01'"}),
    ],
)
def test_sql_literal_formats_each_data_type(spark, apply, data_type, literals):
    [field] = spark.createDataFrame([], f"value {data_type}").schema
    formatted = apply(lambda col: sql_literal(col, field.dataType), literals, data_type)
    assert formatted == list(literals.values())


def test_double_literals_use_shortest_representation(spark, apply):
    rng = random.Random(1)
    values = [
        round(10 ** rng.uniform(-2.9, 6.9), rng.randint(3, 17)) for _ in range(20_000)
    ]
    [field] = spark.createDataFrame([], "value double").schema
    formatted = apply(lambda col: sql_literal(col, field.dataType), values, "double")
    assert formatted == list(map(repr, values))
