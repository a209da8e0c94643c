"""Validate CSV files against a declared layout and separate valid records from bad ones."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    array_sort,
    bit_or,
    col,
    concat,
    get,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from normalform.execution import materialize, materialize_all
from normalform.functions.constants import typed_literal
from normalform.functions.names import backticked, column
from normalform.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    infer_type_flag,
    resolve_type_flags,
    integer_part,
)
from normalform.sources.csv_files import CsvFiles, cell_at, has_extra_fields

# Sort key column for the records of a delivery: a struct of file_id and record_no.
RECORD_ORDER = "_record"

# Type for fields that are validated as numbers but kept as strings to avoid precision loss.
EXACT_NUMBER = "number text"

INFERRED_TYPES = ("long", "double", "boolean")


@dataclass(frozen=True)
class Field:
    """A mapping from the CSV column `header` to the output column `name`.

    Non-string types require numeric values, or integers if `integer_text` is set. Casting to
    bigint truncates the fractional part.
    """

    header: str
    name: str
    data_type: str = "string"
    integer_text: bool = False
    required: bool = True

    @property
    def is_number(self) -> bool:
        return self.data_type != "string"

    def as_number(self) -> Column:
        text = column(self.name)
        if self.data_type == EXACT_NUMBER:
            return text
        return (
            integer_part(text)
            if self.data_type == "bigint"
            else text.try_cast(self.data_type)
        )


@dataclass(frozen=True)
class Layout:
    """The expected schema of a dataset's files. Any column order and extra columns are allowed."""

    dataset: str
    fields: Sequence[Field]

    def with_type(self, name: str, data_type: str) -> "Layout":
        """Return a copy of the layout that reads the column `name` as `data_type`."""
        fields = [
            replace(f, data_type=data_type) if f.name == name else f
            for f in self.fields
        ]
        return replace(self, fields=fields)


@dataclass(frozen=True)
class Delivery:
    """The result of reading and validating one dataset's files.

    `files` flags which files are usable. `good` holds the typed records, with the sort key `order`
    as the first column. `bad` holds the rejected records with their raw fields and rejection
    reason. Values of any `repeating` headers form an array in the last column of `good`.
    """

    files: DataFrame
    good: DataFrame
    bad: DataFrame
    order: str = RECORD_ORDER
    repeating: Sequence[str] = ()

    @property
    def reports(self) -> dict[str, DataFrame]:
        """Reports of unusable files and bad records for the data provider to fix."""
        unusable = self.files.where(~col("usable")).drop("usable")
        return {"unusable_files": unusable, "bad_records": self.bad}


def layout_headers(layouts: Sequence[Layout]) -> Column:
    """Return the headers declared for each file's dataset, in layout order."""
    return _select_dataset_headers(layouts, lambda field: True)


def missing_columns(layouts: Sequence[Layout]) -> Column:
    """Return the sorted required columns missing from a header, or null for an unknown dataset."""
    required = _select_dataset_headers(layouts, lambda field: field.required)
    return array_sort(array_except(required, col("header")))


def is_usable(layouts: Sequence[Layout]) -> Column:
    return array_size(missing_columns(layouts)).eqNullSafe(0)


def validate_records(files: CsvFiles, layouts: Sequence[Layout]) -> DataFrame:
    """Validate the records of usable files, adding `texts` in layout order and a `problem` struct.

    `problem` is null unless a record has an unclosed quote, extra fields or a malformed number.
    Missing numbers are allowed. Files of all `layouts` are validated in a single pass, and header
    positions are resolved once per record block.
    """
    numeric_headers = _select_dataset_headers(layouts, lambda field: field.is_number)
    integer_headers = _select_dataset_headers(layouts, lambda field: field.integer_text)

    def find_positions(headers: Column) -> Column:
        return transform(
            headers, lambda name: array_position("header", name).cast("int") - 1
        )

    def is_invalid_number(position: Column) -> Column:
        text = cell_at(position)
        needs_integer = array_contains("integer_positions", position)
        return ~when(needs_integer, text.rlike(INTEGER_PATTERN)).otherwise(
            text.rlike(NUMBER_PATTERN)
        )

    def build_error(
        reason: str, position: Column, fields: Column = col("fields")
    ) -> Column:
        return struct(
            lit(reason).alias("reason"),
            get("header", position).alias("column_name"),
            get("fields", position).alias("bad_value"),
            fields.alias("fields"),
        )

    records = files.where(is_usable(layouts)).records(
        positions=find_positions(layout_headers(layouts)),
        number_positions=array_sort(find_positions(numeric_headers)),
        integer_positions=find_positions(integer_headers),
    )
    invalid_position = col("culprit")
    unclosed_line = col("unclosed_line")
    no_position = lit(-1)
    return (
        records.withColumn(
            "culprit", get(F.filter("number_positions", is_invalid_number), 0)
        )
        .withColumn(
            "problem",
            when(
                unclosed_line.isNotNull(),
                build_error("unclosed_quote", no_position, array(unclosed_line)),
            )
            .when(has_extra_fields(), build_error("overlong", no_position))
            .when(
                invalid_position.isNotNull(),
                build_error("bad_number", invalid_position),
            ),
        )
        .withColumn("texts", transform("positions", cell_at))
        .drop("culprit", "number_positions", "integer_positions")
    )


def cast_records(
    validated: DataFrame, layout: Layout, *passthrough_cols: str
) -> DataFrame:
    """Cast the output of `validate_records` to the types in `layout`.

    The result has file_id, record_no, the layout's fields and `passthrough_cols`.
    """
    field_exprs = [
        f"texts[{i}] AS {backticked(field.name)}"
        for i, field in enumerate(layout.fields)
    ]
    numeric_casts = {
        field.name: field.as_number() for field in layout.fields if field.is_number
    }
    return validated.selectExpr(
        "file_id", "record_no", *field_exprs, *passthrough_cols
    ).withColumns(numeric_casts)


def bad_records(validated: DataFrame) -> DataFrame:
    """Return records rejected by `validate_records`, with their location, reason and raw fields."""
    field_count = size("problem.fields").alias("field_count")
    rejected = validated.where(col("problem").isNotNull())
    return rejected.select("file_id", "record_no", "dataset", field_count, "problem.*")


def read_delivery(files: CsvFiles, layout: Layout) -> Delivery:
    """Parse the files of the layout's dataset once and materialize the result for reuse."""
    dataset_files = files.where(col("dataset") == layout.dataset)
    parsed = cast_records(
        validate_records(dataset_files, [layout]), layout, "dataset", "problem"
    )
    headers, parsed = materialize_all(
        {"headers": dataset_files.headers, "parsed": parsed}
    ).values()
    return _build_delivery(
        layout, headers, parsed, [field.name for field in layout.fields]
    )


def read_inferred_delivery(
    files: CsvFiles,
    dataset: str,
    required: Sequence[str] = (),
    types: Sequence[str] = INFERRED_TYPES,
    repeating: str | None = None,
    ignored: str | None = None,
) -> Delivery:
    """Like `read_delivery`, but infer the schema. Files only need the `required` headers.

    The result has every column found in any usable file, named after its header and in order of
    first appearance, except those matching the `ignored` regex. Each column is cast to the
    narrowest of `types` that fits all its values, or remains a string. Columns matching the
    `repeating` regex are combined into one array of a common type, so any number is supported.
    """
    dataset_files = files.where(col("dataset") == dataset).with_stored_headers()
    required_layout = Layout(dataset, [Field(header, header) for header in required])
    headers = (
        _discover_headers(dataset_files.where(is_usable([required_layout]))) or required
    )
    headers = [
        header for header in headers if not (ignored and re.search(ignored, header))
    ]
    scalar_headers = [
        header for header in headers if not (repeating and re.search(repeating, header))
    ]
    array_headers = [
        header for header in headers if repeating and re.search(repeating, header)
    ]

    # Headers can contain arbitrary text, so use positional column names until the final projection.
    fields = [
        Field(h, f"_{i}", required=h in required)
        for i, h in enumerate(scalar_headers + array_headers)
    ]
    column_names = [f"_{position}" for position in range(len(scalar_headers) + 1)]
    validated = validate_records(dataset_files, [Layout(dataset, fields)])
    validated = validated.withColumn(
        column_names[-1], F.slice("texts", len(scalar_headers) + 1, len(array_headers))
    )
    scalar_layout = Layout(dataset, fields[: len(scalar_headers)])
    parsed = materialize(
        cast_records(validated, scalar_layout, column_names[-1], "dataset", "problem")
    )
    delivery = _build_delivery(
        required_layout, dataset_files.headers, parsed, column_names
    )

    inferred_types = [
        t if t in types else "string" for t in _infer_types(delivery.good, column_names)
    ]
    inferred_types[-1] = f"array<{inferred_types[-1]}>"
    casts = [
        f"CAST({name} AS {data_type})"
        for name, data_type in zip(column_names, inferred_types)
    ]
    order_col, array_col = (
        _make_unique_name(name, scalar_headers) for name in (RECORD_ORDER, "_group")
    )
    valid_records = delivery.good.selectExpr(RECORD_ORDER, *casts).toDF(
        order_col, *scalar_headers, array_col
    )
    valid_records = valid_records if repeating else valid_records.drop(array_col)
    return replace(
        delivery, good=valid_records, order=order_col, repeating=array_headers
    )


def _build_delivery(
    layout: Layout, headers: DataFrame, parsed: DataFrame, column_names: Sequence[str]
) -> Delivery:
    order_expr = f"struct(file_id, record_no) AS {RECORD_ORDER}"
    return Delivery(
        files=headers.select(
            "file_id",
            "file_name",
            missing_columns([layout]).alias("missing_columns"),
            is_usable([layout]).alias("usable"),
        ),
        good=parsed.where(col("problem").isNull()).selectExpr(
            order_expr, *map(backticked, column_names)
        ),
        bad=bad_records(parsed),
    )


def _make_unique_name(name: str, headers: Sequence[str]) -> str:
    existing_names = {header.lower() for header in headers}
    while name in existing_names:
        name += "_"
    return name


def _infer_types(df: DataFrame, column_names: Sequence[str]) -> list[str]:
    """Infer the narrowest type that fits each column's values. The last column must be an array."""
    *scalar_cols, array_col = column_names
    cells = df.select(
        posexplode(concat(array(*scalar_cols), array_col)).alias("position", "cell")
    )
    per_column = cells.groupBy(least("position", lit(len(scalar_cols))))
    types = dict(
        per_column.agg(
            resolve_type_flags(bit_or(infer_type_flag(col("cell"))))
        ).collect()
    )
    return [types.get(position, "double") for position in range(len(column_names))]


def _discover_headers(files: CsvFiles) -> list[str]:
    columns = files.headers.select(
        "file_id", posexplode("header").alias("position", "name")
    )
    first_seen = columns.groupBy("name").agg(
        F.min(struct("file_id", "position")).alias("seen")
    )
    return [name for name, _ in sorted(first_seen.collect(), key=lambda row: row.seen)]


def _select_dataset_headers(
    layouts: Sequence[Layout], predicate: Callable[[Field], bool]
) -> Column:
    """Return the headers of fields matching `predicate` in the layout of each file's dataset."""
    headers = {
        layout.dataset: [field.header for field in layout.fields if predicate(field)]
        for layout in layouts
    }
    return try_element_at(
        typed_literal(headers, "map<string,array<string>>"), col("dataset")
    )
