"""Find rows that violate the constraints a database would enforce on load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from normalform.functions.constants import typed_literal
from normalform.functions.names import backticked
from normalform.schema import TableSpec

NULL_KEY = "null_key"
NULL_VALUE = "null_value"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
DUPLICATE = "repeated"


def first_violation(spec: TableSpec) -> Column:
    """Return a row's first column rule violation as a (column_name, rule) struct, or null."""
    rules, conditions = _build_column_rules(spec)
    branches = "".join(
        f" WHEN {condition} THEN {index}" for index, condition in enumerate(conditions)
    )
    return get(rules, expr(f"CASE{branches} END") if branches else 0)


def cast_to_declared_types(spec: TableSpec) -> list[Column]:
    """Cast the columns of `spec` to their declared types. Values that fail to cast become null."""
    return [col(column.name).try_cast(column.spark_type) for column in spec.columns]


def conform_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast `df` to `spec` by column name, without truncating strings.

    Each row's first violation is recorded in `problem` instead of raising an error.
    """
    return df.select(
        *cast_to_declared_types(spec), first_violation(spec).alias("problem")
    )


def row_as_json(spec: TableSpec) -> Column:
    """Serialize a row to JSON so that tables with different schemas can share one report."""
    return to_json(struct(*spec.column_names), {"ignoreNullFields": "false"})


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return (column_name, rule, row) for every column rule violation."""
    rules, conditions = _build_column_rules(spec)
    is_violated = expr(f"CAST(array({', '.join(conditions)}) AS array<boolean>)")
    violations = F.filter(rules, lambda _, index: is_violated[index])
    invalid_rows = df.where(array_contains(is_violated, True))
    return invalid_rows.select(inline(violations), row_as_json(spec).alias("row"))


def length_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute violation counts and the maximum length of each length-limited column in one pass."""
    metrics = []
    for column in spec.columns:
        if column.max_length is None:
            continue
        length = F.length(column.name)
        metrics.append(
            struct(
                lit(column.name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(length.isNull() & lit(spec.requires(column))).alias(
                    "null_violations"
                ),
                count_if(length > column.max_length).alias("length_violations"),
                F.max(length).alias("longest"),
            )
        )
    return df.agg(array(*metrics).alias("figures")).select(inline("figures"))


def key_violations(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return null or duplicate primary keys with their `problem`, `row_count` and `first_row`."""
    key_counts = df.groupBy(*key).agg(
        count("*").alias("row_count"), F.min(order_by).alias("first_row")
    )
    has_null = array_contains(array(*(col(name).isNull() for name in key)), True)
    violation = when(has_null, NULL_KEY).when(col("row_count") > 1, DUPLICATE)
    flagged = key_counts.select(
        *key, violation.alias("problem"), "row_count", "first_row"
    )
    return flagged.where(col("problem").isNotNull())


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return non-null foreign key values missing from `parent`, with their `child_rows` count.

    Child rows are aggregated before the join to avoid skew from hot keys.
    """
    non_null_rows = child.where(col(column).isNotNull())
    key_counts = non_null_rows.groupBy(column).agg(count("*").alias("child_rows"))
    return key_counts.join(parent.select(column), column, "left_anti")


def filter_valid_rows(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Drop rows that violate a column rule or reference a missing or dropped parent row.

    `specs` must list parent tables before their children.
    """
    valid_tables: dict[str, DataFrame] = {}
    for spec in specs:
        valid_rows = tables[spec.name].where(first_violation(spec).isNull())
        for key in spec.foreign_keys:
            parent_keys = valid_tables[key.parent].select(
                key.column, lit(True).alias("_has_parent")
            )
            joined = valid_rows.join(parent_keys, key.column, "left")
            valid_rows = joined.where(col("_has_parent") | col(key.column).isNull())
            valid_rows = valid_rows.select(*spec.column_names)
        valid_tables[spec.name] = valid_rows
    return valid_tables


def _build_column_rules(spec: TableSpec) -> tuple[Column, list[str]]:
    """Return an array of (column_name, rule) structs and the SQL violation predicate for each."""
    conditions = {}
    for column in spec.columns:
        name, quoted = column.name, backticked(column.name)
        if spec.requires(column):
            conditions[name, NULL_KEY if name in spec.primary_key else NULL_VALUE] = (
                f"{quoted} IS NULL"
            )
        if column.max_length is not None:
            conditions[name, TOO_LONG] = f"length({quoted}) > {column.max_length}"
        if column.spark_type != "string":
            cast_expr = f"try_cast({quoted} AS {column.spark_type})"
            conditions[name, OUT_OF_RANGE] = (
                f"{quoted} IS NOT NULL AND {cast_expr} IS NULL"
            )
    rules = [{"column_name": name, "rule": rule} for name, rule in conditions]
    return typed_literal(rules, "array<struct<column_name:string,rule:string>>"), list(
        conditions.values()
    )
