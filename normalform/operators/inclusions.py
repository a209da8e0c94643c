"""Discover undeclared foreign keys: columns whose values appear in another table's key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    getbit,
    inline_outer,
    lit,
    shiftright,
    struct,
    when,
)

from normalform.functions.constants import typed_literal
from normalform.functions.names import column
from normalform.operators.reshape import explode_cells


def discover_inclusions(
    tables: Mapping[str, DataFrame], parent_keys: Mapping[str, str]
) -> DataFrame:
    """Count the distinct values that each column shares with every other table's key.

    Returns `child_column` and `parent_column` (as 'table.column'), `child_values` and
    `shared_values` for pairs of the same type with at least one value in common. All pairs share a
    single shuffle instead of requiring one join each.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    column_metadata = typed_literal(
        [{"table": table, "name": f"{table}.{name}"} for table, name in columns],
        "array<struct<table:string,name:string>>",
    )
    bitmask = col("bits")
    value_count = col("count")
    source_columns = F.filter(
        column_metadata, lambda _, i: getbit(bitmask[shiftright(i, 6)], i % 64) == 1
    )

    overlaps = []
    for table, key in parent_keys.items():
        is_shared = array_contains("holders.name", f"{table}.{key}")
        overlaps.append(
            struct(
                lit(table).alias("parent_table"),
                lit(f"{table}.{key}").alias("parent_column"),
                F.sum(when(is_shared, value_count)).alias("shared_values"),
            )
        )
    return (
        _count_membership_patterns(tables, columns)
        .withColumn("holders", source_columns)
        .select("*", inline_outer("holders"))
        .groupBy("table", col("name").alias("child_column"))
        .agg(
            F.sum(value_count).alias("child_values"), array(*overlaps).alias("overlaps")
        )
        .select("*", inline_outer("overlaps"))
        .where((col("parent_table") != col("table")) & col("shared_values").isNotNull())
        .select("child_column", "parent_column", "child_values", "shared_values")
    )


def _count_membership_patterns(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count distinct values by `bits`, a bitmask array marking which `columns` contain them."""
    cells = None
    for table, df in tables.items():
        offset = columns.index((table, df.columns[0]))
        table_cells = explode_cells(df).withColumn("position", col("position") + offset)
        cells = (
            table_cells
            if cells is None
            else cells.unionByName(table_cells, allowMissingColumns=True)
        )
    value_columns = cells.drop("position").columns
    bitmask_words = [
        expr(
            f"bit_or(if(position div 64 = {word_index}, shiftleft(1L, position % 64), 0L))"
        )
        for word_index in range(len(columns) // 64 + 1)
    ]
    by_value = cells.dropna(how="all", subset=value_columns).groupBy(
        *map(column, value_columns)
    )
    return by_value.agg(array(*bitmask_words).alias("bits")).groupBy("bits").count()
