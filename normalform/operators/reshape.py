"""Reshaping from wide to long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
)
from pyspark.sql.types import NumericType

from normalform.functions.constants import typed_literal
from normalform.functions.names import column
from normalform.operators.columns import rename_by_position


def unpivot(
    df: DataFrame, ids: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Unpivot every column not in `ids` into rows of `ids`, `name_col` and `value_col`.

    Nulls are kept. Numeric types are widened to a common type and other mixed types are cast to
    string. The result is empty if there are no columns to unpivot.
    """
    fields = {
        f"_{i}": field for i, field in enumerate(df.schema) if field.name not in ids
    }
    types = {field.dataType for field in fields.values()}
    values = [col(position) for position in fields]
    if len(types) > 1 and not all(
        isinstance(data_type, NumericType) for data_type in types
    ):
        values = [cell.cast("string") for cell in values]

    names = typed_literal([field.name for field in fields.values()], "array<string>")
    cells = array(*values) if values else typed_literal([], "array<double>")
    id_columns = [
        col(f"_{df.columns.index(id_name)}").alias(id_name) for id_name in ids
    ]
    long_df = rename_by_position(df).select(
        *id_columns, posexplode(cells).alias("_column", value_col)
    )
    return long_df.select(*ids, names[col("_column")].alias(name_col), value_col)


def unpivot_head(
    df: DataFrame,
    ids: Sequence[str],
    name_col: str,
    value_col: str,
    order_by: str,
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of `unpivot`, ordered by column position and then `order_by`.

    `position` holds the 1-based row number. Only the first `limit` input rows can contribute, so
    they are selected with a top-k before the explode and sort.
    """
    id_columns = [*ids, order_by]
    names = typed_literal(
        [name for name in df.columns if name not in id_columns], "array<string>"
    )
    window = Window.orderBy(array_position(names, col(name_col)), order_by)
    long_df = unpivot(
        df.orderBy(order_by).limit(limit), id_columns, name_col, value_col
    )
    ranked_df = long_df.select(
        row_number().over(window).alias("position"), *ids, name_col, value_col
    )
    return ranked_df.where(col("position") <= limit)


def explode_cells(df: DataFrame) -> DataFrame:
    """Return one row per cell, with its column `position` and a column named after each data type.

    The value goes in the column for its type and the others are null, which avoids string casts.
    """
    types = list(dict.fromkeys(data_type for _, data_type in df.dtypes))
    arrays_by_type = {
        target_type: array(
            *(column(n) if t == target_type else lit(None) for n, t in df.dtypes)
        )
        for target_type in types
    }
    arrays_df = df.select(
        *(cells.alias(data_type) for data_type, cells in arrays_by_type.items())
    )
    position = explode(sequence(lit(0), lit(len(df.columns) - 1)))
    return arrays_df.withColumn("position", position).select(
        "position", *(column(t)[col("position")].alias(t) for t in types)
    )
