"""Build single Spark literals from nested constants, such as lists of column positions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a JSON-serializable value of any size to a single literal of `data_type`."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of table or column metadata from `rows` and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(
        inline(typed_literal(records, f"array<{schema.simpleString()}>"))
    )
