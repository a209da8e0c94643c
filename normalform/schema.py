"""Relational table schemas: SQL types, NOT NULL constraints and keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

# Maps SQL types to Spark types. TIME values are stored as HH:mm:ss strings.
_SPARK_TYPES = {
    "INT": "int",
    "INTEGER": "int",
    "SERIAL": "int",
    "FLOAT": "double",
    "VARCHAR": "string",
    "TEXT": "string",
    "TIME": "string",
}


@dataclass(frozen=True)
class ColumnSpec:
    """A database column definition. Set `sql_name` if the SQL name differs from `name`."""

    name: str
    sql_type: str
    required: bool = False
    sql_name: str | None = None

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES.get(self.sql_type.partition("(")[0], self.sql_type.lower())

    @property
    def max_length(self) -> int | None:
        varchar_match = re.fullmatch(r"VARCHAR\((\d+)\)", self.sql_type)
        return int(varchar_match[1]) if varchar_match else None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `column` to the column of the same name in the `parent` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: Sequence[ColumnSpec]
    primary_key: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()

    @classmethod
    def infer(
        cls,
        name: str,
        schema: StructType,
        primary_key: Sequence[str] = (),
        foreign_keys: Sequence[ForeignKey] = (),
    ) -> "TableSpec":
        """Infer a table spec from a DataFrame schema."""
        columns = [
            ColumnSpec(field.name, _to_sql_type(field.dataType)) for field in schema
        ]
        return cls(name, columns, primary_key, foreign_keys)

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    def with_type(self, name: str, sql_type: str) -> "TableSpec":
        """Return a copy with the type of column `name` set to `sql_type`, if the column exists."""
        columns = [
            replace(c, sql_type=sql_type) if c.name == name else c for c in self.columns
        ]
        return replace(self, columns=columns)

    def requires(self, column: ColumnSpec) -> bool:
        return column.required or column.name in self.primary_key


def _to_sql_type(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return "INTEGER"
        case FractionalType():
            return "FLOAT"
        case _:
            return "VARCHAR(255)"
