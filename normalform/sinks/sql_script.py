"""Write a table set as a PostgreSQL load script, in parallel across executors.

The script is the concatenation of the files in `<run>/script/*/` in name order. COMMIT is written
last, so a partial script from an interrupted run commits nothing.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit

from normalform.execution import run_concurrently
from normalform.functions.names import column, sql_identifier
from normalform.functions.sql_literals import sql_literal
from normalform.schema import TableSpec
from normalform.sinks.commits import CommitLog, new_folder_name
from normalform.storage import Location

# PostgreSQL's per-table column limit.
MAX_COLUMNS = 1600


@dataclass(frozen=True)
class ScriptStyle:
    """Controls whether INSERTs list their columns and whether all DDL precedes the first INSERT."""

    named_columns: bool = False
    ddl_first: bool = True


def create_table(spec: TableSpec) -> str:
    """Return an idempotent CREATE TABLE statement for `spec`."""
    if len(spec.columns) > MAX_COLUMNS:
        raise ValueError(
            f"{spec.name} has more than the {MAX_COLUMNS} columns a table can have"
        )
    names = _get_sql_identifiers(spec)
    clauses = [
        f"{names[col.name]} {col.sql_type}{' NOT NULL' if col.required else ''}"
        for col in spec.columns
    ]
    if spec.primary_key:
        clauses.append(
            f"PRIMARY KEY ({', '.join(names[name] for name in spec.primary_key)})"
        )
    for key in spec.foreign_keys:
        name = names[key.column]
        clauses.append(
            f"FOREIGN KEY ({name}) REFERENCES {sql_identifier(key.parent)} ({name})"
        )
    body = ",\n    ".join(clauses)
    return f"CREATE TABLE IF NOT EXISTS {sql_identifier(spec.name)} (\n    {body}\n);\n"


def build_insert_statement(
    df: DataFrame, spec: TableSpec, named_columns: bool = False
) -> Column:
    """Return a column with an INSERT ... ON CONFLICT DO NOTHING statement for each row of `df`."""
    target = sql_identifier(spec.name)
    if named_columns:
        target += f" ({', '.join(_get_sql_identifiers(spec).values())})"
    literals = [
        sql_literal(column(name), df.schema[name].dataType)
        for name in spec.column_names
    ]
    return concat(
        lit(f"INSERT INTO {target} VALUES ("),
        concat_ws(", ", *literals),
        lit(") ON CONFLICT DO NOTHING;"),
    ).alias("statement")


class SqlScript:
    """A SQL load script and its accompanying reports, stored in the output folder `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._log = CommitLog(spark, root)

    def write(
        self,
        title: str,
        specs: Sequence[TableSpec],
        tables: Mapping[str, DataFrame],
        style: ScriptStyle = ScriptStyle(),
        reports: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Replace the script with one that creates and loads `tables` in the order of `specs`."""
        last_commit, _ = self._log.latest()
        run_name = new_folder_name(last_commit)
        run_dir = self._log.root / run_name

        def write_section(index: int, spec: TableSpec) -> None:
            df = tables[spec.name]
            section = run_dir / f"script/{index:03d}-{spec.name}"
            df.select(build_insert_statement(df, spec, style.named_columns)).write.text(
                section.path
            )
            ddl = "" if style.ddl_first else create_table(spec)
            (section / "head.sql").create(f"\n-- Table {spec.name}\n{ddl}")

        all_ddl = "".join(map(create_table, specs)) if style.ddl_first else ""
        (run_dir / "script/000-begin/head.sql").create(f"-- {title}\nBEGIN;\n{all_ddl}")
        write_tasks = [
            partial(write_section, *args) for args in enumerate(specs, start=1)
        ]
        for report_name, df in (reports or {}).items():
            write_tasks.append(
                partial(df.write.parquet, f"{run_dir.path}/reports/{report_name}")
            )
        run_concurrently(operator.call, write_tasks)
        (run_dir / f"script/{len(specs) + 1:03d}-commit/head.sql").create("\nCOMMIT;\n")
        self._log.publish({"run": run_name}, last_commit)

    def files(self) -> list[str]:
        """Return the file paths of the current script in execution order."""
        script_dir = self._current_run() / "script"
        return [
            f"{script_dir.path}/{section}/{name}"
            for section in script_dir.names()
            for name in (script_dir / section).names()
            if not name.startswith(("_", "."))
        ]

    def report(self, name: str) -> DataFrame:
        report_dir = self._current_run() / f"reports/{name}"
        return report_dir.spark.read.parquet(report_dir.path)

    def _current_run(self) -> Location:
        _, record = self._log.latest()
        if not record:
            raise FileNotFoundError(f"{self._log.root.path} holds no complete script")
        return self._log.root / record["run"]


def _get_sql_identifiers(spec: TableSpec) -> dict[str, str]:
    return {col.name: sql_identifier(col.sql_name or col.name) for col in spec.columns}
