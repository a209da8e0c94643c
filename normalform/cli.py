"""Command-line interface to normalize CSV files into SQL scripts or run a query by name."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from normalform import plans, streaming
from normalform.plans.deliveries.run_all import SCRIPT_JOBS, run_all_datasets
from normalform.plans.exports import REPORTS, export_files, count_table_rows
from normalform.session import get_session
from normalform.sinks.sql_script import SqlScript
from normalform.sinks.table_set import TableSet
from normalform.sources.csv_input import open_dataset

_SOURCE_HELP = (
    "a CSV file, a folder or pattern of them, or a data folder with raw_files"
)


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the queries in `plans` and `streaming`, keyed by name.

    A query is a public function that takes a session and a path and returns a DataFrame.
    """
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                signature = inspect.signature(function)
                leading_params = list(signature.parameters)[:2]
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and leading_params in (["spark", "data_dir"], ["spark", "source"])
                    and signature.return_annotation is DataFrame
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="normalform", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    script = add_command("script", _script)
    run_all = add_command("run-all", _run_all)
    script.add_argument("dataset", choices=SCRIPT_JOBS)
    script.add_argument(
        "--tables", help="also export the normalized tables to this folder"
    )
    script.add_argument(
        "--format", choices=("csv", "parquet"), default="csv", help="for --tables"
    )
    script.add_argument(
        "--date-format",
        action="append",
        help="for retail: a format of invoice dates, such as 'yyyy-MM-dd HH:mm'; may be repeated",
    )
    run_all.add_argument(
        "--fresh", action="store_true", help="redo the finished data sets too"
    )
    for command in (script, run_all):
        command.add_argument("source", help=_SOURCE_HELP)
        command.add_argument("output", help="the folder to write to")
        command.add_argument(
            "--skip-invalid",
            action="store_true",
            help="leave out rows that the DDL would refuse",
        )

    add_command("script-files", _script_files).add_argument(
        "output", help="the script's folder"
    )
    add_command("tables", _tables).add_argument(
        "output", help="a folder of exported tables"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=get_available_queries(), metavar="name", help="see `list`"
    )
    query.add_argument("data_dir", help="the folder that holds the input tables")
    query.add_argument("--output", help="where a query that writes tables puts them")
    query.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="rows to print without --save"
    )

    add_command("list", _list)
    return parser


def _script(arguments: argparse.Namespace) -> None:
    """Normalize one dataset's CSV files into an SQL load script."""
    options = {"date_formats": arguments.date_format} if arguments.date_format else {}
    if options and arguments.dataset != "retail":
        raise SystemExit("--date-format applies to retail only")
    spark = get_session()
    files = open_dataset(spark, arguments.source, arguments.dataset)
    job = SCRIPT_JOBS[arguments.dataset]
    result = job.write_script(
        files, arguments.output, arguments.skip_invalid, **options
    )
    if arguments.tables:
        export_files(spark, result.tables, arguments.tables, arguments.format)
    reports = {
        name: SqlScript(spark, arguments.output).report(name) for name in REPORTS
    }
    count_table_rows({**result.tables, **reports}).show(truncate=False)


def _run_all(arguments: argparse.Namespace) -> None:
    """Generate the scripts for all datasets sequentially, resuming an interrupted run."""
    options = {"resume": not arguments.fresh, "skip_invalid": arguments.skip_invalid}
    run_all_datasets(
        get_session(), arguments.source, arguments.output, **options
    ).show()


def _script_files(arguments: argparse.Namespace) -> None:
    """Print the files that make up the current script, in concatenation order."""
    print(*SqlScript(get_session(), arguments.output).files(), sep="\n")


def _tables(arguments: argparse.Namespace) -> None:
    """Print each table's current folders, and the superseded ones that can be deleted."""
    tables = TableSet(get_session(), arguments.output)
    for name, folders in tables.listing().items():
        for state, paths in zip(("current", "superseded"), folders):
            for path in paths:
                print(name, state, (tables.root / path).path, sep="\t")


def _query(arguments: argparse.Namespace) -> None:
    """Run a job or report by name."""
    query = get_available_queries()[arguments.name]
    options = {"output": arguments.output} if arguments.output else {}
    if options and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.name} writes no tables; use --save to keep its result"
        )
    result = query(get_session(), arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=60)


def _list(_: argparse.Namespace) -> None:
    """List the jobs and reports that `query` can run."""
    for name, query in get_available_queries().items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
