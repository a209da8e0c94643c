"""Resumable pipeline that processes the delivered files of all datasets."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from normalform.execution import resolve_output_path, scratch_scope
from normalform.functions.constants import create_literal_table
from normalform.plans.clinical import jobs as clinical
from normalform.plans.clinical.model import ENCOUNTERS
from normalform.plans.exports import REPORTS, ScriptExportResult, count_table_rows
from normalform.plans.retail import jobs as retail
from normalform.plans.retail.model import INVOICES
from normalform.plans.titles import jobs as titles
from normalform.plans.titles.model import SHOWS
from normalform.sinks.commits import CommitLog
from normalform.sinks.sql_script import SqlScript
from normalform.sources.csv_files import CsvFiles
from normalform.sources.csv_input import fingerprint, open_dataset, has_dataset_labels
from normalform.storage import Location

logger = logging.getLogger(__name__)


class ScriptJob(NamedTuple):
    write_script: Callable[[CsvFiles, str, bool], ScriptExportResult]
    main_table: str


# Jobs by dataset, in execution order.
SCRIPT_JOBS = {
    "titles": ScriptJob(titles.write_script, SHOWS.name),
    "retail": ScriptJob(retail.write_script, INVOICES.name),
    "clinical": ScriptJob(clinical.write_script, ENCOUNTERS),
}

_RUN_METRICS = (
    "file_count",
    "unusable_files",
    "good_records",
    "bad_records",
    "main_rows",
)

_VIOLATION_WARNING = (
    "%s: a database will refuse this script for %d broken rules; "
    "see its report `violations`, or leave those rows out with --skip-invalid"
)


def run_all_datasets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    resume: bool = True,
    skip_invalid: bool = False,
) -> DataFrame:
    """Write each dataset's SQL script to `<output>/<dataset>` and return the run log.

    `source` contains either the raw_files table or one subfolder per dataset. The log is committed
    to `output` after each dataset. With `resume`, datasets already completed with the same files
    and options are skipped. Failures are logged without blocking the remaining datasets, then
    raised together at the end.
    """
    if not Location(spark, source).exists():
        raise FileNotFoundError(source)
    if not has_dataset_labels(spark, source) and Location(spark, source).size():
        raise ValueError(
            f"{source} has neither raw_files nor a subfolder {', '.join(SCRIPT_JOBS)}"
        )
    commit_log = CommitLog(spark, resolve_output_path(spark, output, "scripts"))
    version, last_commit = commit_log.latest()
    run_config = {"source": source, "skip_invalid": skip_invalid}
    entries = (
        last_commit["datasets"]
        if resume and last_commit.get("run") == run_config
        else {}
    )

    failures = {}
    for dataset, job in SCRIPT_JOBS.items():
        script_path = (commit_log.root / dataset).path
        entry = entries.get(dataset, {})
        try:
            with scratch_scope():
                # Fingerprint before reading so that the next run detects files that arrive mid-run.
                source_fingerprint = fingerprint(spark, source, dataset)
                if (
                    entry.get("status") == "done"
                    and entry.get("fingerprint") == source_fingerprint
                ):
                    logger.info("%s is already done", dataset)
                    continue
                files = open_dataset(spark, source, dataset)
                result = job.write_script(files, script_path, skip_invalid)
                metrics = _collect_run_metrics(
                    result, job.main_table, SqlScript(spark, script_path)
                )
                entries[dataset] = {
                    "status": "done",
                    "fingerprint": source_fingerprint,
                    **metrics,
                }
        except Exception as error:
            entries[dataset] = {"status": "failed", "error": str(error)}
            failures[dataset] = error
        logger.info("%s: %s", dataset, entries[dataset])
        if not skip_invalid and (violation_count := entries[dataset].get("violations")):
            logger.warning(_VIOLATION_WARNING, dataset, violation_count)
        commit_log.publish({"run": run_config, "datasets": entries}, version)
        version += 1
    if failures:
        raise ExceptionGroup(
            f"failed data sets: {', '.join(failures)}", list(failures.values())
        )

    return create_literal_table(
        spark,
        [
            (dataset, run_order, *(entries[dataset][metric] for metric in _RUN_METRICS))
            for run_order, dataset in enumerate(SCRIPT_JOBS, start=1)
        ],
        "dataset string, run_order int, "
        + ", ".join(f"{metric} bigint" for metric in _RUN_METRICS),
    )


def _collect_run_metrics(
    result: ScriptExportResult, main_table: str, script: SqlScript
) -> dict[str, int]:
    tables = {
        "file_count": result.delivery.files,
        "good_records": result.delivery.good,
        "main_rows": result.tables[main_table],
    }
    # Count the written reports, which are already filtered, to avoid rescanning their sources.
    tables |= {name: script.report(name) for name in REPORTS}
    return dict(count_table_rows(tables).collect())
