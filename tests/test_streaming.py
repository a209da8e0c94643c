"""Test that streaming results match batch results across micro-batch boundaries and failures."""

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from normalform.execution import materialize
from normalform.sinks.table_set import Load, TableSet
from normalform.streaming import clinical, duckdb_sql, ingest, retail, titles
from tests import expected_rows, made_up
from tests import plain_python as plain
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table in three parts, injecting one failure after a commit and one before."""

    def run(job, table, order_by=None):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        rows = rows.sort_by(order_by) if order_by else rows
        input_dir = tmp_path / "in"
        output_dir = str(tmp_path / "out")
        (input_dir / f"{table}.parquet").mkdir(parents=True)
        for name in made_up.SCHEMAS.keys() - {table}:
            os.symlink(f"{awkward_dir}/{name}.parquet", input_dir / f"{name}.parquet")

        def write_part(part):
            size = len(rows) // 3 + 1
            pq.write_table(
                rows.slice(part * size, size),
                input_dir / f"{table}.parquet/{part}.parquet",
            )

        def fail_before_commit(_):
            raise OSError("stopped")

        def fail_after_commit(load, original_commit=Load.commit):
            original_commit(load)
            raise OSError("stopped")

        write_part(0)
        job(spark, str(input_dir), output_dir)
        for part, failing_commit in enumerate(
            [fail_after_commit, fail_before_commit], start=1
        ):
            write_part(part)
            with monkeypatch.context() as patch:
                patch.setattr(Load, "commit", failing_commit)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    job(spark, str(input_dir), output_dir)
        return job(spark, str(input_dir), output_dir), TableSet(spark, output_dir)

    return run


@pytest.mark.parametrize(
    ("job", "table", "order_by"),
    [
        (retail.stream_invoices_insert_ignore, "retail_rows", "row_no"),
        (retail.stream_order_details, "retail_rows", None),
        (retail.stream_daily_quality, "retail_rows", None),
        (clinical.stream_patient_versions, "icu_rows", None),
        (clinical.stream_measurements_upsert, "icu_rows", None),
    ],
)
def test_results_are_independent_of_failures_and_batch_boundaries(
    run_with_stops, awkward_dir, job, table, order_by
):
    result_df, _ = run_with_stops(job, table, order_by)
    assert_matches_sql(
        result_df, awkward_dir, getattr(duckdb_sql, job.__name__.upper())
    )


def test_rejects_target_with_missing_checkpoint(spark, small_dir, tmp_path):
    TableSet(spark, str(tmp_path)).begin(batch=0).commit()
    with pytest.raises(ValueError, match="mistaken for replays"):
        retail.stream_daily_quality(spark, small_dir, str(tmp_path))


def assert_is_actor_catalog(result_df, data_dir):
    actor_shows = defaultdict(set)
    for row in plain.table(data_dir, "title_rows"):
        for name in plain.items(row["cast_list"]):
            actor_shows[name] |= {row["show_id"]} - {None}
    rows = result_df.collect()
    assert {r.actor_name: r.show_count for r in rows} == {
        n: len(s) for n, s in actor_shows.items()
    }
    assert sorted(row.actor_id for row in rows) == list(range(1, len(actor_shows) + 1))


def test_actor_catalog_matches_reference(spark, any_dir):
    assert_is_actor_catalog(titles.stream_actor_catalog(spark, any_dir), any_dir)


def test_actor_ids_are_stable_across_batches(spark, run_with_stops, awkward_dir):
    result_df, target = run_with_stops(
        titles.stream_actor_catalog, "title_rows", "cast_list"
    )
    assert_is_actor_catalog(result_df, awkward_dir)
    actors_df = target.read("actors")
    bridge_df = target.read("shows_actors")
    first_batch_df = spark.read.parquet(target.folders()["actors"][0])
    assert first_batch_df.subtract(actors_df).isEmpty()
    assert bridge_df.join(actors_df, "actor_id", "left_anti").isEmpty()
    assert bridge_df.count() == bridge_df.distinct().count()


def test_every_file_is_ingested_exactly_once(run_with_stops, awkward_dir):
    ingest_log_df, target = run_with_stops(
        ingest.stream_csv_ingest, "raw_files", "file_id"
    )
    assert_same_rows(
        ingest_log_df, expected_rows.expected_stream_csv_ingest(awkward_dir)
    )

    loaded_ids = {
        row.file_id for row in ingest_log_df.where("file_status = 'loaded'").collect()
    }
    files = [file for file in plain.files(awkward_dir) if file.file_id in loaded_ids]
    quarantined_df = target.read(ingest.QUARANTINE).select("file_id", "record_no")
    assert_same_rows(
        quarantined_df, [(file.file_id, n) for file in files for n in file.bad()]
    )
    for dataset, required in plain.REQUIRED_COLUMNS.items():
        expected = []
        for file in (file for file in files if file.dataset == dataset):
            for record_no, row in file.good().items():
                other_cells = {
                    name: cell
                    for name, cell in row.items()
                    if cell and name not in required
                }
                expected.append(
                    (file.file_id, record_no, row[required[0]], other_cells)
                )
        actual = [
            (*row[:3], dict(row.other_cells)) for row in target.read(dataset).collect()
        ]
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job", [retail.stream_invoices_insert_ignore, ingest.stream_csv_ingest]
)
def test_backlog_commits_incrementally_and_resumes_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    line_count = len(plain.table(awkward_dir, "retail_rows"))
    monkeypatch.setattr(retail, "LINES_PER_COMMIT", line_count // 3 + 1)
    monkeypatch.setattr(
        ingest, "FILES_PER_COMMIT", len(plain.files(awkward_dir)) // 3 + 1
    )

    def fail_on_final_commit(load, original_commit=Load.commit):
        if load.batch == 0:
            raise OSError("stopped")
        original_commit(load)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Load, "commit", fail_on_final_commit)
        job(spark, awkward_dir, str(tmp_path))
    target = TableSet(spark, str(tmp_path))
    committed_folders = target.folders()

    result_df = job(spark, awkward_dir, str(tmp_path))
    for name, folders in target.folders().items():
        assert (
            len(committed_folders[name]) >= 2
            and folders[:-1] == committed_folders[name]
        )
    if job is ingest.stream_csv_ingest:
        assert_same_rows(
            result_df, expected_rows.expected_stream_csv_ingest(awkward_dir)
        )
    else:
        assert_matches_sql(
            result_df, awkward_dir, duckdb_sql.STREAM_INVOICES_INSERT_IGNORE
        )


def test_small_batch_filters_stored_versions_before_shuffle(spark, tmp_path):
    target = TableSet(spark, str(tmp_path))
    for version in (1, 2):
        load = target.begin()
        load.upsert(
            "t", spark.range(1000).selectExpr("id", f"{version} AS v"), ["id"], "v"
        )
        load.commit()
    df = target.begin().read("t", matching=materialize(spark.range(2)))
    assert_same_rows(df, [(0, 2), (1, 2)])
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    operators_top_down = re.findall("hashpartitioning|BroadcastHashJoin", plan)
    assert operators_top_down == ["hashpartitioning", "BroadcastHashJoin"]
