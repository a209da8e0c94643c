"""End-to-end CLI tests, from CSV files on disk to a runnable SQL load script."""

import csv
from pathlib import Path

import pytest

from normalform.cli import get_available_queries, main
from normalform.plans.deliveries.manifest import export_manifest
from normalform.sinks.table_set import TableSet
from tests.support import run_script, read_script
from tests.test_sql_scripts import CLINICAL_CSV, RETAIL_CSV, TITLES_CSV


def test_generates_script_from_latin_1_file(spark, tmp_path, capsys):
    source = tmp_path / "titles.csv"
    output_dir = str(tmp_path / "out")
    source.write_text(TITLES_CSV, encoding="latin-1")
    main(
        [
            "script",
            "titles",
            str(source),
            output_dir,
            "--tables",
            str(tmp_path / "tables"),
        ]
    )
    assert "bad_records" in capsys.readouterr().out
    assert TableSet(spark, str(tmp_path / "tables")).read("shows").count() == 3

    main(["script-files", output_dir])
    script = "".join(
        Path(name).read_text("utf-8") for name in capsys.readouterr().out.splitlines()
    )
    assert run_script(script).sql("SELECT max(name) FROM actors").fetchall() == [
        ("Ángel",)
    ]


def test_run_all_processes_each_dataset_folder(spark, tmp_path):
    for dataset, text in {
        "titles": TITLES_CSV,
        "retail": RETAIL_CSV,
        "clinical": CLINICAL_CSV,
    }.items():
        (tmp_path / "raw" / dataset).mkdir(parents=True)
        (tmp_path / "raw" / dataset / "delivery.csv").write_text(text, encoding="utf-8")
    main(["run-all", str(tmp_path / "raw"), str(tmp_path / "sql")])
    main_tables = {"titles": "shows", "retail": "Invoices", "clinical": "encuentros"}
    for dataset, table in main_tables.items():
        connection = run_script(read_script(spark, tmp_path / "sql" / dataset))
        assert connection.sql(f"SELECT count(*) FROM {table}").fetchall() == [(3,)]


def test_runs_query_by_name(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(["query", "retail_customers", small_dir, "--save", result_path])
    assert spark.read.parquet(result_path).columns == ["customer_id", "country"]
    with pytest.raises(SystemExit, match="writes no tables"):
        main(["query", "retail_customers", small_dir, "--output", result_path])


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_available_queries().keys()


def test_lists_current_and_superseded_folders(spark, tmp_path, capsys):
    tables = TableSet(spark, str(tmp_path))
    folders = []
    for size in (1, 2):
        tables.replace({"t": spark.range(size)})
        folders += tables.folders()["t"]
    tables.begin().replace("t", spark.range(3))
    main(["tables", str(tmp_path)])
    lines = capsys.readouterr().out.splitlines()
    assert lines == [f"t\tcurrent\t{folders[1]}", f"t\tsuperseded\t{folders[0]}"]


def test_manifest_points_to_current_csv_files(spark, small_dir, tmp_path):
    def count_records(path):
        with path.open(newline="", encoding="utf-8") as file:
            return len(list(csv.DictReader(file)))

    manifest = export_manifest(spark, small_dir, str(tmp_path)).collect()
    assert len(manifest) == 18
    for table in manifest:
        assert (
            sum(map(count_records, (tmp_path / table.folder).glob("*.csv")))
            == table.row_count
            > 0
        )
        assert len(set(table.superseded_folders) - {table.folder}) == 1
