"""Tests that CSV inspection reports agree with Python's built-in CSV reader."""

from normalform.plans.deliveries import inspection
from normalform.plans.steps import reading
from normalform.sinks.table_set import TableSet
from tests import expected_rows
from tests import plain_python as plain
from tests.support import assert_same_rows


def test_bad_records_are_quarantined_with_all_their_fields(spark, any_dir, tmp_path):
    expected = [
        (
            file.file_id,
            record_no,
            file.dataset,
            len(file.records[record_no]),
            *error,
            file.records[record_no],
        )
        for file in plain.files(any_dir)
        for record_no, error in file.bad().items()
    ]
    result = inspection.csv_bad_records(spark, any_dir, str(tmp_path))
    assert_same_rows(result, [row[:-1] for row in expected])
    assert_same_rows(TableSet(spark, str(tmp_path)).read("bad_records"), expected)


def test_empty_files_have_no_columns_without_ansi_mode(spark, awkward_dir, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    inferred = inspection.csv_infer_schema(spark, awkward_dir)
    assert_same_rows(inferred, expected_rows.csv_infer_schema(awkward_dir))


def test_csv_scan_infers_schema(spark, any_dir):
    files = plain.files(any_dir, "clinical")
    rows = [row for file in files for row in file.cells().values()]
    names = list(dict.fromkeys(name for file in files for name in file.header))
    parsers_by_type = {
        "long": int,
        "double": float,
        "boolean": lambda text: text[0] in "tT",
        "string": str,
    }
    parsers = {
        name: parsers_by_type[plain.inferred_type(row.get(name) for row in rows)]
        for name in names
    }

    def parse_rows(columns):
        return [
            [row.get(name) and parsers[name](row[name]) for name in columns]
            for row in rows
        ]

    result = reading.csv_scan(spark, any_dir)
    assert result.columns == names
    assert_same_rows(result, parse_rows(names))
    named_columns = [name for name in names if "Unnamed" not in name]
    assert_same_rows(
        reading.drop_unnamed_columns(spark, any_dir), parse_rows(named_columns)
    )


def test_column_names_are_sanitized_for_sql(spark, small_dir):
    names = set(reading.sanitize_column_names(spark, small_dir).columns)
    assert {"weight_kg", "stay_type", "año_ingreso", "isolated", "d1_visits"} <= names
