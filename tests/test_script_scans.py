"""Test the scan cost and accuracy of SQL script run metrics. All sample files are synthetic."""

from normalform.execution import materialize
from normalform.plans.deliveries.run_all import _collect_run_metrics, run_all_datasets
from normalform.plans.exports import export_script
from normalform.schema import ColumnSpec, TableSpec
from normalform.sinks.sql_script import SqlScript
from normalform.sources.csv_layouts import Delivery
from tests import made_up
from tests.support import assert_same_rows, count_rows_read

ROWS = 5000


def test_run_metrics_scan_records_once(spark, tmp_path):
    files_df = spark.sql("SELECT 1 AS id, true AS usable")
    records_df = materialize(spark.range(ROWS))
    delivery = Delivery(
        files_df, records_df.where("id % 100 > 0"), records_df.where("id % 100 = 0")
    )
    spec = TableSpec("t", [ColumnSpec("id", "INT")], ["id"])
    output = str(tmp_path)
    metrics = {}
    export_result = export_script(
        delivery, [spec], {"t": spark.range(3)}, output, title="t"
    )

    def collect_metrics():
        metrics.update(
            _collect_run_metrics(export_result, "t", SqlScript(spark, output))
        )

    assert ROWS <= count_rows_read(spark, collect_metrics) < 1.1 * ROWS
    assert (metrics["good_records"], metrics["bad_records"]) == (ROWS - 50, 50)


def test_run_log_counts_null_keys_duplicates_and_bad_records(spark, tmp_path):
    retail_dir = tmp_path / "raw" / "retail"
    retail_dir.mkdir(parents=True)
    lines = [
        "1,A,,1,,2,7,UK",
        "1,A,,1,,2,7,UK",
        ",A,,1,,2,,",
        ",B,,1,,2,,",
        "2,A,,x,,2,7,UK",
    ]
    (retail_dir / "a.csv").write_text("\n".join([made_up.RETAIL_HEADER, *lines]))
    (retail_dir / "b.csv").write_text("InvoiceNo\n1")
    assert_same_rows(
        run_all_datasets(spark, str(retail_dir.parent), str(tmp_path / "out")),
        [
            ("titles", 1, *[0] * 5),
            ("retail", 2, 2, 1, 4, 1, 2),
            ("clinical", 3, *[0] * 5),
        ],
    )
