"""Test generating SQL scripts from synthetic CSV files and loading them into a database."""

import random
import re
from datetime import date, time
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, raise_error

from normalform.plans.clinical.jobs import clinical_csv_to_sql
from normalform.plans.clinical.jobs import write_script as write_clinical_script
from normalform.plans.deliveries import run_all
from normalform.plans.retail import model as retail
from normalform.plans.retail.jobs import retail_csv_to_sql, retail_date_spellings
from normalform.plans.titles import model as titles
from normalform.plans.titles.jobs import titles_csv_to_sql
from normalform.schema import ColumnSpec, TableSpec
from normalform.sinks.commits import CommitLog
from normalform.sinks.sql_script import MAX_COLUMNS, SqlScript, create_table
from normalform.sources.csv_input import open_dataset
from tests import made_up
from tests import plain_python as plain
from tests.support import assert_same_rows, run_script, read_script

TITLES_CSV = f"""{made_up.TITLES_HEADER}
s1,Movie,Ana's Trip,Lee,"Zoe, Ángel, Zoe",", Chile","May 1, 2020",2019,PG,90 min,\
"Drama, Comedy",First
s2,TV Show,Tides,,"bo,  Zoe","Peru,",,,,,Drama,
s1,Movie,Duplicate,Kim,"Max, N/A",Chile,"May 2, 2020",2020,R,91 min,Horror,Second
s3,Movie,Blank,,,,,2001,G,5 min,,Third
"""

RETAIL_CSV = f"""{made_up.RETAIL_HEADER}
100,A1,,2,12/1/2010 8:26,2.00,7.0,Spain
100,A1,,2,12/1/2010 8:26,2.0,7,Spain
100,A1,Mug,6,12/1/2010 8:27,3.01,7.0,France
C101,B2,Kid's cup,-1,not a date,1.25,,
102,B2,Cup,,12/2/2010 17:05,,,Italy
"""

CLINICAL_CSV = f"""{made_up.CLINICAL_HEADER},icu_type,hospital_id,icu_admit_source,\
apache_3j_diagnosis,apache_3j_bodysystem,bmi,Total (kg),h1_rate,d1_temp,
1,10,F,A,5,Med,100,Floor,501.05,Sepsis,22.5,60.5,80,37.5,
2,10,F,B,5,Med,100,Theatre,501.05,Cardiac,,,,38.0,
3,10,F,A,6,Surg,101,,,,24.0,61.0,90,,
3,11,,,6,Surg,101,Floor,,Trauma,30.1,90.0,70,36.5,
"""


@pytest.fixture
def deliver(tmp_path):
    def write_input_files(*files):
        return made_up.write_tables(
            tmp_path / "in", raw_files=made_up.make_raw_file_rows(*files)
        )

    return write_input_files


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def assert_load_is_idempotent(spark, output, expected):
    sql = read_script(spark, output)
    assert re.findall(r"^-- Table (\w+)$", sql, re.MULTILINE) == list(expected)
    assert re.match(r"-- .*\nBEGIN;\n", sql) and sql.endswith("\nCOMMIT;\n")
    database = run_script(sql, times=2)
    for table, rows in expected.items():
        assert_same_rows(database.sql(f"FROM {table}").fetchall(), rows)


def test_titles_script_loads(spark, deliver, output):
    titles_csv_to_sql(spark, deliver(("titles", TITLES_CSV)), output)
    shows = [
        ("s1", "Movie", "Ana's Trip", "May 1, 2020", 2019, "PG", "90 min", "First"),
        ("s2", "TV Show", "Tides", "N/A", 0, "N/A", "N/A", None),
        ("s3", "Movie", "Blank", "N/A", 2001, "G", "5 min", "Third"),
    ]
    expected = {
        "actors": list(enumerate(["Max", "N/A", "Zoe", "bo", "Ángel"], start=1)),
        "shows": shows,
        "shows_actors": [
            ("s1", 3),
            ("s1", 5),
            ("s1", 1),
            ("s1", 2),
            ("s2", 4),
            ("s2", 3),
        ],
        "directors": [(1, "Kim"), (2, "Lee")],
        "countries": [(1, ""), (2, "Chile"), (3, "Peru,")],
        "genres": [(1, "Comedy"), (2, "Drama"), (3, "Horror")],
        "shows_directors": [("s1", 2), ("s1", 1)],
        "shows_countries": [("s1", 1), ("s1", 2), ("s2", 3)],
        "shows_genres": [("s1", 2), ("s1", 1), ("s1", 3), ("s2", 2)],
    }
    assert_load_is_idempotent(spark, output, expected)
    sql = read_script(spark, output)
    assert sql.rindex("CREATE TABLE") < sql.index("INSERT INTO")
    assert sql.count("FOREIGN KEY") == 6 and "    type VARCHAR(50)" in sql


def test_retail_script_loads(spark, deliver, output):
    retail_csv_to_sql(spark, deliver(("retail", RETAIL_CSV)), output)
    expected = {
        "Customers": [(7, "Spain"), (0, "Unknown")],
        "Products": [("A1", "N/A"), ("B2", "Kid's cup")],
        "Invoices": [
            ("100", 7, date(2010, 12, 1), time(8, 26)),
            ("C101", 0, None, None),
            ("102", 0, date(2010, 12, 2), time(17, 5)),
        ],
        "Order_Details": [
            ("100", "A1", 8, Decimal("2.51")),
            ("102", "B2", 0, None),
            ("C101", "B2", -1, Decimal("1.25")),
        ],
    }
    assert_load_is_idempotent(spark, output, expected)


def test_clinical_script_loads(spark, deliver, output):
    clinical_csv_to_sql(spark, deliver(("clinical", CLINICAL_CSV)), output)
    rates = zip([1, 2, 3, 3], ["h1_rate"] * 4, [80.0, 0.0, 90.0, 70.0])
    temperatures = zip([1, 2, 3, 3], ["d1_temp"] * 4, [37.5, 38.0, 0.0, 36.5])
    expected = {
        "pacientes": [(10, "F", "B"), (11, "N/A", "N/A")],
        "unidades_uci": [(5, "Med", 100, "Floor"), (6, "Surg", 101, "N/A")],
        "diagnosticos": [(501.05, "Sepsis"), (0.0, "N/A")],
        "encuentros": [
            (1, 10, 5, 501.05, 60.5),
            (2, 10, 5, 501.05, 0.0),
            (3, 10, 6, 0.0, 61.0),
        ],
        "mediciones": [*rates, *temperatures] * 2,
    }
    assert_load_is_idempotent(spark, output, expected)
    sql = read_script(spark, output)
    assert (
        "encuentros (encounter_id, patient_id, icu_id, apache_3j_diagnosis, total_kg)"
        in sql
    )
    assert sql.index("INSERT INTO pacientes") < sql.index("EXISTS unidades_uci")
    assert sql.count("FOREIGN KEY") == 3


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_clinical_schema_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = plain.good_records(data_dir, "clinical")
    source_cols = {
        name for f in plain.files(data_dir, "clinical") if f.usable for name in f.header
    }
    source_cols = {name for name in source_cols if "Unnamed" not in name}
    metrics = {name for name in source_cols if name.startswith(("d1_", "h1_"))}
    tables = {
        "pacientes": ["patient_id", "gender", "ethnicity"],
        "unidades_uci": ["icu_id", "icu_type", "hospital_id", "icu_admit_source"],
        "diagnosticos": ["apache_3j_diagnosis", "apache_3j_bodysystem"],
    }
    excluded = {
        "bmi",
        "encounter_id",
        *metrics,
        *(n for table in tables.values() for n in table[1:]),
    }
    tables["encuentros"] = ["encounter_id", *(source_cols - excluded)]

    def infer_sql_type(*columns):
        data_type = plain.inferred_type(
            row.get(name) for row in records for name in columns
        )
        return {"long": "INTEGER", "double": "FLOAT"}.get(data_type, "VARCHAR(255)")

    measurement_count = len(records) * len(metrics)
    expected = [
        (
            "mediciones",
            "encounter_id",
            infer_sql_type("encounter_id"),
            False,
            measurement_count,
        ),
        ("mediciones", "metric_name", "VARCHAR(255)", False, measurement_count),
        (
            "mediciones",
            "metric_value",
            infer_sql_type(*metrics),
            False,
            measurement_count,
        ),
    ]
    for table, columns in tables.items():
        key_count = len({float(row.get(columns[0]) or 0) for row in records})
        for name in source_cols.intersection(columns):
            sql_name = "_".join(re.split(r"\W+", name)).lower().strip("_")
            if table == "diagnosticos":
                sql_name = "diagnosis_code" if name == columns[0] else "body_system"
            expected.append(
                (table, sql_name, infer_sql_type(name), name == columns[0], key_count)
            )
    assert_same_rows(clinical_csv_to_sql(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("cells", "sql_type", "values"),
    [
        ("1,", "INTEGER", [1, 0]),
        (",", "FLOAT", [0.0, 0.0]),
        (",high", "VARCHAR(255)", ["N/A", "high"]),
        ("007,low", "VARCHAR(255)", ["007", "low"]),
    ],
)
def test_infers_common_type_for_metrics(
    spark, deliver, output, cells, sql_type, values
):
    source = deliver(
        ("clinical", f"{made_up.CLINICAL_HEADER},d1_a,h1_b\n1,2,F,A,3,{cells}")
    )
    schema_rows = clinical_csv_to_sql(spark, source, output).collect()
    assert {row.column_name: row.sql_type for row in schema_rows}[
        "metric_value"
    ] == sql_type
    assert "diagnosticos" not in {row.table_name for row in schema_rows}
    loaded = run_script(read_script(spark, output)).sql(
        "SELECT metric_value FROM mediciones"
    )
    assert_same_rows(loaded.fetchall(), zip(values))


@pytest.mark.parametrize("extra", ["Total (kg),total kg", "note,Note", "%"])
def test_rejects_empty_or_colliding_clinical_column_names(
    spark, deliver, output, extra
):
    source = deliver(("clinical", f"{made_up.CLINICAL_HEADER},{extra}"))
    with pytest.raises(ValueError, match="empty or collide"):
        clinical_csv_to_sql(spark, source, output)


def test_max_measurements_limits_exported_rows(spark, deliver, output):
    files = open_dataset(spark, deliver(("clinical", CLINICAL_CSV)), "clinical")
    write_clinical_script(files, output, max_measurements=5)
    loaded = run_script(read_script(spark, output)).sql(
        "SELECT metric_value FROM mediciones"
    )
    assert_same_rows(loaded.fetchall(), zip([80.0, 0.0, 90.0, 70.0, 37.5]))


def test_reports_unusable_files_bad_records_and_constraint_violations(
    spark, deliver, output
):
    bad_csv = f"{RETAIL_CSV}103,,Loose,4,,5,{2**31},Peru\n104,A1,,x,,,,\n105,A1,,{2**31},,100000000,,\n"
    retail_csv_to_sql(
        spark, deliver(("retail", bad_csv), ("retail", "InvoiceNo\n1")), output
    )
    script = SqlScript(spark, output)
    assert_same_rows(script.report("unusable_files").select("file_id"), [[2]])
    assert_same_rows(
        script.report("bad_records").select("record_no", "bad_value"), [(7, "x")]
    )
    assert_same_rows(
        script.report("violations").drop("row"),
        [
            ("Customers", "customer_id", "out_of_range"),
            ("Products", "stock_code", "null_key"),
            ("Invoices", "customer_id", "out_of_range"),
            ("Order_Details", "quantity", "out_of_range"),
            ("Order_Details", "unit_price", "out_of_range"),
        ],
    )


@pytest.mark.parametrize("dataset", run_all.SCRIPT_JOBS)
def test_skip_invalid_produces_loadable_script(spark, awkward_dir, output, dataset):
    files = open_dataset(spark, awkward_dir, dataset)
    export_result = run_all.SCRIPT_JOBS[dataset].write_script(
        files, output, skip_invalid=True
    )
    database = run_script(read_script(spark, output))
    for name, df in export_result.tables.items():
        assert len(database.sql(f"FROM {name}").fetchall()) == df.count() > 0


def test_failed_write_does_not_commit_and_rerun_replaces_script(
    spark, tmp_path, output
):
    script = SqlScript(spark, output)
    spec = TableSpec.infer("t", spark.range(1).schema)
    failing_df = spark.range(1).withColumn(
        "id", raise_error(lit("disk full")).cast("long")
    )
    with pytest.raises(Exception, match="disk full"):
        script.write("stopped", [spec], {"t": failing_df})
    assert not any("COMMIT" in path.read_text() for path in tmp_path.rglob("*.sql"))
    with pytest.raises(FileNotFoundError):
        script.files()

    for first_id in (1, 5):
        script.write("whole", [spec], {"t": spark.range(first_id, first_id + 1)})
        assert run_script(read_script(spark, output)).sql("FROM t").fetchall() == [
            (first_id,)
        ]


def test_restart_reprocesses_only_failed_dataset(spark, deliver, output, monkeypatch):
    source = deliver(
        ("titles", TITLES_CSV), ("retail", RETAIL_CSV), ("clinical", CLINICAL_CSV)
    )

    def get_statuses():
        _, commit = CommitLog(spark, output).latest()
        return [entry["status"] for entry in commit["datasets"].values()]

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup, match="retail"):
        patch.setitem(
            run_all.SCRIPT_JOBS,
            "retail",
            run_all.ScriptJob(raise_disk_full, "Invoices"),
        )
        run_all.run_all_datasets(spark, source, output)
    assert get_statuses() == ["done", "failed", "done"]
    titles_files = SqlScript(spark, f"{output}/titles").files()

    run_log_df = run_all.run_all_datasets(spark, source, output)
    assert get_statuses() == ["done"] * 3
    assert SqlScript(spark, f"{output}/titles").files() == titles_files
    assert read_script(spark, f"{output}/retail").endswith("COMMIT;\n")
    assert_same_rows(
        run_log_df,
        [
            ("titles", 1, 1, 0, 4, 0, 3),
            ("retail", 2, 1, 0, 5, 0, 3),
            ("clinical", 3, 1, 0, 4, 0, 3),
        ],
    )


def test_rerun_reprocesses_only_dataset_with_changed_files(
    spark, tmp_path, output, caplog
):
    retail_dir = tmp_path / "raw" / "retail"
    retail_dir.mkdir(parents=True)
    (retail_dir / "a.csv").write_text(RETAIL_CSV)
    (retail_dir / "empty.csv").touch()
    missing_dataset_rows = [
        ("titles", 1, 0, 0, 0, 0, 0),
        ("clinical", 3, 0, 0, 0, 0, 0),
    ]
    run_log_df = run_all.run_all_datasets(spark, str(retail_dir.parent), output)
    assert_same_rows(run_log_df, [*missing_dataset_rows, ("retail", 2, 2, 1, 5, 0, 3)])
    titles_files = SqlScript(spark, f"{output}/titles").files()
    assert "--skip-invalid" not in caplog.text

    (retail_dir / "b.csv").write_text(
        f"{made_up.RETAIL_HEADER}\n103,,Loose,4,,5,7,Peru\n"
    )
    run_log_df = run_all.run_all_datasets(spark, str(retail_dir.parent), output)
    assert_same_rows(run_log_df, [*missing_dataset_rows, ("retail", 2, 3, 1, 6, 0, 4)])
    assert SqlScript(spark, f"{output}/titles").files() == titles_files
    assert re.search("retail: .* 1 broken rules.*--skip-invalid", caplog.text)
    with pytest.raises(ValueError, match="nor a subfolder"):
        run_all.run_all_datasets(spark, str(retail_dir), output)


def test_ddl_declares_expected_types_and_primary_keys():
    # An asterisk marks a primary key column.
    show_id = "*show_id VARCHAR(20)"
    expected = {
        "actors": "*actor_id SERIAL, name VARCHAR(500)",
        "shows": f"{show_id}, type VARCHAR(50), title VARCHAR(500), date_added VARCHAR(100), "
        "release_year INT, rating VARCHAR(50), duration VARCHAR(100), description TEXT",
        "shows_actors": f"{show_id}, *actor_id INT",
        "directors": "*director_id SERIAL, name VARCHAR(255) NOT NULL",
        "countries": "*country_id SERIAL, name VARCHAR(100) NOT NULL",
        "genres": "*genre_id SERIAL, name VARCHAR(100) NOT NULL",
        "shows_directors": f"{show_id}, *director_id INT",
        "shows_countries": f"{show_id}, *country_id INT",
        "shows_genres": f"{show_id}, *genre_id INT",
        "Customers": "*CustomerID INT, Country VARCHAR(100)",
        "Products": "*StockCode VARCHAR(50), Description TEXT",
        "Invoices": "*InvoiceNo VARCHAR(50), CustomerID INT, Date DATE, Time TIME",
        "Order_Details": "*InvoiceNo VARCHAR(50), *StockCode VARCHAR(50), Quantity INT, "
        "UnitPrice DECIMAL(10,2)",
    }
    for spec, (name, columns) in zip(
        [*titles.SPECS, *retail.SPECS], expected.items(), strict=True
    ):
        primary_key = ", ".join(re.findall(r"\*(\w+)", columns))
        expected_ddl = (
            f"{name} ( {columns.replace('*', '')}, PRIMARY KEY ({primary_key})"
        )
        assert expected_ddl in " ".join(create_table(spec).split())


def test_exports_wide_metrics_and_arbitrary_headers(spark, deliver, output):
    metrics = [f"d1_m{i}" for i in range(2000)]
    wide = f"{made_up.CLINICAL_HEADER},_record,{','.join(metrics)}\n1,2,F,A,3,own"
    wide += "".join(f",{i}" for i in range(2000))
    narrow = f"{made_up.CLINICAL_HEADER},apache_3j_bodysystem,d1_m7\n2,2,F,A,3,Sepsis,5"
    schema_df = clinical_csv_to_sql(
        spark, deliver(("clinical", wide), ("clinical", narrow)), output
    )
    assert {
        ("encuentros", "record", "VARCHAR(255)", False, 2),
        ("diagnosticos", "apache_3j_bodysystem", "VARCHAR(255)", False, 2),
    } <= set(schema_df.collect())
    expected = [(1, name, i) for i, name in enumerate(metrics)]
    expected += [(2, name, 5 if name == "d1_m7" else 0) for name in metrics]
    database = run_script(read_script(spark, output))
    assert_same_rows(database.sql("FROM mediciones").fetchall(), expected)


def test_rejects_table_exceeding_column_limit():
    columns = [ColumnSpec(f"c{i}", "INT") for i in range(MAX_COLUMNS + 1)]
    assert create_table(TableSpec("wide", columns[1:]))
    with pytest.raises(ValueError, match="wide has more than"):
        create_table(TableSpec("wide", columns))


def test_mean_prices_are_exact_at_any_decimal_scale(spark):
    rng, nines = random.Random(2), "9" * 40
    groups = [
        [f"0.004{nines}"],
        [f"-0.004{nines}"],
        ["1.0000000000000000001", "1.0000000000000000002", "01.00000000000000000020"],
        ["0", "-0.00000000", "2"],
        [f"{10**18 - n}.5" for n in range(1, 300)],
    ]
    for _ in range(100):
        # Generate two high-precision prices whose mean is at or near a half-cent rounding tie.
        scale, tie = rng.randrange(4, 45), rng.choice([-1, 1]) * (
            10 * rng.randrange(99) + 5
        )
        first = rng.randrange(-(10**scale), 10**scale)
        pair = first, 2 * tie * 10 ** (scale - 3) - first + rng.randint(-1, 1)
        groups.append(
            [format(Decimal(f"{unscaled}e-{scale}"), "f") for unscaled in pair]
        )

    expected = []
    for invoice_no, prices in enumerate(groups):
        values = set(map(Fraction, prices))
        mean_cents = 100 * sum(values) / len(values)
        rounded = int(mean_cents + Fraction(1 if mean_cents > 0 else -1, 2))
        expected.append(
            (str(invoice_no), "A", Decimal(len(values)), Decimal(rounded).scaleb(-2))
        )
    lines = [
        (str(n), "A", "", 1, "", p, 1, "")
        for n, prices in enumerate(groups)
        for p in prices
    ]
    lines_df = spark.createDataFrame(
        lines, [field.name for field in retail.LAYOUT.fields]
    )
    assert_same_rows(retail.build_exact_order_details(lines_df), expected)


def test_alternate_date_formats_are_reported_and_parsed_when_configured(
    spark, deliver, output
):
    dates = ["1/2/2024 9:05", "31/12/2024 9:05", "2010-12-01 08:26", "2010-12-03 08:26"]
    dates += ["", "2/30/2024 1:00"]
    lines = [
        f"{invoice_no},A,,1,{date_str},1,7,UK"
        for invoice_no, date_str in enumerate(dates)
    ]
    source = deliver(("retail", "\n".join([made_up.RETAIL_HEADER, *lines])))
    assert_same_rows(
        retail_date_spellings(spark, source).drop("file_id"),
        [
            ("M/d/yyyy H:mm", 1, 1, "2024-01-02 09:05:00", "2024-01-02 09:05:00"),
            ("d/M/yyyy H:mm", 1, 2, "2024-12-31 09:05:00", "2024-12-31 09:05:00"),
            ("yyyy-MM-dd HH:mm", 2, 3, "2010-12-01 08:26:00", "2010-12-03 08:26:00"),
            ("missing", 1, 5, None, None),
            ("unreadable", 1, 6, None, None),
        ],
    )
    retail_csv_to_sql(spark, source, output, date_formats=["d/M/yyyy H:mm"])
    database = run_script(read_script(spark, output))
    loaded = database.sql("SELECT Date FROM Invoices ORDER BY InvoiceNo")
    assert loaded.fetchall() == list(
        zip([date(2024, 2, 1), date(2024, 12, 31), *[None] * 4])
    )
