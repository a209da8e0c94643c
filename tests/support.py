"""Test helpers for comparing results and querying a data directory with DuckDB."""

import math
import re
import uuid
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from normalform.sinks.sql_script import SqlScript
from tests.made_up import SCHEMAS

# Plan small data as if it were large: multiple shuffle partitions and no automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Every query is tested on these data directories. The edge-case one also uses a time zone with DST.
SPARK_CONF_BY_DATA_DIR = {
    "medium_dir": {},
    "awkward_dir": {
        **CLUSTER_LIKE_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


def connect(data_dir):
    """Open an in-memory DuckDB database with a view for every table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_rows(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, sql):
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert sorted(result.columns) == sorted(expected.column_names)
    assert_same_rows(
        result, zip(*(expected[name].to_pylist() for name in result.columns))
    )


def measure_shuffle_metric(df, metric="shuffleBytesWritten"):
    """Execute `df` and sum `metric` over the shuffle exchanges in its physical plan."""

    def sum_metric(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def count_rows_read(spark, action):
    """Call `action` and return the total number of rows its Spark jobs read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def read_script(spark, output_dir):
    files = SqlScript(spark, str(output_dir)).files()
    return b"".join(Path(name).read_bytes() for name in files).decode()


def run_script(script, times=1):
    """Run a load script in an in-memory DuckDB database and return the connection.

    DuckDB differs from PostgreSQL in three ways that matter here: its FLOAT has only four bytes,
    it has no SERIAL, and it rejects ON CONFLICT for a table without a key.
    """
    script = script.replace("_id SERIAL", "_id INT")
    tables = re.findall(r"CREATE TABLE IF NOT EXISTS (\w+) (.*?);", script, re.DOTALL)
    keyless_inserts = [
        f"INSERT INTO {name} " for name, ddl in tables if "PRIMARY KEY" not in ddl
    ]
    connection = duckdb.connect()
    for statement in (
        connection.extract_statements(script.replace(" FLOAT", " DOUBLE")) * times
    ):
        sql = statement.query
        if any(prefix in sql for prefix in keyless_inserts):
            sql = sql.replace(" ON CONFLICT DO NOTHING", "")
        connection.execute(sql)
    return connection


def _sort_rows(rows):
    def sort_key(row):
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right
