"""Test that table sets store data losslessly and commit atomically."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, raise_error

from normalform.sinks import table_set
from normalform.sinks.commits import CommitLog
from normalform.sinks.table_set import TableSet
from tests import made_up
from tests.support import assert_same_rows


@pytest.fixture
def target(spark, tmp_path):
    return TableSet(spark, str(tmp_path))


def make_failing_df(spark):
    return spark.range(1).withColumn("id", raise_error(lit("disk full")).cast("long"))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_strings_round_trip(spark, target, file_format):
    rng = random.Random(5)
    symbols = [
        '"',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "\\",
        "#",
        "a",
        "'",
        "\0",
        "\ufeff",
        "\x85",
        "𠇛",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randint(1, 4))) for _ in range(3000)]
    texts += made_up.TEXTS
    rows = [(text, rng.choice(texts), rng.choice(made_up.TEXTS)) for text in texts]
    rows += [(None, None, None), ("a", "b", "c")]
    target.replace(
        {"t": spark.createDataFrame(rows, "a string, b string, c string")}, file_format
    )
    assert_same_rows(target.read("t"), rows)


def test_numbers_and_dates_round_trip_through_csv(spark, target):
    rows = [
        (2**63 - 1, 0.1 + 0.2, Decimal("-0.01"), date(1500, 1, 1)),
        (None, math.inf, None, date(2024, 2, 29)),
        (0, 5e-324, Decimal("99999999.99"), None),
    ]
    df = spark.createDataFrame(rows, "a bigint, b double, c decimal(10,2), d date")
    target.replace({"t": df, "empty": df.limit(0)}, "csv")
    assert set(target.read("t").collect()) == set(rows)
    assert target.read("empty").count() == 0


def test_csv_preserves_timestamp_microseconds(spark, target):
    rows = [(datetime(2024, 3, 10, 12, 30, 0, 123456),) * 2]
    target.replace(
        {"t": spark.createDataFrame(rows, "a timestamp_ntz, b timestamp")}, "csv"
    )
    assert_same_rows(target.read("t"), rows)


def test_csv_rejects_single_column_table_with_nulls(spark, target):
    with pytest.raises(ValueError, match="empty lines"):
        target.replace({"t": spark.createDataFrame([(None,)], "only string")}, "csv")


def test_replace_is_atomic(spark, target):
    with pytest.raises(Exception, match="disk full"):
        target.replace({"a": spark.range(1), "b": make_failing_df(spark)})
    assert target.names() == []

    target.replace({"a": spark.range(2), "b": spark.range(2)})
    with pytest.raises(Exception, match="disk full"):
        target.replace({"a": spark.range(9), "b": make_failing_df(spark)})
    assert target.read("a").count() == 2

    target.replace({"a": spark.range(3)})
    assert {name: df.count() for name, df in target.read_all().items()} == {"a": 3}


def test_named_load_is_resumable_and_idempotent(spark, target):
    target.begin("monday").append("a", spark.range(2))
    assert target.names() == []

    for _ in range(2):
        load = target.begin("monday")
        load.append("a", make_failing_df(spark))
        load.append("b", spark.range(3))
        load.commit()
        assert (target.read("a").count(), target.read("b").count()) == (2, 3)


def test_stale_load_cannot_overwrite_concurrent_commit(spark, target):
    stale_load = target.begin()
    stale_load.append("a", spark.range(1))
    target.replace({"a": spark.range(5)})
    with pytest.raises(FileExistsError):
        stale_load.commit()
    assert target.read("a").count() == 5


def test_append_rejects_schema_mismatch(spark, target):
    target.replace({"a": spark.range(1)})
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        target.begin().append("a", spark.range(1).toDF("other"))


def test_upsert_keeps_latest_version_per_key_and_compacts_folders(
    spark, target, monkeypatch
):
    monkeypatch.setattr(table_set, "MAX_FOLDERS", 3)
    expected = {}
    updates = [
        (range(i, i + 3), version) for i, version in enumerate([5, 1, 9, 4, 2, 8])
    ]
    for keys, version in [(range(20_000), 3), *updates]:
        df = spark.range(keys.start, keys.stop, numPartitions=1).withColumn(
            "v", lit(version)
        )
        load = target.begin()
        load.upsert("t", df, ["id"], "v")
        load.commit()
        expected |= {key: max(version, expected.get(key, 0)) for key in keys}
    assert_same_rows(target.read("t"), expected.items())
    folders = target.folders()["t"]
    assert len(folders) <= 3 and "/v000001-" in folders[0]


def test_commit_log_returns_latest_commit(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() == (0, {})
    for version in range(1, 20):
        commit_log.publish({"number": version}, after=version - 1)
        assert commit_log.latest() == (version, {"number": version})
