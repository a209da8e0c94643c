"""Test the physical plan properties needed to handle large and skewed inputs."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from normalform import execution
from normalform.cli import get_available_queries
from normalform.operators.catalogs import build_bridge, build_catalog
from normalform.operators.joins import lookup
from normalform.operators.ordering import SortedGroups
from normalform.operators.quantiles import summarize

QUERIES = get_available_queries()


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark, like_a_cluster, configure):
    """Return a DataFrame with a third of its rows on one key, and lower the AQE skew threshold."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr("xxhash64(id) AS id", "if(id % 3 = 0, 0, id) AS key")


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("retail_customers", {"row_no", "customer_id", "country"}),
        ("retail_invoices", {"row_no", "invoice_no", "invoice_date", "customer_id"}),
        ("clinical_patients", {"row_no", "patient_id", "gender", "ethnicity"}),
        ("top_actors_per_genre", {"show_id", "cast_list", "listed_in"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, name, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(QUERIES[name](spark, small_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


def test_filters_are_pushed_down(spark, small_dir):
    plan = get_final_plan(QUERIES["retail_order_details"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(invoice_no), IsNotNull(stock_code)]" in plan


@pytest.mark.parametrize(
    "name",
    ["titles_shows", "titles_bridges", "retail_clean_lines", "retail_surrogate_keys"]
    + [
        "clinical_patients",
        "csv_scan_cells",
        "csv_schema_drift",
        "returns_match_sales",
    ],
)
def test_avoids_python_udfs_single_partitions_and_cross_joins(
    spark, small_dir, like_a_cluster, name
):
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|Python|InArrow", plan
    )


def test_deduplication_and_top_n_reduce_rows_before_shuffle(spark, small_dir):
    assert "partial_min_by" in get_final_plan(
        QUERIES["retail_customers"](spark, small_dir)
    )
    plan = get_final_plan(QUERIES["top_actors_per_genre"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


def test_aggregate_lookup_uses_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        lookup(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_build_bridge_uses_skew_join(skewed):
    assert "skew=true" in get_final_plan(
        build_bridge(skewed, build_catalog(skewed, "key", "key_id"))
    )


def test_quantile_summary_uses_skew_join(skewed):
    values_df = skewed.withColumn("id", col("id").cast("double"))
    assert "skew=true" in get_final_plan(
        summarize(values_df, ["key"], "id", {"median": 0.5})
    )


def test_small_lookup_table_avoids_shuffle(spark):
    df = spark.range(10**7).selectExpr("id % 5 AS key")
    joined_df = lookup(df, df.groupBy("key").count(), ["key"]).where("key = count")
    assert (
        "Exchange hashpartitioning"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_ordered_scan_splits_skewed_group_across_partitions(skewed):
    df = SortedGroups.of(skewed, ["key"], ["id"]).with_sum_before("n", lit(1)).rows
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max("n")).collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 90_000 / 6
    assert max(max_sum for *_, max_sum in partition_stats) == 30_000 - 1


def test_intermediate_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    with execution.scratch_scope():
        [df] = execution.materialize_all(
            {"t": spark.range(3, numPartitions=1)}
        ).values()
        [path] = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert path.is_relative_to(
            execution.get_scratch_root(spark).removeprefix("file:")
        )
        assert path.exists()
    assert not path.exists()


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(execution, "SCRATCH_SETTING", "spark.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        execution.get_scratch_root(spark)
