"""The joins that reconstruct invoice lines avoid sorting and partition skew."""

import re

from pyspark.sql.functions import spark_partition_id

from normalform.operators import partitioning
from normalform.operators.joins import lookup
from normalform.plans.retail.audits import retail_lossless_join
from tests import made_up
from tests.support import assert_same_rows


def test_lossless_join_avoids_sort_and_compares_columns_before_next_shuffle(
    spark, like_a_cluster, tmp_path
):
    lines = [
        {"row_no": n, "invoice_no": "i", "stock_code": "s", "customer_id": n // 3}
        for n in (1, 2, 3)
    ]
    result = retail_lossless_join(
        spark, made_up.write_tables(tmp_path, retail_rows=lines)
    )
    assert_same_rows(result, [(3, "i", "s", True, False, False, False)])
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Sort \[(invoice_no|stock_code)", plan)
    assert re.search(
        r"Exchange hashpartitioning\(stock_code.*\n.*AS country_changed", plan
    )


def test_lookup_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200)
    skewed_df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(
        skewed_df, lookup_df, partitioning.KeyLayout.of(skewed_df, ["key"]), "left"
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 1000
    )
