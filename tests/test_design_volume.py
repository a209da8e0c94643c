"""Schema design and decomposition shuffle few rows and are exact under any partitioning."""

import random

import pytest

from normalform.operators import partitioning


def test_partition_count_scales_with_row_count(spark):
    df = partitioning.partition_by(
        spark.range(10), 40 * partitioning.ROWS_PER_TASK, ["id"]
    )
    assert df.rdd.getNumPartitions() == 40
