"""Shuffles whose partitions stay small enough to be grouped, sorted or joined in memory.

With a fixed partition count, partitions grow with the input until tasks spill, which costs an extra
disk write per sort or aggregation. Here the partition count scales with the row count instead. Hot
keys are detected by sampling, which affects only how rows are partitioned, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    rand,
    sequence,
    when,
)

from normalform.functions.names import backticked
from normalform.functions.numbers import sum_or_zero

ROWS_PER_TASK = 500_000

# A key is hot if it has at least this fraction of all rows, or a quarter of one task's rows.
_FREQUENT_SHARE = 1 / 500
_SAMPLES_PER_FREQUENT_KEY = 16


@dataclass(frozen=True)
class KeyLayout:
    """The distribution of a table's rows over `key`. `frequent` holds the hashes of hot keys."""

    key: Sequence[str]
    row_count: int
    frequent: Sequence[int]

    @classmethod
    def of(
        cls, table: DataFrame, key: Sequence[str], weight_col: str | None = None
    ) -> "KeyLayout":
        """Profile the key distribution of `table`, whose key should be cheap to rescan.

        For a pre-aggregated table, `weight_col` holds the number of rows each row represents.
        """
        row_count = (
            table.agg(sum_or_zero(weight_col)).first()[0]
            if weight_col
            else table.count()
        )
        [hot_key_counts] = find_hot_key_hashes(table, row_count, [key], weight_col)
        return cls(key, row_count, list(hot_key_counts))

    def per_key(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `aggregate` in a single shuffle. Each of its groupings must include the key."""
        regular_df, hot_df = self.split(rows)
        return aggregate(regular_df).union(aggregate(hot_df))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into regular-key rows, partitioned by key, and hot-key rows."""
        regular_df = rows.where(~self._is_frequent)
        return partition_by(regular_df, self.row_count, self.key), rows.where(
            self._is_frequent
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted inner or left join to a `table` with at most one row per key.

        Hot keys are salted across tasks, and their `table` rows are replicated for each salt value.
        """
        # With fewer partitions than its default, Spark would shuffle both sides again.
        num_partitions = max(_task_count(self.row_count), _shuffle_partitions(rows))
        salt = pmod(F.hash(*map(backticked, rows.columns)), num_partitions)
        max_salt = when(self._is_frequent, num_partitions - 1).otherwise(0)
        salted_df = rows.withColumn(
            "_share", when(self._is_frequent, salt).otherwise(0)
        )
        replicated_df = table.withColumn("_share", explode(sequence(lit(0), max_salt)))
        join_keys = [*self.key, "_share"]
        left, right = (
            df.repartition(num_partitions, *map(backticked, join_keys))
            for df in (salted_df, replicated_df)
        )
        return left.join(right.hint("shuffle_hash"), join_keys, how).drop("_share")

    @property
    def _is_frequent(self) -> Column:
        columns = ", ".join(map(backticked, self.key))
        hashes = ", ".join(map(str, self.frequent))
        return expr(f"hash({columns}) IN ({hashes})") if hashes else lit(False)


def partition_by(df: DataFrame, row_count: int, key: Sequence[str]) -> DataFrame:
    """Repartition by `key`, with enough partitions for about `row_count` rows in total."""
    num_tasks = _task_count(row_count)
    columns = map(backticked, key)
    return (
        df.repartition(num_tasks, *columns)
        if num_tasks > _default_task_count(df)
        else df.repartition(*columns)
    )


def find_hot_key_hashes(
    table: DataFrame,
    row_count: int,
    keys: Sequence[Sequence[str]],
    weight_col: str | None = None,
) -> list[dict[int, int]]:
    """For each key, map the `hash` of each hot value to its row count in a sample.

    The frequency threshold bounds the number of hot values. With `weight_col`, each row of `table`
    is sampled as if it occurred that many times.
    """
    num_tasks = max(_task_count(row_count), _shuffle_partitions(table))
    sample_size = _SAMPLES_PER_FREQUENT_KEY / min(_FREQUENT_SHARE, 1 / (4 * num_tasks))
    hashes = array(*(F.hash(*map(backticked, key)) for key in keys))
    fraction = min(1.0, sample_size / max(row_count, 1))
    if weight_col:
        sampled_weight = floor(col(weight_col) * fraction + rand(seed=0))
        sample_df = table.withColumn("_drawn", sampled_weight).where(col("_drawn") > 0)
    else:
        sample_df = table.sample(fraction, seed=0).withColumn("_drawn", lit(1))
    counts_df = (
        sample_df.select("_drawn", posexplode(hashes))
        .groupBy("pos", "col")
        .agg(F.sum("_drawn").alias("count"))
        .where(col("count") >= _SAMPLES_PER_FREQUENT_KEY)
    )
    hot_key_counts: list[dict[int, int]] = [{} for _ in keys]
    for key_index, key_hash, count in counts_df.collect():
        hot_key_counts[key_index][key_hash] = count
    return hot_key_counts


def _task_count(row_count: int) -> int:
    return -(-row_count // ROWS_PER_TASK)


def _default_task_count(df: DataFrame) -> int:
    """Return Spark's default number of post-shuffle tasks for a moderately sized shuffle."""
    return min(_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
