"""Apply streaming micro-batches to a table set with exactly-once semantics."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from normalform.execution import materialize, scratch_scope
from normalform.sinks.table_set import Load, TableSet

# Caps the micro-batch size, which also limits how many rows a hot key can send to one task.
BYTES_PER_BATCH = 64 * 2**30

# Version column for upserts: a row from a later batch supersedes an earlier one.
BATCH_ID = "batch_id"

Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


class BatchSteps(NamedTuple):
    """Settings for committing a large batch in ascending `order_by` ranges of about `rows` rows.

    Intended for jobs that keep the first row per key. They must read all pending files at once,
    since files can arrive out of order, but should not lose all progress to a failure near the end.
    """

    order_by: str
    rows: int


def start(
    stream: DataFrame,
    target: TableSet,
    apply_batch: Callable[[DataFrame, Load], None],
    *,
    output_mode: str = "append",
    trigger: Trigger = AVAILABLE_NOW,
    steps: BatchSteps | None = None,
) -> StreamingQuery:
    """Start a query that atomically commits the changes from `apply_batch` with each batch ID.

    The checkpoint is stored inside the target, so a query restarted on the same target resumes
    where the last one stopped. Replaying a committed batch is a no-op.
    """
    checkpoint_dir = target.root / "_progress"
    if target.begin(batch=0).is_committed and not checkpoint_dir.exists():
        raise ValueError(
            f"{checkpoint_dir.path} is gone, so new batches would be mistaken for replays"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        load = target.begin(batch=batch_id)
        if load.is_committed:
            # Stateful operators save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            if steps:
                batch = _commit_intermediate_steps(
                    materialize(batch), target, apply_batch, steps
                )
                load = target.begin(batch=batch_id)
            apply_batch(batch, load)
            load.commit()

    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )


def _commit_intermediate_steps(
    batch: DataFrame,
    target: TableSet,
    apply_batch: Callable[[DataFrame, Load], None],
    steps: BatchSteps,
) -> DataFrame:
    """Commit all but the last step of a batch and return the remaining rows.

    An interrupted run resumes from the last committed high-water mark.
    """
    order_col = col(steps.order_by)

    def get_pending_rows() -> DataFrame:
        high_water_mark = target.begin().reached
        return (
            batch
            if high_water_mark is None
            else batch.where((order_col > high_water_mark) | order_col.isNull())
        )

    num_steps = -(-get_pending_rows().count() // steps.rows)
    if num_steps > 1:
        quantiles = percentile_approx(
            order_col, [step / num_steps for step in range(1, num_steps)]
        )
        for upper_bound in sorted(
            set(get_pending_rows().agg(quantiles).first()[0] or ())
        ):
            with scratch_scope():
                load = target.begin()
                apply_batch(get_pending_rows().where(order_col <= upper_bound), load)
                load.reached = upper_bound
                load.commit()
    return get_pending_rows()
