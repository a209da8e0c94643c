"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

A single plan is computed for the whole corpus from the length histogram, which has at most
`capacity` entries (see `bin_plan`). Pieces are then numbered in length order, and the row number
determines the placement. No task has to hold all the pieces of one length.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from normalform.llm.bin_plan import BinGroup, plan_bins
from normalform.llm.columns import unnest_row, nest_row
from normalform.llm.staging import stage, store
from normalform.operators.ordering import number_rows

_RUN_FIELDS = (
    "run_length",
    "first_number",
    "pieces",
    "first_sequence",
    "copies",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each (doc_id, piece, length) row a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    ordered by a hash of `doc_id` and `piece`, so the result does not depend on the partitioning.
    Duplicate rows and rows with null ids each get their own placement. A piece whose length is null
    or outside 1 to `capacity` gets a null placement. Other columns are preserved.
    """
    length = col("length").cast("bigint")
    sort_hash = xxhash64("doc_id", "piece")
    rows = store(
        nest_row(
            pieces, key=monotonically_increasing_id(), length=length, draw=sort_hash
        )
    )
    placements = _assign_placements(
        rows.drop("row").where(col("length").between(1, capacity)), capacity
    )
    joined = rows.join(placements.hint("shuffle_hash"), "key", "left")
    return unnest_row(joined, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' `doc_ids`, `offsets` and concatenated `ids`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.where(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


@stage
def _assign_placements(rows: DataFrame, capacity: int) -> DataFrame:
    """Return (key, sequence_id, offset) for every row."""
    histogram = dict(rows.groupBy("length").count().collect())
    runs = rows.sparkSession.createDataFrame(
        _build_placement_runs(plan_bins(histogram, capacity))
    )
    numbered = number_rows(rows, ["length", "draw", "key"], "number", first=0)
    index = col("number") - col("first_number")
    in_run = (
        (col("length") == col("run_length")) & (index >= 0) & (index < col("pieces"))
    )
    return numbered.join(broadcast(runs), in_run).select(
        "key",
        (col("first_sequence") + call_function("div", index, "copies")).alias(
            "sequence_id"
        ),
        (col("first_offset") + index % col("copies") * col("length")).alias("offset"),
    )


def _build_placement_runs(plan: Sequence[BinGroup]) -> pa.Table:
    """Build the ranges of piece numbers that map to the same slots in consecutive sequences.

    A plan has a few bin groups per length, each with under sqrt(2 * capacity) distinct lengths.
    """
    slots, sequence_id = [], 0
    for contents, num_bins in plan:
        offset = 0
        for length, copies in contents:
            slots.append((length, num_bins * copies, sequence_id, copies, offset))
            offset += length * copies
        sequence_id += num_bins

    runs, first_number = [], 0
    for length, num_pieces, *placement in sorted(slots):
        runs.append(
            dict(zip(_RUN_FIELDS, (length, first_number, num_pieces, *placement)))
        )
        first_number += num_pieces
    return pa.Table.from_pylist(runs, pa.schema(dict.fromkeys(_RUN_FIELDS, pa.int64())))
