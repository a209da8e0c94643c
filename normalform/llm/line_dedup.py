"""Remove lines that repeat across documents, such as menus, notices and licence lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
)

from normalform.llm.columns import (
    WHITESPACE,
    digest,
    document_key,
    evaluate_once,
    lower_ascii,
    null_to_empty,
    unnest_row,
    nest_row,
)
from normalform.llm.staging import stage, store


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove repeated lines from `text` and add `n_lines` (original count) and `n_dropped`.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed
    and A-Z lowercased. A line is dropped if its key has at least `min_length` code points and
    occurs in at least `min_documents` documents. With `keep_first`, all occurrences in the
    smallest `doc_id` containing the key are kept.

    A null or empty text counts as one empty line and is returned empty, as is a text whose lines
    are all dropped. Rows with the same id count as one document, so duplicate rows alone do not
    cause drops. Rows with a null id count as one document that sorts last. Other columns are
    preserved.
    """
    positions = _find_dropped_positions(docs, min_documents, min_length, keep_first)
    # No text has been shuffled yet. It is shuffled once here, and a hash join avoids sorting it.
    rows = nest_row(docs, document=document_key()).join(
        positions.hint("shuffle_hash"), "document", "left"
    )
    rows = evaluate_once(rows, lines=split(null_to_empty("row.text"), "\n"))
    dropped_positions = coalesce("positions", array())
    kept_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    return unnest_row(
        rows,
        text=array_join(transform(kept_positions, lambda pos: col("lines")[pos]), "\n"),
        n_lines=size("lines").cast("bigint"),
        n_dropped=size(dropped_positions).cast("bigint"),
    )


@stage
def _find_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int, keep_first: bool
) -> DataFrame:
    """Return (document, positions) for each document with lines to drop."""
    trimmed_line = btrim("line", lit(WHITESPACE))
    lines = store(
        docs.select("doc_id", "text", document_key().alias("document"))
        .select(
            "*",
            posexplode(split(null_to_empty("text"), "\n")).alias("position", "line"),
        )
        .where(length(trimmed_line) >= min_length)
        .select(
            "doc_id",
            "document",
            "position",
            digest(lower_ascii(trimmed_line)).alias("hash"),
        )
    )
    repeated_hashes = store(
        lines.select("hash", "doc_id")
        .distinct()
        .groupBy("hash")
        .agg(count("*").alias("documents"), F.min("doc_id").alias("first_id"))
        .where(col("documents") >= min_documents)
    )
    dropped_lines = lines.join(repeated_hashes, "hash")
    if keep_first:
        dropped_lines = dropped_lines.where(~col("doc_id").eqNullSafe(col("first_id")))
    return dropped_lines.groupBy("document").agg(
        collect_set("position").alias("positions")
    )
