"""Read CSV files of any layout and encoding, split into record blocks for parallel parsing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    bit_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    get,
    lit,
    posexplode_outer,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
)

from normalform.execution import materialize
from normalform.functions import csv_syntax
from normalform.functions.numbers import infer_type_flag, resolve_type_flags

RECORDS_PER_BLOCK = 2048


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files.

    `headers` has one row per file: file_id, dataset, any other source metadata, and header (an
    array of column names). `blocks` has the same columns and at least one row per file, each with
    an array of raw `records` numbered from `first_record_no`. The header is record 0.
    """

    headers: DataFrame
    blocks: DataFrame

    def where(self, condition: Column) -> "CsvFiles":
        """Filter files by a `condition` on the columns of `headers`."""
        return CsvFiles(self.headers.where(condition), self.blocks.where(condition))

    def only(self, file_ids: DataFrame) -> "CsvFiles":
        """Keep only the files whose file_id is in `file_ids`."""
        return CsvFiles(
            self.headers.join(file_ids, "file_id", "left_semi"),
            self.blocks.join(file_ids, "file_id", "left_semi"),
        )

    def union(self, other: "CsvFiles") -> "CsvFiles":
        headers = self.headers.unionByName(other.headers)
        return CsvFiles(headers, self.blocks.unionByName(other.blocks))

    def with_stored_headers(self) -> "CsvFiles":
        """Return a copy with `headers` materialized, so reading it does not decode files again."""
        return CsvFiles(materialize(self.headers), self.blocks)

    def records(self, with_header: bool = False, **per_file_cols: Column) -> DataFrame:
        """Return one row per record with the file columns, `per_file_cols`, record_no and fields.

        `unclosed_line` holds the first line of a record with an unclosed quote, otherwise null.
        `with_header` includes record 0, and a row without fields for each empty file.
        """
        # A record with an unclosed quote extends to the end of the file, so it is last in its block.
        last_record = try_element_at("records", lit(-1))
        unclosed_by_offset = create_map(
            size("records") - 1, substring_index(last_record, "\n", 1)
        )
        blocks = self.blocks.withColumns(
            {
                **per_file_cols,
                "unclosed": when(
                    csv_syntax.has_unclosed_quote(last_record), unclosed_by_offset
                ),
            }
        )
        parsed = posexplode_outer(transform("records", csv_syntax.split_fields))
        passthrough_cols = [*self.headers.columns, *per_file_cols]
        parsed = parsed.alias("offset", "fields")
        rows = blocks.select(*passthrough_cols, "first_record_no", "unclosed", parsed)
        record_no = (col("first_record_no") + col("offset")).alias("record_no")
        unclosed_line = col("unclosed")[col("offset")].alias("unclosed_line")
        rows = rows.select(*passthrough_cols, record_no, "fields", unclosed_line)
        return rows if with_header else rows.where(col("record_no") > 0)

    def cells(self) -> DataFrame:
        """Return one row per record and header column.

        Missing cells are null. Records with extra fields are skipped.
        """
        records = self.records().where(~has_extra_fields())
        return _explode_columns(records, "record_no")

    def column_types(self) -> DataFrame:
        """Infer the narrowest type and count present and missing values per file and column."""
        records = self.records(with_header=True).where(~has_extra_fields())
        is_data = col("record_no") > 0
        cell = when(is_data, col("cell"))
        return (
            _explode_columns(records, "record_no")
            .groupBy("file_id", "column_no", "column_name")
            .agg(
                resolve_type_flags(bit_or(infer_type_flag(cell))).alias(
                    "inferred_type"
                ),
                count(cell).alias("value_count"),
                count_if(is_data & cell.isNull()).alias("missing_count"),
            )
        )


def cell_at(position: Column) -> Column:
    """Return the field at zero-based `position` of a `CsvFiles.records` row, or null if missing."""
    return csv_syntax.null_if_missing(get("fields", position))


def has_extra_fields() -> Column:
    """Check whether a `CsvFiles.records` row has more fields than its header."""
    return array_size("fields") > array_size("header")


def from_contents(
    files: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> CsvFiles:
    """Build `CsvFiles` from a DataFrame with one file per row: file_id, dataset and binary content.

    The task that reads a file only finds its block boundaries. The blocks are then repartitioned,
    so a very large file is parsed by many tasks.
    """
    metadata_cols = files.drop("content").columns
    decoded = files.select(
        *metadata_cols, csv_syntax.decode(col("content")).alias("text")
    )
    decoded = with_header(decoded, csv_syntax.first_record(col("text")))
    exploded_blocks = posexplode_outer(
        csv_syntax.split_blocks(col("text"), records_per_block)
    )
    blocks = (
        decoded.select(
            *metadata_cols, "header", exploded_blocks.alias("block_no", "block")
        )
        .repartition("file_id", "block_no")
        .select(
            *metadata_cols,
            "header",
            (col("block_no").cast("long") * records_per_block).alias("first_record_no"),
            csv_syntax.split_records(col("block")).alias("records"),
        )
    )
    return CsvFiles(decoded.select(*metadata_cols, "header"), blocks)


def with_header(files: DataFrame, header_record: Column) -> DataFrame:
    """Add `header`, the normalized column names from `header_record` (empty if unparseable)."""
    record = col("_header_record")
    header = col("header")
    is_parseable = (record != "") & ~csv_syntax.has_unclosed_quote(record)
    fields = when(is_parseable, csv_syntax.split_fields(record)).otherwise(array())
    return (
        files.withColumn("_header_record", header_record)
        .withColumn("header", csv_syntax.fill_blank_headers(fields))
        # Explode a one-element array so downstream filters cannot inline and repeat the parsing.
        .withColumn(
            "header", explode(array(csv_syntax.rename_duplicate_headers(header)))
        )
        .drop("_header_record")
    )


def _explode_columns(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    columns = posexplode_outer("header").alias("position", "column_name")
    return records.select("file_id", *passthrough_cols, "fields", columns).select(
        "file_id",
        *passthrough_cols,
        (col("position") + 1).alias("column_no"),
        "column_name",
        cell_at(col("position")).alias("cell"),
    )
