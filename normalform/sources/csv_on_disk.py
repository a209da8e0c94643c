"""Read CSV files from a file system in parallel, including large files with multiline records.

Spark's CSV reader assigns a multiline file to a single task, because a task that starts mid-file
cannot know whether it is inside quotes. This module reads large files as plain lines and groups
them into chunks. Each chunk is summarized for both initial quote states, a prefix scan over the
summaries resolves the actual state, and only records that span chunks are reassembled.

Small files are read whole, which takes far fewer steps. Files are listed and assigned IDs before
the read strategy is chosen, and both strategies produce the same records.
"""

import codecs

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    endswith,
    explode,
    expr,
    get,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    when,
    zeroifnull,
)

from normalform.execution import materialize, run_concurrently
from normalform.functions import csv_syntax
from normalform.operators.joins import lookup, with_membership
from normalform.operators.ordering import SortedGroups, number_rows
from normalform.sources.csv_files import (
    RECORDS_PER_BLOCK,
    CsvFiles,
    from_contents,
    with_header,
)
from normalform.storage import Location

# Larger files are read in chunks, as are compressed files, whose uncompressed size is unknown.
WHOLE_FILE_BYTES = 64 * 2**20
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"

# An unclosed quote turns the rest of the file into one bad record. Only its start is reported, so
# at most this many of its chunks are reassembled.
MAX_UNCLOSED_CHUNKS = 32


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a file, directory or glob as (file_id, file_name, length, modified).

    File IDs are assigned in name order.
    """
    scanned = _scan(spark, path, "binaryFile")
    # Spark lists zero-byte files but returns no rows for them.
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(scanned.inputFiles(), pa.string())})
    )
    metadata = scanned.select(
        "file_name", "length", col("modificationTime").alias("modified")
    )
    files = uris.select(_normalize_file_name(col("uri"))).join(
        metadata, "file_name", "left"
    )
    return number_rows(files.fillna(0), ["file_name"], "file_id")


def from_path(
    spark: SparkSession,
    path: str,
    dataset: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    lines_per_piece: int = RECORDS_PER_BLOCK,
) -> CsvFiles:
    """Open the files found by `list_files` as `dataset`. The trailing newline is optional."""
    files = list_files(spark, path).withColumn("dataset", lit(dataset))
    is_large = col("file_name").rlike(_COMPRESSED_FILE_PATTERN) | (
        col("length") > whole_file_bytes
    )
    metadata_cols = ["file_id", "dataset", "file_name"]
    small_files = files.where(~is_large).select(metadata_cols)
    large_files = files.where(is_large).select(metadata_cols)

    contents = (
        _scan(spark, path, "binaryFile").where(~is_large).select("file_name", "content")
    )
    content = coalesce("content", lit(b""))
    newline = lit(b"\n")
    terminated = when(endswith(content, newline), content).otherwise(
        concat(content, newline)
    )
    small_csvs = from_contents(
        small_files.join(contents, "file_name", "left").withColumn(
            "content", terminated
        )
    )
    if large_files.isEmpty():
        return small_csvs
    lines = _scan(spark, path, "text", lineSep="\n").where(is_large)
    return small_csvs.union(
        _parse_chunked_files(
            large_files, materialize(_read_chunks(lines, lines_per_piece))
        )
    )


def _scan(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    """Read `path`, adding each file's `file_name` and `length`. Filters on these prune files."""
    rows = spark.read.load(path, file_format, recursiveFileLookup=True, **options)
    name = _normalize_file_name(col("_metadata.file_path"))
    length = col("_metadata.file_size")
    return rows.withColumns({"file_name": name, "length": length})


def _normalize_file_name(uri: Column) -> Column:
    """Normalize the different URI formats Spark uses for a file to a canonical name."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"^(\w+):///", "$1:/").alias("file_name")


def _parse_chunked_files(files: DataFrame, raw_chunks: DataFrame) -> CsvFiles:
    encodings = raw_chunks.groupBy("file_name").agg(
        bool_and("is_utf8").alias("is_utf8"), F.min("piece").alias("first_piece")
    )
    file_metadata = materialize(files.join(encodings, "file_name"))
    raw_chunks = _restore_byte_order_marks(
        raw_chunks.drop("is_utf8"), file_metadata.where(~col("is_utf8"))
    )
    quote_states = _resolve_quote_states(materialize(_summarize_chunks(raw_chunks)))

    text = when(col("is_utf8"), col("content").cast("string")).otherwise(
        _decode_latin_1()
    )
    chunks = lookup(
        raw_chunks,
        quote_states.join(file_metadata, "file_name"),
        ["file_name", "piece"],
    )
    chunks = chunks.withColumn(
        "records", _split_chunk(text, col("starts_in_quotes") == 1)
    )

    leading_blocks = _build_record_blocks(
        chunks.where(col("begun") - col("starts_in_quotes") == 0)
    )
    header_records = (
        leading_blocks.where(col("first_record_no") == 0)
        .groupBy("file_id")
        .agg(F.max(get("records", 0)).alias("record"))
    )
    headers = with_header(files.join(header_records, "file_id", "left"), col("record"))
    headers = materialize(headers.drop("record"))
    empty_blocks = headers.select(
        "file_id", lit(0).alias("first_record_no"), array().alias("records")
    )
    return CsvFiles(
        headers,
        _build_record_blocks(chunks).unionByName(empty_blocks).join(headers, "file_id"),
    )


def _restore_byte_order_marks(
    raw_chunks: DataFrame, non_utf8_files: DataFrame
) -> DataFrame:
    """Restore the UTF-8 byte order mark (BOM) in any `non_utf8_files` that start with one.

    In these files the BOM bytes are data, but Spark's line reader silently strips them, so the
    first bytes of each file are read again.
    """
    spark = raw_chunks.sparkSession
    bom = codecs.BOM_UTF8
    names = [row.file_name for row in non_utf8_files.select("file_name").collect()]
    prefixes = run_concurrently(
        lambda name: Location(spark, name).read_start(len(bom)), names
    )
    if not (
        bom_files := [name for name, prefix in zip(names, prefixes) if prefix == bom]
    ):
        return raw_chunks
    first_chunks = non_utf8_files.join(
        spark.createDataFrame(pa.table({"file_name": bom_files})), "file_name"
    )
    first_chunks = materialize(
        first_chunks.select("file_name", col("first_piece").alias("piece"))
    )
    content = concat(when(col("is_marked"), bom).otherwise(b""), "content")
    return with_membership(raw_chunks, first_chunks, "is_marked").withColumn(
        "content", content
    )


def _read_chunks(lines: DataFrame, lines_per_piece: int) -> DataFrame:
    """Group consecutive lines into binary chunks: (file_name, piece, content, is_utf8).

    `piece` is the chunk's sort key within its file.
    """
    lines = lines.select(
        "file_name",
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("line_id"),
        concat("value", lit("\n")).alias("line"),
    )
    chunk_key = struct(
        "split_start", expr(f"line_id div {lines_per_piece}").alias("run")
    )
    chunks = lines.groupBy("file_name", chunk_key.alias("piece")).agg(
        _concat_in_order("line", "line_id").cast("binary").alias("content")
    )
    return chunks.withColumn("is_utf8", csv_syntax.is_utf8(col("content")))


def _summarize_chunks(raw_chunks: DataFrame) -> DataFrame:
    """Compute each chunk's final quote state and the number of records that start in it.

    Both are computed for each possible initial state: `outside` and `inside` quotes.
    """

    def split_with_state(starts_in_quotes: bool) -> Column:
        # CSV syntax is all ASCII, which both encodings share, so Latin-1 is safe here.
        return _split_chunk(_decode_latin_1(), lit(starts_in_quotes))

    def summarize(records_col: str, continued_count: int) -> Column:
        ends_in_quotes = csv_syntax.has_unclosed_quote(
            try_element_at(records_col, lit(-1))
        )
        return struct(
            zeroifnull(ends_in_quotes.cast("int")).alias("ends_in_quotes"),
            (size(records_col) - continued_count).alias("begins"),
        ).alias(records_col)

    split_chunks = raw_chunks.withColumns(
        {"outside": split_with_state(False), "inside": split_with_state(True)}
    )
    return split_chunks.select(
        "file_name", "piece", summarize("outside", 0), summarize("inside", 1)
    )


def _resolve_quote_states(summaries: DataFrame) -> DataFrame:
    """Resolve starts_in_quotes and ends_in_quotes (0 or 1) for each chunk.

    `begun` is the number of records that started in earlier chunks of the file.
    """
    # A chunk preserves the quote state, flips it, or resets it to a fixed value. The state is thus
    # the parity of the end states since the last reset, each assuming a start outside quotes.
    end_state = col("outside.ends_in_quotes")
    resets_state = end_state == col("inside.ends_in_quotes")
    resolved_summary = when(col("starts_in_quotes") == 1, col("inside")).otherwise(
        col("outside")
    )
    states = (
        SortedGroups.of(summaries, ["file_name"], ["piece"])
        .with_sum_before("flips", end_state)
        .with_previous("flips_at_reset", when(resets_state, col("flips")))
        .rows.withColumn(
            "starts_in_quotes", (col("flips") - zeroifnull("flips_at_reset")) % 2
        )
        .withColumn("actual", resolved_summary)
        .select("file_name", "piece", "starts_in_quotes", "actual.*")
    )
    numbered_chunks = materialize(
        SortedGroups.of(states, ["file_name"], ["piece"])
        .with_sum_before("begun", col("begins"))
        .with_sum_before("piece_no", lit(1))
        .rows
    )
    last_records = numbered_chunks.groupBy("file_name").agg(
        F.max(when(col("begins") > 0, col("piece_no"))).alias("last_begun_in"),
        (max_by("ends_in_quotes", "piece_no") == 1).alias("never_closes"),
    )
    exceeds_limit = col("piece_no") >= col("last_begun_in") + MAX_UNCLOSED_CHUNKS
    should_drop = col("never_closes") & exceeds_limit
    return lookup(numbered_chunks, last_records, ["file_name"]).where(~should_drop)


def _build_record_blocks(chunks: DataFrame) -> DataFrame:
    """Build one block of complete records per chunk, plus one per record that spans chunks."""
    records = col("records")
    offset = col("offset")
    starts_in_quotes = col("starts_in_quotes")
    ends_in_quotes = col("ends_in_quotes")
    complete_records = F.slice(
        records, starts_in_quotes + 1, greatest(col("begins") - ends_in_quotes, lit(0))
    )
    chunk_blocks = chunks.select("file_id", "begun", complete_records).toDF(
        "file_id", "first_record_no", "records"
    )

    fragment_offsets = array(
        when(starts_in_quotes == 1, 0), when(ends_in_quotes == 1, size(records) - 1)
    )
    spanning_blocks = (
        chunks.where(starts_in_quotes + ends_in_quotes > 0)
        .withColumn("offset", explode(array_distinct(array_compact(fragment_offsets))))
        .withColumn("fragment", records[offset])
        .groupBy(
            "file_id",
            (col("begun") - starts_in_quotes + offset).alias("first_record_no"),
        )
        .agg(array(_concat_in_order("fragment", "piece")).alias("records"))
    )
    return chunk_blocks.unionByName(spanning_blocks)


def _split_chunk(text: Column, starts_in_quotes: Column) -> Column:
    """Split a chunk into records. The first and last may be partial."""
    prefixed_records = csv_syntax.split_records(concat(lit('"'), text))
    without_added_quote = transform(
        prefixed_records,
        lambda record, i: when(i == 0, substr(record, lit(2))).otherwise(record),
    )
    return when(starts_in_quotes, without_added_quote).otherwise(
        csv_syntax.split_records(text)
    )


def _decode_latin_1() -> Column:
    return decode("content", csv_syntax.FALLBACK_ENCODING)


def _concat_in_order(text_col: str, order_by: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_by, text_col)))[text_col], ""
    )
