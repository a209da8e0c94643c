"""Splitting CSV files into blocks and chunks does not affect parsing. All files are synthetic."""

import gzip
import random

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, spark_partition_id

from normalform.plans.retail.jobs import write_script
from normalform.sources import csv_layouts
from normalform.sources.csv_files import from_contents
from normalform.sources.csv_input import open_dataset
from normalform.sources.csv_on_disk import MAX_UNCLOSED_CHUNKS, from_path
from normalform.sources.tables import read_table
from tests import made_up
from tests import plain_python as plain
from tests.support import assert_same_rows


def read_csv_from_table(spark, *contents, **options):
    rows = [
        (file_id, "any", content) for file_id, content in enumerate(contents, start=1)
    ]
    files_df = spark.createDataFrame(
        rows, "file_id bigint, dataset string, content binary"
    )
    return from_contents(files_df, **options)


def read_csv_from_disk(spark, directory, *contents, **options):
    for index, content in enumerate(contents):
        (directory / f"{index:04d}.csv").write_bytes(content)
    return from_path(spark, str(directory), "any", whole_file_bytes=0, **options)


def records(files):
    return files.records().select("file_id", "header", "record_no", "fields")


def expected_records(files):
    return [
        (f.file_id, f.header, *record) for f in files for record in f.records.items()
    ]


@pytest.mark.parametrize("size", [1, 3])
def test_records_are_independent_of_block_size(
    spark, awkward_dir, like_a_cluster, size
):
    files = from_contents(
        read_table(spark, awkward_dir, "raw_files"), records_per_block=size
    )
    assert_same_rows(records(files), expected_records(plain.files(awkward_dir)))


def test_large_file_is_parsed_in_parallel(spark, like_a_cluster):
    files = read_csv_from_table(spark, b"n\n" + b"1\n" * 5000, records_per_block=50)
    partition_counts = files.records().groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 2000


@pytest.mark.parametrize(("lines", "split_bytes"), [(1, "1m"), (3, "2k"), (2048, "1m")])
def test_disk_source_matches_table_source(
    spark, awkward_dir, like_a_cluster, configure, tmp_path, lines, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure({"spark.sql.files.maxPartitionNum": "8"})
    contents = [file.content for file in plain.files(awkward_dir)]
    files = read_csv_from_disk(spark, tmp_path, *contents, lines_per_piece=lines)
    expected = [
        plain.ParsedCsvFile(i, "any", content)
        for i, content in enumerate(contents, start=1)
    ]
    assert_same_rows(records(files), expected_records(expected))


def test_random_quotes_and_line_breaks_match_python_parser(
    spark, like_a_cluster, tmp_path
):
    rng = random.Random(3)
    symbols = ['"', '"', ",", "\n", "\r\n", "a", " ", "\\"]
    contents = [
        f"h\n{''.join(rng.choices(symbols, k=80))}\n".encode() for _ in range(30)
    ]
    expected = expected_records(
        plain.ParsedCsvFile(i, "any", c) for i, c in enumerate(contents, start=1)
    )
    assert_same_rows(
        records(read_csv_from_table(spark, *contents, records_per_block=2)), expected
    )
    assert_same_rows(
        records(read_csv_from_disk(spark, tmp_path, *contents, lines_per_piece=2)),
        expected,
    )


def test_long_fields_and_records_are_not_truncated(spark):
    field = 'a "quoted" line\n' * 100_000
    content = 'text\n"{}"\n{}\n'.format(
        field.replace('"', '""'), '"x",' * 50_000
    ).encode()
    first, second = (
        read_csv_from_table(spark, content).records().orderBy("record_no").collect()
    )
    assert first.fields == [field]
    assert len(second.fields) == 50_001


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    [record] = read_csv_from_table(spark, b"a,b\r\nx\ry,z\r\r\n").records().collect()
    assert record.fields == ["x\ry", "z\r"]


def test_large_files_are_read_in_chunks(spark, tmp_path, configure):
    (tmp_path / "large.csv").write_text('a,b\n1,"x\ny"\n')
    (tmp_path / "small.csv").write_text("a\n2")
    configure({"spark.sql.sources.binaryFile.maxLength": "5"})
    files = from_path(spark, str(tmp_path), "any", whole_file_bytes=5)
    delivery = csv_layouts.read_inferred_delivery(files, "any")
    assert_same_rows(delivery.good.select("a", "b"), [(1, "x\ny"), (2, None)])


def test_gzip_files_are_decompressed(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a,b\n1,caf\xe9\n"))
    files = open_dataset(spark, str(tmp_path), "any")
    assert_same_rows(records(files), [(1, ["a", "b"], 1, ["1", "café"])])


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_dataset(spark, str(tmp_path / "nowhere"), "titles")


def test_whole_file_and_chunked_reads_produce_same_statements_and_reports(
    spark, tmp_path
):
    def make_csv(country, header=made_up.RETAIL_HEADER):
        return f"{header}\n1,A,{country},1,,1,7,{country}".encode("latin-1")

    bom = b"\xef\xbb\xbf"
    contents = {
        "a b.csv": make_csv("first"),
        "a!b.csv": make_csv("second"),
        "a%20+é.csv": make_csv("third") + b"\r",
        "empty.csv": b"",
        "mark only.csv": bom,
        "marked latin.csv": bom + make_csv("café"),
        "marked latin.csv.gz": gzip.compress(bom + make_csv("café")),
        "marked.csv": bom + make_csv("fourth"),
        "open header.csv": make_csv("fifth", made_up.RETAIL_HEADER + ',"note'),
        "open record.csv": make_csv("sixth")
        + b'\n2,B,"never closed\n'
        + b"3,C,x,1,,1,8,UK\n" * 200,
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)

    def collect_outputs(**options):
        files = from_path(spark, str(tmp_path / "in"), "retail", **options)
        result = write_script(files, str(tmp_path / "out"))
        tables = result.statements(), *result.delivery.reports.values()
        return [df.collect() for df in tables]

    statements, unusable_files, bad_records = whole_file_outputs = collect_outputs()
    for left, right in zip(
        whole_file_outputs, collect_outputs(whole_file_bytes=0, lines_per_piece=2)
    ):
        assert_same_rows(left, right)
    assert any("Customers VALUES (7, 'first')" in row.statement for row in statements)
    assert sorted(row.file_id for row in unusable_files) == [4, 5, 6, 7, 9]
    assert [(row.reason, row.fields) for row in bad_records] == [
        ("unclosed_quote", ['2,B,"never closed'])
    ]


def test_unclosed_quote_does_not_buffer_entire_file(spark, tmp_path):
    files = read_csv_from_disk(
        spark, tmp_path, b'a\n"open\n' + b"line\n" * 1000, lines_per_piece=2
    )
    [record] = files.records().collect()
    assert record.unclosed_line == '"open'
    assert record.fields[0].count("\n") <= 2 * MAX_UNCLOSED_CHUNKS


def test_contents_are_read_once_for_headers_and_once_for_records(spark):
    read_count = spark.sparkContext.accumulator(0)

    def add_content_column(batches):
        for batch in batches:
            read_count.add(1)
            yield batch.append_column("content", pa.array([b"a,b\n1,2\n"]))

    metadata_df = spark.range(1, numPartitions=1).selectExpr(
        "id AS file_id", "'any' AS dataset"
    )
    files = metadata_df.mapInArrow(
        add_content_column, "file_id long, dataset string, content binary"
    )
    files = from_contents(files.withColumn("file_name", lit("f")))
    delivery = csv_layouts.read_inferred_delivery(files, "any")
    for df in (delivery.files, delivery.good, *delivery.reports.values()):
        df.collect()
    assert read_count.value == 2


def test_headers_do_not_collide_with_internal_columns(spark, tmp_path):
    (tmp_path / "f.csv").write_text("_record,_RECORD_,_group,_0\n1,2,3,4\n")
    delivery = csv_layouts.read_inferred_delivery(
        open_dataset(spark, str(tmp_path), "any"), "any"
    )
    [row] = delivery.good.drop(delivery.order).collect()
    assert row.asDict() == {"_record": 1, "_RECORD_": 2, "_group": 3, "_0": 4}
