"""Read the Parquet tables in a data directory: raw files, flat rows and previously stored data.

A table `name` is stored as the file or directory `<data_dir>/<name>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

# A flat row's unique position in its source. It defines the ordering for "first" and "last".
ROW_NO = "row_no"

FLAT_TABLES = ("title_rows", "retail_rows", "icu_rows")

_METRICS = ", ".join(
    f"{period}_{vital}_{stat} double"
    for period in ("h1", "d1")
    for vital in ("pulse", "sysbp", "resp", "temp", "glucose")
    for stat in ("max", "min")
)

# Streams need explicit schemas, which cannot be inferred from files that have not arrived yet.
STREAM_SCHEMAS = {
    "raw_files": (
        "file_id bigint, dataset string, file_name string, arrived_at timestamp_ntz, content binary"
    ),
    "title_rows": (
        "row_no bigint, show_id string, show_type string, title string, director string, "
        "cast_list string, country string, date_added string, release_year bigint, rating string, "
        "duration string, listed_in string, description string"
    ),
    "retail_rows": (
        "row_no bigint, invoice_no string, stock_code string, description string, quantity bigint, "
        "invoice_date string, unit_price double, customer_id bigint, country string"
    ),
    "icu_rows": (
        "row_no bigint, encounter_id bigint, patient_id bigint, hospital_id bigint, age bigint, "
        "bmi double, elective bigint, ethnicity string, gender string, height_cm double, "
        "weight_kg double, icu_admit_source string, icu_id bigint, icu_type string, "
        "stay_type string, apache_3j_diagnosis double, apache_3j_bodysystem string, "
        f"{_METRICS}, d10_score bigint, died bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream that processes new files, oldest first.

    Without `bytes_per_batch`, each micro-batch contains all files added since the previous one.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The streaming file source requires a directory unless the path is a glob pattern.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
