"""Maintain clinical tables from a stream of encounters that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from normalform.execution import materialize, resolve_output_path
from normalform.operators.cleaning import replace_nans_with_null
from normalform.operators.reshape import unpivot
from normalform.plans.clinical import model
from normalform.sinks.table_set import Load, TableSet
from normalform.sources.tables import ROW_NO, stream_table
from normalform.streaming.runner import (
    BATCH_ID,
    BYTES_PER_BATCH,
    AVAILABLE_NOW,
    Trigger,
    start,
)


def maintain_patients(
    encounters: DataFrame, target: TableSet, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert all distinct patient versions into `patient_versions` and the latest into `patients`.

    All versions are retained because a late-arriving row can move a version's start earlier,
    making a previously superseded version the latest.
    """
    version_starts = (
        model.clean_encounters(encounters)
        .groupBy(*model.PATIENT_COLUMNS)
        .agg(F.min(ROW_NO).alias("since_row_no"))
    )

    def upsert_patients(updates: DataFrame, load: Load) -> None:
        batch_id = lit(load.batch).cast("long").alias(BATCH_ID)
        updates = materialize(updates.select("*", batch_id))
        load.upsert("patient_versions", updates, model.PATIENT_COLUMNS, BATCH_ID)
        latest_version = max_by(
            struct("gender", "ethnicity", "since_row_no"), "since_row_no"
        )
        patients = (
            load.read("patient_versions", matching=updates.select("patient_id"))
            .groupBy("patient_id")
            .agg(latest_version.alias("last"), count("*").alias("version_count"))
            .select("patient_id", "last.*", "version_count", batch_id)
        )
        load.upsert("patients", patients, ["patient_id"], BATCH_ID)

    return start(
        version_starts, target, upsert_patients, output_mode="update", trigger=trigger
    )


def maintain_measurements(
    encounters: DataFrame, target: TableSet, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest non-null, non-NaN reading per encounter and metric into `measurements`.

    The source row number is the upsert version, so late-arriving older rows cannot overwrite newer
    readings and no streaming state is needed.
    """

    def get_latest_reading(metric: str) -> Column:
        reading_row_no = when(col(metric).isNotNull(), col(ROW_NO))
        value = max_by(metric, reading_row_no)
        source_row_no = F.max(reading_row_no)
        return struct(
            value.alias("metric_value"), source_row_no.alias("source_row_no")
        ).alias(metric)

    latest_readings = [
        get_latest_reading(metric) for metric in model.get_metric_columns(encounters)
    ]
    key_cols = ["encounter_id", "metric_name"]

    def upsert_readings(batch: DataFrame, load: Load) -> None:
        # Deduplicate resubmitted encounters before unpivoting to avoid shuffling long-format rows.
        rows = replace_nans_with_null(batch).where(col("encounter_id").isNotNull())
        wide_df = rows.groupBy("encounter_id").agg(*latest_readings)
        long_df = unpivot(wide_df, ["encounter_id"], "metric_name", "reading")
        load.upsert(
            "measurements",
            long_df.select(*key_cols, "reading.*").dropna(),
            key_cols,
            "source_row_no",
        )

    return start(encounters, target, upsert_readings, trigger=trigger)


def stream_patient_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process new rows in icu_rows and return the updated `patients` table."""
    target = TableSet(spark, resolve_output_path(spark, output, "patients-stream"))
    encounters = stream_table(spark, data_dir, "icu_rows", BYTES_PER_BATCH)
    maintain_patients(encounters, target).awaitTermination()
    return target.read("patients").drop(BATCH_ID)


def stream_measurements_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new readings from icu_rows and return the updated `measurements` table."""
    target = TableSet(spark, resolve_output_path(spark, output, "measurements-stream"))
    encounters = stream_table(spark, data_dir, "icu_rows", BYTES_PER_BATCH)
    maintain_measurements(encounters, target).awaitTermination()
    return target.read("measurements")
