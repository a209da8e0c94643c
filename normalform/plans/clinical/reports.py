"""Analytical reports on the normalized clinical tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from normalform.execution import materialize_all
from normalform.functions.constants import create_literal_table
from normalform.functions.numbers import sum_or_zero
from normalform.operators.cleaning import fill_defaults, replace_nans_with_null
from normalform.operators.dedup import keep_first
from normalform.operators.joins import lookup
from normalform.operators.quantiles import summarize
from normalform.plans.clinical import model
from normalform.sources.tables import ROW_NO, read_table


def icu_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, mean and exact median of observed values by ICU type and metric."""
    raw_df = read_table(spark, data_dir, "icu_rows")
    units_df = model.extract_care_units(
        model.clean_encounters(raw_df.select(ROW_NO, "icu_id", "icu_type"))
    )
    filled_df = fill_defaults(raw_df, {"encounter_id": 0, "icu_id": 0})
    encounters_df = _deduplicate_encounters(
        filled_df, "icu_id", *model.get_metric_columns(raw_df)
    )
    readings_df = model.get_observed_measurements(
        lookup(encounters_df, units_df, ["icu_id"]), ids=("icu_type",)
    )
    summary_df = summarize(
        readings_df, ["icu_type", "metric_name"], "metric_value", {"median": 0.5}
    )
    renames = {stat: f"{stat}_reading" for stat in ("min", "max", "mean", "median")}
    return summary_df.withColumnsRenamed({"count": "reading_count", **renames})


def body_system_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute encounter count, patient count and death rate by diagnosis body system and gender."""
    raw_df = read_table(spark, data_dir, "icu_rows")
    # Convert the outcome to boolean so that imputation does not treat unknown as survived.
    died = col("died")
    clean_df = model.clean_encounters(
        raw_df.withColumn("died", when(died.isin(0, 1), died == 1))
    )
    dimensions = materialize_all(
        {"diagnoses": model.diagnoses(clean_df), "patients": model.patients(clean_df)}
    )
    return (
        _deduplicate_encounters(clean_df, "patient_id", "apache_3j_diagnosis", "died")
        .withColumnsRenamed(model.DIAGNOSIS_NAMES)
        .groupBy("diagnosis_code", "patient_id", "died")
        .count()
        .join(dimensions["diagnoses"], "diagnosis_code")
        .join(dimensions["patients"], "patient_id")
        .groupBy("body_system", "gender")
        .agg(
            F.sum("count").alias("encounter_count"),
            count_distinct("patient_id").alias("patient_count"),
            sum_or_zero(when(died.isNotNull(), col("count"))).alias("known_outcomes"),
            sum_or_zero(when(died, col("count"))).alias("deaths"),
        )
        .withColumn("death_rate", try_divide("deaths", "known_outcomes"))
    )


def measurements_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max readings as columns, per encounter, period and vital sign."""
    raw_df = read_table(spark, data_dir, "icu_rows")
    metrics = model.get_metric_columns(raw_df)

    def build_min_max_struct(prefix: str) -> Column:
        period, vital = prefix.split("_", 1)
        aliases = [(f"{prefix}_{stat}", f"{stat}_reading") for stat in ("min", "max")]
        return struct(
            lit(period).alias("period_name"),
            lit(vital).alias("vital"),
            *(
                (col(m) if m in metrics else lit(None)).alias(name)
                for m, name in aliases
            ),
        )

    metric_prefixes = dict.fromkeys(
        m[:-4] for m in metrics if m.endswith(("_min", "_max"))
    )
    min_reading = col("min_reading")
    max_reading = col("max_reading")
    return (
        replace_nans_with_null(
            _deduplicate_encounters(
                raw_df.where(col("encounter_id").isNotNull()), *metrics
            )
        )
        .select(
            "encounter_id", inline(array(*map(build_min_max_struct, metric_prefixes)))
        )
        .where(min_reading.isNotNull() | max_reading.isNotNull())
        .withColumn("is_inverted", coalesce(min_reading > max_reading, lit(False)))
    )


def imputation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric before and after zero imputation, and count the true zeros it masks."""
    raw_df = read_table(spark, data_dir, "icu_rows")
    long_df = model.measurements(replace_nans_with_null(raw_df), ids=())
    observed = col("metric_value")
    imputed = zeroifnull("metric_value")
    stats_df = long_df.groupBy("metric_name").agg(
        count(observed).alias("observed_count"),
        count_if(observed.isNull()).alias("missing_count"),
        count_if(observed == 0).alias("true_zeros"),
        avg(observed).alias("observed_mean"),
        stddev_pop(observed).alias("observed_stddev"),
        avg(imputed).alias("filled_mean"),
        stddev_pop(imputed).alias("filled_stddev"),
    )
    metrics_df = create_literal_table(
        spark, zip(model.get_metric_columns(raw_df)), "metric_name string"
    )
    count_cols = ["observed_count", "missing_count", "true_zeros"]
    return metrics_df.join(stats_df, "metric_name", "left").fillna(0, count_cols)


def _deduplicate_encounters(df: DataFrame, *columns: str) -> DataFrame:
    return keep_first(
        df.select("encounter_id", ROW_NO, *columns), ["encounter_id"], ROW_NO
    )
