"""Metric imputation and mortality risk models. The train/test split is by patient."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from normalform.execution import materialize, run_concurrently
from normalform.functions.numbers import nan_to_null
from normalform.learning.linear import (
    fit_linear,
    fit_logistic,
    fit_scales,
    with_features,
)
from normalform.operators.columns import columns_matching, columns_of_type
from normalform.operators.dedup import keep_first
from normalform.plans.learned.holdout import is_held_out
from normalform.sources.tables import ROW_NO, read_table

SPARSE_METRICS = ("h1_temp_max", "h1_temp_min", "h1_glucose_max", "h1_glucose_min")

# Exclude identifiers and columns that would leak the outcome.
RISK_EXCLUDED_PATTERN = rf"_id$|^(?:{ROW_NO}|died|d10_score)$"


def learned_metric_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the sparsest first-hour metrics by linear regression on age and first-day metrics."""
    flat = read_table(spark, data_dir, "icu_rows").withColumn(
        "is_test", is_held_out("patient_id")
    )
    feature_columns = ["age", *columns_matching(flat, "^d1_")]
    scales = fit_scales(
        flat.where(~col("is_test")), [*feature_columns, *SPARSE_METRICS]
    )
    df = with_features(flat, {name: scales[name] for name in feature_columns})
    df = materialize(df.select(ROW_NO, "is_test", *SPARSE_METRICS, "features"))

    def fit_predict(metric: str) -> Column:
        scale = scales[metric]
        model = fit_linear(df.where(~col("is_test")), scale.standardize(col(metric)))
        return struct(
            lit(metric).alias("metric_name"),
            col("is_test"),
            nan_to_null(col(metric)).alias("observed"),
            scale.restore(model.score()).alias("predicted"),
        )

    predictions = df.select(
        ROW_NO, inline(array(*run_concurrently(fit_predict, SPARSE_METRICS)))
    )
    return predictions.withColumn("filled_value", coalesce("observed", "predicted"))


def learned_outcome_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mortality risk per encounter by logistic regression on pre-outcome features."""
    flat = read_table(spark, data_dir, "icu_rows")
    inputs = flat.drop(*columns_matching(flat, RISK_EXCLUDED_PATTERN))
    died = col("died")
    encounters = materialize(
        keep_first(
            flat.where(col("encounter_id").isNotNull()), ["encounter_id"], ROW_NO
        )
        .withColumn("is_test", is_held_out("patient_id"))
        .withColumn("died", when(died.isin(0, 1), died))
    )
    is_training = ~col("is_test") & died.isNotNull()
    scales = fit_scales(
        encounters.where(is_training), columns_of_type(inputs, "bigint", "double")
    )
    df = with_features(
        encounters, scales, columns_of_type(inputs, "string"), curved=True
    )
    df = materialize(df.select("encounter_id", "is_test", "died", "features"))
    model = fit_logistic(df.where(is_training), successes=died, trials=lit(1))
    return df.withColumn("risk", model.probability()).drop("features")
