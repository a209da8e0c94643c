"""The clinical data model: five tables derived from wide encounter rows.

Only the `REQUIRED` columns must exist. Missing optional attributes are skipped, metric columns are
matched by name, and all other columns remain in the encounters table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from normalform.functions.constants import typed_literal
from normalform.operators.cleaning import impute_by_type, replace_nans_with_null
from normalform.operators.columns import (
    columns_matching,
    drop_existing,
    drop_unnamed,
    require_columns,
    sanitize_names,
    select_existing,
    select_required,
    split_by_pattern,
)
from normalform.operators.dedup import keep_first, keep_last_distinct
from normalform.operators.reshape import unpivot, unpivot_head
from normalform.schema import ForeignKey, TableSpec
from normalform.sources.csv_layouts import Field, Layout
from normalform.sources.tables import ROW_NO

PATIENTS = "pacientes"
CARE_UNITS = "unidades_uci"
DIAGNOSES = "diagnosticos"
ENCOUNTERS = "encuentros"
MEASUREMENTS = "mediciones"

REQUIRED = ("encounter_id", "patient_id", "gender", "ethnicity", "icu_id")
LAYOUT = Layout("clinical", [Field(name, name) for name in REQUIRED])

# Matches first-day (d1_) and first-hour (h1_) readings.
METRIC_PATTERN = r"^[dh]1_"

# Source columns of each dimension, with the key first.
PATIENT_COLUMNS = ("patient_id", "gender", "ethnicity")
CARE_UNIT_COLUMNS = ("icu_id", "icu_type", "hospital_id", "icu_admit_source")
DIAGNOSIS_COLUMNS = ("apache_3j_diagnosis", "apache_3j_bodysystem")
DIAGNOSIS_NAMES = dict(zip(DIAGNOSIS_COLUMNS, ("diagnosis_code", "body_system")))

# BMI can be derived from height and weight, so it is not stored.
DERIVED_COLUMNS = ("bmi",)

PRIMARY_KEYS = {
    PATIENTS: "patient_id",
    CARE_UNITS: "icu_id",
    DIAGNOSES: "diagnosis_code",
    ENCOUNTERS: "encounter_id",
}
FOREIGN_KEYS = {
    ENCOUNTERS: (ForeignKey("patient_id", PATIENTS), ForeignKey("icu_id", CARE_UNITS)),
    MEASUREMENTS: (ForeignKey("encounter_id", ENCOUNTERS),),
}


def get_metric_columns(df: DataFrame) -> list[str]:
    return columns_matching(df, METRIC_PATTERN)


def clean_encounters(df: DataFrame, impute: bool = True) -> DataFrame:
    """Drop unnamed columns, then either impute missing values or replace NaNs with null.

    With `impute`, a missing reading is indistinguishable from an observed 0.
    """
    pruned_df = drop_unnamed(df)
    return impute_by_type(pruned_df) if impute else replace_nans_with_null(pruned_df)


def patients(rows: DataFrame, order_by: str = ROW_NO) -> DataFrame:
    """Return the latest distinct version of each patient."""
    versions_df = select_required(rows, [*PATIENT_COLUMNS, order_by])
    return keep_last_distinct(versions_df, ["patient_id"], order_by).drop(order_by)


def extract_care_units(rows: DataFrame, order_by: str = ROW_NO) -> DataFrame:
    """Return one row per care unit, taken from its first encounter."""
    units_df = select_existing(rows, [*CARE_UNIT_COLUMNS, order_by])
    return keep_first(units_df, ["icu_id"], order_by).drop(order_by)


def diagnoses(rows: DataFrame, order_by: str = ROW_NO) -> DataFrame:
    """Return each diagnosis code with the body system from its first encounter.

    If only one diagnosis column exists, return its distinct values.
    """
    diagnoses_df = select_existing(rows, [*DIAGNOSIS_COLUMNS, order_by])
    deduped_df = keep_first(diagnoses_df, diagnoses_df.columns[:1], order_by).drop(
        order_by
    )
    return (
        deduped_df.withColumnsRenamed(DIAGNOSIS_NAMES)
        if len(deduped_df.columns) > 1
        else deduped_df
    )


def encounters(rows: DataFrame, order_by: str = ROW_NO) -> DataFrame:
    """Drop metrics, dimension attributes and derived columns, and make column names SQL-safe.

    All rows and the `order_by` column are preserved.
    """
    base_df, _ = split_by_pattern(rows, METRIC_PATTERN, ["encounter_id"])
    dim_cols = [*PATIENT_COLUMNS[1:], *CARE_UNIT_COLUMNS[1:], *DIAGNOSIS_COLUMNS[1:]]
    return sanitize_names(
        drop_existing(base_df, [*dim_cols, *DERIVED_COLUMNS]), keep=[order_by]
    )


def first_encounters(rows: DataFrame, order_by: str = ROW_NO) -> DataFrame:
    """Return `encounters` deduplicated by encounter_id, keeping the first row."""
    return keep_first(encounters(rows, order_by), ["encounter_id"], order_by).drop(
        order_by
    )


def measurements(
    rows: DataFrame, ids: tuple[str, ...] = ("encounter_id",)
) -> DataFrame:
    """Unpivot the metric columns into (`ids`, metric_name, metric_value) rows."""
    _, wide_df = split_by_pattern(rows, METRIC_PATTERN, ids)
    return unpivot(wide_df, ids, "metric_name", "metric_value")


def get_first_measurements(
    rows: DataFrame, limit: int, order_by: str = ROW_NO
) -> DataFrame:
    """Return the first `limit` measurements, numbered in a `position` column.

    Rows are ordered by metric position, then by `order_by`.
    """
    _, wide_df = split_by_pattern(rows, METRIC_PATTERN, ["encounter_id", order_by])
    return unpivot_head(
        wide_df, ["encounter_id"], "metric_name", "metric_value", order_by, limit
    )


def explode_measurements(
    rows: DataFrame,
    values_col: str,
    metrics: Sequence[str],
    order_by: str,
    limit: int | None = None,
) -> DataFrame:
    """Explode the `values_col` array, whose elements match `metrics`, into imputed measurements.

    If `limit` is set, return only the first rows, ordered by metric position, then by `order_by`.
    """
    wide_df = select_required(rows, ["encounter_id", order_by, values_col])
    if limit is not None:
        wide_df = wide_df.orderBy(order_by).limit(limit)
    long_df = wide_df.select(
        "*", posexplode(values_col).alias("position", "metric_value")
    )
    if limit is not None:
        long_df = long_df.orderBy("position", order_by).limit(limit)
    metric_name = typed_literal(metrics, "array<string>")[col("position")].alias(
        "metric_name"
    )
    return impute_by_type(long_df.select("encounter_id", metric_name, "metric_value"))


def get_observed_measurements(df: DataFrame, ids: tuple[str, ...]) -> DataFrame:
    """Return `measurements` with missing readings dropped rather than imputed."""
    return measurements(df, ids).dropna(subset=["metric_value"])


def normalize(
    df: DataFrame,
    order_by: str = ROW_NO,
    *,
    one_row_per_key: bool = False,
    impute: bool = True
) -> dict[str, DataFrame]:
    """Return the normalized tables in load order.

    The diagnoses table is included only if `df` has a diagnosis column. Duplicate encounters are
    retained unless `one_row_per_key` is set to deduplicate them for a database load.
    """
    require_columns(df, [order_by, *REQUIRED])
    clean_df = clean_encounters(df, impute)
    tables = {
        PATIENTS: patients(clean_df, order_by),
        CARE_UNITS: extract_care_units(clean_df, order_by),
    }
    if set(DIAGNOSIS_COLUMNS) & set(clean_df.columns):
        tables[DIAGNOSES] = diagnoses(clean_df, order_by)
    build_fact_table = first_encounters if one_row_per_key else encounters
    tables[ENCOUNTERS] = build_fact_table(clean_df, order_by).drop(order_by)
    tables[MEASUREMENTS] = measurements(clean_df)
    return tables


def infer_table_specs(tables: Mapping[str, DataFrame]) -> list[TableSpec]:
    """Infer a `TableSpec` for each clinical table from its schema."""
    specs = []
    for name, df in tables.items():
        key = PRIMARY_KEYS.get(name)
        primary_key = [key] if key in df.columns else []
        specs.append(
            TableSpec.infer(name, df.schema, primary_key, FOREIGN_KEYS.get(name, ()))
        )
    return specs
