"""DuckDB reference SQL defining the expected results of the clinical queries."""

from normalform.plans.duckdb_sql import (
    FIRST_READINGS,
    IMPUTED,
    METRICS,
    PATIENTS,
    READINGS,
    first_row_per_key,
    quote_literal,
    union_all,
)

_ENCOUNTER_COLUMNS = (
    "encounter_id, patient_id, age, elective, height_cm, weight_kg, icu_id, stay_type, "
    "apache_3j_diagnosis, d10_score, died"
)

CLINICAL_PATIENTS = f"SELECT patient_id, gender, ethnicity FROM {PATIENTS}"

CLINICAL_ICU_UNITS = f"""
SELECT icu_id, icu_type, hospital_id, icu_admit_source FROM {first_row_per_key(IMPUTED, "icu_id")}
"""

CLINICAL_DIAGNOSES = f"""
SELECT apache_3j_diagnosis AS diagnosis_code, apache_3j_bodysystem AS body_system
FROM {first_row_per_key(IMPUTED, "apache_3j_diagnosis")}
"""

CLINICAL_ENCOUNTERS = f"SELECT row_no, {_ENCOUNTER_COLUMNS} FROM {IMPUTED}"

CLINICAL_MEASUREMENTS = f"""
SELECT coalesce(encounter_id, 0) AS encounter_id, metric_name,
    coalesce(metric_value, 0) AS metric_value
FROM {READINGS}
"""

CLINICAL_NORMALIZE = union_all(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, {column_count} AS column_count,
        coalesce(sum(length({text_expr})), 0)::BIGINT AS text_chars,
        coalesce(sum({double_expr}), 0)::DOUBLE AS double_total
    FROM ({query})
    """
    for table_name, query, column_count, text_expr, double_expr in [
        ("pacientes", CLINICAL_PATIENTS, 3, "gender || ethnicity", "0"),
        ("unidades_uci", CLINICAL_ICU_UNITS, 4, "icu_type || icu_admit_source", "0"),
        ("diagnosticos", CLINICAL_DIAGNOSES, 2, "body_system", "diagnosis_code"),
        (
            "encuentros",
            CLINICAL_ENCOUNTERS,
            11,
            "stay_type",
            "height_cm + weight_kg + apache_3j_diagnosis",
        ),
        ("mediciones", CLINICAL_MEASUREMENTS, 3, "metric_name", "metric_value"),
    ]
)

MEASUREMENTS_EXPORT_LIMIT = f"""
SELECT position AS export_no, coalesce(encounter_id, 0) AS encounter_id, metric_name,
    coalesce(metric_value, 0) AS metric_value
FROM {FIRST_READINGS}
"""

CLINICAL_NAMED_INSERTS = f"""
SELECT encounter_id,
    'INSERT INTO encuentros ({_ENCOUNTER_COLUMNS}) VALUES ('
        || concat_ws(', ', {_ENCOUNTER_COLUMNS}) || ') ON CONFLICT DO NOTHING;' AS statement
FROM (
    SELECT * REPLACE ({quote_literal("stay_type")} AS stay_type)
    FROM {first_row_per_key(IMPUTED, "encounter_id")}
)
"""

CLINICAL_LOAD_RESTART = union_all(
    f"""
    SELECT '{table_name}' AS table_name, 0::BIGINT AS rows_after_stop, {count_expr} AS rows_after_restart,
        {reload_factor} * {count_expr} AS rows_after_reload
    FROM {IMPUTED}
    """
    for table_name, count_expr, reload_factor in [
        ("pacientes", "count(DISTINCT patient_id)", 1),
        ("unidades_uci", "count(DISTINCT icu_id)", 1),
        ("diagnosticos", "count(DISTINCT apache_3j_diagnosis)", 1),
        ("encuentros", "count(DISTINCT encounter_id)", 1),
        ("mediciones", "20 * count(*)", 2),
    ]
)

PATIENTS_UPSERT = f"""
SELECT patient_id, sent.gender, sent.ethnicity,
    CASE
        WHEN kept.patient_id IS NULL THEN 'inserted'
        WHEN kept.gender = sent.gender AND kept.ethnicity = sent.ethnicity THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM {PATIENTS} sent LEFT JOIN stored_patients kept USING (patient_id)
UNION ALL
SELECT *, 'kept' FROM stored_patients ANTI JOIN {PATIENTS} USING (patient_id)
"""

ICU_METRIC_SUMMARY = f"""
SELECT unit.icu_type, metric_name, count(*) AS reading_count, min(metric_value) AS min_reading,
    max(metric_value) AS max_reading, avg(metric_value) AS mean_reading,
    median(metric_value) AS median_reading
FROM {READINGS} reading
JOIN ({CLINICAL_ICU_UNITS}) unit ON unit.icu_id = coalesce(reading.icu_id, 0)
WHERE metric_value IS NOT NULL
    AND row_no IN (SELECT min(row_no) FROM {IMPUTED} GROUP BY encounter_id)
GROUP BY ALL
"""

BODY_SYSTEM_OUTCOMES = f"""
WITH encounters AS (
    SELECT patient_id, apache_3j_diagnosis AS diagnosis_code, outcome
    FROM {first_row_per_key(IMPUTED, "encounter_id")}
    JOIN (SELECT row_no, died AS outcome FROM icu_rows) USING (row_no)
)
SELECT body_system, gender, count(*) AS encounter_count,
    count(DISTINCT patient_id) AS patient_count,
    count(*) FILTER (outcome IN (0, 1)) AS known_outcomes, count(*) FILTER (outcome = 1) AS deaths,
    deaths / nullif(known_outcomes, 0) AS death_rate
FROM encounters
JOIN ({CLINICAL_DIAGNOSES}) USING (diagnosis_code)
JOIN {PATIENTS} USING (patient_id)
GROUP BY body_system, gender
"""

MEASUREMENTS_PIVOT = f"""
SELECT *, coalesce(min_reading > max_reading, false) AS is_inverted FROM (
    SELECT encounter_id, split_part(metric_name, '_', 1) AS period_name,
        split_part(metric_name, '_', 2) AS vital,
        max(metric_value) FILTER (metric_name LIKE '%min') AS min_reading,
        max(metric_value) FILTER (metric_name LIKE '%max') AS max_reading
    FROM {READINGS}
    WHERE encounter_id IS NOT NULL AND metric_value IS NOT NULL
        AND row_no IN (SELECT min(row_no) FROM icu_rows GROUP BY encounter_id)
    GROUP BY ALL
)
"""

IMPUTATION_EFFECT = f"""
WITH metrics AS (
    FROM (SELECT count({METRICS}) FROM icu_rows) UNPIVOT (cells FOR metric_name IN (*))
),
readings AS (SELECT *, coalesce(metric_value, 0) AS filled FROM {READINGS})
SELECT metric_name, count(metric_value) AS observed_count,
    count(filled) - observed_count AS missing_count,
    count(*) FILTER (metric_value = 0) AS true_zeros,
    avg(metric_value) AS observed_mean, stddev_pop(metric_value) AS observed_stddev,
    avg(filled) AS filled_mean, stddev_pop(filled) AS filled_stddev
FROM metrics LEFT JOIN readings USING (metric_name) GROUP BY metric_name
"""
