"""Transactional loads into the stored clinical tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from normalform.execution import materialize, resolve_output_path, run_concurrently
from normalform.operators.columns import union_with_label
from normalform.operators.constraints import find_orphan_keys
from normalform.operators.merge import rows_to_insert, upsert
from normalform.plans.clinical import model
from normalform.plans.clinical.jobs import clinical_patients
from normalform.plans.exports import count_table_rows
from normalform.sinks.table_set import Load, TableSet
from normalform.sources.tables import read_table

# Parent tables load first. Tables in the same group can be written concurrently.
TABLE_LOAD_ORDER = (
    (model.PATIENTS, model.CARE_UNITS, model.DIAGNOSES),
    (model.ENCOUNTERS,),
    (model.MEASUREMENTS,),
)


def stage_tables(tables: Mapping[str, DataFrame], load: Load) -> None:
    """Stage normalized `tables` in `load`, skipping rows whose primary key already exists.

    Measurements have no primary key, so they are always appended.
    """
    primary_keys = {
        spec.name: spec.primary_key for spec in model.infer_table_specs(tables)
    }

    def stage_table(name: str) -> None:
        existing_df = load.read_or_empty(name, like=tables[name])
        load.append(name, rows_to_insert(existing_df, tables[name], primary_keys[name]))

    for table_group in TABLE_LOAD_ORDER:
        run_concurrently(stage_table, [name for name in table_group if name in tables])


def load_tables(
    tables: Mapping[str, DataFrame], target: TableSet, load_id: str
) -> None:
    """Load `tables` in a single transaction. Retries with the same `load_id` are idempotent.

    Nothing is committed if any encounter or measurement would violate a foreign key.
    """
    load = target.begin(load_id)
    if load.is_committed:
        return
    stage_tables(tables, load)
    staged = {name: load.read(name) for name in tables}
    orphans = {
        f"{name}.{key.column}": find_orphan_keys(
            staged[name], staged[key.parent], key.column
        )
        for name, foreign_keys in model.FOREIGN_KEYS.items()
        for key in foreign_keys
    }
    orphan_counts = count_table_rows(orphans).where(col("row_count") > 0).collect()
    if orphan_counts:
        raise ValueError(
            f"values without a parent, so nothing was loaded: {dict(orphan_counts)}"
        )
    load.commit()


def clinical_load_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate recovery on an empty target: interrupt a load, restart it, then reload the rows.

    Returns each table's row count as visible to readers after each of the three steps.
    """
    tables = model.normalize(
        read_table(spark, data_dir, "icu_rows"), one_row_per_key=True
    )
    target = TableSet(spark, resolve_output_path(spark, output, "clinical-load"))
    snapshots = {}

    partial_tables = {
        name: df for name, df in tables.items() if name != model.MEASUREMENTS
    }
    stage_tables(partial_tables, target.begin("delivery"))
    snapshots["rows_after_stop"] = target.read_all()

    load_tables(tables, target, "delivery")
    snapshots["rows_after_restart"] = target.read_all()

    load_tables(tables, target, "second delivery")
    snapshots["rows_after_reload"] = target.read_all()

    counts_df = union_with_label(
        {step: count_table_rows(dfs) for step, dfs in snapshots.items() if dfs}, "step"
    )
    step_aggs = [
        F.sum(when(col("step") == s, col("row_count"))).alias(s) for s in snapshots
    ]
    return counts_df.groupBy("table_name").agg(*step_aggs).fillna(0)


def patients_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each patient's latest distinct version into a copy of the stored table.

    Returns the merged table with each row's `merge_action`. Readers see the previous version
    until the new one is committed.
    """
    target = TableSet(spark, resolve_output_path(spark, output, "patients"))
    target.seed({"stored_patients": read_table(spark, data_dir, "stored_patients")})

    load = target.begin()
    incoming_df = clinical_patients(spark, data_dir)
    merged_df = materialize(
        upsert(load.read("stored_patients"), incoming_df, ["patient_id"])
    )
    load.replace("stored_patients", merged_df.drop("merge_action"))
    load.commit()
    return merged_df
