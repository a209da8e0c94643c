"""Test the target tables written by load jobs and the idempotency of reruns."""

import math

import pytest
from pyspark.sql.functions import col

from normalform.plans.clinical import loads as clinical
from normalform.plans.clinical import model as clinical_model
from normalform.plans.clinical.jobs import clinical_normalize
from normalform.plans.retail import loads as retail
from normalform.plans.retail import model as retail_model
from normalform.plans.retail.jobs import retail_normalize, retail_surrogate_keys
from normalform.plans.titles import model as titles_model
from normalform.plans.titles import upkeep
from normalform.plans.titles.jobs import titles_normalize
from normalform.sinks.table_set import Load, TableSet
from normalform.sources.tables import read_table
from tests import made_up
from tests import plain_python as plain
from tests.support import assert_same_rows, fetch_rows


@pytest.fixture
def target(spark, tmp_path):
    return TableSet(spark, str(tmp_path / "target"))


def contents(target):
    return {
        name: sorted(df.collect(), key=repr) for name, df in target.read_all().items()
    }


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (retail.retail_load_stored, "inserted > 0"),
        (retail.products_insert_ignore, "origin = 'inserted'"),
        (upkeep.actors_catalog_append, "is_new"),
        (clinical.patients_upsert, "merge_action IN ('inserted', 'updated')"),
    ],
)
def test_load_is_atomic_and_idempotent(
    spark, awkward_dir, target, monkeypatch, job, changed
):
    original_commit = Load.commit

    def fail_after_initial_commit(load):
        if target.names():
            raise OSError("stopped")
        original_commit(load)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Load, "commit", fail_after_initial_commit)
        job(spark, awkward_dir, target.root.path)
    initial_tables = contents(target)
    for name, rows in initial_tables.items():
        assert_same_rows(rows, fetch_rows(awkward_dir, f"FROM {name}"))

    assert not job(spark, awkward_dir, target.root.path).where(changed).isEmpty()
    loaded_tables = contents(target)
    assert job(spark, awkward_dir, target.root.path).where(changed).isEmpty()
    assert contents(target) == loaded_tables != initial_tables


def test_load_quarantines_rejected_rows_and_preserves_existing_rows(
    spark, awkward_dir, target
):
    summary = retail.retail_load_stored(spark, awkward_dir, target.root.path).collect()
    tables = contents(target)
    rejected = tables[retail.REJECTED_ROWS]
    assert {row.rule for row in rejected} == {"null_key", "too_long", "out_of_range"}
    for stats in summary:
        assert (
            sum(row.table_name == stats.table_name for row in rejected)
            == stats.rejected
        )
        assert set(fetch_rows(awkward_dir, f"FROM {stats.table_name}")) <= set(
            tables[stats.table_name]
        )


def test_clinical_load_with_orphans_is_not_committed(spark, small_dir, target):
    flat_df = read_table(spark, small_dir, "icu_rows")
    tables = clinical_model.normalize(flat_df, one_row_per_key=True)
    tables["pacientes"] = tables["pacientes"].limit(1)
    with pytest.raises(ValueError, match="encuentros.patient_id"):
        clinical.load_tables(tables, target, "monday")
    assert target.names() == []


def test_renumbering_preserves_actor_names(spark, awkward_dir, target):
    upkeep.actors_renumber(spark, awkward_dir, target.root.path)
    tables = contents(target)
    names_by_old_id = dict(
        fetch_rows(awkward_dir, "FROM stored_actors WHERE actor_name IS NOT NULL")
    )
    names_by_new_id = dict(tables["actors"])
    assert names_by_new_id == dict(
        enumerate(sorted(set(names_by_old_id.values())), start=1)
    )
    assert {
        old_id: names_by_new_id[new_id] for old_id, new_id in tables["actor_id_map"]
    } == names_by_old_id


def test_surrogate_keys_resolve_to_natural_keys(spark, awkward_dir, target):
    lines_df = retail_surrogate_keys(spark, awkward_dir, target.root.path)
    for lookup_df in target.read_all().values():
        lines_df = lines_df.join(lookup_df, lookup_df.columns[0], "left")
    sql = "SELECT row_no, invoice_no, stock_code, coalesce(country, 'Unknown') FROM retail_rows"
    natural_keys_df = lines_df.select("row_no", "invoice_no", "stock_code", "country")
    assert_same_rows(natural_keys_df, fetch_rows(awkward_dir, sql))


def test_pruning_quarantines_all_orphans_without_data_loss(
    spark, awkward_dir, target, tmp_path
):
    assert not retail.stored_prune_orphans(
        spark, awkward_dir, target.root.path
    ).isEmpty()
    output_tables = contents(target)
    tables = {
        name: plain.table(awkward_dir, name) for name in retail.STORED_TABLE_SPECS
    }
    for name in ("stored_invoices", "stored_details"):
        quarantined = [row[:-1] for row in output_tables[f"{name}_quarantine"]]
        assert_same_rows(
            output_tables[name] + quarantined, fetch_rows(awkward_dir, f"FROM {name}")
        )
        tables[name] = output_tables[name]
    pruned_dir = made_up.write_tables(tmp_path / "pruned", **tables)
    assert retail.stored_prune_orphans(spark, pruned_dir).isEmpty()


def test_sample_preserves_referential_integrity(spark, any_dir, target):
    keys = retail.referential_sample(spark, any_dir, target.root.path).collect()
    stored = {
        name: fetch_rows(any_dir, f"FROM {name}") for name in retail.STORED_TABLE_SPECS
    }
    sampled_invoices = {
        row.key_1 for row in keys if row.table_name == "stored_invoices"
    }
    invoice_count = len(stored["stored_invoices"])
    assert (
        abs(len(sampled_invoices) - invoice_count / 10)
        <= 1.5 * math.sqrt(invoice_count) + 1
    )

    def filter_by_key(name, key_values):
        return [row for row in stored[name] if row[0] in key_values]

    expected = {
        name: filter_by_key(name, sampled_invoices)
        for name in ("stored_invoices", "stored_details")
    }
    for child, parent in zip(list(expected), ("stored_customers", "stored_products")):
        expected[parent] = filter_by_key(parent, {row[1] for row in expected[child]})
    for name, rows in expected.items():
        assert_same_rows(target.read(name), rows)
    assert_same_rows(
        keys,
        [
            (name, str(row[0]), row[1] if name == "stored_details" else None)
            for name, rows in expected.items()
            for row in rows
        ],
    )


def test_invoice_sampling_is_independent_of_other_invoices(spark, medium_dir, tmp_path):
    subset = plain.table(medium_dir, "stored_invoices")[::2]

    def sample_invoices(data_dir):
        keys_df = retail.referential_sample(spark, data_dir)
        return {
            row.key_1
            for row in keys_df.where(col("table_name") == "stored_invoices").collect()
        }

    subset_sample = sample_invoices(
        made_up.write_tables(tmp_path, stored_invoices=subset)
    )
    assert subset_sample == sample_invoices(medium_dir) & {
        row["invoice_no"] for row in subset
    }


@pytest.mark.parametrize(
    ("model", "table", "column"),
    [
        (titles_model, "title_rows", "listed_in"),
        (retail_model, "retail_rows", "country"),
        (clinical_model, "icu_rows", "gender"),
    ],
)
def test_missing_required_column_raises(spark, small_dir, model, table, column):
    with pytest.raises(ValueError, match=f"absent: {column}"):
        model.normalize(read_table(spark, small_dir, table).drop(column))


@pytest.mark.parametrize(
    ("job", "model", "table"),
    [
        (titles_normalize, titles_model, "title_rows"),
        (retail_normalize, retail_model, "retail_rows"),
        (clinical_normalize, clinical_model, "icu_rows"),
    ],
)
def test_exported_tables_round_trip(spark, awkward_dir, target, job, model, table):
    job(spark, awkward_dir, target.root.path)
    for name, df in model.normalize(read_table(spark, awkward_dir, table)).items():
        assert_same_rows(target.read(name), df)


def test_imputation_can_be_disabled(spark, tmp_path):
    rows = made_up.add_row_numbers(
        [{"encounter_id": 1, "h1_temp_max": math.nan, "d1_temp_max": 0.0}]
    )
    flat_df = read_table(
        spark, made_up.write_tables(tmp_path, icu_rows=rows), "icu_rows"
    )
    measurements_df = clinical_model.normalize(flat_df, impute=False)["mediciones"]
    assert_same_rows(measurements_df.select("metric_value"), zip([0.0, *[None] * 19]))


def test_missing_optional_clinical_columns_are_skipped(spark, small_dir):
    flat_df = read_table(spark, small_dir, "icu_rows")
    tables = clinical_model.normalize(
        flat_df.select("row_no", *clinical_model.REQUIRED, "icu_type")
    )
    assert {name: df.columns for name, df in tables.items()} == {
        "pacientes": ["patient_id", "gender", "ethnicity"],
        "unidades_uci": ["icu_id", "icu_type"],
        "encuentros": ["encounter_id", "patient_id", "icu_id"],
        "mediciones": ["encounter_id", "metric_name", "metric_value"],
    }
    assert tables["mediciones"].isEmpty()
