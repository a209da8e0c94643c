"""Evaluate models on held-out data."""

import math
import random
from statistics import mean

import pytest

from normalform.plans.learned.clinical import (
    learned_metric_imputation,
    learned_outcome_risk,
)
from normalform.plans.learned.deliveries import learned_column_matching
from normalform.plans.learned.titles import learned_actor_matching, learned_genre_fill
from tests import made_up
from tests import plain_python as plain
from tests.support import assert_same_rows, fetch_rows

EDGE_CASE_DIR_FIXTURES = ["awkward_dir", "empty_dir"]


def test_imputation_outperforms_mean_baseline(spark, medium_dir):
    observed_pdf = learned_metric_imputation(spark, medium_dir).dropna().toPandas()
    for _, metric_pdf in observed_pdf.groupby("metric_name"):
        test_pdf = metric_pdf[metric_pdf.is_test]
        baseline = metric_pdf[~metric_pdf.is_test].observed.mean()
        mae = (test_pdf.predicted - test_pdf.observed).abs().mean()
        assert mae <= 0.7 * (baseline - test_pdf.observed).abs().mean()


def test_mortality_risk_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    test_pdf = (
        learned_outcome_risk(spark, medium_dir).where("is_test").dropna().toPandas()
    )
    deaths = test_pdf.died.sum()
    survivals = (1 - test_pdf.died).sum()
    concordant_pairs = (
        test_pdf.risk.rank()[test_pdf.died == 1].sum() - deaths * (deaths + 1) / 2
    )
    assert concordant_pairs / (deaths * survivals) >= 0.7
    assert test_pdf.risk.mean() == pytest.approx(test_pdf.died.mean(), abs=0.05)


def test_genre_prediction_meets_accuracy_threshold(spark, medium_dir):
    test_rows = (
        learned_genre_fill(spark, medium_dir).where("is_test").dropna().collect()
    )
    assert mean(row.known_genre == row.predicted_genre for row in test_rows) >= 0.5


def test_column_matching_meets_accuracy_threshold(spark, medium_dir):
    test_rows = learned_column_matching(spark, medium_dir).where("is_test").collect()
    assert mean(row.column_name == row.predicted_name for row in test_rows) >= 0.85


@pytest.mark.parametrize(
    ("job", "table", "split_by", "label", "wrong"),
    [
        (learned_genre_fill, "title_rows", "row_no", "listed_in", "Other"),
        (learned_outcome_risk, "icu_rows", "patient_id", "died", 1),
        (learned_metric_imputation, "icu_rows", "patient_id", "h1_temp_max", 1.0),
    ],
)
def test_predictions_are_independent_of_test_labels_and_row_order(
    spark, small_dir, tmp_path, request, job, table, split_by, label, wrong
):
    def collect_predictions(data_dir):
        label_columns = ["known_genre", "died", "observed", "filled_value"]
        return sorted(job(spark, data_dir).drop(*label_columns).collect())

    expected = collect_predictions(small_dir)
    rows = [
        (
            row | {label: wrong}
            if row[split_by] is not None and row[split_by] % 5 == 0
            else row
        )
        for row in reversed(plain.table(small_dir, table))
    ]
    request.getfixturevalue("like_a_cluster")
    altered_dir = made_up.write_tables(tmp_path, **{table: rows})
    assert collect_predictions(altered_dir) == expected


@pytest.mark.parametrize("folder", EDGE_CASE_DIR_FIXTURES)
def test_all_edge_case_encounters_are_imputed_and_scored(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = "SELECT count(*), count(DISTINCT encounter_id) FROM icu_rows"
    [(row_count, encounter_count)] = fetch_rows(data_dir, sql)

    imputed = learned_metric_imputation(spark, data_dir).collect()
    assert len(imputed) == 4 * row_count and all(
        math.isfinite(row.predicted) for row in imputed
    )
    for row in imputed:
        assert row.filled_value == (
            row.predicted if row.observed is None else row.observed
        )

    scored = learned_outcome_risk(spark, data_dir).collect()
    assert len(scored) == encounter_count
    assert all(0 <= row.risk <= 1 and row.died in (0, 1, None) for row in scored)


@pytest.mark.parametrize("outcomes", [[0], [1, 1, 1], [0, 0, 0], [0, 1]])
def test_clinical_models_handle_tiny_datasets_with_missing_features(
    spark, tmp_path, outcomes
):
    rows = [
        {"encounter_id": i, "died": d, "h1_temp_max": 37.0}
        for i, d in enumerate(outcomes)
    ]
    data_dir = made_up.write_tables(tmp_path, icu_rows=made_up.add_row_numbers(rows))
    for row in learned_outcome_risk(spark, data_dir).collect():
        assert row.risk == pytest.approx(mean(outcomes), abs=0.01)
    imputed_df = learned_metric_imputation(spark, data_dir).where(
        "metric_name = 'h1_temp_max'"
    )
    assert all(row.predicted == pytest.approx(37.0) for row in imputed_df.collect())


@pytest.mark.parametrize("folder", EDGE_CASE_DIR_FIXTURES)
def test_all_edge_case_shows_get_genre_from_training_labels(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = learned_genre_fill(spark, data_dir).collect()
    assert [(len(rows),)] == fetch_rows(
        data_dir, "SELECT count(DISTINCT show_id) FROM title_rows"
    )
    training_genres = {row.known_genre for row in rows if not row.is_test} - {None}
    assert {row.predicted_genre for row in rows} <= training_genres - {"", "N/A"}


def test_predicted_genre_is_null_without_training_data(spark, tmp_path):
    held_out = {"row_no": 5, "show_id": "s1", "title": "Tides", "listed_in": "Drama"}
    result = learned_genre_fill(
        spark, made_up.write_tables(tmp_path, title_rows=[held_out])
    )
    assert_same_rows(result, [("s1", True, "Drama", None)])


@pytest.mark.parametrize("folder", EDGE_CASE_DIR_FIXTURES)
def test_all_edge_case_columns_map_to_their_dataset_schema(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {
        (file.file_id, name): plain.REQUIRED_COLUMNS[dataset]
        for dataset in ("titles", "retail")
        for file in plain.files(data_dir, dataset)
        for name in plain.REQUIRED_COLUMNS[dataset]
        if any(row[name] for row in file.good().values())
    }
    rows = learned_column_matching(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(row.predicted_name in expected[row[:2]] for row in rows)


@pytest.mark.parametrize("slips_are_typos", [True, False])
def test_actor_matching_learns_whether_single_edits_are_typos(
    spark, tmp_path, slips_are_typos
):
    """Match spelling variants of synthetic names, half of them in shows with no stored cast."""
    rng = random.Random(2)
    names = ["".join(rng.choices("abcdefghijklmnop", k=12)).title() for _ in range(400)]
    variant_fns = [
        str,
        lambda name: name.upper().replace("A", "Á"),
        lambda name: name + "z",
    ]
    variant_fns.append(lambda name: name[::-1])
    rows, links, expected = [], [], {}
    for actor_id, name in enumerate(names):
        variant = actor_id % 4
        has_stored_cast = actor_id % 8 < 4
        is_match = variant < 2 or (variant == 2 and slips_are_typos)
        expected[variant_fns[variant](name)] = actor_id if is_match else None
        rows.append(
            {"show_id": f"s{actor_id}", "cast_list": variant_fns[variant](name)}
        )
        if has_stored_cast:
            links.append(
                (f"s{actor_id}", actor_id if is_match and rng.random() < 0.6 else -1)
            )
    data_dir = made_up.write_tables(
        tmp_path,
        title_rows=made_up.add_row_numbers(rows),
        stored_actors=list(enumerate(names)),
        stored_show_actors=links,
    )
    matches_df = learned_actor_matching(spark, data_dir).select(
        "actor_name", "actor_id"
    )
    assert dict(matches_df.collect()) == expected


def test_shared_show_disambiguates_actors_with_same_name(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        title_rows=made_up.add_row_numbers(
            [{"show_id": "s1", "cast_list": "Ann Lee, Bo"}]
        ),
        stored_actors=[(1, "Ann Lee"), (2, "Ann Lee")],
        stored_show_actors=[("s1", 2)],
    )
    expected = [("Ann Lee", 2, "Ann Lee", 1, 1.0), ("Bo", None, None, 0, 0.0)]
    assert_same_rows(learned_actor_matching(spark, data_dir), expected)


def test_actor_matching_returns_one_row_per_cast_name(spark, any_dir):
    cast_lists = [row["cast_list"] for row in plain.table(any_dir, "title_rows")]
    names = {name for cast_list in cast_lists for name in plain.items(cast_list)} - {
        "",
        "N/A",
    }
    stored_names = dict(fetch_rows(any_dir, "FROM stored_actors"))
    rows = learned_actor_matching(spark, any_dir).collect()
    assert sorted(row.actor_name for row in rows) == sorted(names)
    assert all(stored_names.get(row.actor_id) == row.stored_name for row in rows)
    assert {row.actor_name for row in rows if row.stored_name} >= names & set(
        stored_names.values()
    )
