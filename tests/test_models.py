"""Tests for fitted models against NumPy reference implementations or held-out labels."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from evenkeel import models, quality
from evenkeel.config import BUCKET_LABELS, FACTORS, MEASURES
from evenkeel.models.clusters import assign_clusters
from evenkeel.models.predictions import (
    impute_levels,
    next_response_risk,
    score_assessments,
)
from evenkeel.models.regression import fit_habit_regression
from evenkeel.models.weights import MARGINS, compute_raking_weights
from evenkeel.sources import tables
from evenkeel.workspace import create_small_dataframe
from tests.support import (
    assert_same_rows,
    read_distinct_rows,
    create_dataframe,
    is_finite,
    read_rows,
)


def to_float_matrix(rows, columns):
    """Return the given columns as a float matrix, replacing non-finite values with NaN."""
    values = [
        [row[name] if is_finite(row[name]) else math.nan for name in columns]
        for row in rows
    ]
    return np.array(values, dtype=float).reshape(len(rows), len(columns))


def reference_raking(rows, sweeps):
    observed_rows = [row for row in rows if is_finite(row["stress_level"])]
    weights = np.ones(len(observed_rows))
    for facet in MARGINS * sweeps:
        target_totals, values = Counter(row[facet] for row in rows), [
            row[facet] for row in observed_rows
        ]
        weighted_totals = defaultdict(float)
        for value, weight in zip(values, weights):
            weighted_totals[value] += weight
        weights *= [target_totals[value] / weighted_totals[value] for value in values]
    cells = defaultdict(list)
    for row, weight in zip(observed_rows, weights):
        cells[(*(row[facet] for facet in MARGINS), float(weight))].append(
            row["stress_level"]
        )
    return [
        (*cell[:3], len(levels), cell[3], sum(levels) / len(levels))
        for cell, levels in cells.items()
    ]


def test_nonresponse_weights(spark, data_dir):
    expected = reference_raking(
        read_distinct_rows(data_dir, tables.RESPONSES), sweeps=20
    )
    assert_same_rows(models.nonresponse_weights(spark, data_dir), expected)


def test_raking_iteration_count_is_configurable(spark, awkward_dir):
    weights_df = compute_raking_weights(
        tables.read_responses(spark, awkward_dir), sweeps=2
    )
    assert_same_rows(
        weights_df,
        reference_raking(read_distinct_rows(awkward_dir, tables.RESPONSES), sweeps=2),
    )


def reference_breaks(values):
    values = np.sort(values)
    centroids = np.array(
        [values[-(-len(values) * sextile // 6) - 1] for sextile in (1, 3, 5)]
    )
    assignments = None
    for _ in range(100):
        distances = np.abs(values[:, None] - centroids)
        previous_assignments, assignments = (
            assignments,
            (distances <= distances.min(axis=1)[:, None] + 1e-9).argmax(axis=1),
        )
        if np.array_equal(previous_assignments, assignments):
            break
        centroids = np.array(
            [
                values[assignments == k].mean() if k in assignments else centroids[k]
                for k in range(3)
            ]
        )
    buckets = {
        label: values[assignments == k].tolist()
        for k, label in enumerate(BUCKET_LABELS)
    }
    return [
        (label, len(v), sum(v) / len(v), v[0], v[-1])
        for label, v in buckets.items()
        if v
    ]


def test_natural_breaks(spark, data_dir):
    rows = read_distinct_rows(data_dir, tables.RESPONSES)
    values_by_measure = {
        name: [row[name] for row in rows if is_finite(row[name])] for name in MEASURES
    }
    expected = [
        (name, *bucket)
        for name, values in values_by_measure.items()
        if values
        for bucket in reference_breaks(values)
    ]
    assert_same_rows(models.natural_break_buckets(spark, data_dir), expected)


def test_regression_by_department(spark, data_dir):
    columns = ["stress_level", "sleep_duration", "study_hours"]
    groups = defaultdict(list)
    for row in read_distinct_rows(data_dir, tables.RESPONSES):
        if all(is_finite(row[name]) for name in columns):
            groups[row["department"]].append(row)
    expected = []
    for department, rows in groups.items():
        values = to_float_matrix(rows, columns)
        fit = [None] * 4
        if len(rows) >= 30:
            target = values[:, 0]
            design_matrix = np.c_[np.ones(len(rows)), values[:, 1:]]
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, target)
            fit = [*coefficients.tolist(), float(1 - rss / (len(rows) * target.var()))]
        expected.append((department, len(rows), *fit))
    assert_same_rows(models.stress_regression_by_department(spark, data_dir), expected)


def test_regression_returns_nulls_for_constant_or_collinear_features(spark):
    generators = {"constant": lambda n: 0.1, "collinear": lambda n: 2.0 * n}
    rows = [
        {
            "department": name,
            "stress_level": n % 7,
            "sleep_duration": n,
            "study_hours": generate(n),
        }
        for name, generate in generators.items()
        for n in range(40)
    ]
    fits_df = fit_habit_regression(create_dataframe(spark, tables.RESPONSES, rows))
    assert_same_rows(
        fits_df, [(name, 40, None, None, None, None) for name in generators]
    )


def test_linked_ids_match_connected_components(spark, data_dir):
    neighbours = defaultdict(set)
    for row in read_rows(data_dir, tables.RESPONSES):
        nodes = {
            (column, row[column])
            for column in ("student_id", "user_id")
            if row[column] is not None
        }
        for node in nodes:
            neighbours[node] |= nodes
    expected, visited = [], set()
    for start in (node for node in neighbours if node not in visited):
        component, frontier = set(), {start}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        visited |= component
        student_ids = [value for column, value in component if column == "student_id"]
        expected += [
            (
                *node,
                min(student_ids, default=None),
                len(student_ids),
                len(component) - len(student_ids),
            )
            for node in component
        ]
    assert_same_rows(quality.link_respondent_ids(spark, data_dir), expected)


def assign_split(row, id_column, unlabelled_split):
    if not is_finite(row["stress_level"]):
        return unlabelled_split
    return "test" if row[id_column] is not None and row[id_column] % 5 == 0 else "train"


def reference_fit_rmse(rows, features, id_column):
    train, test = (
        [r for r in rows if assign_split(r, id_column, None) == split]
        for split in ("train", "test")
    )
    means = np.nanmean(to_float_matrix(train, features), axis=0)
    x_train, x_test = (
        np.c_[np.ones(len(s)), np.nan_to_num(to_float_matrix(s, features) - means)]
        for s in (train, test)
    )
    coefficients = np.linalg.lstsq(x_train, to_float_matrix(train, ["stress_level"]))[0]
    return math.sqrt(
        ((x_test @ coefficients - to_float_matrix(test, ["stress_level"])) ** 2).mean()
    )


def holdout_rmse(rows, prediction_column):
    return math.sqrt(
        np.mean(
            [
                (row[prediction_column] - row.stress_level) ** 2
                for row in rows
                if row.role == "test"
            ]
        )
    )


def test_every_assessment_is_scored(spark, data_dir):
    rows = read_distinct_rows(data_dir, tables.PROFILES)
    actual = models.predict_assessed_level(spark, data_dir).collect()
    expected = [
        (r["student_id"], r["stress_level"], assign_split(r, "student_id", "unrated"))
        for r in rows
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(is_finite(row.predicted) for row in actual)


def test_assessment_rmse_is_no_worse_than_least_squares(spark, sample_dir):
    baseline = reference_fit_rmse(
        read_distinct_rows(sample_dir, tables.PROFILES), FACTORS, "student_id"
    )
    assert (
        holdout_rmse(
            models.predict_assessed_level(spark, sample_dir).collect(), "predicted"
        )
        <= 1.001 * baseline
    )


def test_every_missing_or_held_out_level_is_imputed(spark, data_dir):
    rows = read_distinct_rows(data_dir, tables.RESPONSES)
    rows_with_split = [
        (
            r["record_id"],
            r["student_id"],
            assign_split(r, "record_id", "missing"),
            r["stress_level"],
        )
        for r in rows
    ]
    actual = models.impute_missing_stress(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [row for row in rows_with_split if row[2] != "train"],
    )
    assert all(is_finite(row.estimate) for row in actual)


def test_imputation_beats_least_squares(spark, sample_dir):
    rows = read_distinct_rows(sample_dir, tables.RESPONSES)
    baseline = reference_fit_rmse(rows, ["sleep_duration", "study_hours"], "record_id")
    assert (
        holdout_rmse(
            models.impute_missing_stress(spark, sample_dir).collect(), "estimate"
        )
        < 0.95 * baseline
    )


def test_held_out_labels_do_not_leak_into_models(spark, awkward_dir):
    profiles_df = tables.read_profiles(spark, awkward_dir)
    responses_df = tables.read_responses(spark, awkward_dir)
    cases = [
        (
            score_assessments,
            profiles_df,
            "student_id % 5 = 0",
            ["student_id", "predicted"],
        ),
        (impute_levels, responses_df, "record_id % 5 = 0", ["record_id", "estimate"]),
        (
            next_response_risk,
            responses_df,
            "received_at >= '2025-03-01'",
            ["student_id", "risk"],
        ),
    ]
    for model, df, holdout_predicate, columns in cases:
        level = col("stress_level")
        perturbed_df = df.withColumn(
            "stress_level", when(expr(holdout_predicate), level + 50).otherwise(level)
        )
        assert_same_rows(
            model(perturbed_df).select(columns),
            map(tuple, model(df).select(columns).collect()),
        )


def test_models_without_training_rows_or_features(spark):
    holdout_row = {"student_id": 5, "stress_level": 3}
    unlabelled_row = {"student_id": 6}
    untrained_df = score_assessments(
        create_dataframe(spark, tables.PROFILES, [holdout_row, unlabelled_row])
    )
    assert [row.predicted for row in untrained_df.collect()] == [None, None]
    train_rows = [
        {"student_id": 1, "stress_level": 2, "study_load": 3},
        {"student_id": 2, "stress_level": 6, "study_load": 3},
    ]
    featureless_df = score_assessments(
        create_dataframe(spark, tables.PROFILES, [*train_rows, unlabelled_row])
    )
    assert [row.predicted for row in featureless_df.collect()] == pytest.approx(
        [4.0] * 3
    )


def histories(data_dir):
    """Map each student to their pre-cutoff levels and whether the next exceeds the high cut."""
    before_cutoff = defaultdict(list)
    after_cutoff = defaultdict(list)
    for row in read_distinct_rows(data_dir, tables.RESPONSES):
        student_id, received_at, level = (
            row["student_id"],
            row["received_at"],
            row["stress_level"],
        )
        if student_id is not None and received_at and is_finite(level):
            if received_at < datetime(2025, 3, 1):
                before_cutoff[student_id].append(level)
            else:
                after_cutoff[student_id].append((received_at, -level))
    levels = sorted(level for history in before_cutoff.values() for level in history)
    high_cut = levels[-(-len(levels) * 66 // 100) - 1] if levels else None
    return {
        s: (history, -min(after_cutoff[s])[1] > high_cut if s in after_cutoff else None)
        for s, history in before_cutoff.items()
    }


def test_every_student_with_history_has_risk_score(spark, data_dir):
    actual = models.high_stress_early_warning(spark, data_dir).collect()
    expected = [
        (student_id, len(levels), next_high)
        for student_id, (levels, next_high) in histories(data_dir).items()
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row.risk <= 1 for row in actual)


def test_risk_auc_is_no_worse_than_mean_level_baseline(spark, sample_dir):
    history_by_student = histories(sample_dir)
    actual = models.high_stress_early_warning(spark, sample_dir).dropna().collect()

    def compute_auc(score_fn):
        positive_scores, negative_scores = (
            np.array([score_fn(r) for r in actual if r.next_high == label])
            for label in (True, False)
        )
        return (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2

    baseline = compute_auc(lambda row: np.mean(history_by_student[row.student_id][0]))
    assert compute_auc(lambda row: row.risk) >= baseline - 0.01
    assert np.mean([row.risk for row in actual]) == pytest.approx(
        np.mean([row.next_high for row in actual]), abs=0.15
    )


def test_clusters_converge_and_are_no_worse_than_any_two_factor_split(spark, data_dir):
    complete_rows = [
        r
        for r in read_distinct_rows(data_dir, tables.PROFILES)
        if None not in map(r.get, FACTORS)
    ]
    actual = models.cluster_assessments(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in actual],
        [(r["student_id"], *map(r.get, FACTORS)) for r in complete_rows],
    )
    if not actual:
        return
    values = to_float_matrix(actual, FACTORS)
    clusters = np.array([row.cluster for row in actual])
    points = (values - values.mean(axis=0)) / np.where(
        values.std(axis=0) > 0, values.std(axis=0), 1
    )

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    assert set(clusters) == {0, 1, 2, 3}
    assert len({row[1:] for row in actual}) == len({row[1:-1] for row in actual})
    distances = np.array(
        [
            ((points - points[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(4)
        ]
    )
    assert (
        np.mean(distances[clusters, range(len(actual))] <= distances.min(axis=0) + 1e-9)
        >= 0.99
    )
    assert (
        compute_inertia(clusters)
        <= min(
            compute_inertia(2 * (a > 0) + (b > 0)) for a, b in combinations(points.T, 2)
        )
        + 1e-9
    )


@pytest.mark.parametrize("n_points", [1, 3, 4, 6])
def test_all_clusters_are_used_given_enough_distinct_points(spark, n_points):
    rows = [(n * n, 2 * n * n, 3) for n in range(n_points)] * 3
    clustered_df = assign_clusters(
        create_small_dataframe(spark, rows, "a int, b int, c int"), ["a", "b", "c"]
    )
    assert {row.cluster for row in clustered_df.collect()} == set(
        range(min(4, n_points))
    )
