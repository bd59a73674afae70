"""Tests that compare the model jobs with a direct solve for each request and candidate."""

import math
from dataclasses import replace

import numpy as np
import pytest
from numpy.polynomial import Chebyshev
from pyspark.sql.functions import col

from salescurve.operators.search import SearchSpace
from salescurve.plans import models, sales_sql
from salescurve.plans.steps import fitting
from tests import awkward, brute_force
from tests.brute_force import SMALL_SEARCH, TrainingSet
from tests.support import (
    assert_same_rows,
    group_records,
    to_records,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("shared_forecasters")


@pytest.fixture(scope="module")
def points(awkward_dir) -> dict[int, TrainingSet]:
    return brute_force.load_training_sets(awkward_dir)


def test_request_validation_reports_each_failure_reason(spark, awkward_dir):
    rows = to_records(
        models.request_validation(spark, awkward_dir).orderBy("request_id")
    )
    assert [row["status"] for row in rows] == [
        *["ok"] * 10,
        "unknown_run",
        *["bad_draw_date"] * 2,
        *["short_target"] * 2,
        *["null_point"] * 2,
        *["few_points"] * 2,
    ]
    assert [row["request_id"] for row in rows if row["lacks_donor"]] == [8, 19]


def test_holdout_splits_are_permutations_without_time_bias(spark, awkward_dir, points):
    splits = group_records(models.holdout_splits(spark, awkward_dir), "request_id")
    assert splits.keys() == points.keys()
    for request_id, dataset in points.items():
        rows = splits[request_id]
        positions_by_key = {
            (row["campaign"], row["days_left"]): row["positions"] for row in rows
        }
        positions = np.array(
            [
                positions_by_key[row["campaign"], row["days_left"]]
                for row in dataset.rows
            ]
        )
        assert (np.sort(positions.T) == np.arange(1, len(positions_by_key) + 1)).all()
        assert len(set(map(tuple, positions.T))) == 49
        if len(positions_by_key) >= 50:
            earliest_positions = positions[dataset.x.argsort()[:50]]
            assert (
                0.15
                <= (earliest_positions <= math.ceil(0.2 * len(positions_by_key))).mean()
                <= 0.26
            )


def test_holdout_splits_are_independent_of_request_id_and_other_requests(
    spark, awkward_dir, tmp_path
):
    tables = awkward.tables()
    isolated_dir = write_tables(
        tmp_path,
        **tables | {"forecast_requests": [(77, *tables["forecast_requests"][5][1:])]}
    )
    baseline_df = models.holdout_splits(spark, awkward_dir).where(
        col("request_id") == 6
    )
    expected = to_sorted_tuples(baseline_df.drop("request_id"))
    assert (
        to_sorted_tuples(models.holdout_splits(spark, isolated_dir).drop("request_id"))
        == expected
        != []
    )


def test_holdout_score_is_computed_on_held_out_rows(spark, awkward_dir, points):
    expected = []
    for request_id, dataset in points.items():
        train_set, test_set = dataset.split(4, math.ceil(0.2 * len(dataset.rows)))
        expected.append({"request_id": request_id, "r2": test_set.r2(train_set.fit(3))})
    candidate_df = models.candidate_scores(spark, awkward_dir).where(
        "seed = 4 AND degree = 3"
    )
    assert_same_rows(fitting.holdout_scores(spark, awkward_dir, seed=4), expected)
    assert_same_rows(candidate_df, expected)


def test_holdout_has_exact_size(spark, awkward_dir, points):
    held_out_df = fitting.held_out_rows(
        spark, awkward_dir, seed=3, fraction=0.14
    ).where("held_out")
    expected = [
        row
        for dataset in points.values()
        for row in dataset.split(3, math.ceil(0.14 * len(dataset.x)))[1].rows
    ]
    assert_same_rows(
        held_out_df, brute_force.only(expected, ["request_id", "campaign", "days_left"])
    )


def test_degree_profile_up_to_degree_49(spark, awkward_dir, points):
    expected = []
    for request_id, dataset in points.items():
        for degree in range(1, 50):
            is_ill_conditioned = dataset.is_shaky(degree)
            model = dataset.fit(degree)
            expected.append(
                {
                    "request_id": request_id,
                    "degree": degree,
                    "points": len(dataset.rows),
                    "shaky": is_ill_conditioned,
                    "rmse": None if is_ill_conditioned else dataset.rmse(model),
                    "r2": None if is_ill_conditioned else dataset.r2(model),
                }
            )
    assert_same_rows(models.degree_fit_profile(spark, awkward_dir), expected)


def test_scores_all_candidates_in_full_first_round(spark, sample_dir):
    datasets = brute_force.load_training_sets(sample_dir)
    scores = group_records(models.candidate_scores(spark, sample_dir), "request_id")
    assert {key: len(rows) for key, rows in scores.items()} == dict.fromkeys(
        datasets, 49 * 49
    )
    request_id, dataset = min(datasets.items())
    for seed, rows in group_records(scores[request_id], "seed").items():
        train_set, test_set = dataset.split(seed, math.ceil(0.2 * len(dataset.rows)))
        for row in rows:
            assert (row["train_rows"], row["test_rows"]) == (
                len(train_set.x),
                len(test_set.x),
            )
            if row["r2"] is None:
                assert train_set.is_shaky(row["degree"])
            else:
                expected_r2 = test_set.r2(train_set.fit(row["degree"]))
                assert row["r2"] == pytest.approx(expected_r2, rel=1e-6, abs=1e-8)


def test_selection_stops_at_first_round_reaching_target_r2(spark, awkward_dir, points):
    space, expected = replace(SMALL_SEARCH, target_r2=0.95), []
    for request_id, dataset in points.items():
        ranking = dataset.ranking(space)
        common_fields = {
            "request_id": request_id,
            "rounds_run": max(c.round_no for c in ranking),
        }
        expected += [
            {**common_fields, "place": i, **c._asdict()}
            for i, c in enumerate(ranking[:3], 1)
        ]
    assert {row["rounds_run"] for row in expected} == {1, 2, 3}
    assert_same_rows(models.model_selection(spark, awkward_dir, space), expected)


def test_all_candidates_covers_every_executed_round(spark, awkward_dir, points):
    scores_df = fitting.all_candidates(spark, awkward_dir, SMALL_SEARCH).where(
        col("degree") <= 3
    )
    expected = [
        {"request_id": request_id, **candidate._asdict()}
        for request_id, dataset in points.items()
        for candidate in dataset.ranking(SMALL_SEARCH)
        if candidate.degree <= 3
    ]
    assert_same_rows(scores_df, expected)


def test_refit_excludes_first_shuffled_row_of_best_candidate(
    spark, awkward_dir, points
):
    expected = []
    for request_id, dataset in points.items():
        best = dataset.ranking(SMALL_SEARCH)[0]
        train_set, held_out = dataset.split(best.seed, 1)
        model = train_set.fit(best.degree)
        expected.append(
            {
                "request_id": request_id,
                "seed": best.seed,
                "degree": best.degree,
                "left_out_campaign": held_out.rows[0]["campaign"],
                "left_out_days_left": held_out.rows[0]["days_left"],
                "fit_rows": len(train_set.rows),
                "rmse": train_set.rmse(model),
                "est_start": model(0),
                "est_half": model(0.5),
                "est_final": model(1),
            }
        )
    assert_same_rows(
        models.fitted_models(spark, awkward_dir, space=SMALL_SEARCH), expected
    )


def test_baseline_coefficients(spark, awkward_dir, points):
    expected = [
        {
            "request_id": request_id,
            "coefficients": Chebyshev.fit(dataset.x, dataset.y, 2).coef.tolist(),
        }
        for request_id, dataset in points.items()
    ]
    assert_same_rows(fitting.baseline_models(spark, awkward_dir, degree=2), expected)


def test_search_step_outputs_match_brute_force(spark, awkward_dir, points):
    first_round_top = []
    best_candidates = []
    refitted_models = []
    for request_id, dataset in points.items():
        key, best = {"request_id": request_id}, dataset.ranking(SMALL_SEARCH)[0]
        train_set = dataset.split(best.seed, 1)[0]
        first_round_top += [
            key | c._asdict() for c in dataset.ranking(SMALL_SEARCH.first_round())[:3]
        ]
        best_candidates.append(key | best._asdict())
        domain = {"x_low": dataset.x.min(), "x_high": dataset.x.max()}
        model = Chebyshev.fit(
            train_set.x, train_set.y, best.degree, list(domain.values())
        )
        refitted_models.append(key | domain | {"coefficients": model.coef.tolist()})
    assert_same_rows(
        fitting.first_round_leaders(spark, awkward_dir, SMALL_SEARCH), first_round_top
    )
    assert_same_rows(fitting.winners(spark, awkward_dir, SMALL_SEARCH), best_candidates)
    assert_same_rows(
        fitting.refitted_models(spark, awkward_dir, SMALL_SEARCH), refitted_models
    )


def test_cross_validation_leaves_one_campaign_out(spark, awkward_dir, points):
    expected = []
    for request_id, dataset in points.items():
        num_folds = len(group_records(dataset.rows, "campaign"))
        expected += [
            {
                "request_id": request_id,
                "degree": d,
                "folds": num_folds,
                "cv_rmse": dataset.cv_rmse(d),
            }
            for d in range(1, 50)
            if num_folds > 1
        ]
    assert_same_rows(models.degree_cross_validation(spark, awkward_dir), expected)


def test_backtest_holds_out_second_half_of_latest_past_campaign(
    spark, awkward_dir, points
):
    catalog = to_records(run_sql(awkward_dir, sales_sql.USABLE_CAMPAIGNS))
    recency = {
        row["campaign"]: (row["close_date"], row["campaign_id"]) for row in catalog
    }
    requests = group_records(
        run_sql(awkward_dir, "FROM forecast_requests"), "request_id"
    )
    expected = []
    for request_id, dataset in points.items():
        history = [
            row
            for row in dataset.rows
            if row["campaign"] != requests[request_id][0]["campaign"]
        ]
        test_campaign = max(
            (row["campaign"] for row in history), key=recency.get, default=None
        )
        test_set = TrainingSet(
            [
                row
                for row in history
                if row["campaign"] == test_campaign and row["x"] > 0.5
            ]
        )
        train_set = TrainingSet([row for row in history if row not in test_set.rows])
        if test_set.rows and len(train_set.rows) >= 6 and len(set(train_set.x)) >= 4:
            best = train_set.ranking(SMALL_SEARCH)[0]
            model = train_set.model(SMALL_SEARCH)
            expected.append(
                {
                    "request_id": request_id,
                    "test_campaign": test_campaign,
                    "train_rows": len(train_set.rows),
                    "test_rows": len(test_set.rows),
                    "degree": best.degree,
                    "selection_r2": best.r2,
                    "mae": np.abs(test_set.errors(model)).mean(),
                    "actual_final": test_set.y[-1],
                    "est_final": model(test_set.x[-1]),
                }
            )
    assert 0 < len(expected) < len(points)
    assert_same_rows(
        models.forecast_backtest(spark, awkward_dir, SMALL_SEARCH), expected
    )


def test_holdout_sizes_round_up_in_double_precision():
    assert SearchSpace(fractions=(0.14, 0.2)).holdout_sizes(50).tolist() == [8, 10]


@pytest.mark.parametrize(
    "faulty", [{"fractions": ()}, {"fractions": (1.0,)}, {"seeds": 0}]
)
def test_rejects_invalid_search_space(faulty):
    with pytest.raises(ValueError):
        SearchSpace(**faulty)
