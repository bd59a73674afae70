"""The NumPy helpers that run inside tasks."""

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescurve.functions import least_squares, shuffles
from salescurve.functions.holdouts import (
    r_squared,
    compute_split_errors,
    compute_split_moments,
)
from salescurve.functions.shuffles import first_shuffled_ordinals, shuffled_positions
from tests.brute_force import TrainingSet

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


def make_training_set(x: np.ndarray, y: np.ndarray) -> TrainingSet:
    return TrainingSet(
        [{"campaign": "", "days_left": 0, "x": a, "y": b} for a, b in zip(x, y)]
    )


def compute_r2_scores(
    x: np.ndarray, y: np.ndarray, held_out: np.ndarray, degree: int
) -> np.ndarray:
    centred = 2 * x - 1
    moments = compute_split_moments(centred, y, held_out, degree)
    return r_squared(compute_split_errors(centred, y, held_out, moments))


@pytest.mark.parametrize("rows", [6, 301, 100_001, 400**2])
def test_a_shuffle_gives_each_place_once_however_it_is_divided(rows):
    seeds = np.array([1, 2, 49])
    ordinals = np.arange(rows)
    places = shuffled_positions(ordinals, rows, seeds)
    assert (np.sort(places, axis=0) == ordinals[:, None]).all()
    assert (shuffled_positions(ordinals[2:5], rows, seeds) == places[2:5]).all()
    assert (first_shuffled_ordinals(rows, seeds) == places.argmin(axis=0)).all()


def test_short_shuffles_reach_all_orders_equally_often():
    orders = shuffled_positions(np.arange(6), 6, range(14_400))
    _, counts = np.unique(orders, axis=1, return_counts=True)
    assert len(counts) == 720 and counts.var() < 1.2 * counts.mean()


def test_r2_is_not_a_squared_correlation():
    x = np.tile([0, 0.5, 1], 2)
    held_out = np.arange(6) >= 3
    assert compute_r2_scores(
        x, 2 * x + 10 * held_out, held_out[:, None], 1
    ).item() == pytest.approx(-149)


def test_long_shuffles_are_blind_to_order_and_to_each_other():
    rows = 300_000
    places = shuffled_positions(np.arange(4000), rows, range(1, 50))
    assert (places[:50] < 0.2 * rows).mean() == pytest.approx(0.2, abs=0.03)
    series = np.column_stack([places[1:], places[:-1, 0], np.arange(3999)])
    assert np.abs(np.corrcoef(series.T) - np.eye(51)).max() < 0.08


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 20)), min_size=8, max_size=40)
)
def test_holdout_scores_equal_direct_fits(pairs):
    x, y = (np.array(pairs) / (30, 20)).T
    held_out = shuffled_positions(np.arange(len(x)), len(x), [1, 2, 3]) < [1, 2, 4]
    for out, scores in zip(held_out.T, compute_r2_scores(x, y, held_out, 12)):
        training = make_training_set(x[~out], y[~out])
        testing = make_training_set(x[out], y[out])
        for degree, score in enumerate(scores, 1):
            if len(set(training.x)) <= degree or len(testing.x) == 1:
                assert np.isnan(score)
            elif not training.is_shaky(degree):
                assert score == pytest.approx(
                    testing.r2(training.fit(degree)), rel=1e-6, abs=1e-6
                )


def test_a_shaky_line_is_still_scored():
    x = 1 - np.arange(12) / 700_000
    scores = compute_r2_scores(
        x, np.arange(12) / 12, (np.arange(12) % 4 == 0)[:, None], 3
    )[0]
    assert scores[0] == pytest.approx(1, abs=1e-6)
    assert np.isnan(scores[1:]).all()


def test_both_passes_add_up_over_blocks():
    random = np.random.default_rng(1)
    x, y = random.uniform(-1, 1, (2, 200))
    held_out = random.random((200, 6)) < 0.2
    held_out[:3] = False
    blocks = list(zip(*(np.split(values, [3, 120]) for values in (x, y, held_out))))
    moments = sum(compute_split_moments(*block, 9) for block in blocks)
    errors = sum(compute_split_errors(*block, moments) for block in blocks)
    assert r_squared(errors) == pytest.approx(
        compute_r2_scores((x + 1) / 2, y, held_out, 9)
    )


def test_all_but_one_leaves_each_part_out():
    parts = np.split(np.random.default_rng(2).random((30, 5)), [4, 5, 12, 20])
    for index, factor in enumerate(
        least_squares.leave_one_out_factors(parts[1:], parts[0]), 1
    ):
        others = np.concatenate(parts[:index] + parts[index + 1 :])
        assert factor.T @ factor == pytest.approx(others.T @ others)


def test_a_fit_that_is_steady_throughout_is_decomposed_once():
    x = np.linspace(-1, 1, 400)
    factor = least_squares.factor_of(least_squares.design_matrix(x, x, 49))
    with patch.object(np.linalg, "svd", wraps=np.linalg.svd) as svd:
        assert least_squares.first_ill_conditioned_degree(factor) == 50
    assert svd.call_count == 1


def test_requests_of_one_size_share_their_shuffles():
    seeds = [901, 902]
    expected = shuffles._feistel(np.arange(300), 300, seeds, backwards=False)
    with patch.object(shuffles, "_feistel", wraps=shuffles._feistel) as network:
        for own in (np.arange(300), np.arange(40, 90)):
            assert (shuffled_positions(own, 300, seeds) == expected[own]).all()
    assert network.call_count == 1
