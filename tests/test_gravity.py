"""The gravity model keeps every zone's trips and all miles, and has the form it promises."""

import numpy as np
import pytest

from ridelens.operators import gravity
from tests import factories


def _check(counts: np.ndarray, lengths: np.ndarray) -> None:
    a, b, c = gravity.fit_gravity(counts, lengths)
    expected = np.where(counts > 0, np.exp(a[:, None] + b - c * lengths), 0.0)
    assert np.allclose(expected.sum(0), counts.sum(0), rtol=1e-8)
    assert np.allclose(expected.sum(1), counts.sum(1), rtol=1e-8)
    assert (expected * lengths).sum() == pytest.approx((counts * lengths).sum(), rel=1e-8)


@pytest.mark.parametrize("share", [0.02, 0.1, 1.0])
def test_sums_of_random_tables(share):
    """Few pairs with trips leave zones in separate groups, and zones with a single pair."""
    rng = np.random.default_rng(5)
    counts = np.floor(rng.pareto(0.7, (80, 70)) + 1) * (rng.random((80, 70)) < share)
    counts = counts[counts.sum(1) > 0][:, counts.sum(0) > 0]
    _check(counts, rng.gamma(2.0, 4.0, counts.shape))


def test_equal_lengths_and_single_pairs():
    _check(np.array([[3.0, 1.0], [2.0, 9.0]]), np.full((2, 2), 4.0))
    _check(np.array([[7.0]]), np.array([[2.5]]))


def test_known_parameters_are_found():
    rng = np.random.default_rng(6)
    a, b, lengths = rng.normal(3, 1, 12), rng.normal(2, 1, 9), rng.gamma(2.0, 4.0, (12, 9))
    counts = np.exp(a[:, None] + b - 0.2 * lengths)
    found_a, found_b, c = gravity.fit_gravity(counts, lengths)
    assert c == pytest.approx(0.2, rel=1e-7)
    assert np.allclose(found_a[:, None] + found_b, a[:, None] + b, atol=1e-7)


def test_which_trips_count(spark):
    rows = [("2", "7", 4.0), ("2", "7", 6.0), ("2", "2", 1.0), ("7", "48", 3.0), ("48", "2", 5.0),
            ("2", "7", 0.0), ("2", "7", -1.0), ("2", "7", None), ("2", "7", float("nan")), ("2", "7", float("inf")), ("02", "7", 4.0), (None, "7", 4.0)]
    made = factories.trips(spark, [{"pickup_location": a, "dropoff_location": b, "trip_length": length} for a, b, length in rows])
    found = {(r.pickup_location, r.dropoff_location): r for r in gravity.zone_gravity_model(made.union(made), factories.standard_zones(spark)).collect()}
    assert {pair: (r.trip_count, r.mean_length) for pair, r in found.items()} == {
        ("2", "7"): (2, 5.0), ("2", "2"): (1, 1.0), ("7", "48"): (1, 3.0), ("48", "2"): (1, 5.0)}
    assert found["2", "7"].expected_trips + found["2", "2"].expected_trips == pytest.approx(3)
    assert gravity.zone_gravity_model(made.limit(0), factories.standard_zones(spark)).count() == 0
