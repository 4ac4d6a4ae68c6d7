"""Fare corrections: latest-wins per field, repeats, ties and unknown trips."""

from ridelens.operators import corrections
from tests import factories as fx


def _trips(spark):
    return fx.trips(spark, [
        {"trip_id": 1, "passenger_fare": 10.0, "driver_total_pay": 7.0, "rideshare_profit": 3.0},
        {"trip_id": 1, "passenger_fare": 10.0, "driver_total_pay": 7.0, "rideshare_profit": 3.0},
        {"trip_id": 2, "passenger_fare": 20.0, "driver_total_pay": None, "rideshare_profit": 5.0},
        {"trip_id": 3, "passenger_fare": 30.0, "driver_total_pay": 20.0, "rideshare_profit": 10.0},
    ])


def _adjustments(spark):
    return fx.adjustments(spark, [
        (10, 1, fx.at(5), 12.0, None, None, "tip_added"),
        (11, 1, fx.at(3), 99.0, 8.0, None, "refund"),
        (11, 1, fx.at(3), 99.0, 8.0, None, "refund"),
        (12, 2, fx.at(4), None, 15.0, 5.5, "Tip_Added "),
        (13, 2, fx.at(4), None, 16.0, None, None),
        (14, 99, fx.at(1), 1.0, 1.0, 1.0, "fare_dispute"),
    ])


def test_latest_correction_per_field(spark):
    state = {r.trip_id: r for r in corrections.latest_trip_adjustments(_adjustments(spark)).collect()}
    assert (state[1].passenger_fare, state[1].driver_total_pay, state[1].rideshare_profit) == (12.0, 8.0, None)
    assert state[1].adjustment_count == 2 and state[1].last_adjustment_id == 10
    assert state[2].driver_total_pay == 16.0 and state[2].last_adjustment_id == 13
    assert state[99].adjustment_count == 1


def test_upsert_dedups_applies_and_is_idempotent(spark):
    trips, adj = _trips(spark), _adjustments(spark)
    merged = corrections.trip_adjustment_upsert(trips, adj)
    rows = {r.trip_id: r for r in merged.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].passenger_fare, rows[1].driver_total_pay, rows[1].rideshare_profit) == (12.0, 8.0, 3.0)
    assert (rows[2].driver_total_pay, rows[2].rideshare_profit, rows[2].adjustment_count) == (16.0, 5.5, 2)
    assert rows[3].adjustment_count == 0 and rows[3].last_adjusted_at is None
    twice = corrections.trip_adjustment_upsert(trips, adj.unionAll(adj))
    assert sorted(twice.collect(), key=str) == sorted(merged.collect(), key=str)
    assert [r.trip_id for r in corrections.unknown_trip_corrections(adj, trips).collect()] == [99]


def test_order_of_arrival_does_not_matter(spark):
    adj = _adjustments(spark)
    a = corrections.latest_trip_adjustments(adj)
    b = corrections.latest_trip_adjustments(adj.orderBy("adjusted_at", ascending=False).repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())
