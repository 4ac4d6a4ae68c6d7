"""Stored trips stay right however files are spread over runs, and after a run that died."""

import os

import pytest
from pyspark.sql import functions as F

from ridelens.plans import stored_trips
from ridelens.sources import partitions
from tests import factories as fx


def _tables(spark):
    trips = fx.trips(spark, [{"trip_id": i, "pickup_location": "7", "date": fx.JAN_1_2023 + i % 4 * fx.DAY} for i in range(12)] + [{"trip_id": 3, "pickup_location": "7", "date": fx.JAN_1_2023 + 3 * fx.DAY}])
    landed = fx.arrivals(spark, [(i, f"file-{i // 3}", fx.at(5 + i // 3)) for i in range(11)] + [(3, "file-3", fx.at(8)), (99, "file-4", fx.at(9))])
    return trips, landed, fx.standard_zones(spark)


def _content(spark, folder) -> tuple[list, list]:
    return (sorted(map(str, stored_trips.stored_trips(spark, folder).collect())), sorted(map(tuple, stored_trips.stored_dates(spark, folder).collect())))


def _files(folder: str) -> dict[str, float]:
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files}


def test_successive_runs_give_the_table_of_one_run(spark, scratch):
    trips, landed, zones = _tables(spark)
    assert stored_trips.refresh_trip_partitions(trips, landed, zones, f"{scratch}/once")
    for last in ("file-1", "file-2", "file-4"):
        assert stored_trips.refresh_trip_partitions(trips, landed.where(F.col("file_name") <= last), zones, f"{scratch}/steps")
    want = _content(spark, f"{scratch}/once")
    assert _content(spark, f"{scratch}/steps") == want and len(want[0]) == 11
    before = _files(f"{scratch}/steps")
    assert not stored_trips.refresh_trip_partitions(trips, landed, zones, f"{scratch}/steps")
    assert _files(f"{scratch}/steps") == before


def test_untouched_dates_keep_their_files(spark, scratch):
    trips, landed, zones = _tables(spark)
    stored_trips.refresh_trip_partitions(trips, landed.where("file_name = 'file-0'"), zones, scratch)
    before = _files(f"{scratch}/trips/service_date=2023-01-02")
    stored_trips.refresh_trip_partitions(trips, landed.where("file_name = 'file-4' OR trip_id IN (4, 8)"), zones, scratch)
    assert _files(f"{scratch}/trips/service_date=2023-01-02") == before
    assert stored_trips.stored_trips(spark, scratch).count() == 5


@pytest.mark.parametrize("dies_at", ["waiting/run", "run"])
def test_a_run_that_died_is_made_up_for(spark, scratch, monkeypatch, dies_at):
    trips, landed, zones = _tables(spark)
    stored_trips.refresh_trip_partitions(trips, landed.where("file_name <= 'file-1'"), zones, scratch)
    note = partitions.PartitionedTables._note

    def dying(self, place, run):
        if place == dies_at:
            raise RuntimeError("lost")
        note(self, place, run)

    monkeypatch.setattr(partitions.PartitionedTables, "_note", dying)
    with pytest.raises(RuntimeError, match="lost"):
        stored_trips.refresh_trip_partitions(trips, landed, zones, scratch)
    monkeypatch.undo()
    stored_trips.refresh_trip_partitions(trips, landed, zones, scratch)
    stored_trips.refresh_trip_partitions(trips, landed, zones, f"{scratch}/once")
    assert _content(spark, scratch) == _content(spark, f"{scratch}/once")


def test_a_refresh_compares_trips_by_id_alone(spark, scratch, monkeypatch):
    trips, landed, zones = _tables(spark)
    plans = []
    replace = partitions.PartitionedTables.replace

    def planned(self, rows):
        plans.append(rows["trips"]._jdf.queryExecution().sparkPlan().toString())
        replace(self, rows)

    monkeypatch.setattr(partitions.PartitionedTables, "replace", planned)
    for last in ("file-1", "file-4"):
        stored_trips.refresh_trip_partitions(trips, landed.where(F.col("file_name") <= last), zones, scratch)
    for plan in plans:
        keys = {k for line in plan.splitlines() if "Aggregate(" in line for k in line.partition("keys=[")[2].partition("]")[0].split(", ")}
        assert {k.partition("#")[0] for k in keys}.isdisjoint({"business", "passenger_fare"})
    assert stored_trips.stored_trips(spark, scratch).count() == 11
