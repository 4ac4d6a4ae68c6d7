"""Streaming jobs resume from their checkpoint and equal the batch results."""

from pyspark.sql import functions as F

from ridelens.operators import  reports
from ridelens.sources.tables import  read_trips


def _land(df, landing, wave_col, waves):
    tagged = df.withColumn("__w", wave_col)
    for w in waves:
        tagged.where(F.col("__w") == w).drop("__w").write.parquet(f"{landing}/wave-{w}")


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_changelog_compaction_keeps_the_result(spark, small_tables_dir, scratch):
    from ridelens.functions.dates import month_of_service
    from ridelens.streaming.runner import latest_per_key, running_aggregate, trip_stream

    trips = read_trips(spark, small_tables_dir)
    _land(trips, f"{scratch}/land", F.pmod(F.col("trip_id"), F.lit(5)), range(5))
    stream = trip_stream(spark, f"{scratch}/land/*", max_files_per_trigger=1).withColumn("month", month_of_service("date"))
    running_aggregate(stream, ["business", "month"], [F.count(F.lit(1)).alias("trip_count")],
                      f"{scratch}/out", f"{scratch}/ck", compact_every=2)
    assert spark.read.parquet(f"{scratch}/out/snapshots").select("batch_id").distinct().count() >= 2
    _same(latest_per_key(spark, f"{scratch}/out", ["business", "month"]), reports.monthly_trip_counts(trips))


def test_compaction_of_a_replayed_batch_rewrites_its_snapshot(spark, scratch):
    from ridelens.streaming.runner import latest_per_key, write_batch

    out = f"{scratch}/out"
    rows = [("a", 1), ("b", 2)]
    write_batch(spark.createDataFrame(rows, "k string, n long"), f"{out}/changes", 0)
    write_batch(spark.createDataFrame([("a", 5)], "k string, n long"), f"{out}/changes", 1)
    for _ in range(2):  # the second pass stands for a replay of batch 1
        write_batch(latest_per_key(spark, out, ["k"], upto=1), f"{out}/snapshots", 1)
    current = latest_per_key(spark, out, ["k"])
    assert not any("changes/batch_id=0" in file or "changes/batch_id=1" in file for file in current.inputFiles())
    got = sorted(tuple(r) for r in current.collect())
    assert got == [("a", 5), ("b", 2)]


def test_damaged_output_is_an_error(spark, scratch):
    import os

    import pytest

    from ridelens.sources.schemas import LINE_SCHEMA
    from ridelens.streaming.runner import read_batches

    assert read_batches(spark, scratch, LINE_SCHEMA).count() == 0
    os.makedirs(f"{scratch}/batch_id=0")
    with open(f"{scratch}/batch_id=0/part-0.parquet", "w") as file:
        file.write("no parquet")
    with pytest.raises(Exception):
        read_batches(spark, scratch, LINE_SCHEMA).count()
