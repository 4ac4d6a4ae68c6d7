"""The command-line entry point."""

from ridelens.__main__ import main


def test_cli_writes_the_result(spark, small_tables_dir, scratch):
    main(["monthly_trip_counts", small_tables_dir, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["business", "month", "trip_count"]
