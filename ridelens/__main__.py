"""Command line: run one job on a folder of input tables.

    python -m ridelens monthly_trip_counts /data/rideshare --show 20
    spark-submit --py-files ridelens.zip ridelens/__main__.py top_pickup_boroughs \
        s3a://bucket/rideshare --out s3a://bucket/reports/top_pickup_boroughs

The session comes from the environment (``spark-submit`` settings or a local
default).  With ``--out`` the result is written as Parquet (jobs that write
several outputs write them all under ``--out``); otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ridelens.plans import corrections, graph, jobs, quality, reports, stored_trips


def available_jobs() -> dict:
    """Every ``job(spark, tables_dir)`` in :mod:`ridelens.plans`, by name."""
    found = {}
    for module in (reports, graph, quality, corrections, jobs, stored_trips):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="ridelens", description="Run a ridelens job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ridelens-{args.job}").getOrCreate()
    job = registry[args.job]
    own = {"out_dir", "base"} & set(inspect.signature(job).parameters)
    if args.out and own:
        # Jobs that write their own outputs or exports write them straight to --out.
        job(spark, args.tables_dir, **{own.pop(): args.out})
        return
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
