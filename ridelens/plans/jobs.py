"""End-to-end jobs: enrichment load, report exports and the full report run."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import ranking, reports, series
from ridelens.operators.enrich import enrich_trips, require_unique_zone_keys, with_service_date
from ridelens.plans.graph import zone_graph_run
from ridelens.session import scratch_path
from ridelens.sources.csv_files import read_csv_text, type_by_name
from ridelens.sources.object_store import ObjectStoreConfig, load_tables
from ridelens.sources.reports import REPORT_SCHEMAS, csv_export, report_csv_scan, report_csv_text
from ridelens.sources.tables import read_trips, read_zones

log = logging.getLogger(__name__)

# Reports of the full run submitted to Spark at the same time.
REPORT_CONCURRENCY = 4

# The three monthly business exports: report name -> measure column.
MONTHLY_EXPORTS = {
    "trip_counts": "trip_count",
    "profits_by_business_month": "total_profit",
    "earnings_by_business_month": "total_earnings",
}


def trip_enrichment_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, partition_by_date: bool = False
) -> DataFrame:
    """Load, check zone keys, enrich, convert the date and write the enriched table.

    Fails before writing anything when a zone key repeats.  Returns the
    written table (columns in their usual order); its row count is logged.

    ``partition_by_date=True`` writes one folder per service date so readers
    filtering on dates skip the rest.  The rows are first redistributed with
    the ``rebalance`` hint, which lets adaptive execution split a very busy
    day across several tasks and merge quiet ones, so the write produces
    neither a straggler nor thousands of tiny files.
    """
    out = out_dir or scratch_path(spark, "enriched-trips")
    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)
    require_unique_zone_keys(zones)
    written = Observation("enriched_trips")
    enriched = with_service_date(enrich_trips(trips, zones)).observe(written, F.count(F.lit(1)).alias("rows"))
    columns = enriched.columns
    if partition_by_date:
        enriched.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(out)
    else:
        enriched.write.mode("errorifexists").parquet(out)
    log.info("enriched trip table written to %s with %d rows", out, written.get["rows"])
    return spark.read.parquet(out).select(columns)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_monthly_reports(
    spark: SparkSession, tables_dir: str, base: str, stamp: dt.datetime | str | None = None,
    options: dict[str, str] | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Compute the monthly business report once and export its three measures.

    ``options`` are the store's settings if ``base`` is in an object store.
    Returns the combined report and the folder of each export.
    """
    stamp = stamp or dt.datetime.now()
    combined = _materialize(reports.monthly_business_report(read_trips(spark, tables_dir)), scratch_path(spark, "monthly-report"))
    with ThreadPoolExecutor(max_workers=len(MONTHLY_EXPORTS)) as pool:
        futures = {
            name: pool.submit(csv_export, combined.select("business", "month", measure), base, name, stamp, options=options)
            for name, measure in MONTHLY_EXPORTS.items()
        }
    return combined, {name: f.result() for name, f in futures.items()}


def monthly_business_report_export(
    spark: SparkSession, tables_dir: str, base: str | None = None, stamp: dt.datetime | str | None = None
) -> DataFrame:
    """Monthly trips, profit and earnings per business, exported as three CSVs."""
    combined, paths = export_monthly_reports(spark, tables_dir, base or scratch_path(spark, "exports"), stamp)
    log.info("monthly exports: %s", paths)
    return combined


def report_csv_export(
    spark: SparkSession,
    tables_dir: str,
    base: str | None = None,
    name: str = "trip_counts",
    stamp: dt.datetime | str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the monthly trip-count report and return its data lines as text."""
    report = reports.monthly_trip_counts(read_trips(spark, tables_dir))
    path = csv_export(report, base or scratch_path(spark, "exports"), name, stamp, single_file)
    return report_csv_text(spark, path)


def report_csv_readback(
    spark: SparkSession, tables_dir: str, base: str | None = None, stamp: dt.datetime | str | None = None
) -> DataFrame:
    """Export the monthly trip-count report and read it back typed."""
    report = reports.monthly_trip_counts(read_trips(spark, tables_dir))
    path = csv_export(report, base or scratch_path(spark, "exports"), "trip_counts", stamp)
    return report_csv_scan(spark, path, REPORT_SCHEMAS["trip_counts"])


def report_chart_series_run(
    spark: SparkSession, tables_dir: str, base: str | None = None, stamp: dt.datetime | str | None = None
) -> DataFrame:
    """Export the monthly reports, read them back typed and label every value."""
    _, paths = export_monthly_reports(spark, tables_dir, base or scratch_path(spark, "exports"), stamp)
    parts = []
    for name, measure in MONTHLY_EXPORTS.items():
        back = report_csv_scan(spark, paths[name], REPORT_SCHEMAS[name])
        parts.append(series.business_month_series(back, [measure]))
    return reduce(DataFrame.unionByName, parts)


def rideshare_report_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, stamp: dt.datetime | str | None = None,
    export_base: str | None = None, export_options: dict[str, str] | None = None,
) -> DataFrame:
    """The whole trip report job.

    Checks the zone keys, then reads the trips five times in all, each scan
    pruned to the columns it needs: the monthly business report (exported as
    three stamped CSVs), the January daily wait (exported, and filtered for
    the days over 300 seconds), a pickup-borough x period aggregate (period
    means, earning per mile, low-volume pairs, evening trips), a zone-pair x
    month x platform aggregate (row count, top boroughs per month, top
    earning borough routes, route counts and top routes), and the row-level
    Brooklyn to Staten Island trips.  Each report is stored under
    ``<out>/<report>``; exports go to ``export_base``, by default
    ``<out>/exports``, with ``export_options`` as the store's settings.  Returns one row per report and export: its name, row
    count and path.
    """
    out = out_dir or scratch_path(spark, "report-run")
    stamp, exports = stamp or dt.datetime.now(), export_base or f"{out}/exports"
    trips, zones = read_trips(spark, tables_dir), read_zones(spark, tables_dir)
    require_unique_zone_keys(zones)
    # First stage: the four scans of the trips, submitted together.
    with ThreadPoolExecutor(max_workers=REPORT_CONCURRENCY) as pool:
        monthly = pool.submit(export_monthly_reports, spark, tables_dir, exports, stamp, export_options)
        wait_f = pool.submit(_materialize, reports.daily_avg_wait(trips, 1), f"{out}/daily_avg_wait")
        period_f = pool.submit(_materialize, reports.period_borough_base(trips, zones), f"{out}/_period_borough_base")
        pair_f = pool.submit(
            _materialize, ranking.zone_pair_base(trips, ("Month", "business")), f"{out}/_zone_pair_base"
        )
    _, exported = monthly.result()
    daily_wait, period_base, pair_base = wait_f.result(), period_f.result(), pair_f.result()
    exported["sorted_avg_waiting_time"] = csv_export(
        daily_wait, exports, "sorted_avg_waiting_time", stamp, options=export_options)
    counts = ranking.route_counts(pair_base, zones)
    built = {
        "trip_row_count": pair_base.agg(F.sum("trip_count").cast("bigint").alias("row_count")),
        "top_pickup_boroughs": ranking.top_n_per_month(
            ranking.borough_month_counts(pair_base, zones, "Pickup"), "Pickup_Borough", 5, F.rank),
        "top_dropoff_boroughs": ranking.top_n_per_month(
            ranking.borough_month_counts(pair_base, zones, "Dropoff"), "Dropoff_Borough", 5, F.dense_rank),
        "top_earning_routes": ranking.earning_routes(pair_base, zones, 30),
        "route_counts_by_business": counts,
        "top_routes_by_volume": ranking.top_routes(counts, 10),
        "avg_pay_by_period": reports.avg_pay_from_base(period_base),
        "avg_length_by_period": reports.avg_length_from_base(period_base),
        "earning_per_mile_by_period": reports.earning_per_mile_from_base(period_base),
        "low_volume_borough_periods": reports.low_volume_from_base(period_base, 0, 1000),
        "period_trips_by_borough": reports.period_trips_from_base(period_base, "evening"),
        "days_over_wait_threshold": daily_wait.where(F.col("average_waiting_time") > 300),
        "borough_pair_trips": reports.borough_pair_trips(trips, zones, "Brooklyn", "Staten Island"),
    }
    paths = {"daily_avg_wait": f"{out}/daily_avg_wait"}

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("errorifexists").parquet(f"{out}/{name}")

    # The reports are independent: submit their jobs together so the cluster
    # runs the small ones side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=REPORT_CONCURRENCY) as pool:
        list(pool.map(write, built.items()))
    for name in built:
        paths[name] = f"{out}/{name}"
    for name, path in exported.items():
        paths[f"export:{name}"] = path
    summaries = []
    for name, path in paths.items():
        reader = spark.read.options(**(export_options or {})).option("header", True).csv(path) if name.startswith("export:") else spark.read.parquet(path)
        summaries.append(reader.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")))
    log.info("report run written under %s", out)
    return reduce(DataFrame.unionByName, summaries)


def object_store_report_run(
    spark: SparkSession, config: ObjectStoreConfig, trips_key: str, zones_key: str, reports_key: str = "reports",
    stamp: dt.datetime | str | None = None,
) -> DataFrame:
    """Run the report and graph jobs on CSV objects of a store and export the reports to it.

    The four exports go under ``reports_key`` of the output bucket, or of the data
    bucket if none is set, each in a folder of its own per ``stamp``.  Returns
    them read back, one row per report line: report, business, month, day, value.
    """
    tables, options = load_tables(spark, config, trips_key, zones_key), config.reader_options()
    base = config.uri(reports_key, config.output_bucket)
    summary = rideshare_report_run(spark, tables, stamp=stamp, export_base=base, export_options=options)
    zone_graph_run(spark, tables)
    lines = []
    for row in summary.where("report like 'export:%'").collect():
        name = row.report.removeprefix("export:")
        schema = REPORT_SCHEMAS[name]
        report = type_by_name(read_csv_text(spark, row.path, options), schema)
        keys = {f.name: F.col(f.name) for f in schema.fields[:-1]}
        lines.append(report.select(
            F.lit(name).alias("report"),
            *(keys.get(k, F.lit(None)).cast(t).alias(k) for k, t in (("business", "string"), ("month", "int"), ("day", "int"))),
            F.col(schema.fields[-1].name).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, lines)
