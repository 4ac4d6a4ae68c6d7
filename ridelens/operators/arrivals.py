"""Trip records that arrive later than their service date suggests, per landing file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import SECONDS_PER_DAY, service_date


def latest_before(files: DataFrame) -> DataFrame:
    """(landed_at, reference_date): the latest main_date of all files that landed strictly earlier.

    The running maximum is taken in two levels, within each day of landing and over the
    days, so no task sees all files.  Files that land at one instant don't see each other.
    """
    instants = (files.groupBy("landed_at").agg(F.max("main_date").alias("main_date"))
                .withColumn("day", F.floor(F.unix_seconds("landed_at") / SECONDS_PER_DAY)))
    earlier = (Window.unboundedPreceding, -1)
    days = (instants.groupBy("day").agg(F.max("main_date").alias("of_day"))
            .select("day", F.max("of_day").over(Window.orderBy("day").rowsBetween(*earlier)).alias("of_earlier_days")))  # a row for each day
    within = F.max("main_date").over(Window.partitionBy("day").orderBy("landed_at").rowsBetween(*earlier))
    return (instants.withColumn("of_same_day", within).join(days, "day")
            .select("landed_at", F.greatest("of_same_day", "of_earlier_days").alias("reference_date")))


def late_arrival_profile(trips: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per landing file: its main service date, the latest main date before it, and how many rows are older than that.

    A file's main date is the most common one, ties to the earlier.  Arrivals are
    counted per file and service date first; all further steps work on those counts.
    """
    dates = trips.select("trip_id", service_date("date").alias("service_date")).distinct()
    counts = (arrivals.join(dates, "trip_id").groupBy("file_name", "service_date")
              .agg(F.count("*").alias("rows"), F.min("landed_at").alias("landed_at")))
    files = counts.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.min(F.struct(-F.col("rows"), "service_date"))["service_date"].alias("main_date"),
        F.sum("rows").alias("row_count"), F.collect_list(F.struct("service_date", "rows")).alias("dates"))
    late = F.filter("dates", lambda d: d["service_date"] < F.col("reference_date"))
    return files.join(latest_before(files), "landed_at").select(
        "file_name", "landed_at", "main_date", "reference_date", "row_count",
        F.coalesce(F.aggregate(late, F.lit(0).cast("bigint"), lambda n, d: n + d["rows"]), F.lit(0)).alias("late_rows"),
        F.date_diff("reference_date", F.array_min(F.transform(late, lambda d: d["service_date"]))).alias("max_days_late"))


LATE_ARRIVAL_PROFILE_SQL = """
WITH arrived AS (
  SELECT a.file_name, a.landed_at, t.service_date
  FROM trip_arrivals a JOIN (SELECT DISTINCT trip_id, DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS service_date FROM rideshare_trips) t USING (trip_id)
), common AS (
  SELECT file_name, service_date, row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, service_date) AS place
  FROM arrived GROUP BY file_name, service_date
), files AS (
  SELECT a.file_name, min(a.landed_at) AS landed_at, any_value(c.service_date) AS main_date
  FROM arrived a JOIN common c ON a.file_name = c.file_name AND c.place = 1 GROUP BY a.file_name
), seen AS (
  SELECT f.*, (SELECT max(g.main_date) FROM files g WHERE g.landed_at < f.landed_at) AS reference_date FROM files f
)
SELECT s.file_name, s.landed_at, s.main_date, s.reference_date, count(*) AS row_count,
       count(*) FILTER (WHERE a.service_date < s.reference_date) AS late_rows,
       max(s.reference_date - a.service_date) FILTER (WHERE a.service_date < s.reference_date) AS max_days_late
FROM seen s JOIN arrived a USING (file_name) GROUP BY s.file_name, s.landed_at, s.main_date, s.reference_date
"""
