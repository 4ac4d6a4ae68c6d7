"""ridelens: origin-destination analytics for ride-hailing trip records on Spark.

The library loads trip, zone, fare-correction and raw landing-line tables,
enriches trips with their pickup and dropoff zones, and produces monthly,
period, borough, route, waiting-time, graph and data-quality reports as lazy
Spark DataFrames.  Batch jobs live in :mod:`ridelens.plans`, incremental jobs
in :mod:`ridelens.streaming`.
"""

__version__ = "0.1.0"
