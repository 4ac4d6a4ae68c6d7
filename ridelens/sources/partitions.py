"""Tables stored in partitions, of which a run replaces only those it touches.

Spark replaces partitions one after another, so a job that dies meanwhile can leave
some of them missing.  Therefore the new partitions are first written to a folder
beside the tables, together with the run's name.  The run's name is noted again once
all partitions are in place.  If the two names differ, the next run starts by copying
the waiting partitions once more, which gives the same tables however often it is done.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WAITING = "waiting"
RUN_SCHEMA = "run string"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _run(spark: SparkSession, path: str) -> str | None:
    row = read_or_empty(spark, path, RUN_SCHEMA).first()
    return row.run if row else None


class PartitionedTables:
    """Tables under one folder: ``tables`` gives each one's schema and partition column, None for tables stored whole."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, tuple[StructType | str, str | None]]):
        self.spark, self.folder, self.tables = spark, folder.rstrip("/"), tables

    def read(self, name: str) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/{name}", self.tables[name][0])

    def read_whole(self, name: str) -> DataFrame:
        """A table that :meth:`store_whole` wrote, or no rows."""
        return read_or_empty(self.spark, f"{self.folder}/{name}/{_run(self.spark, f'{self.folder}/{name}-run')}", self.tables[name][0])

    def store_whole(self, name: str, rows: DataFrame) -> None:
        """Write a table that has no partitions, once and in place; it is read only after all of it is written."""
        run = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/{name}/{run}")
        self._note(f"{name}-run", run)

    def replace(self, rows: dict[str, DataFrame]) -> None:
        """Replace the partitions that ``rows`` holds, by table; all other partitions stay as they are.

        ``rows`` may be derived from the tables themselves.
        """
        for name, part in rows.items():
            part.write.mode("overwrite").parquet(f"{self.folder}/{WAITING}/{name}")
        changed = [(name,) for name in rows]
        self.spark.createDataFrame(changed, "name string").coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{WAITING}/names")
        self._note(f"{WAITING}/run", uuid.uuid4().hex)
        self.finish()

    def finish(self) -> None:
        """Put waiting partitions in place, unless the run that wrote them has done so."""
        run = _run(self.spark, f"{self.folder}/{WAITING}/run")
        if run is None or run == _run(self.spark, f"{self.folder}/run"):
            return
        for row in read_or_empty(self.spark, f"{self.folder}/{WAITING}/names", "name string").collect():
            schema, by = self.tables[row.name]
            waiting = self.spark.read.schema(schema).parquet(f"{self.folder}/{WAITING}/{row.name}")
            (waiting.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(by).parquet(f"{self.folder}/{row.name}"))
        self._note("run", run)

    def _note(self, place: str, run: str) -> None:
        self.spark.createDataFrame([(run,)], RUN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{place}")
