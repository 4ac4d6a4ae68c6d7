"""Stream sources, the run-until-caught-up trigger and the per-batch changelog."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ridelens.sources.schemas import ADJUSTMENT_SCHEMA, LINE_SCHEMA, TRIP_SCHEMA

BATCH_COLUMN = "batch_id"
# Files read per micro-batch.  A large backlog is then processed as several
# bounded batches (the availableNow trigger honours this limit) rather than
# as one batch holding everything.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def file_stream(
    spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing_dir``, fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def trip_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    return file_stream(spark, landing_dir, TRIP_SCHEMA, max_files_per_trigger)


def adjustment_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    return file_stream(spark, landing_dir, ADJUSTMENT_SCHEMA, max_files_per_trigger)


def line_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    return file_stream(spark, landing_dir, LINE_SCHEMA, max_files_per_trigger)


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process everything that has arrived, then stop; resumable from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_partition(out_dir: str, batch_id: int | str) -> str:
    return f"{out_dir}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own partition, replacing a replay's."""
    df.write.mode("overwrite").parquet(batch_partition(out_dir, batch_id))


def written_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All written batch partitions with ``batch_id``, or None before the first; unreadable ones are an error."""
    try:
        return spark.read.option("basePath", folder).parquet(f"{folder}/{BATCH_COLUMN}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batch partitions in ``folder``, from one listing that opens none of them."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(batch_partition(folder, "*"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getName().partition("=")[2]) for status in found or [])


def read_batches(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All written batch partitions with ``batch_id``; empty (same schema) when none exist."""
    found = written_batches(spark, out_dir)
    return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("long")) if found is None else found


# Every COMPACT_EVERY micro-batches the current table is written as a
# snapshot, so readers fold one snapshot plus the changes after it instead of
# the whole history.
COMPACT_EVERY = 20


def running_aggregate(
    stream: DataFrame,
    keys: list[str],
    aggregates: list,
    out_dir: str,
    checkpoint_dir: str,
    compact_every: int = COMPACT_EVERY,
) -> StructType:
    """Maintain running aggregates per key across restarts.

    The aggregation state lives in the checkpoint's state store.  In update
    mode each micro-batch emits the new running values of the keys it
    touched; they are written to ``<out>/changes/batch_id=<n>`` (a replay
    overwrites the same partition), and every ``compact_every`` batches the
    current table is also written to ``<out>/snapshots/batch_id=<n>``.
    :func:`latest_per_key` reads the current table.  No watermark is set, so
    rows arriving late, whatever their date, still update their own group.
    Returns the schema of the aggregated rows.
    """
    agg = stream.groupBy(*keys).agg(*aggregates)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/changes", batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            snapshot = latest_per_key(batch.sparkSession, out_dir, keys, upto=batch_id)
            write_batch(snapshot, f"{out_dir}/snapshots", batch_id)

    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint_dir)
    return agg.schema


def latest_per_key(
    spark: SparkSession,
    out_dir: str,
    keys: list[str],
    upto: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Current value of every key: its row from the latest snapshot or a later change.

    With ``upto``, only changes of batches up to ``upto`` and snapshots of
    earlier batches are read, which is what the compaction of batch ``upto``
    needs (a replayed batch never reads the snapshot it is rewriting).  Changes
    older than the snapshot are not opened, so they may be deleted or archived.
    Before any batch has been written the result is empty, with ``schema``.
    """
    change_dir, snapshot_dir = f"{out_dir}/changes", f"{out_dir}/snapshots"
    last = None
    snapshots = written_batches(spark, snapshot_dir)
    if snapshots is not None:
        if upto is not None:
            snapshots = snapshots.where(F.col(BATCH_COLUMN) < upto)
        # The max over the partition column reads no data columns.
        last = snapshots.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is not None:
        combined = spark.read.option("basePath", snapshot_dir).parquet(batch_partition(snapshot_dir, last))
        later = [batch_partition(change_dir, n) for n in batch_ids(spark, change_dir) if n > last and (upto is None or n <= upto)]
        if later:
            combined = combined.unionByName(spark.read.schema(combined.schema).option("basePath", change_dir).parquet(*later))
    else:
        combined = written_batches(spark, change_dir)
        if combined is None:
            if schema is None:
                raise ValueError(f"no batch written under {out_dir} and no schema given")
            return spark.createDataFrame([], schema)
        if upto is not None:
            combined = combined.where(F.col(BATCH_COLUMN) <= upto)
    values = [c for c in combined.columns if c not in keys and c != BATCH_COLUMN]
    latest = combined.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
