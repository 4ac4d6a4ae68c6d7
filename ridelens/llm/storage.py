"""Shared storage for the training-data operators.

Intermediate tables go to the folder that ``spark.checkpoint.dir`` names, so a
lost executor costs at most the stage that was running.  Binary outputs
(archives, token files) are written and read by tasks through
:mod:`pyarrow.fs`, which takes the same folder's URI on every machine.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.session import scratch_path
from ridelens.sources.tables import table_path


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared scratch folder and read it back.

    This cuts the lineage: later steps start from the stored rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows up to this size, written as text, may pass through the driver to every executor.
BROADCAST_BYTES = 8 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows of ``df`` are small enough to be broadcast, by their texts' true size.

    Spark guesses from file sizes, and files hold a repeated text only once.
    """
    widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    return (df.agg(F.sum(sum(widths[1:], widths[0]))).first()[0] or 0) <= BROADCAST_BYTES


def beside(df: DataFrame, small: bool) -> DataFrame:
    """``df`` as a side of a join: broadcast if ``small``, else never."""
    return F.broadcast(df) if small else df.hint("merge")


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder for binary files that tasks write."""
    path = scratch_path(spark, name)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI; ``file:/x`` and ``file:///x`` are the same."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file_name(folder: str, kind: str, suffix: str) -> str:
    """A file path that no other task attempt uses, so a retried task never overwrites."""
    return f"{folder}/{kind}-{uuid.uuid4().hex}{suffix}"
