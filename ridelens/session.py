"""Session-level helpers: shared scratch space and size-checked broadcasts.

Nothing here changes session settings, except that a checkpoint directory is
created and registered when the session has none (as in local tests).  On a
cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest lookup table (rows) that may be broadcast to every executor.  The
# zone table has a few hundred rows; at about a hundred bytes per row this
# bound keeps a broadcast in the tens of megabytes.  Anything larger is joined
# by shuffle (adaptive execution can still broadcast it when its measured size
# allows).
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local-mode session gets a fresh local
    folder registered as its checkpoint directory; any other master raises,
    since executors on other machines could not see a local folder.
    """
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage: jobs store intermediate "
            "tables and checkpoints there, and a machine-local folder is not visible to executors"
        )
    local = tempfile.mkdtemp(prefix="ridelens-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ridelens-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back, so that later steps start from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Frames already checked, keyed by the frame object, with the check's outcome.
_CHECKED: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast join only after proving the frame has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows and is remembered for the
    frame object, so a job that joins the same lookup several times checks
    it once.  Larger frames are returned unhinted, so Spark plans a shuffle
    join (or an adaptive broadcast when its runtime statistics allow it).
    """
    outcomes = _CHECKED.setdefault(df, {})
    if max_rows not in outcomes:
        outcomes[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if outcomes[max_rows] else df
