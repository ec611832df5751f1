"""Session helpers: a configured SparkSession and per-run work folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tillroll", master: str | None = None, **conf: str) -> SparkSession:
    """A session tuned for these jobs: adaptive execution with skew handling
    and partition coalescing, binary string order, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillroll/{name}/{uuid.uuid4().hex}"


#: Folders that ``stored`` has written since the innermost ``stored_alone`` began.
_ON_THE_WAY: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``spark.checkpoint.dir`` and reads it back.

    This cuts the lineage, survives the loss of executors, and gives Spark the
    table's true size, so a join on it is broadcast only when it is small."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if (written := _ON_THE_WAY.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stores the frame that ``make`` returns, then removes the tables stored while making it.

    Steps over large tables store several of about the input's size, which
    would otherwise stay on disk while later steps run."""
    token = _ON_THE_WAY.set([])
    try:
        result = stored(make(), name)
        *passing, kept = _ON_THE_WAY.get()
    finally:
        _ON_THE_WAY.reset(token)
    if (written := _ON_THE_WAY.get()) is not None:
        written.append(kept)
    context = result.sparkSession.sparkContext
    for path in passing:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return result
