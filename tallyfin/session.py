"""Session helpers: shared work folder, saved tables and write stamps."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file system).
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="tallyfin-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession) -> str:
    """Folder that jobs write their outputs under.

    ``tallyfin.output.dir`` wins when set; otherwise outputs go beside the checkpoints.
    """
    folder = spark.conf.get("tallyfin.output.dir", None)
    if folder:
        return folder.rstrip("/")
    return checkpoint_dir(spark) + "/tallyfin-output"


def stamp(now: _dt.datetime | None = None) -> str:
    """Version stamp ``yyyyMMdd_HHmmss`` used to label written files."""
    return (now or _dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def new_version_path(base: str, name: str) -> str:
    """A fresh, never reused folder ``base/name/<stamp>_<unique>`` for a write-once output."""
    return f"{base}/{name}/{stamp()}_{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder; return the copy.

    The table is computed once (an RDD checkpoint would compute its input twice unless it
    were also cached), survives executor loss, and gives the optimizer real file sizes for
    later join planning. The table is deleted when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tallyfin-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)
