"""Session-level helpers: reading named tables, file order, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(source: str) -> str:
    """``source`` as a pattern that matches only itself.

    A file stream takes a plain path for a folder; a pattern may match a single file as well.
    """
    source = source.rstrip("/")
    return f"{source[:-1]}[{source[-1]}]"


def with_file_order(df: DataFrame, col: str = "_file_order") -> DataFrame:
    """Add a column that orders rows as they lie in their files.

    Parquet exposes each row's index within its file; together with the file path this is a
    total order that does not depend on partitioning. Must be applied directly on a scan.
    """
    return df.withColumn(
        col,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


# A result of at most so many rows may be sent to all tasks; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints there so that lost executors never lose
    work that other stages depend on. The setting must be present; nothing machine-local is
    ever used in its place on a cluster; only a single-machine (local mode) session without
    the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        path = tempfile.mkdtemp(prefix="quarry-shared-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-before-used folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the saved copy.

    Used where a result is reused by several later steps or must not be recomputed
    (for example before numbering rows), so a lost executor cannot change it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and continue from the written rows, whose compressed
    columns take much less disk than a checkpoint."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_beside(df: DataFrame, path: str, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Write ``df`` and read it back, to be broadcast in joins only if it has ``rows`` rows at most.

    A small result saved first spares the large table beside it a shuffle.
    """
    df.write.parquet(path)
    saved = df.sparkSession.read.parquet(path)
    return F.broadcast(saved) if saved.count() <= rows else saved
