"""Incremental chart ingest: append only chart weeks and ranks not stored yet.

Rows stream in as they land. Each micro-batch keeps, per (chart, week, rank), its first row by
fetch time and appends only keys the stored table does not hold; the batch is written under
an id made of its checkpoint and batch number, so a batch replayed after a restart rewrites
its own folder and is compared against all other batches only. Rerunning, with or without the checkpoint, adds nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions.dates import parse_iso_day
from quarry.operators.cleaning import keep_first
from quarry.plans.music import CHART_SCHEMA
from quarry.session import stream_path

KEY = ["chart_name", "chart_date", "rank"]
COLUMNS = [
    "chart_name", "chart_date", "rank", "title", "artist", "weeks_on_chart", "peak_position",
    "last_week_rank", "is_new", "fetched_at",
]


def first_per_key(rows: DataFrame) -> DataFrame:
    """Datable, ranked rows reduced to the first per key by fetch time (ties: smallest title,
    then artist, NULL first)."""
    dated = rows.withColumn("chart_date", parse_iso_day("chart_date")).filter(
        F.col("rank").isNotNull() & F.col("chart_date").isNotNull()
    )
    ordered = dated.withColumn("_order", F.struct("fetched_at", "title", "artist"))
    return keep_first(ordered, KEY, "_order").select(*COLUMNS)


def _stored(spark: SparkSession, table: str, except_batch: str | None = None) -> DataFrame | None:
    try:
        stored = spark.read.parquet(table)
    except AnalysisException:
        return None
    if except_batch is not None:
        stored = stored.filter(F.col("batch") != except_batch)
    return stored


def run_chart_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream chart rows from ``source`` into ``table`` until all available files are processed;
    restartable from ``checkpoint``. Returns the stored table.

    ``source`` is one Parquet file or a folder of them, whatever their names."""
    stream = (
        spark.readStream.schema(CHART_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path(source))
    )

    run = hashlib.sha1(checkpoint.encode()).hexdigest()[:10]

    def append_new(batch: DataFrame, batch_id: int) -> None:
        name = f"{run}-{batch_id:010d}"
        fresh = first_per_key(batch)
        stored = _stored(spark, table, except_batch=name)
        if stored is not None:
            fresh = fresh.join(stored.select(*KEY), KEY, "left_anti")
        fresh.write.mode("overwrite").parquet(f"{table}/batch={name}")

    query = (
        stream.writeStream.foreachBatch(append_new)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = _stored(spark, table)
    if stored is None:
        return spark.createDataFrame([], first_per_key(spark.createDataFrame([], CHART_SCHEMA)).schema)
    return stored.select(*COLUMNS)
