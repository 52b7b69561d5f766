"""Current case table kept from a stream of published reports.

Each micro-batch is quarantined (rows without place or day go aside), reduced to its latest
row per place and day, and merged into the stored table's change log under its batch id. The
current table is the latest row per place and day over the log; it is rebuilt by
``compact``. Writing each batch under its own id makes a replayed batch (after a restart)
rewrite the same folder, so nothing is ever counted twice, and late rows of any age apply
because merging keeps the latest publication whatever order rows arrive in.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quarry.functions.dates import parse_day
from quarry.operators.timeseries import RESTATEMENT_ORDER, TIE_BREAKS, latest_per_key
from quarry.session import stream_path

CASE_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("admin2", T.StringType()),
        T.StructField("report_date", T.StringType()),
        T.StructField("confirmed", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("recovered", T.LongType()),
        T.StructField("active", T.LongType()),
        T.StructField("population", T.LongType()),
        T.StructField("last_update", T.TimestampType()),
    ]
)

CURRENT_COLUMNS = [
    "uid", "date", "country", "iso_code", "province", "confirmed", "deaths", "recovered",
    "active", "population", "last_update",
]
_KEYS = ["uid", "date"]


def _prepare(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    dated = batch.withColumn("date", parse_day("report_date"))
    missing = F.col("uid").isNull() | F.col("date").isNull()
    return dated.filter(~missing), dated.filter(missing)


_LOG_COLUMNS = [*CURRENT_COLUMNS, "admin2", "report_date"]
_ORDER = [c for c in RESTATEMENT_ORDER + TIE_BREAKS if c in _LOG_COLUMNS]


def merge_latest(rows: DataFrame) -> DataFrame:
    """Latest publication per place and day (ties: larger confirmed, deaths, recovered, then
    the further tie-breaks), keeping the columns the tie-breaks need."""
    return latest_per_key(rows.select(*_LOG_COLUMNS), _KEYS, _ORDER).select(*_LOG_COLUMNS)


def upsert_reports(stored: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of raw reports into a table stored by an earlier call: returns
    (current table, quarantined rows). The table keeps the columns that later ties need. Equal to merging the rows in any order and batch
    split, since the latest row per key wins whatever order rows arrive in."""
    good, bad = _prepare(batch)
    merged = good.select(*_LOG_COLUMNS)
    if stored is not None:
        merged = merged.unionByName(stored.select(*_LOG_COLUMNS))
    return merge_latest(merged), bad


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current table: latest row per place and day over the change log."""
    try:
        log = spark.read.parquet(f"{table}/log")
    except AnalysisException:
        log = _prepare(spark.createDataFrame([], CASE_SCHEMA))[0]
    return merge_latest(log).select(*CURRENT_COLUMNS)


def run_case_upserts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream reports from ``source`` into the current table at ``table`` until every available
    file is processed; restartable from ``checkpoint``. Returns the current table.

    ``source`` is one Parquet file or a folder of them, whatever their names.
    """
    stream = (
        spark.readStream.schema(CASE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path(source))
    )

    run = hashlib.sha1(checkpoint.encode()).hexdigest()[:10]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{run}-{batch_id:010d}"
        good, bad = _prepare(batch)
        latest = merge_latest(good)
        latest.write.mode("overwrite").parquet(f"{table}/log/batch={name}")
        bad.write.mode("overwrite").parquet(f"{table}/quarantine/batch={name}")

    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return compact(spark, table)


def compact(spark: SparkSession, table: str) -> DataFrame:
    """Write the current table as a snapshot next to the log and return it."""
    current = read_current(spark, table)
    current.write.mode("overwrite").parquet(f"{table}/current")
    return spark.read.parquet(f"{table}/current")
