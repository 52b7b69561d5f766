"""Weekly chart snapshots: one record per chart and week holding the list of its entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_FIELDS = [
    "rank", "title", "artist", "weeks_on_chart", "peak_position", "last_week_rank", "is_new",
]


def flatten_snapshots(snapshots: DataFrame, entries: str = "entries") -> DataFrame:
    """One row per entry of every snapshot (repeats kept), with the snapshot's chart and date;
    a last position of 0 (new entry) becomes NULL. A narrow generator: no shuffle."""
    flat = snapshots.select("chart_name", "chart_date", F.inline(entries))
    return flat.withColumn("last_week_rank", F.nullif(F.col("last_week_rank"), F.lit(0))).select(
        "chart_name", "chart_date", *ENTRY_FIELDS[:5], "last_week_rank", "is_new"
    )
