"""Weekly chart calendar and fetch coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def saturdays(start: str, end: str) -> Column:
    """Array of every Saturday from ``start`` to ``end`` inclusive (dates as yyyy-MM-dd)."""
    first = F.next_day(F.date_sub(F.lit(dt.date.fromisoformat(start)), 1), "Sat")
    return F.sequence(first, F.lit(dt.date.fromisoformat(end)), F.expr("INTERVAL 7 DAYS"))


def week_coverage(charts: DataFrame, start: str, end: str, chart: str = "chart_name") -> DataFrame:
    """One row per chart and Saturday of the span: whether rows with that date text were
    fetched and how many (repeats included, 0 when missing).

    The calendar is generated per chart name by ``explode`` (no join across all pairs), and
    fetched rows are counted per chart and date text before the join.
    """
    names = charts.select(chart).distinct()
    weeks = names.select(chart, F.explode(saturdays(start, end)).alias("chart_date"))
    counts = charts.groupBy(chart, F.col("chart_date").alias("_text")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = weeks.withColumn("_text", F.date_format("chart_date", "yyyy-MM-dd")).join(
        counts, [chart, "_text"], "left"
    )
    return joined.select(
        chart,
        "chart_date",
        F.col("_n").isNotNull().alias("fetched"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("entries"),
    )
