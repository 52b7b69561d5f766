"""Case reports made ready for features and loads: one history per place, without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day
from quarry.operators.cleaning import dedup_rows
from quarry.operators.reshape import merge_metrics, unpivot_dates
from quarry.operators.timeseries import current_reports, interpolate_linear

COUNTS = ["confirmed", "deaths", "recovered", "active"]


def clean_reports(reports: DataFrame, series: DataFrame) -> DataFrame:
    """Case reports with repeats and restatements gone and gaps filled, in the reports' columns.

    ``series`` holds the same counts as wide rows, one per place and metric with a column per day.
    It supplies the places and days that no report covers. Counts still missing are interpolated
    over each place's days and rounded. Outliers stay: a large country's counts are no errors.
    Reports without a place or a valid date are passed on once each, for the loads to judge.
    """
    distinct = dedup_rows(reports)
    current = current_reports(distinct)
    undated = distinct.where(F.col("uid").isNull() | parse_day("report_date").isNull())

    long = unpivot_dates(series.where("uid is not null"), id_columns=["uid", "country", "province", "variable"])
    listed = merge_metrics(long, keys=["uid", "date"], carry=["country", "province"])
    missing = (
        listed.where("date is not null and coalesce(confirmed, deaths, recovered) is not null")
        .join(current.select("uid", "date"), ["uid", "date"], "left_anti")
        .withColumn("report_date", F.date_format("date", "yyyy-MM-dd"))
    )
    history = current.unionByName(missing, allowMissingColumns=True)
    filled = interpolate_linear(history, COUNTS, ["uid"], ["date"])
    whole = {c: F.round(c).cast(reports.schema[c].dataType) for c in COUNTS}
    return filled.withColumns(whole).select(*reports.columns).unionByName(undated)
