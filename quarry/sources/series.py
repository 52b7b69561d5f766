"""Wide series files: one file per metric, one column per day, headers as the source delivers them."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import ratio
from quarry.functions.text import strip_ws
from quarry.sources.files import read_csv_as_text

DAY_HEADER = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{2})")
COUNTRY = "Country/Region"
METRICS = ["confirmed_cases", "deaths", "recoveries"]


def day_of(header: str) -> date | None:
    """The day that a header such as ``1/22/20`` names, None for other headers and no real days."""
    found = DAY_HEADER.fullmatch(header.strip())
    try:
        return date(2000 + int(found[3]), int(found[1]), int(found[2])) if found else None
    except ValueError:
        return None


def read_series_file(spark: SparkSession, path: str) -> DataFrame:
    """``country`` as delivered, ``days`` and ``counts``: all day columns of a row as two arrays.

    The day columns are those whose headers name a day, however many there are. Each row stays one
    row here, so the plan does not get a branch for each day. A file without a country column fails.
    """
    wide = read_csv_as_text(spark, path)
    if COUNTRY not in wide.columns:
        raise ValueError(f"{path} has no column {COUNTRY}")
    days = {c: d for c in wide.columns if (d := day_of(c))}
    counts = F.array(*[F.col(f"`{c}`") for c in days]).cast("array<double>").cast("array<bigint>")
    return wide.select(F.col(f"`{COUNTRY}`").alias("country"), F.lit([*days.values()]).cast("array<date>").alias("days"), counts.alias("counts"))


def load_series(files: dict[str, DataFrame], aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """National daily rows from series by metric, and the file rows held back for want of a code.

    ``files`` maps each of ``METRICS`` to its series. Days of one country add up; a day is NULL where
    all its cells are.
    """
    rows = None
    for metric, series in files.items():
        tagged = series.withColumn("metric", F.lit(metric))
        rows = tagged if rows is None else rows.union(tagged)
    names = aliases.select(F.col("alias").alias("_alias"), F.col("iso_code").alias("country_code"))
    coded = rows.join(names, strip_ws("country") == F.col("_alias"), "left").drop("_alias")
    cells = coded.where("country_code is not null").select(
        "country_code", "metric", F.inline(F.arrays_zip(F.col("days").alias("date"), F.col("counts").alias("value")))
    )
    sums = [F.sum(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in METRICS]
    daily = cells.groupBy("country_code", "date").agg(*sums)
    positive = F.col("confirmed_cases") > 0
    daily = daily.withColumn("mortality_rate", F.when(positive, ratio("deaths", "confirmed_cases")))
    daily = daily.withColumn("recovery_rate", F.when(positive, ratio("recoveries", "confirmed_cases")))
    return daily, coded.where("country_code is null").drop("country_code")
