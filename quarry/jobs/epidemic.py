"""Epidemic time-series jobs over the case, vaccination and testing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day
from quarry.jobs.sqltext import current_reports_sql, day_sql, trim_sql
from quarry.operators.codes import attach_country_code
from quarry.operators.ranks import exact_quantiles
from quarry.operators.timeseries import (
    current_reports,
    epidemic_features,
    forward_fill_bucketed,
    interpolate_linear,
    with_outcome_rates,
    with_per_million,
    with_window_features,
)
from quarry.plans.totals import coded_reports, national_totals
from quarry.session import read_table

_CUR = current_reports_sql()


def doubling_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Doubling time of confirmed cases per place, in report rows, over current rows."""
    cur = current_reports(read_table(spark, folder, "case_reports"))
    out = with_window_features(cur, doubling="confirmed")
    return out.select("uid", "date", "confirmed", "doubling_time")


DOUBLING_TIME_SQL = f"""
WITH cur AS ({_CUR})
SELECT uid, date, confirmed,
  CASE WHEN p > 0 AND confirmed > p THEN ln(2) / ln(confirmed::DOUBLE / p) END AS doubling_time
FROM (SELECT *, lag(confirmed) OVER (PARTITION BY uid ORDER BY date) AS p FROM cur)
"""


def moving_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row trailing means of confirmed, deaths, recovered and active per place."""
    cur = current_reports(read_table(spark, folder, "case_reports"))
    out = with_window_features(
        cur, doubling=None, averages=("confirmed", "deaths", "recovered", "active")
    )
    return out.select(
        "uid", "date", "confirmed_7d_ma", "deaths_7d_ma", "recovered_7d_ma", "active_7d_ma"
    )


MOVING_AVERAGES_SQL = f"""
WITH cur AS ({_CUR})
SELECT uid, date,
  avg(confirmed) OVER w AS confirmed_7d_ma, avg(deaths) OVER w AS deaths_7d_ma,
  avg(recovered) OVER w AS recovered_7d_ma, avg(active) OVER w AS active_7d_ma
FROM cur
WINDOW w AS (PARTITION BY uid ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def per_million_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and deaths per million inhabitants for every case report row."""
    df = read_table(spark, folder, "case_reports")
    return with_per_million(df).select(
        "uid", "report_date", "last_update", "confirmed", "deaths", "population",
        "cases_per_million", "deaths_per_million",
    )


PER_MILLION_RATES_SQL = """
SELECT uid, report_date, last_update, confirmed, deaths, population,
  CASE WHEN population <> 0 THEN confirmed::DOUBLE / population * 1000000 END AS cases_per_million,
  CASE WHEN population <> 0 THEN deaths::DOUBLE / population * 1000000 END AS deaths_per_million
FROM case_reports
"""


def outcome_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mortality, recovery and case fatality percentages and computed active cases per row."""
    df = read_table(spark, folder, "case_reports")
    return with_outcome_rates(df).select(
        "uid", "report_date", "last_update", "confirmed", "deaths", "recovered",
        "mortality_rate", "recovery_rate", "case_fatality_rate", "active_computed",
    )


OUTCOME_RATES_SQL = """
SELECT uid, report_date, last_update, confirmed, deaths, recovered,
  CASE WHEN confirmed <> 0 THEN deaths::DOUBLE / confirmed * 100 END AS mortality_rate,
  CASE WHEN confirmed <> 0 THEN recovered::DOUBLE / confirmed * 100 END AS recovery_rate,
  CASE WHEN recovered + deaths <> 0 THEN deaths::DOUBLE / (recovered + deaths) * 100 END
    AS case_fatality_rate,
  confirmed - recovered - deaths AS active_computed
FROM case_reports
"""


def epidemic_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and day: per-million rates, outcome percentages, doubling time, new cases and
    7-row averages over the current case rows."""
    out = epidemic_features(read_table(spark, folder, "case_reports"))
    return out.select(
        "uid", "date", "confirmed", "deaths", "recovered", "population",
        "cases_per_million", "deaths_per_million", "mortality_rate", "recovery_rate",
        "doubling_time", "new_cases", "confirmed_7d_ma", "deaths_7d_ma", "recovered_7d_ma",
    )


EPIDEMIC_FEATURES_SQL = f"""
WITH cur AS ({_CUR})
SELECT uid, date, confirmed, deaths, recovered, population,
  CASE WHEN population <> 0 THEN confirmed::DOUBLE / population * 1e6 END AS cases_per_million,
  CASE WHEN population <> 0 THEN deaths::DOUBLE / population * 1e6 END AS deaths_per_million,
  CASE WHEN confirmed > 0 THEN deaths::DOUBLE / confirmed * 100 END AS mortality_rate,
  CASE WHEN confirmed > 0 THEN recovered::DOUBLE / confirmed * 100 END AS recovery_rate,
  CASE WHEN p > 0 AND confirmed > p THEN ln(2) / ln(confirmed::DOUBLE / p) END AS doubling_time,
  greatest(coalesce(confirmed - p, 0), 0) AS new_cases,
  avg(confirmed) OVER w AS confirmed_7d_ma, avg(deaths) OVER w AS deaths_7d_ma,
  avg(recovered) OVER w AS recovered_7d_ma
FROM (SELECT *, lag(confirmed) OVER (PARTITION BY uid ORDER BY date) AS p FROM cur)
WINDOW w AS (PARTITION BY uid ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def daily_new_cases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases and deaths per place; first, missing and negative differences give 0."""
    cur = current_reports(read_table(spark, folder, "case_reports"))
    out = with_window_features(
        cur, doubling=None, increases={"new_cases": "confirmed", "new_deaths": "deaths"}
    )
    return out.select("uid", "date", "confirmed", "new_cases", "deaths", "new_deaths")


DAILY_NEW_CASES_SQL = f"""
WITH cur AS ({_CUR})
SELECT uid, date, confirmed,
  greatest(coalesce(confirmed - lag(confirmed) OVER w, 0), 0) AS new_cases,
  deaths, greatest(coalesce(deaths - lag(deaths) OVER w, 0), 0) AS new_deaths
FROM cur WINDOW w AS (PARTITION BY uid ORDER BY date)
"""


def interpolate_case_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Linear interpolation of missing cumulative counts of each place over row position."""
    cur = current_reports(read_table(spark, folder, "case_reports"))
    out = interpolate_linear(
        cur, ["confirmed", "deaths", "recovered"], partition_by=["uid"], order_by=["date"]
    )
    return out.select("uid", "date", "confirmed", "deaths", "recovered")


def forward_fill_report_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill unparseable report dates by carrying each place's last parsed date forward in
    publication order. Places are split into publication days, so a place with a huge share
    of all rows still spreads over many tasks."""
    df = read_table(spark, folder, "case_reports").filter(F.col("uid").isNotNull())
    df = df.withColumn("_day", parse_day("report_date"))
    order = [F.col("last_update"), F.col("confirmed"), F.col("_day"), F.col("report_date")]
    out = forward_fill_bucketed(df, "_day", ["uid"], order, F.to_date("last_update"), "filled_date")
    return out.select("uid", "last_update", "report_date", "confirmed", "filled_date")


def country_daily_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """National daily series: current sub-national counts summed per country code and day."""
    coded = coded_reports(read_table(spark, folder, "case_reports"), read_table(spark, folder, "place_aliases"))
    return national_totals(coded).withColumnRenamed("country_code", "iso_code")


def _code_sql(code: str, name: str) -> str:
    from quarry.jobs.sqltext import trim_sql

    return (
        f"coalesce(nullif({trim_sql(code)}, ''), "
        f"(SELECT a.iso_code FROM place_aliases a WHERE a.alias = {trim_sql(name)}))"
    )


COUNTRY_DAILY_TOTALS_SQL = f"""
WITH cur AS ({_CUR}),
coded AS (SELECT *, {_code_sql('iso_code', 'country')} AS code FROM cur)
SELECT code AS iso_code, date, count(DISTINCT uid) AS places, sum(confirmed) AS confirmed,
  sum(deaths) AS deaths, sum(recovered) AS recovered, sum(active) AS active
FROM coded WHERE code IS NOT NULL GROUP BY code, date
"""


def country_weekly_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week growth of national confirmed cases: per country code and week (weeks
    start on Monday), the confirmed total of the week's last day that has one, and its change
    from the previous week in percent (NULL for the first week or a previous total of 0)."""
    daily = country_daily_totals_job(spark, folder)
    weekly = daily.filter(F.col("confirmed").isNotNull()).groupBy(
        "iso_code", F.date_trunc("week", F.col("date")).cast("date").alias("week")
    ).agg(F.max_by("confirmed", "date").alias("confirmed"))
    w = Window.partitionBy("iso_code").orderBy("week")
    prev = F.lag("confirmed").over(w)
    return weekly.withColumns(
        {
            "previous": prev,
            "growth_pct": F.when(prev > 0, (F.col("confirmed") - prev) * 100.0 / prev),
        }
    ).select("iso_code", "week", "confirmed", "previous", "growth_pct")


COUNTRY_WEEKLY_GROWTH_SQL = f"""
WITH daily AS ({COUNTRY_DAILY_TOTALS_SQL}),
weekly AS (
  SELECT iso_code, date_trunc('week', date)::DATE AS week, arg_max(confirmed, date) AS confirmed
  FROM daily WHERE confirmed IS NOT NULL GROUP BY ALL)
SELECT iso_code, week, confirmed, lag(confirmed) OVER w AS previous,
  CASE WHEN lag(confirmed) OVER w > 0
    THEN (confirmed - lag(confirmed) OVER w) * 100.0 / lag(confirmed) OVER w END AS growth_pct
FROM weekly WINDOW w AS (PARTITION BY iso_code ORDER BY week)
"""


def _interpolated_sql(col: str) -> str:
    part = "PARTITION BY uid ORDER BY pos"
    before = f"OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    after = f"OVER ({part} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    pv = f"last_value({col}::DOUBLE IGNORE NULLS) {before}"
    pp = f"last_value(CASE WHEN {col} IS NOT NULL THEN pos END IGNORE NULLS) {before}"
    nv = f"first_value({col}::DOUBLE IGNORE NULLS) {after}"
    np_ = f"first_value(CASE WHEN {col} IS NOT NULL THEN pos END IGNORE NULLS) {after}"
    return (
        f"CASE WHEN {col} IS NOT NULL THEN {col}::DOUBLE "
        f"WHEN {pv} IS NOT NULL AND {nv} IS NOT NULL "
        f"THEN {pv} + ({nv} - {pv}) * (pos - {pp}) / ({np_} - {pp}) "
        f"ELSE coalesce({pv}, {nv}) END AS {col}"
    )


INTERPOLATE_CASE_GAPS_SQL = f"""
WITH cur AS ({_CUR}),
num AS (SELECT uid, date, confirmed, deaths, recovered,
          row_number() OVER (PARTITION BY uid ORDER BY date) AS pos FROM cur)
SELECT uid, date, {_interpolated_sql('confirmed')}, {_interpolated_sql('deaths')},
  {_interpolated_sql('recovered')}
FROM num
"""


def _forward_fill_sql() -> str:
    from quarry.jobs.sqltext import day_sql

    return f"""
SELECT uid, last_update, report_date, confirmed,
  last_value(day IGNORE NULLS) OVER (
    PARTITION BY uid ORDER BY last_update, confirmed NULLS FIRST, day NULLS FIRST,
      report_date NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_date
FROM (SELECT *, {day_sql('report_date')} AS day FROM case_reports WHERE uid IS NOT NULL)
"""


FORWARD_FILL_REPORT_DATES_SQL = _forward_fill_sql()

CURRENT_CASE_TABLE_SQL = f"""
SELECT uid, date, country, iso_code, province, confirmed, deaths, recovered, active,
  population, last_update
FROM ({_CUR})
"""


_DAY_MICROS = 86_400_000_000


def case_report_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which countries report late: days between a report's day and its first publication.

    Each place and day counts once, by its earliest publication, so restatements change nothing.
    A country with very many places is no bottleneck: its median comes from sorted ranges.
    """
    reports = attach_country_code(read_table(spark, folder, "case_reports"), read_table(spark, folder, "place_aliases"))
    days = (
        reports.select("uid", parse_day("report_date").alias("date"), "country_code", "last_update")
        .where("uid is not null and date is not null")
        .groupBy("uid", "date")
        .agg(F.min("country_code").alias("iso_code"), F.min("last_update").alias("first"))
        .where("iso_code is not null")
        .select("iso_code", (F.unix_micros("first") - F.unix_date("date").cast("long") * _DAY_MICROS).alias("delay"))
    )
    totals = days.groupBy("iso_code").agg(
        F.count(F.lit(1)).alias("place_days"),
        (F.avg("delay") / _DAY_MICROS).alias("mean_delay_days"),
        (F.max("delay") / _DAY_MICROS).alias("max_delay_days"),
    )
    medians = exact_quantiles(days, ["iso_code"], "delay", [0.5])
    medians = medians.select("iso_code", (F.col("quantiles")[0] / _DAY_MICROS).alias("median_delay_days"))
    return totals.join(medians, "iso_code", "left").select(
        "iso_code", "place_days", "mean_delay_days", "median_delay_days", "max_delay_days"
    )


CASE_REPORT_LATENCY_SQL = f"""
WITH days AS (
  SELECT uid, {day_sql('report_date')} AS date, min(last_update) AS first,
    min(coalesce(nullif({trim_sql('r.iso_code')}, ''), a.iso_code)) AS iso_code
  FROM case_reports r LEFT JOIN place_aliases a ON a.alias = {trim_sql('r.country')}
  WHERE uid IS NOT NULL AND {day_sql('report_date')} IS NOT NULL
  GROUP BY ALL),
delays AS (
  SELECT iso_code, (epoch_us(first) - epoch_us(date::TIMESTAMP)) / 86400000000.0 AS d
  FROM days WHERE iso_code IS NOT NULL)
SELECT iso_code, count(*) AS place_days, avg(d) AS mean_delay_days, median(d) AS median_delay_days,
  max(d) AS max_delay_days
FROM delays GROUP BY iso_code
"""
