"""Warehouse jobs: loading the epidemic and music tables against their contracts, and the
table operations around them (keys, lifecycle, layout, parameterised reads)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_iso_day
from quarry.jobs.sqltext import trim_sql
from quarry.operators.codes import attach_country_code
from quarry.operators.reshape import merge_metrics, unpivot_dates
from quarry.operators.warehouse import CONTRACTS, LOAD_ORDER, Warehouse, assign_serial
from quarry.plans.epidemic import (
    PLACES_SCHEMA,
    build_cases,
    build_countries,
    build_testing,
    build_vaccinations,
    orphan_rows,
    with_parent,
)
from quarry.session import new_run_dir, read_table


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse in a fresh run folder, registered under a database named after that folder,
    so every run reads back exactly the tables it wrote."""
    return run_warehouse(new_run_dir(spark, label), spark)


def run_warehouse(run: str, spark: SparkSession) -> Warehouse:
    name = "wh_" + re.sub(r"[^A-Za-z0-9]+", "_", run.rstrip("/").split("/")[-1])
    return Warehouse(spark, run, database=name)


def _countries(spark: SparkSession, folder: str):
    places = spark.read.schema(PLACES_SCHEMA).parquet(f"{folder.rstrip('/')}/places.parquet")
    return build_countries(places, read_table(spark, folder, "place_aliases"))


def load_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Countries table from the raw country file: codes standardised through the alias lookup,
    invalid codes quarantined, first row per code; the table's rows are replaced."""
    wh = _warehouse(spark, "countries")
    load = _countries(spark, folder)
    wh.quarantine("countries", load.quarantined)
    return wh.replace(CONTRACTS["countries"], load.rows)


def _cases(spark: SparkSession, folder: str, countries: DataFrame):
    return build_cases(
        read_table(spark, folder, "case_reports"), read_table(spark, folder, "place_aliases"), countries
    )


def load_covid_cases_job(spark: SparkSession, folder: str) -> DataFrame:
    """covid_cases: national daily totals from sub-national reports, appended for new keys."""
    wh = _warehouse(spark, "covid-cases")
    countries = _countries(spark, folder).rows
    load = _cases(spark, folder, countries)
    wh.quarantine("covid_cases", load.quarantined)
    return wh.append_new(CONTRACTS["covid_cases"], load.rows)


def load_vaccinations_job(spark: SparkSession, folder: str) -> DataFrame:
    """vaccinations: national daily figures summed over regions, per hundred inhabitants."""
    wh = _warehouse(spark, "vaccinations")
    countries = _countries(spark, folder).rows
    load = build_vaccinations(
        read_table(spark, folder, "vaccination_reports"), read_table(spark, folder, "place_aliases"), countries
    )
    wh.quarantine("vaccinations", load.quarantined)
    return wh.replace(CONTRACTS["vaccinations"], load.rows)


def load_testing_job(spark: SparkSession, folder: str) -> DataFrame:
    """testing: national daily figures, regional counts summed and ratios averaged."""
    wh = _warehouse(spark, "testing")
    countries = _countries(spark, folder).rows
    load = build_testing(
        read_table(spark, folder, "testing_reports"), read_table(spark, folder, "place_aliases"), countries
    )
    wh.quarantine("testing", load.quarantined)
    return wh.replace(CONTRACTS["testing"], load.rows)


def _facts(spark: SparkSession, folder: str):
    aliases = read_table(spark, folder, "place_aliases")
    countries = _countries(spark, folder).rows
    facts = {
        "covid_cases": _cases(spark, folder, countries).rows,
        "vaccinations": build_vaccinations(read_table(spark, folder, "vaccination_reports"), aliases, countries).rows,
        "testing": build_testing(read_table(spark, folder, "testing_reports"), aliases, countries).rows,
    }
    return countries, facts


def orphan_fact_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows without a parent country, per fact table and code. The loaded fact tables
    keep only rows with a parent."""
    countries, facts = _facts(spark, folder)
    wh = _warehouse(spark, "facts")
    wh.replace(CONTRACTS["countries"], countries)
    for name, df in facts.items():
        wh.replace(CONTRACTS[name], with_parent(df, countries))
    return orphan_rows(facts, countries)


def load_cases_from_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long daily rows per place with confirmed, deaths and recovered side by side, melted from
    the wide series."""
    wide = read_table(spark, folder, "series_wide")
    long = unpivot_dates(wide, id_columns=["uid", "country", "province", "variable"])
    merged = merge_metrics(long, keys=["uid", "date"], carry=["country", "province"])
    return merged.select("uid", "country", "province", "date", "confirmed", "deaths", "recovered")


def unpivot_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide series melted to one row per place, metric and day; NULL cells kept."""
    wide = read_table(spark, folder, "series_wide")
    long = unpivot_dates(wide, id_columns=["uid", "province", "country", "variable"])
    return long.select("uid", "province", "country", "variable", "date", "value")


def merge_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long per-metric rows turned back into one row per place and day, a column per metric."""
    wide = read_table(spark, folder, "series_wide")
    long = unpivot_dates(wide, id_columns=["uid", "variable"])
    return merge_metrics(long, keys=["uid", "date"]).select("uid", "date", "confirmed", "deaths", "recovered")


def country_code_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three-letter code for every vaccination report: a given code wins, else the alias of
    the trimmed name. Rows left without a code are written to a quarantine folder and kept."""
    df = read_table(spark, folder, "vaccination_reports")
    coded = attach_country_code(df, read_table(spark, folder, "place_aliases"))
    out = coded.select("country", "region", "date", "iso_code", "country_code")
    run = new_run_dir(spark, "country-codes")
    out.filter(F.col("country_code").isNull()).write.parquet(f"{run}/quarantined")
    return out


COUNTRY_CODE_LOOKUP_SQL = f"""
SELECT country, region, date, iso_code,
  coalesce(nullif({trim_sql('iso_code')}, ''),
           (SELECT a.iso_code FROM place_aliases a WHERE a.alias = {trim_sql('country')})) AS country_code
FROM vaccination_reports
"""


def surrogate_keys_job(spark: SparkSession, folder: str, start: int = 0) -> DataFrame:
    """Serial entry ids start+1 .. start+n for the datable, ranked chart rows."""
    rows = read_table(spark, folder, "chart_rows").filter(
        F.col("rank").isNotNull() & parse_iso_day("chart_date").isNotNull()
    )
    cols = ["chart_name", "chart_date", "rank", "title", "artist"]
    return assign_serial(rows.select(*cols), "entry_id", start)


def table_lifecycle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create every warehouse table from its contract, exercise skip, drop and error on
    existence, load countries, truncate it, then drop one table; report each step."""
    wh = _warehouse(spark, "lifecycle")
    steps = []
    for name in LOAD_ORDER:
        created = wh.create(CONTRACTS[name], if_exists="skip")
        steps.append(("create", name, created, wh.exists(name)))
    steps.append(("create_skip", "countries", wh.create(CONTRACTS["countries"], "skip"), wh.exists("countries")))
    try:
        wh.create(CONTRACTS["countries"], "error")
        raised = False
    except ValueError:
        raised = True
    steps.append(("create_error", "countries", raised, wh.exists("countries")))
    loaded = wh.replace(CONTRACTS["countries"], _countries(spark, folder).rows).count()
    steps.append(("load", "countries", loaded > 0, wh.exists("countries")))
    steps.append(("create_drop", "countries", wh.create(CONTRACTS["countries"], "drop"), wh.exists("countries")))
    wh.truncate(CONTRACTS["countries"])
    steps.append(("truncate", "countries", wh.read("countries").count() == 0, wh.exists("countries")))
    wh.drop("track_tags")
    steps.append(("drop", "track_tags", not wh.exists("track_tags"), wh.exists("track_tags")))
    return spark.createDataFrame(steps, "step string, table_name string, ok boolean, exists boolean")


def partitioned_case_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """covid_cases written partitioned by year, clustered by code and date within each year,
    and read back with the year column."""
    countries = _countries(spark, folder).rows
    cases = _cases(spark, folder, countries).rows.withColumn("year", F.year("date"))
    path = f"{new_run_dir(spark, 'cases-by-year')}/covid_cases"
    (
        cases.repartitionByRange("year", "country_code", "date")
        .sortWithinPartitions("country_code", "date")
        .write.partitionBy("year")
        .parquet(path)
    )
    back = spark.read.parquet(path)
    return back.select(
        "id", "country_code", "date", "confirmed_cases", "deaths", "recoveries", "active_cases",
        F.col("year").cast("int").alias("year"),
    )


def parameterised_case_query_job(
    spark: SparkSession,
    folder: str,
    code: str = "ORV",
    start: str = "2021-01-01",
    end: str = "2021-03-31",
) -> DataFrame:
    """Daily totals of one country between two dates from the loaded case table; parameters
    are bound as values, never pasted into the query text."""
    countries = _countries(spark, folder).rows
    wh = _warehouse(spark, "case-query")
    wh.append_new(CONTRACTS["covid_cases"], _cases(spark, folder, countries).rows)
    return spark.sql(
        f"SELECT date, confirmed_cases, deaths FROM {wh.qualified('covid_cases')} "
        "WHERE country_code = :code AND date BETWEEN :start AND :end",
        args={
            "code": code,
            "start": dt.date.fromisoformat(start),
            "end": dt.date.fromisoformat(end),
        },
    )


def append_new_case_keys_job(spark: SparkSession, folder: str, cutoff: str = "2021-01-01") -> DataFrame:
    """Stored cases before the cutoff, then the full batch appended twice: only keys not yet
    stored are added, so the second append changes nothing."""
    countries = _countries(spark, folder).rows
    cases = _cases(spark, folder, countries).rows
    wh = _warehouse(spark, "case-append")
    contract = CONTRACTS["covid_cases"]
    wh.append_new(contract, cases.filter(F.col("date") < F.lit(dt.date.fromisoformat(cutoff))))
    wh.append_new(contract, cases)
    out = wh.append_new(contract, cases)
    return out.select("country_code", "date", "confirmed_cases", "deaths", "recoveries", "active_cases")


def table_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store all eight warehouse tables, then report each table's columns, types,
    nullability and row count, and whether all eight exist."""
    from quarry.jobs.music import _stats, _stats_ordered, clean_chart_rows_job
    from quarry.operators.linkage import match_tiers, saved_catalog_keys
    from quarry.plans.charts import (
        build_artists,
        build_chart_entries,
        build_track_tags,
        build_tracks,
        join_track_audio,
    )
    from quarry.plans.music import chart_features, clean_stats, listening_features

    wh = _warehouse(spark, "inventory")
    _, facts = _facts(spark, folder)
    wh.replace(CONTRACTS["countries"], _countries(spark, folder).rows)
    for name, df in facts.items():
        wh.replace(CONTRACTS[name], df)
    charts = clean_chart_rows_job(spark, folder)
    wh.replace(CONTRACTS["artists"], build_artists(charts))
    stats = listening_features(_stats_ordered(spark, folder))
    catalog = read_table(spark, folder, "audio_catalog")
    matches = match_tiers(charts, saved_catalog_keys(catalog), rows=catalog)
    wh.replace(CONTRACTS["tracks"], build_tracks(join_track_audio(stats, matches)).rows)
    wh.replace(CONTRACTS["chart_entries"], build_chart_entries(chart_features(charts)).rows)
    wh.replace(CONTRACTS["track_tags"], build_track_tags(clean_stats(_stats(spark, folder))))
    return wh.inventory([CONTRACTS[n] for n in LOAD_ORDER])


_LONG_SERIES_SQL = """
SELECT uid, province, country, variable, strptime(substr(h, 2), '%Y_%m_%d')::DATE AS date, value
FROM series_wide UNPIVOT INCLUDE NULLS (value FOR h IN (COLUMNS('^d[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
"""

UNPIVOT_SERIES_SQL = _LONG_SERIES_SQL

_TAGGED_SERIES_SQL = f"""
SELECT *, CASE WHEN lower(variable) LIKE '%confirmed%' THEN 'confirmed'
               WHEN lower(variable) LIKE '%death%' THEN 'deaths'
               WHEN lower(variable) LIKE '%recover%' THEN 'recovered' END AS metric
FROM ({_LONG_SERIES_SQL})
"""

MERGE_METRICS_SQL = f"""
SELECT uid, date,
  sum(value) FILTER (WHERE metric = 'confirmed') AS confirmed,
  sum(value) FILTER (WHERE metric = 'deaths') AS deaths,
  sum(value) FILTER (WHERE metric = 'recovered') AS recovered
FROM ({_TAGGED_SERIES_SQL}) WHERE metric IS NOT NULL GROUP BY uid, date
"""

LOAD_CASES_FROM_WIDE_SQL = f"""
SELECT uid, max(country) AS country, max(province) AS province, date,
  sum(value) FILTER (WHERE metric = 'confirmed') AS confirmed,
  sum(value) FILTER (WHERE metric = 'deaths') AS deaths,
  sum(value) FILTER (WHERE metric = 'recovered') AS recovered
FROM ({_TAGGED_SERIES_SQL}) WHERE metric IS NOT NULL GROUP BY uid, date
"""
