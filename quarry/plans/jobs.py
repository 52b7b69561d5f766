"""The two end-to-end jobs: epidemic reports to four tables, charts to four tables and an
export. Each returns a small run report DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.linkage import match_tiers, saved_catalog_keys
from quarry.operators.quality import correct_counts, validate_case_reports
from quarry.operators.timeseries import epidemic_features
from quarry.operators.warehouse import CONTRACTS, Warehouse
from quarry.plans.case_cleaning import clean_reports
from quarry.plans.charts import (
    build_artists,
    build_chart_entries,
    build_track_tags,
    build_tracks,
    join_track_audio,
    listening_by_key,
    wide_export,
)
from quarry.plans.epidemic import (
    build_cases,
    build_countries,
    build_testing,
    build_vaccinations,
    orphan_rows,
    with_parent,
)
from quarry.plans.music import (
    chart_features,
    clean_charts,
    clean_stats,
    clean_stats_ordered,
    listening_features,
)
from quarry.session import cut_lineage, save_once, with_file_order
from quarry.sources.files import read_csv, write_csv


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "stage string, table_name string, rows bigint")


def run_epidemic(
    spark: SparkSession,
    places: DataFrame,
    aliases: DataFrame,
    cases: DataFrame,
    series: DataFrame,
    vaccinations: DataFrame,
    testing: DataFrame,
    warehouse: Warehouse,
    features_path: str,
) -> DataFrame:
    """Clean the case reports, completed by the wide ``series``, correct them and write their
    per-place features; load countries and the three national fact tables (parents first, facts
    without a parent held back). Reports rows per stage and table: the violations found in the
    reports as delivered, rows cleaned and loaded, and orphans."""
    _, report = validate_case_reports(cases)
    corrected = cut_lineage(correct_counts(clean_reports(cases, series)))
    violations = report.agg(F.sum("violations")).first()[0]
    epidemic_features(corrected).write.mode("overwrite").parquet(features_path)
    loaded = build_countries(places, aliases)
    warehouse.quarantine("countries", loaded.quarantined)
    countries = cut_lineage(loaded.rows)
    stored = {"countries": warehouse.replace(CONTRACTS["countries"], countries)}
    loads = {
        "covid_cases": build_cases(corrected, aliases, countries),
        "vaccinations": build_vaccinations(vaccinations, aliases, countries),
        "testing": build_testing(testing, aliases, countries),
    }
    for name, load in loads.items():
        warehouse.quarantine(name, load.quarantined)
    facts = {name: cut_lineage(load.rows) for name, load in loads.items()}
    for name, df in facts.items():
        stored[name] = warehouse.replace(CONTRACTS[name], with_parent(df, countries))
    orphans = orphan_rows(facts, countries).groupBy("table_name").agg(F.sum("orphan_rows")).collect()
    rows = [("validate", "case_reports", int(violations or 0)), ("clean", "case_reports", corrected.count())]
    rows += [("load", name, df.count()) for name, df in stored.items()]
    rows += [("orphans", r[0], int(r[1])) for r in orphans]
    return _report(spark, rows)


def run_music(
    spark: SparkSession,
    chart_rows: DataFrame,
    track_stats: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    export_path: str,
    threshold: float = 85.0,
) -> DataFrame:
    """Clean charts and listening statistics, add features, match audio (saved once), write
    the wide export and load artists, tracks, chart entries and tags; report rows per table.

    ``track_stats`` and ``catalog`` must be direct file scans (file order is read from them).
    """
    charts = save_once(clean_charts(chart_rows), "clean-charts")
    featured = chart_features(charts)
    stats_ordered = listening_features(clean_stats_ordered(with_file_order(track_stats)))
    stats_ordered = save_once(stats_ordered, "clean-stats")
    matches = match_tiers(charts, saved_catalog_keys(catalog), threshold=threshold, rows=catalog)
    export = wide_export(featured, listening_by_key(stats_ordered), matches)
    write_csv(export, export_path)
    tracks = build_tracks(join_track_audio(stats_ordered, matches))
    entries = build_chart_entries(featured)
    warehouse.quarantine("tracks", tracks.quarantined)
    warehouse.quarantine("chart_entries", entries.quarantined)
    stored = {
        "artists": warehouse.replace(CONTRACTS["artists"], build_artists(charts)),
        "tracks": warehouse.replace(CONTRACTS["tracks"], tracks.rows),
        "chart_entries": warehouse.replace(CONTRACTS["chart_entries"], entries.rows),
        "track_tags": warehouse.replace(
            CONTRACTS["track_tags"], build_track_tags(clean_stats(track_stats.drop("_file_order")))
        ),
    }
    rows = [("export", "music_wide", read_csv(spark, export_path, export.schema).count())]
    rows += [("load", name, df.count()) for name, df in stored.items()]
    return _report(spark, rows)
