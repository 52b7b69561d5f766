"""Data-quality jobs: profiles, date detection and rule counts over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day, parse_iso_day
from quarry.functions.text import strip_ws
from quarry.jobs.sqltext import day_sql, trim_sql
from quarry.operators.cleaning import dedup_rows
from quarry.operators.quality import (
    all_null,
    bad_date,
    check_contract,
    count_rules,
    count_surplus,
    date_columns,
    domain_rules,
    profile_delta,
    profile_tables,
    range_rules,
    track_contract_rules,
    validate_case_reports,
)
from quarry.operators.roles import detect_roles
from quarry.session import new_run_dir, read_table

PROFILED = [
    "case_reports", "vaccination_reports", "testing_reports", "chart_rows", "track_stats",
    "audio_catalog", "places",
]


def quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw table: rows, columns, NULL cells, repeated rows, columns with NULLs."""
    return profile_tables({t: read_table(spark, folder, t) for t in PROFILED})


def profile_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the case reports before and after removing exact repeats."""
    df = read_table(spark, folder, "case_reports")
    return profile_delta(df, dedup_rows(df))


DATE_TABLES = ["case_reports", "vaccination_reports", "testing_reports", "chart_rows", "audio_catalog"]


def detect_date_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which string columns of the raw tables hold dates, by name or by parse rate."""
    parts = [date_columns(read_table(spark, folder, t), t) for t in DATE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROLE_TABLES = ["case_reports", "vaccination_reports", "testing_reports", "series_wide"]


def detect_column_roles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Column playing each epidemic role in each table, resolved from the table schemas."""
    rows = []
    for t in ROLE_TABLES:
        cols = read_table(spark, folder, t).columns
        for role, col in detect_roles(cols).items():
            rows.append((t, role, col))
    return spark.createDataFrame(rows, "table_name string, role string, column_name string")


def check_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Present but unparseable dates per date column of the epidemic reports."""
    parts = []
    for table, col in (
        ("case_reports", "report_date"),
        ("vaccination_reports", "date"),
        ("testing_reports", "date"),
    ):
        counted = count_rules(read_table(spark, folder, table), [("bad_date", col, bad_date(col))])
        parts.append(counted.select(F.lit(table).alias("table_name"), "rule", "column_name", "violations"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CHECK_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'bad_date' AS rule, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {day_sql(c)} IS NULL) AS violations FROM {t}"
    for t, c in (("case_reports", "report_date"), ("vaccination_reports", "date"), ("testing_reports", "date"))
)


def check_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Negative counts and implausible populations in the case reports."""
    df = read_table(spark, folder, "case_reports")
    return count_rules(df, range_rules(["confirmed", "deaths", "recovered", "active", "population"]))


CHECK_RANGES_SQL = " UNION ALL ".join(
    [
        f"SELECT 'negative' AS rule, '{c}' AS column_name, count(*) FILTER (WHERE {c} < 0) AS violations FROM case_reports"
        for c in ("confirmed", "deaths", "recovered", "active", "population")
    ]
    + [
        "SELECT 'population_range', 'population', count(*) FILTER "
        "(WHERE population < 1000 OR population > 1500000000) FROM case_reports"
    ]
)


def check_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with every field empty, or with the place or date missing."""
    df = read_table(spark, folder, "case_reports")
    return count_rules(
        df,
        [
            ("all_null", "*", all_null(df, exclude=["last_update"])),
            ("missing_value", "uid", F.col("uid").isNull()),
            ("missing_value", "report_date", F.col("report_date").isNull() | (strip_ws("report_date") == "")),
        ],
    )


_CASE_COLS = ["uid", "country", "iso_code", "province", "admin2", "report_date", "confirmed", "deaths",
              "recovered", "active", "population"]

CHECK_COMPLETENESS_SQL = f"""
SELECT 'all_null' AS rule, '*' AS column_name,
  count(*) FILTER (WHERE {' AND '.join(f'{c} IS NULL' for c in _CASE_COLS)}) AS violations FROM case_reports
UNION ALL SELECT 'missing_value', 'uid', count(*) FILTER (WHERE uid IS NULL) FROM case_reports
UNION ALL SELECT 'missing_value', 'report_date',
  count(*) FILTER (WHERE report_date IS NULL OR {trim_sql('report_date')} = '') FROM case_reports
"""


def check_uniqueness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per place and parsed day, and exact repeats."""
    df = read_table(spark, folder, "case_reports").withColumn("_day", parse_day("report_date"))
    one = count_surplus(df, ["uid", "_day"])
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit("duplicate_key").alias("rule"), F.lit("uid,date").alias("column_name"),
                         F.col("repeated_keys").cast("bigint").alias("violations")),
                F.struct(F.lit("exact_repeat").alias("rule"), F.lit("*").alias("column_name"),
                         F.col("repeated_rows").cast("bigint").alias("violations")),
            )
        ).alias("r")
    ).select("r.*")


CHECK_UNIQUENESS_SQL = f"""
WITH d AS (SELECT *, {day_sql('report_date')} AS day FROM case_reports)
SELECT 'duplicate_key' AS rule, 'uid,date' AS column_name,
  (SELECT count(*) - count(DISTINCT (uid, day)) FROM d WHERE uid IS NOT NULL AND day IS NOT NULL)
    AS violations
UNION ALL SELECT 'exact_repeat', '*',
  (SELECT count(*) FROM case_reports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_reports))
"""


def check_domain_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deaths or recoveries above confirmed, active off its formula, implausible population."""
    return count_rules(read_table(spark, folder, "case_reports"), domain_rules())


CHECK_DOMAIN_RULES_SQL = """
SELECT 'deaths_over_confirmed' AS rule, 'deaths' AS column_name,
  count(*) FILTER (WHERE deaths > confirmed) AS violations FROM case_reports
UNION ALL SELECT 'recovered_over_confirmed', 'recovered', count(*) FILTER (WHERE recovered > confirmed) FROM case_reports
UNION ALL SELECT 'active_mismatch', 'active',
  count(*) FILTER (WHERE abs(active - (confirmed - deaths - recovered)) > 1) FROM case_reports
UNION ALL SELECT 'population_range', 'population',
  count(*) FILTER (WHERE population < 1000 OR population > 1500000000) FROM case_reports
"""


def validate_case_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report of rule violations in the raw case reports, one row per rule and column.

    The corrected rows are written beside the report, as ``corrected`` and ``report`` in one new
    folder under the shared folder.
    """
    run = new_run_dir(spark, "validated-cases")
    corrected, report = validate_case_reports(read_table(spark, folder, "case_reports"))
    corrected.write.parquet(f"{run}/corrected")
    report.write.parquet(f"{run}/report")
    return spark.read.parquet(f"{run}/report")


def check_unique_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (chart, title, artist, chart date) keys among the chart entries to load."""
    df = read_table(spark, folder, "chart_rows").select(
        "chart_name",
        strip_ws("title").alias("title"),
        strip_ws("artist").alias("artist"),
        parse_iso_day("chart_date").alias("chart_date"),
        "rank",
    )
    keys = ["chart_name", "title", "artist", "chart_date"]
    df = df.dropna(subset=["title", "artist", "chart_date", "rank"])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


CHECK_UNIQUE_KEYS_SQL = f"""
SELECT chart_name, title, artist, chart_date, count(*) AS rows FROM (
  SELECT chart_name, {trim_sql('title')} AS title, {trim_sql('artist')} AS artist,
    CASE WHEN regexp_full_match(chart_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
      THEN try_strptime(chart_date, '%Y-%m-%d')::DATE END AS chart_date, rank
  FROM chart_rows)
WHERE title IS NOT NULL AND artist IS NOT NULL AND chart_date IS NOT NULL AND rank IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""


def check_contract_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split track statistics into rows fitting the tracks contract and quarantined rows.

    Accepted and quarantined rows are written to separate folders of a fresh run folder; the
    result is both read back, each row with its failed rules.
    """
    df = read_table(spark, folder, "track_stats").select(
        "title", "artist", "lastfm_play_count", "lastfm_listeners", "duration_ms"
    )
    checked = check_contract(df, track_contract_rules())
    run = new_run_dir(spark, "track-contract")
    checked.filter("accepted").write.parquet(f"{run}/accepted")
    checked.filter(~F.col("accepted")).write.parquet(f"{run}/quarantined")
    return spark.read.parquet(f"{run}/accepted").unionByName(spark.read.parquet(f"{run}/quarantined"))


CHECK_CONTRACT_QUARANTINE_SQL = f"""
WITH checked AS (
  SELECT title, artist, lastfm_play_count, lastfm_listeners, duration_ms,
    list_sort(list_filter([
      CASE WHEN title IS NULL OR {trim_sql('title')} = '' THEN 'title_null' END,
      CASE WHEN artist IS NULL OR {trim_sql('artist')} = '' THEN 'artist_null' END,
      CASE WHEN lastfm_listeners > 2147483647 THEN 'listeners_overflow' END,
      CASE WHEN lastfm_listeners < 0 THEN 'listeners_negative' END,
      CASE WHEN lastfm_play_count < 0 THEN 'plays_negative' END,
      CASE WHEN duration_ms > 2147483647 OR duration_ms < -2147483648 THEN 'duration_overflow' END
    ], lambda x: x IS NOT NULL)) AS failed_rules
  FROM track_stats)
SELECT *, len(failed_rules) = 0 AS accepted FROM checked
"""

_CASE_NULLS = " + ".join(f"({c} IS NULL)::INT" for c in _CASE_COLS + ["last_update"])

PROFILE_DELTA_SQL = f"""
SELECT 'before' AS stage, count(*) AS rows, 12 AS columns, sum({_CASE_NULLS}) AS null_cells,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM case_reports)) AS duplicate_rows
FROM case_reports
UNION ALL
SELECT 'after', count(*), 12, sum({_CASE_NULLS}), 0 FROM (SELECT DISTINCT * FROM case_reports)
"""


# Column lists of the profiled tables, as delivered.
PROFILED_COLUMNS = {
    "case_reports": _CASE_COLS + ["last_update"],
    "vaccination_reports": [
        "country", "iso_code", "region", "date", "total_vaccinations", "people_vaccinated",
        "people_fully_vaccinated", "daily_vaccinations", "total_vaccinations_per_hundred",
        "people_vaccinated_per_hundred", "people_fully_vaccinated_per_hundred",
    ],
    "testing_reports": [
        "country", "iso_code", "region", "date", "total_tests", "new_tests",
        "total_tests_per_thousand", "new_tests_per_thousand", "tests_per_case", "positive_rate",
    ],
    "chart_rows": [
        "chart_name", "chart_date", "rank", "title", "artist", "weeks_on_chart", "peak_position",
        "last_week_rank", "is_new", "fetched_at",
    ],
    "track_stats": [
        "title", "artist", "lastfm_play_count", "lastfm_listeners", "duration_ms", "tags",
        "lastfm_artist_mbid", "lastfm_found",
    ],
    "audio_catalog": [
        "id", "name", "artists", "duration_ms", "explicit", "release_date", "popularity",
        "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
        "instrumentalness", "liveness", "valence", "tempo", "time_signature",
    ],
    "places": [
        "country_name", "iso_code", "continent", "population", "gdp_per_capita",
        "electricity_access_percent", "rural_population_percent",
    ],
}


def _profile_sql(table: str, cols: list[str]) -> str:
    nulls = " + ".join(f"({c} IS NULL)::BIGINT" for c in cols)
    with_nulls = " + ".join(f"(count(*) FILTER (WHERE {c} IS NULL) > 0)::INT" for c in cols)
    n = len(cols)
    return f"""
SELECT '{table}' AS table_name, count(*) AS rows, {n}::INT AS columns, sum({nulls}) AS null_cells,
  CASE WHEN count(*) > 0 THEN 100.0 * sum({nulls}) / (count(*) * {n}) END AS null_cell_pct,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
  CASE WHEN count(*) > 0 THEN
    100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))) / count(*) END
    AS duplicate_pct,
  ({with_nulls})::INT AS columns_with_nulls
FROM {table}"""


QUALITY_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t, c) for t, c in PROFILED_COLUMNS.items())


# Text columns of the tables searched for dates.
DATE_CANDIDATES = {
    "case_reports": ["country", "iso_code", "province", "admin2", "report_date"],
    "vaccination_reports": ["country", "iso_code", "region", "date"],
    "testing_reports": ["country", "iso_code", "region", "date"],
    "chart_rows": ["chart_name", "chart_date", "title", "artist"],
    "audio_catalog": ["id", "name", "artists", "release_date"],
}


def _date_column_sql(table: str, col: str) -> str:
    by_name = str(any(w in col.lower() for w in ("date", "dt", "time"))).upper()
    rate = f"count(*) FILTER (WHERE {day_sql(col)} IS NOT NULL)::DOUBLE / nullif(count({col}), 0)"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {by_name} AS by_name, "
        f"{rate} AS parse_rate, {by_name} OR coalesce({rate} >= 0.8, false) AS is_date FROM {table}"
    )


DETECT_DATE_COLUMNS_SQL = " UNION ALL ".join(
    _date_column_sql(t, c) for t, cols in DATE_CANDIDATES.items() for c in cols
)
