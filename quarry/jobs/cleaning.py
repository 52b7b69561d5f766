"""Table cleaning jobs: repeats, gap filling, sparse columns, outliers and type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.cleaning import (
    clean_table,
    clip_tukey,
    dedup_rows,
    drop_sparse_columns,
    fill_categorical,
    fill_numeric,
    infer_types,
    keep_first,
    null_zscore,
)
from quarry.operators.quality import correct_counts
from quarry.session import read_table, with_file_order

TESTING_MEASURES = [
    "total_tests", "new_tests", "total_tests_per_thousand", "new_tests_per_thousand",
    "tests_per_case", "positive_rate",
]
AUDIO_NUMERIC = [
    "duration_ms", "popularity", "key", "mode", "time_signature", "danceability", "energy",
    "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo",
]


def fill_numeric_job(spark: SparkSession, folder: str, strategy: str = "mean") -> DataFrame:
    """Fill missing testing measures with the column mean (or median) over the whole table."""
    df = read_table(spark, folder, "testing_reports")
    out = fill_numeric(df, TESTING_MEASURES, strategy)
    return out.select("country", "iso_code", "region", "date", *TESTING_MEASURES)


FILL_NUMERIC_MEAN_SQL = "SELECT country, iso_code, region, date, " + ", ".join(
    f"coalesce({c}::DOUBLE, avg({c}::DOUBLE) OVER ()) AS {c}" for c in TESTING_MEASURES
) + " FROM testing_reports"


def fill_categorical_job(spark: SparkSession, folder: str, strategy: str = "unknown") -> DataFrame:
    """Fill missing text of the country file with Unknown (or the commonest value)."""
    df = read_table(spark, folder, "places")
    return fill_categorical(df, ["country_name", "iso_code", "continent"], strategy)


FILL_CATEGORICAL_UNKNOWN_SQL = """
SELECT coalesce(country_name, 'Unknown') AS country_name, coalesce(iso_code, 'Unknown') AS iso_code,
  coalesce(continent, 'Unknown') AS continent, population, gdp_per_capita,
  electricity_access_percent, rural_population_percent
FROM places
"""


def drop_sparse_columns_job(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Drop vaccination report columns whose NULL share is strictly above the threshold."""
    return drop_sparse_columns(read_table(spark, folder, "vaccination_reports"), threshold)


def clip_outliers_tukey_job(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Clip every numeric audio feature to Tukey's fences from exact quartiles."""
    df = read_table(spark, folder, "audio_catalog")
    return clip_tukey(df, AUDIO_NUMERIC, k=k, exact=True).select("id", *AUDIO_NUMERIC)


def _tukey_sql() -> str:
    fences = ", ".join(
        f"quantile_cont({c}::DOUBLE, 0.25) AS q1_{c}, quantile_cont({c}::DOUBLE, 0.75) AS q3_{c}"
        for c in AUDIO_NUMERIC
    )
    clipped = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL ELSE least(greatest({c}::DOUBLE, q1_{c} - 1.5 * (q3_{c} - q1_{c})), "
        f"q3_{c} + 1.5 * (q3_{c} - q1_{c})) END AS {c}"
        for c in AUDIO_NUMERIC
    )
    return f"WITH f AS (SELECT {fences} FROM audio_catalog) SELECT id, {clipped} FROM audio_catalog, f"


CLIP_OUTLIERS_TUKEY_SQL = _tukey_sql()


def clip_outliers_approx_job(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Clip case counts to Tukey fences from approximate quartiles (bounded memory)."""
    df = read_table(spark, folder, "case_reports")
    counts = ["confirmed", "deaths", "recovered", "active"]
    return clip_tukey(df, counts, k=k, exact=False).select(
        "uid", "report_date", "last_update", *counts
    )


def null_outliers_zscore_job(spark: SparkSession, folder: str, threshold: float = 3.0) -> DataFrame:
    """Blank out testing measures more than three population deviations from their mean."""
    df = read_table(spark, folder, "testing_reports")
    return null_zscore(df, TESTING_MEASURES, threshold).select(
        "country", "region", "date", *TESTING_MEASURES
    )


def _zscore_sql() -> str:
    stats = ", ".join(
        f"avg({c}::DOUBLE) AS m_{c}, stddev_pop({c}::DOUBLE) AS s_{c}" for c in TESTING_MEASURES
    )
    cols = ", ".join(
        f"CASE WHEN s_{c} > 0 AND abs({c} - m_{c}) / s_{c} > 3.0 THEN NULL ELSE {c} END AS {c}"
        for c in TESTING_MEASURES
    )
    return f"WITH s AS (SELECT {stats} FROM testing_reports) SELECT country, region, date, {cols} FROM testing_reports, s"


NULL_OUTLIERS_ZSCORE_SQL = _zscore_sql()


def infer_column_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vaccination reports with each text column turned into timestamp or double when every value
    parses; number columns stay as they are."""
    return infer_types(read_table(spark, folder, "vaccination_reports"))


def clean_case_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generic cleaning of case reports: repeats dropped, gaps filled per place in publication
    order, sparse columns dropped, counts clipped to approximate Tukey fences, types inferred."""
    df = read_table(spark, folder, "case_reports")
    return clean_table(
        df,
        partition_by=["uid"],
        order_by=["last_update"],
        numeric_fill="interpolate",
        outliers="tukey",
        exact_quartiles=False,
    )


def correct_case_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cap deaths and recoveries at confirmed cases without dropping rows."""
    return correct_counts(read_table(spark, folder, "case_reports"))


CORRECT_CASE_COUNTS_SQL = """
SELECT uid, country, iso_code, province, admin2, report_date, confirmed,
  CASE WHEN deaths > confirmed THEN confirmed ELSE deaths END AS deaths,
  CASE WHEN recovered > confirmed THEN confirmed ELSE recovered END AS recovered,
  active, population, last_update
FROM case_reports
"""


def dedup_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact repeated case report rows, NULLs comparing equal."""
    return dedup_rows(read_table(spark, folder, "case_reports"))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM case_reports"


def dedup_keep_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """First row in file order per trimmed, upper-cased country code of the country file."""
    df = with_file_order(read_table(spark, folder, "places"))
    keyed = df.withColumn("key_code", F.upper(strip_ws("iso_code"))).filter(
        F.col("key_code").isNotNull() & (F.col("key_code") != "")
    )
    first = keep_first(keyed, ["key_code"], "_file_order")
    return first.select(
        "key_code", "country_name", "iso_code", "continent", "population", "gdp_per_capita"
    )
