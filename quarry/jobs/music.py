"""Music chart jobs: cleaning, features, audio matching, joins and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalise, strip_ws
from quarry.jobs.sqltext import trim_sql
from quarry.operators.cleaning import keep_first
from quarry.operators.linkage import (
    CATALOG_COLUMNS,
    _query_keys,
    catalog_keys,
    match_blocked_fuzzy_keys,
    match_exact_keys,
    match_global_fuzzy_keys,
    match_tiers,
    saved_catalog_keys,
)
from quarry.plans.music import (
    CHART_SCHEMA,
    STATS_SCHEMA,
    chart_features,
    chart_runs,
    clean_charts,
    clean_stats,
    listening_features,
    with_credit_split,
)
from quarry.session import new_run_dir, read_table, with_file_order
from quarry.sources.lookup import lookup_coverage


def _charts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CHART_SCHEMA).parquet(f"{folder.rstrip('/')}/chart_rows.parquet")


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STATS_SCHEMA).parquet(f"{folder.rstrip('/')}/track_stats.parquet")


def clean_chart_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned chart rows: repeats once, dates parsed, credits split, incomplete rows dropped.

    They are written once to the shared folder; the result reads the written rows.
    """
    path = new_run_dir(spark, "clean-charts")
    clean_charts(_charts(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def split_featuring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main and featured artist of every distinct chart credit."""
    credits = _charts(spark, folder).select("artist").filter(F.col("artist").isNotNull()).distinct()
    return with_credit_split(credits).select("artist", "artist_main", "artist_feat")


def chart_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Velocity, longevity, peak ratio and decade of each cleaned chart row."""
    out = chart_features(clean_charts(_charts(spark, folder)))
    return out.select(
        "chart_name", "chart_date", "rank", "title", "artist_main", "chart_velocity",
        "longevity_score", "peak_ratio", "decade",
    )


def clean_track_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listening statistics."""
    return clean_stats(_stats(spark, folder))


CLEAN_TRACK_STATS_SQL = f"""
SELECT {trim_sql('title')} AS title, {trim_sql('artist')} AS artist, lastfm_play_count,
  lastfm_listeners, duration_ms, tags, lastfm_artist_mbid, lastfm_found
FROM (SELECT DISTINCT * FROM track_stats)
WHERE lastfm_play_count IS NOT NULL OR lastfm_listeners IS NOT NULL
"""


def listening_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per listener and popularity score of the cleaned listening statistics."""
    out = listening_features(clean_stats(_stats(spark, folder)))
    return out.select(
        "title", "artist", "lastfm_play_count", "lastfm_listeners", "plays_per_listener",
        "popularity_score",
    )


def distinct_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (title, artist) pairs of the raw charts, exactly as stored."""
    return _charts(spark, folder).select("title", "artist").distinct()


DISTINCT_TRACKS_SQL = "SELECT DISTINCT title, artist FROM chart_rows"


def prepare_audio_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog match keys: one row per normalised title and first artist, first row kept."""
    return catalog_keys(read_table(spark, folder, "audio_catalog")).select(*CATALOG_COLUMNS)


def _match_inputs(spark: SparkSession, folder: str):
    charts = clean_charts(_charts(spark, folder))
    return charts, saved_catalog_keys(read_table(spark, folder, "audio_catalog"))


def match_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chart tracks whose normalised title and main artist equal a catalog key."""
    charts, catalog = _match_inputs(spark, folder)
    q = _query_keys(charts, "title", "artist_main")
    m = match_exact_keys(q, catalog)
    return q.join(m, "q_id").select(
        "title", "artist_main", "catalog_id", F.lit("exact").alias("match_type"),
        F.col("score").alias("match_score"),
    )


def match_blocked_fuzzy_job(spark: SparkSession, folder: str, threshold: float = 85.0) -> DataFrame:
    """Best artist match among catalog keys with the same normalised title, at or above 85."""
    charts, catalog = _match_inputs(spark, folder)
    q = _query_keys(charts, "title", "artist_main")
    m = match_blocked_fuzzy_keys(q, catalog, threshold)
    return q.join(m, "q_id").select(
        "title", "artist_main", "catalog_id", F.col("score").alias("match_score")
    )


def match_global_fuzzy_job(spark: SparkSession, folder: str, threshold: float = 85.0) -> DataFrame:
    """Most similar whole catalog key over the entire catalog, at or above 85."""
    charts, catalog = _match_inputs(spark, folder)
    q = _query_keys(charts, "title", "artist_main")
    m = match_global_fuzzy_keys(q, catalog, threshold)
    return q.join(m, "q_id").select(
        "title", "artist_main", "catalog_id", F.col("score").alias("match_score")
    )


def audio_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three-tier audio match of every distinct cleaned chart track."""
    return _matches(spark, folder).select(
        "title", "artist_main", "audio_match_type", "audio_match_score", "catalog_id",
        "valence", "energy", "danceability", "tempo",
    )


def _stats_ordered(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.plans.music import clean_stats_ordered

    return clean_stats_ordered(with_file_order(_stats(spark, folder)))


def _matches(spark: SparkSession, folder: str) -> DataFrame:
    charts, catalog = _match_inputs(spark, folder)
    return match_tiers(charts, catalog, rows=read_table(spark, folder, "audio_catalog"))


def join_listening_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned chart row with the listening statistics of its normalised title and main
    artist (first listening row per key in file order)."""
    from quarry.plans.charts import join_listening, listening_by_key

    charts = clean_charts(_charts(spark, folder))
    listening = listening_by_key(_stats_ordered(spark, folder))
    out = join_listening(charts, listening, ["lastfm_play_count", "lastfm_listeners", "tags"])
    return out.select(
        "chart_name", "chart_date", "rank", "title", "artist_main", "lastfm_play_count",
        "lastfm_listeners", "tags",
    )


def join_track_audio_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listening rows with their audio match, keeping the listening duration."""
    from quarry.plans.charts import join_track_audio

    out = join_track_audio(clean_stats(_stats(spark, folder)), _matches(spark, folder))
    return out.select(
        "title", "artist", "duration_ms", "audio_match_type", "audio_match_score", "catalog_id",
        "valence", "energy", "danceability", "tempo",
    )


def build_wide_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """The wide chart export: written as CSV with a header (replacing any earlier export in
    the run folder) and read back with its schema."""
    from quarry.plans.charts import listening_by_key, wide_export
    from quarry.sources.files import read_csv, write_csv

    featured = chart_features(clean_charts(_charts(spark, folder)))
    listening = listening_by_key(listening_features(_stats_ordered(spark, folder)))
    out = wide_export(featured, listening, _matches(spark, folder))
    path = f"{new_run_dir(spark, 'wide-export')}/music_wide.csv"
    write_csv(out, path)
    return read_csv(spark, path, out.schema)


def match_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chart rows by audio match outcome with shares of all rows, plus the matched total.

    Chart rows are counted per track before joining the matches, so a much-charted track is a
    single row in the join.
    """
    charts = clean_charts(_charts(spark, folder))
    per_track = charts.groupBy("title", "artist_main").agg(F.count(F.lit(1)).alias("_rows"))
    matches = _matches(spark, folder).select(
        F.col("title").alias("_t"), F.col("artist_main").alias("_a"), "audio_match_type"
    )
    cond = per_track["title"].eqNullSafe(matches["_t"]) & per_track["artist_main"].eqNullSafe(matches["_a"])
    typed = per_track.join(matches, cond, "left")
    kinds = ["exact", "fuzzy_artist", "fuzzy", "no_match"]
    one = typed.agg(
        F.sum("_rows").alias("_all"),
        *[F.sum(F.when(F.col("audio_match_type") == k, F.col("_rows")).otherwise(0)).alias(k) for k in kinds],
    )
    rows = [F.struct(F.lit(k).alias("match_type"), F.col(k).alias("rows")) for k in kinds]
    rows.append(
        F.struct(
            F.lit("matched").alias("match_type"),
            (F.col("exact") + F.col("fuzzy_artist") + F.col("fuzzy")).alias("rows"),
        )
    )
    stacked = one.select("_all", F.explode(F.array(*rows)).alias("r"))
    return stacked.select(
        "r.match_type",
        F.col("r.rows").cast("bigint").alias("rows"),
        F.try_divide(F.col("r.rows") * 100.0, F.col("_all")).alias("pct"),
    )


def load_artists_job(spark: SparkSession, folder: str) -> DataFrame:
    """artists: one row per distinct main artist of the cleaned charts; rows replaced."""
    from quarry.jobs.warehouse import _warehouse
    from quarry.operators.warehouse import CONTRACTS
    from quarry.plans.charts import build_artists

    wh = _warehouse(spark, "artists")
    return wh.replace(CONTRACTS["artists"], build_artists(clean_charts(_charts(spark, folder))))


def load_tracks_job(spark: SparkSession, folder: str) -> DataFrame:
    """tracks: cleaned listening rows with features and audio match, first per title and
    artist; rows breaking the contract quarantined; rows replaced."""
    from quarry.jobs.warehouse import _warehouse
    from quarry.operators.warehouse import CONTRACTS
    from quarry.plans.charts import build_tracks, join_track_audio

    stats = listening_features(_stats_ordered(spark, folder))
    load = build_tracks(join_track_audio(stats, _matches(spark, folder)))
    wh = _warehouse(spark, "tracks")
    wh.quarantine("tracks", load.quarantined)
    return wh.replace(CONTRACTS["tracks"], load.rows)


def load_chart_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    """chart_entries: featured chart rows, unique keys checked first, repeats quarantined."""
    from quarry.jobs.warehouse import _warehouse
    from quarry.operators.warehouse import CONTRACTS
    from quarry.plans.charts import build_chart_entries

    load = build_chart_entries(chart_features(clean_charts(_charts(spark, folder))))
    wh = _warehouse(spark, "chart-entries")
    wh.quarantine("chart_entries", load.quarantined)
    stored = wh.replace(CONTRACTS["chart_entries"], load.rows)
    return stored.select(
        "entry_id", "chart_name", "title", "artist_name", "chart_date", "rank", "peak_position",
        "weeks_on_chart", "last_week_rank", "is_new", "chart_velocity", "longevity_score",
        "peak_ratio", "decade",
    )


def load_track_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    """track_tags: one row per track and tag from the listening tag lists; rows replaced."""
    from quarry.jobs.warehouse import _warehouse
    from quarry.operators.warehouse import CONTRACTS
    from quarry.plans.charts import build_track_tags

    wh = _warehouse(spark, "track-tags")
    return wh.replace(CONTRACTS["track_tags"], build_track_tags(clean_stats(_stats(spark, folder))))


def top_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each track's five heaviest tags joined by commas."""
    from quarry.operators.reshape import top_tags

    return top_tags(read_table(spark, folder, "track_tag_counts"), ["title", "artist"])


TOP_TAGS_SQL = """
SELECT title, artist, string_agg(tag, ',' ORDER BY r) AS top_tags FROM (
  SELECT title, artist, tag,
    row_number() OVER (PARTITION BY title, artist ORDER BY tag_count DESC, tag) AS r
  FROM track_tag_counts)
WHERE r <= 5 GROUP BY title, artist
"""


def tag_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tags ranked by distinct charting tracks carrying them (case ignored), with chart rows."""
    from quarry.plans.charts import build_track_tags, tag_popularity

    tags = build_track_tags(clean_stats(_stats(spark, folder)))
    return tag_popularity(tags, clean_charts(_charts(spark, folder)))


def chart_week_coverage_job(
    spark: SparkSession, folder: str, start: str = "2015-01-01", end: str = "2025-01-01"
) -> DataFrame:
    """Per chart and Saturday of the span: fetched or missing, with entry counts."""
    from quarry.sources.calendar import week_coverage

    return week_coverage(_charts(spark, folder), start, end)


CHART_WEEK_COVERAGE_SQL = """
WITH weeks AS (
  SELECT n.chart_name, w.d::DATE AS chart_date
  FROM (SELECT DISTINCT chart_name FROM chart_rows) n,
       (SELECT unnest(generate_series(DATE '2015-01-03', DATE '2025-01-01', INTERVAL 7 DAY)) AS d) w),
counts AS (SELECT chart_name, chart_date AS t, count(*) AS entries FROM chart_rows GROUP BY ALL)
SELECT w.chart_name, w.chart_date, c.entries IS NOT NULL AS fetched, coalesce(c.entries, 0) AS entries
FROM weeks w LEFT JOIN counts c ON c.chart_name = w.chart_name AND c.t = strftime(w.chart_date, '%Y-%m-%d')
"""


def artist_chart_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per main artist of the cleaned charts: chart weeks (distinct chart and date), entries,
    best rank, distinct titles, and first and last chart date. Partial sums combine map-side,
    so an artist present in every chart still spreads over all tasks until the final merge."""
    charts = clean_charts(_charts(spark, folder))
    return charts.groupBy("artist_main").agg(
        F.count_distinct("chart_name", "chart_date").alias("chart_weeks"),
        F.count(F.lit(1)).alias("entries"),
        F.min("rank").alias("best_rank"),
        F.count_distinct("title").alias("tracks"),
        F.min("chart_date").alias("first_week"),
        F.max("chart_date").alias("last_week"),
    )


def fuzzy_match_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every fuzzy audio match for review: the chart track, its normalised whole key, the
    matched catalog key, the tier and the score, lowest scores first when sorted by score."""
    charts, catalog = _match_inputs(spark, folder)
    matches = match_tiers(charts, catalog, rows=read_table(spark, folder, "audio_catalog")).filter(F.col("audio_match_type").isin("fuzzy_artist", "fuzzy"))
    keys = catalog.select(F.col("id").alias("catalog_id"), F.col("match_key").alias("catalog_key"))
    return matches.join(keys, "catalog_id").select(
        "title",
        "artist_main",
        F.concat(normalise("title"), F.lit(" ||| "), normalise("artist_main")).alias("query_key"),
        "catalog_key",
        "audio_match_type",
        "audio_match_score",
    )


def _credit_sql(credit: str) -> tuple[str, str]:
    from quarry.jobs.sqltext import trim_sql

    split = r"'(?is)^([\s\p{Z}]*[^\s\p{Z}].*?)[\s\p{Z}](?:feat\.?|featuring|ft\.?|with)[\s\p{Z}](.*)$'"
    found = f"regexp_matches({credit}, {split})"
    main = f"CASE WHEN {found} THEN {trim_sql(f'regexp_extract({credit}, {split}, 1)')} ELSE {trim_sql(credit)} END"
    feat = f"CASE WHEN {found} THEN nullif({trim_sql(f'regexp_extract({credit}, {split}, 2)')}, '') END"
    return main, feat


_MAIN_SQL, _FEAT_SQL = _credit_sql("artist")

SPLIT_FEATURING_SQL = f"""
SELECT artist, {_MAIN_SQL} AS artist_main, {_FEAT_SQL} AS artist_feat
FROM (SELECT DISTINCT artist FROM chart_rows WHERE artist IS NOT NULL)
"""

CLEAN_CHART_ROWS_SQL = f"""
SELECT * FROM (
  SELECT chart_name,
    CASE WHEN regexp_full_match(chart_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
      THEN try_strptime(chart_date, '%Y-%m-%d')::DATE END AS chart_date,
    rank, {trim_sql('title')} AS title, artist, {_MAIN_SQL} AS artist_main, {_FEAT_SQL} AS artist_feat,
    weeks_on_chart, peak_position, last_week_rank, coalesce(is_new, false) AS is_new, fetched_at
  FROM (SELECT DISTINCT * FROM chart_rows))
WHERE chart_date IS NOT NULL AND rank IS NOT NULL AND title IS NOT NULL AND artist_main IS NOT NULL
"""

CHART_FEATURES_SQL = f"""
SELECT chart_name, chart_date, rank, title, artist_main,
  rank - nullif(last_week_rank, 0) AS chart_velocity,
  round_even(CASE WHEN peak_position <> 0 THEN weeks_on_chart::DOUBLE / peak_position END * 10000, 0) / 10000
    AS longevity_score,
  round_even(CASE WHEN rank <> 0 THEN peak_position::DOUBLE / rank END * 10000, 0) / 10000 AS peak_ratio,
  (floor(year(chart_date) / 10) * 10)::INT AS decade
FROM ({CLEAN_CHART_ROWS_SQL})
"""

LISTENING_FEATURES_SQL = f"""
WITH s AS ({CLEAN_TRACK_STATS_SQL}),
l AS (SELECT *, ln(1 + coalesce(lastfm_play_count, 0)) AS lp, ln(1 + coalesce(lastfm_listeners, 0)) AS ll FROM s),
m AS (SELECT coalesce(nullif(max(lp), 0), 1) AS mp, coalesce(nullif(max(ll), 0), 1) AS ml FROM l)
SELECT title, artist, lastfm_play_count, lastfm_listeners,
  round_even(CASE WHEN lastfm_listeners <> 0 THEN lastfm_play_count::DOUBLE / lastfm_listeners END * 100, 0) / 100
    AS plays_per_listener,
  round_even(100 * (0.6 * lp / mp + 0.4 * ll / ml) * 100, 0) / 100 AS popularity_score
FROM l, m
"""


def chart_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every track's uninterrupted runs on each chart: weeks, dates and best rank; a run above 1 is
    a re-entry. Weeks that the whole chart lacks end no run."""
    return chart_runs(clean_charts(_charts(spark, folder)))


CHART_RUNS_SQL = f"""
WITH c AS ({CLEAN_CHART_ROWS_SQL}),
weeks AS (SELECT *, row_number() OVER (PARTITION BY chart_name ORDER BY chart_date) AS week
  FROM (SELECT DISTINCT chart_name, chart_date FROM c)),
held AS (SELECT c.chart_name, title, artist_main, c.chart_date, week, min(rank) AS rank
  FROM c JOIN weeks w ON c.chart_name IS NOT DISTINCT FROM w.chart_name AND c.chart_date = w.chart_date
  GROUP BY ALL),
runs AS (SELECT *, week - row_number() OVER (PARTITION BY chart_name, title, artist_main ORDER BY week) AS part FROM held)
SELECT chart_name, title, artist_main,
  row_number() OVER (PARTITION BY chart_name, title, artist_main ORDER BY min(chart_date)) AS run,
  min(chart_date) AS first_date, max(chart_date) AS last_date, count(*) AS weeks, min(rank) AS best_rank
FROM runs GROUP BY chart_name, title, artist_main, part
"""


def lookup_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per chart and over all charts (``*``): tracks whose listening statistics were found, not
    found, or never looked up. A track is a title and credit exactly as charted."""
    return lookup_coverage(
        _charts(spark, folder), ["title", "artist"], "chart_name", _stats(spark, folder), "lastfm_found"
    )


LOOKUP_COVERAGE_SQL = """
WITH known AS (SELECT title, artist, bool_or(lastfm_found) AS hit FROM track_stats GROUP BY ALL),
tracks AS (
  SELECT DISTINCT chart_name, title, artist FROM chart_rows
  UNION ALL SELECT DISTINCT '*', title, artist FROM chart_rows),
judged AS (
  SELECT t.chart_name, k.hit, k.hit IS NULL AS unasked FROM tracks t LEFT JOIN known k
  ON t.title IS NOT DISTINCT FROM k.title AND t.artist IS NOT DISTINCT FROM k.artist)
SELECT chart_name, count(*) AS tracks, count(*) FILTER (WHERE hit) AS found,
  count(*) FILTER (WHERE NOT hit) AS not_found, count(*) FILTER (WHERE unasked) AS not_looked_up
FROM judged GROUP BY chart_name
"""
