"""Music chart steps: cleaning charts and listening statistics, and their features.

Charts are weekly ranked lists (chart, week, rank); listening statistics are keyed by title and
credit. Every step is a narrow projection or filter except the repeat removal, a hash aggregate
over all columns that combines map-side, so even a credit that recurs across every chart
never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import parse_iso_day
from quarry.functions.numbers import ratio, round_half_even
from quarry.functions.text import split_credit, strip_ws

# Raw chart rows as fetched.
CHART_SCHEMA = T.StructType(
    [
        T.StructField("chart_name", T.StringType()),
        T.StructField("chart_date", T.StringType()),
        T.StructField("rank", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("weeks_on_chart", T.LongType()),
        T.StructField("peak_position", T.LongType()),
        T.StructField("last_week_rank", T.LongType()),
        T.StructField("is_new", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Raw listening statistics as looked up.
STATS_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("lastfm_play_count", T.LongType()),
        T.StructField("lastfm_listeners", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("tags", T.StringType()),
        T.StructField("lastfm_artist_mbid", T.StringType()),
        T.StructField("lastfm_found", T.BooleanType()),
    ]
)


def with_credit_split(df: DataFrame, credit: str = "artist") -> DataFrame:
    """Add artist_main and artist_feat from a full chart credit."""
    main, feat = split_credit(credit)
    return df.withColumns({"artist_main": main, "artist_feat": feat})


def clean_charts(raw: DataFrame) -> DataFrame:
    """Clean raw chart rows.

    Exact repeats count once; chart_date is parsed as yyyy-MM-dd (else NULL); title is trimmed;
    the credit is split into main and featured artist; a NULL is_new becomes false; rows without
    chart_date, rank, title or main artist are dropped (which also drops a stray header row).
    """
    out = raw.dropDuplicates()
    out = with_credit_split(out)
    out = out.withColumns(
        {
            "chart_date": parse_iso_day("chart_date"),
            "title": strip_ws("title"),
            "is_new": F.coalesce(F.col("is_new"), F.lit(False)),
        }
    )
    out = out.dropna(subset=["chart_date", "rank", "title", "artist_main"])
    return out.select(
        "chart_name", "chart_date", "rank", "title", "artist", "artist_main", "artist_feat",
        "weeks_on_chart", "peak_position", "last_week_rank", "is_new", "fetched_at",
    )


def chart_runs(charts: DataFrame) -> DataFrame:
    """Unbroken runs of each track on each chart, from cleaned chart rows.

    Weeks are numbered in each chart's own calendar, so a week that was never fetched does not
    interrupt anything. Within a run, week numbers and the track's own row numbers rise together,
    so their difference names the run. No window holds more than one chart's weeks or one track.
    """
    track = ["chart_name", "title", "artist_main"]
    calendar = charts.select("chart_name", "chart_date").distinct()
    calendar = calendar.withColumn("week", F.row_number().over(Window.partitionBy("chart_name").orderBy("chart_date")))
    calendar = calendar.select(F.col("chart_name").alias("_chart"), F.col("chart_date").alias("_date"), "week")
    held = charts.groupBy(*track, "chart_date").agg(F.min("rank").alias("rank"))
    numbered = held.join(calendar, F.col("chart_name").eqNullSafe(F.col("_chart")) & (F.col("chart_date") == F.col("_date")))
    part = F.col("week") - F.row_number().over(Window.partitionBy(*track).orderBy("week"))
    runs = numbered.withColumn("part", part).groupBy(*track, "part").agg(
        F.min("chart_date").alias("first_date"),
        F.max("chart_date").alias("last_date"),
        F.count("*").alias("weeks"),
        F.min("rank").alias("best_rank"),
    )
    run = F.row_number().over(Window.partitionBy(*track).orderBy("first_date")).cast("long")
    return runs.select(*track, run.alias("run"), "first_date", "last_date", "weeks", "best_rank")


def chart_features(charts: DataFrame) -> DataFrame:
    """Chart velocity (rank change, negative is a climb), longevity, peak ratio and decade.

    Velocity is NULL for entries new to the chart (last week 0 or NULL); ratios are NULL on a
    zero divisor and rounded to 4 places with halves to even.
    """
    last = F.nullif(F.col("last_week_rank"), F.lit(0))
    return charts.withColumns(
        {
            "chart_velocity": F.col("rank") - last,
            "longevity_score": round_half_even(ratio("weeks_on_chart", "peak_position"), 4),
            "peak_ratio": round_half_even(ratio("peak_position", "rank"), 4),
            "decade": (F.floor(F.year("chart_date") / 10) * 10).cast("int"),
        }
    )


def clean_stats(raw: DataFrame) -> DataFrame:
    """Clean listening statistics: exact repeats once, title and credit trimmed, rows with
    neither a play count nor a listener count dropped."""
    out = raw.dropDuplicates().withColumns(
        {"title": strip_ws("title"), "artist": strip_ws("artist")}
    )
    return out.dropna(how="all", subset=["lastfm_play_count", "lastfm_listeners"])


def listening_features(stats: DataFrame) -> DataFrame:
    """Plays per listener and a log-scaled popularity score in 0-100.

    popularity = 100 * (0.6 * lp / max lp + 0.4 * ll / max ll) with lp, ll the natural log of
    1 + plays and 1 + listeners (NULL as 0), maxima over the whole input (a zero maximum
    replaced by 1). The maxima are one global aggregate whose single row is applied as
    literals, so no global window gathers the table in one task.
    """
    lp = F.log1p(F.coalesce(F.col("lastfm_play_count"), F.lit(0)).cast("double"))
    ll = F.log1p(F.coalesce(F.col("lastfm_listeners"), F.lit(0)).cast("double"))
    top = stats.agg(F.max(lp).alias("lp"), F.max(ll).alias("ll")).first()
    max_lp = top["lp"] or 1.0
    max_ll = top["ll"] or 1.0
    score = F.lit(100.0) * (F.lit(0.6) * lp / F.lit(max_lp) + F.lit(0.4) * ll / F.lit(max_ll))
    return stats.withColumns(
        {
            "plays_per_listener": round_half_even(ratio("lastfm_play_count", "lastfm_listeners"), 2),
            "popularity_score": round_half_even(score, 2),
        }
    )


def first_in_file_order(df: DataFrame, order: str = "_file_order") -> DataFrame:
    """Drop exact repeats of the data columns, keeping each row's first position in the file."""
    data = [c for c in df.columns if c != order]
    return df.groupBy(*data).agg(F.min(order).alias(order))


def clean_stats_ordered(raw_with_order: DataFrame) -> DataFrame:
    """``clean_stats`` that keeps each surviving row's first file position in ``_file_order``."""
    out = first_in_file_order(raw_with_order).withColumns(
        {"title": strip_ws("title"), "artist": strip_ws("artist")}
    )
    return out.dropna(how="all", subset=["lastfm_play_count", "lastfm_listeners"])
