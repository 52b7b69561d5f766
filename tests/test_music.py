import math

from pyspark.sql import functions as F

from quarry.plans.music import chart_features, chart_runs, clean_charts, clean_stats, listening_features


def test_chart_features(spark):
    # Made-up chart rows.
    rows = [
        ("2021-05-01", 8, 2, 9, 4, "Salt Harbour", "Odo Brandt"),
        ("1998-11-21", 2, 2, 30, 2, "Copper Lanterns", "Mirelle Vance"),
        ("2011-02-05", 40, 0, 10, 40, "Paper Moth", "Quill & Thorn"),
        ("2001-08-11", 0, None, 3, 0, "Tin Orchard", "Pax"),
    ]
    df = spark.createDataFrame(
        rows,
        "chart_date string, rank long, last_week_rank long, weeks_on_chart long, peak_position long, "
        "title string, artist_main string",
    ).withColumn("chart_date", F.to_date("chart_date"))
    out = chart_features(df).collect()
    assert [r.chart_velocity for r in out] == [6, 0, None, None]
    assert [r.longevity_score for r in out] == [2.25, 15.0, 0.25, None]
    assert [r.peak_ratio for r in out] == [0.5, 1.0, 1.0, None]
    assert [r.decade for r in out] == [2020, 1990, 2010, 2000]


RAW = (
    "chart_name string, chart_date string, rank long, title string, artist string, "
    "weeks_on_chart long, peak_position long, last_week_rank long, is_new boolean"
)


def raw_charts(spark, rows):
    full = [(*row, None, None, None, None) if len(row) == 5 else row for row in rows]
    return spark.createDataFrame(full, RAW).withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp"))


def test_clean_charts_keeps_complete_rows_once(spark):
    # Made-up rows, one for each reason to drop a row and one for each change to a row.
    rows = [
        ("club", "2021-05-01", 4, "\u3000Tide Tables", "Lumen ft. Tove", 7, 2, 3, True),
        ("club", "2021-05-01", 4, "\u3000Tide Tables", "Lumen ft. Tove", 7, 2, 3, True),
        ("club", "2021-05-01", 5, "Tide Tables", "Ama"),
        ("club", "2021-05-32", 6, "No such day", "Ama"),
        ("club", "2021-05-01", None, "No rank", "Ama"),
        ("club", "2021-05-01", 7, None, "Ama"),
        ("club", "2021-05-01", 8, "No artist", None),
        ("chart_name", "chart_date", None, "title", "artist"),
    ]
    out = clean_charts(raw_charts(spark, rows)).orderBy("rank").collect()
    assert [(r["rank"], r.title, r.artist_main, r.artist_feat, r.is_new) for r in out] == [
        (4, "Tide Tables", "Lumen", "Tove", True),
        (5, "Tide Tables", "Ama", None, False),
    ]


def test_chart_runs_ignore_weeks_that_the_chart_lacks(spark):
    # The club chart has no third week; "B" is absent in a week that exists, so it re-enters.
    weeks = {"A": [1, 2, 4, 5], "B": [1, 4, 5], "C": [5]}
    rows = [("club", f"2021-05-0{w}", rank, track, "Ama") for track, held in weeks.items() for rank, w in enumerate(held, 3)]
    rows += [("club", "2021-05-01", 1, "A", "Ama"), ("pop", "2021-05-03", 9, "A", "Ama")]
    out = chart_runs(clean_charts(raw_charts(spark, rows))).collect()
    found = {(r.chart_name, r.title, r.run): (r.first_date.day, r.last_date.day, r.weeks, r.best_rank) for r in out}
    assert found == {
        ("club", "A", 1): (1, 5, 4, 1),
        ("club", "B", 1): (1, 1, 1, 3),
        ("club", "B", 2): (4, 5, 2, 4),
        ("club", "C", 1): (5, 5, 1, 3),
        ("pop", "A", 1): (3, 3, 1, 9),
    }


def test_listening_features(spark):
    # Made-up listening counts.
    rows = [
        ("a", "x", 300, 20),
        ("b", "y", 90000, 1500),
        ("c", "z", 4, 0),
        ("d", "w", None, None),
        ("e", "v", 12, None),
    ]
    df = spark.createDataFrame(rows, "title string, artist string, lastfm_play_count long, lastfm_listeners long")
    out = {r.title: r for r in listening_features(clean_stats(df.withColumns({
        "duration_ms": F.lit(None).cast("long"), "tags": F.lit(None).cast("string"),
        "lastfm_artist_mbid": F.lit(None).cast("string"), "lastfm_found": F.lit(True)}))).collect()}
    assert "d" not in out
    assert out["a"].plays_per_listener == 15.0 and out["b"].plays_per_listener == 60.0
    assert out["c"].plays_per_listener is None
    assert out["b"].popularity_score == 100.0
    lp = math.log1p(300) / math.log1p(90000)
    ll = math.log1p(20) / math.log1p(1500)
    assert out["a"].popularity_score == round(100 * (0.6 * lp + 0.4 * ll), 2)
    assert all(0 <= r.popularity_score <= 100 for r in out.values())
