from pyspark.sql import functions as F

from quarry.operators.cleaning import (
    clean_table,
    clip_tukey,
    drop_sparse_columns,
    fill_categorical,
    fill_numeric,
    infer_types,
    keep_first,
    null_zscore,
)
from quarry.operators.quality import correct_counts, count_surplus


def test_drop_sparse_keeps_exactly_half(spark):
    df = spark.createDataFrame([(1, None, None), (2, 5, None), (3, None, 1), (4, 6, None)], "a long, b long, c long")
    assert drop_sparse_columns(df).columns == ["a", "b"]


def test_tukey_clip_uses_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (100,), (None,)], "x long")
    assert [r.x for r in clip_tukey(df, ["x"]).collect()] == [1.0, 2.0, 4.0, 67.375, None]


def test_approximate_tukey_clip_is_close(spark):
    df = spark.range(10000).select((F.col("id") % 100).alias("x"))
    out = clip_tukey(df, ["x"], exact=False).agg(F.max("x")).first()[0]
    assert out == 99.0


def test_zscore_blanks_only_beyond_threshold(spark):
    df = spark.createDataFrame([(float(v),) for v in [0] * 20 + [100]] + [(None,)], "x double")
    out = [r.x for r in null_zscore(df, ["x"]).collect()]
    assert out.count(None) == 2 and out.count(0.0) == 20


def test_zscore_constant_column_unchanged(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r.x for r in null_zscore(df, ["x"]).collect()] == [3.0, 3.0]


def test_fill_numeric_mean_and_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,)], "x double")
    assert sorted(r.x for r in fill_numeric(df, ["x"], "mean").collect()) == [1.0, 2.0, 13 / 3, 10.0]
    assert sorted(r.x for r in fill_numeric(df, ["x"], "median").collect()) == [1.0, 2.0, 2.0, 10.0]


def test_fill_categorical_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("",)], "s string")
    assert [r.s for r in fill_categorical(df, ["s"], "mode").collect()][4] == "a"
    assert [r.s for r in fill_categorical(df, ["s"]).collect()][4] == "Unknown"
    empty = spark.createDataFrame([(None,)], "s string")
    assert fill_categorical(empty, ["s"], "mode").first().s == "Unknown"


def test_infer_types(spark):
    df = spark.createDataFrame(
        [("2020-01-01", "1.5", "x"), ("1/2/20", "-2", "2020-01-01"), (None, None, None)],
        "d string, n string, t string",
    )
    out = infer_types(df)
    assert dict(out.dtypes) == {"d": "timestamp", "n": "double", "t": "string"}


def test_keep_first_in_order(spark):
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, "first"), ("b", 2, "only")], "k string, o long, v string")
    got = {r.k: r.v for r in keep_first(df, ["k"], "o").collect()}
    assert got == {"a": "first", "b": "only"}


def test_corrections_cap_without_dropping(spark):
    df = spark.createDataFrame([(3, 5, 1), (3, None, 9), (None, 2, 2), (-1, 0, 0)], "confirmed long, deaths long, recovered long")
    out = [(r.deaths, r.recovered) for r in correct_counts(df).collect()]
    assert out == [(3, 1), (None, 3), (2, 2), (-1, -1)]


def test_clean_table_runs_every_stage(spark):
    rows = [(1, 1, "2020-01-01", 1.0, None), (1, 2, "2020-01-02", None, "a"), (1, 2, "2020-01-02", None, "a"), (1, 3, "x", 3.0, None)]
    df = spark.createDataFrame(rows, "uid long, t long, d string, v double, s string")
    out = clean_table(df, partition_by=["uid"], order_by=["t"]).orderBy("t").collect()
    assert [r.v for r in out] == [1.0, 2.0, 3.0]
    assert [r.s for r in out] == ["Unknown", "a", "Unknown"]


def test_approximate_clip_stays_within_admissible_fences(spark):
    import os

    from quarry.jobs.cleaning import clip_outliers_approx_job

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = spark.read.parquet(f"{folder}/case_reports.parquet")
    out = clip_outliers_approx_job(spark, folder)
    for col in ["confirmed", "deaths", "recovered", "active"]:
        values = sorted(r[0] for r in raw.select(col).dropna().collect())
        n = len(values)
        tol = 0.001 * n

        def quantile_range(p):
            centre = p * (n - 1)
            lo_rank, hi_rank = max(0, int(centre - tol)), min(n - 1, int(centre + tol) + 1)
            return float(values[lo_rank]), float(values[hi_rank])

        q1_min, q1_max = quantile_range(0.25)
        q3_min, q3_max = quantile_range(0.75)
        lo_min, lo_max = q1_min - 1.5 * (q3_max - q1_min), q1_max - 1.5 * (q3_min - q1_max)
        hi_min, hi_max = q3_min + 1.5 * (q3_min - q1_max), q3_max + 1.5 * (q3_max - q1_min)
        pairs = raw.select(col).withColumn("_i", F.monotonically_increasing_id()).join(
            out.select(F.col(col).alias("_y")).withColumn("_i", F.monotonically_increasing_id()), "_i"
        )
        for x, y in ((r[col], r["_y"]) for r in pairs.collect()):
            if x is None:
                assert y is None
                continue
            low = min(max(x, lo_min), hi_min)
            high = min(max(x, lo_max), hi_max)
            assert low - 1e-9 <= y <= high + 1e-9, (col, x, y, low, high)


def test_cleaned_table_reads_filled_gaps_that_were_saved_once(spark):
    rows = [(1, 1, 2.0, "a"), (1, 2, None, None), (1, 3, 4.0, "b"), (1, 3, 4.0, "b")]
    df = spark.createDataFrame(rows, "place int, day int, cases double, note string")
    out = clean_table(df, partition_by=["place"], order_by=["day"])
    assert sorted((r.day, r.cases, r.note) for r in out.collect()) == [(1, 2.0, "a"), (2, 3.0, "Unknown"), (3, 4.0, "b")]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan


def test_repeats_are_counted_without_copying_rows(spark):
    rows = [(1, "a", 5), (1, "a", 5), (1, "a", 6), (1, None, 5), (1, None, 5), (None, None, None), (None, None, None), (2, "a", 5)]
    out = count_surplus(spark.createDataFrame(rows, "place int, day string, cases int"), ["place", "day"])
    assert tuple(out.first()) == (2, 3)
    assert "Expand" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert tuple(count_surplus(spark.createDataFrame([], "place int, day string"), ["place", "day"]).first()) == (0, 0)
