import math

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.timeseries import current_reports, interpolate_linear, with_window_features


def series(spark, values, name="v"):
    rows = [(1, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"uid long, date int, {name} long")


def test_interpolation_edges(spark):
    df = series(spark, [None, 2, None, None, 8, None])
    out = interpolate_linear(df, ["v"], ["uid"], ["date"]).orderBy("date")
    assert [r.v for r in out.collect()] == [2.0, 2.0, 4.0, 6.0, 8.0, 8.0]


def test_interpolation_all_null_stays_null(spark):
    df = series(spark, [None, None])
    assert [r.v for r in interpolate_linear(df, ["v"], ["uid"], ["date"]).collect()] == [None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=25))
def test_interpolation_equals_pandas(spark, values):
    df = series(spark, values)
    got = [r.v for r in interpolate_linear(df, ["v"], ["uid"], ["date"]).orderBy("date").collect()]
    s = pd.Series(values, dtype="float64")
    want = s.interpolate(limit_direction="both").tolist() if s.notna().any() else [None] * len(values)
    for g, w in zip(got, want):
        if w is None or (isinstance(w, float) and math.isnan(w)):
            assert g is None
        else:
            assert math.isclose(g, w, abs_tol=1e-9)


def test_doubling_time_and_new_cases(spark):
    df = series(spark, [0, 10, 20, 20, 15], name="confirmed")
    out = with_window_features(df, increases={"new_cases": "confirmed"}).orderBy("date").collect()
    assert [r.doubling_time for r in out] == [None, None, 1.0, None, None]
    assert [r.new_cases for r in out] == [0, 10, 10, 0, 0]


def test_moving_average_ignores_nulls(spark):
    df = series(spark, [1, None, 3, 5, 7, 9, 11, 13], name="confirmed")
    out = with_window_features(df, doubling=None, averages=["confirmed"]).orderBy("date").collect()
    assert [r.confirmed_7d_ma for r in out] == [1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 8.0]


def test_current_reports_pick_latest_and_ignore_partitioning(spark):
    # Made-up restatements: same place and day published three times, plus unusable rows.
    rows = [
        (1, "2020-03-01", 10, 1, None, "2020-03-02 10:00:00"),
        (1, "3/1/20", 12, 1, None, "2020-03-03 10:00:00"),
        (1, "2020-03-01", 11, 5, None, "2020-03-03 10:00:00"),
        (1, "2020-03-01", 10, 1, None, "2020-03-02 10:00:00"),
        (None, "2020-03-01", 99, 0, None, "2020-03-05 10:00:00"),
        (2, "junk", 5, 0, None, "2020-03-05 10:00:00"),
        (2, "2020-03-02", None, None, None, "2020-03-05 10:00:00"),
    ]
    schema = "uid long, report_date string, confirmed long, deaths long, recovered long, last_update string"
    df = spark.createDataFrame(rows, schema).withColumn("last_update", F.to_timestamp("last_update"))
    results = []
    for n in (1, 3, 8):
        out = current_reports(df.repartition(n)).orderBy("uid", "date").collect()
        results.append([(r.uid, str(r.date), r.confirmed, r.deaths) for r in out])
    assert results[0] == [(1, "2020-03-01", 12, 1), (2, "2020-03-02", None, None)]
    assert results[0] == results[1] == results[2]


def test_bucketed_forward_fill_equals_single_window(spark):
    from quarry.operators.timeseries import forward_fill, forward_fill_bucketed

    # Made-up publications over three days with gaps at the start, inside and across days.
    rows = [
        (1, 1, 0, None), (1, 2, 0, 10), (1, 3, 0, None), (1, 4, 1, None), (1, 5, 1, None),
        (1, 6, 2, 20), (1, 7, 2, None), (2, 1, 0, None), (2, 2, 1, None), (2, 3, 1, 5), (2, 4, 3, None),
    ]
    df = spark.createDataFrame(rows, "uid long, t long, day long, v long")
    order = [F.col("t")]
    a = forward_fill(df, "v", ["uid"], order, "f").select("uid", "t", "f")
    b = forward_fill_bucketed(df, "v", ["uid"], order, F.col("day"), "f").select("uid", "t", "f")
    assert sorted(a.collect()) == sorted(b.collect())
    assert [r.f for r in b.orderBy("uid", "t").collect()] == [None, 10, 10, 10, 10, 20, 20, None, None, 5, 5]


def test_interpolation_with_tied_order_values(spark):
    rows = [(1, 1, 1.0), (1, 2, None), (1, 2, None), (1, 2, 4.0), (1, 3, None), (1, 3, 10.0)]
    df = spark.createDataFrame(rows, "uid long, t long, v double")
    out = [r.v for r in interpolate_linear(df, ["v"], ["uid"], ["t"]).collect()]
    assert len(out) == 6 and all(v is not None for v in out)
    assert sorted(out)[0] == 1.0 and sorted(out)[-1] == 10.0
