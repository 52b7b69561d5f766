"""Exact quantiles against numpy, whole columns and per group."""

import numpy as np
import pytest

from quarry.operators.cleaning import fill_numeric, tukey_fences
from quarry.operators.ranks import column_quantiles, exact_quantiles

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def test_groups_equal_numpy_with_a_hot_group_and_many_ties(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.integers(0, 300, 4000)]
    rows += [("constant", 7.0)] * 50 + [("single", -1.5), ("pair", 1.0), ("pair", 2.0)]
    rows += [(None, float(v)) for v in rng.normal(size=101)] + [("pair", None), ("empty", None)]
    df = spark.createDataFrame(rows, "name string, x double").repartition(5)
    got = {r["name"]: r["quantiles"] for r in exact_quantiles(df, ["name"], "x", SHARES).collect()}
    names = {name for name, v in rows if v is not None}
    assert set(got) == names
    for name in names:
        assert got[name] == pytest.approx(list(np.quantile([v for n, v in rows if n == name and v is not None], SHARES)))


def test_whole_table_without_groups_and_without_rows(spark):
    df = spark.range(10).selectExpr("id as x")
    assert [r.quantiles for r in exact_quantiles(df, [], "x", [0.5]).collect()] == [[4.5]]
    assert exact_quantiles(df.where("x < 0"), [], "x", [0.5]).count() == 0


def test_columns_without_values_have_no_quantiles(spark):
    df = spark.createDataFrame([(1, None), (4, None)], "a int, b double")
    assert column_quantiles(df, ["a", "b"], [0.5]) == {"a": [2.5], "b": None}
    assert tukey_fences(df, ["a", "b"])["b"] is None
    assert [r.b for r in fill_numeric(df, ["b"], "median").collect()] == [None, None]
