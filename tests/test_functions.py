import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day, parse_iso_day
from quarry.functions.numbers import round_half_even
from quarry.functions.text import first_artist, normalise, split_credit, strip_ws, token_sort


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_day_layouts(spark):
    values = [
        "2020-03-01", " 2020-03-01\t", "2020-03-01 00:00:00", "3/1/20", "03/01/2020", "12/31/21",
        "2020-02-30", "13/45/2021", "N/A", "", "unknown", "2020-3-1", "2020-03-01 10:00:00", None,
    ]
    got = one_col(spark, values, parse_day)
    d = dt.date
    assert got == [
        d(2020, 3, 1), d(2020, 3, 1), d(2020, 3, 1), d(2020, 3, 1), d(2020, 3, 1), d(2021, 12, 31),
        None, None, None, None, None, None, None, None,
    ]


def test_parse_iso_day_is_strict(spark):
    assert one_col(spark, ["2020-01-04", "1/4/20", "chart_date", None], parse_iso_day) == [
        dt.date(2020, 1, 4), None, None, None,
    ]


def test_strip_removes_tabs_and_unicode_spaces(spark):
    assert one_col(spark, ["\t a b  ", "　x", "y", None], strip_ws) == ["a b", "x", "y", None]


def test_normalise_cases(spark):
    values = ["  Tide--Tables (Part 2) ", "ÉTÉ_99", "灯台: 月", "?!", "", None]
    assert one_col(spark, values, normalise) == ["tide tables part 2", "été_99", "灯台 月", "", "", None]


def test_first_artist_of_list_literals(spark):
    values = ["['Tove', 'Ama']", '["D\'Arc Lines"]', " ['Ama']", "Tove & Ama", "['Tove, the Elder', 'Ama']", "[]", None]
    got = one_col(spark, values, first_artist)
    assert got == ["Tove", "D'Arc Lines", "Ama", "Tove & Ama", "Tove, the Elder", None, None]


# Made-up chart credits: white space of any script, a word at either end, two words, look-alikes.
@pytest.mark.parametrize(
    "credit,main,feat",
    [
        ("Lumen Archive", "Lumen Archive", None),
        ("Lumen Archive\u00a0feat.\u00a0Tove", "Lumen Archive", "Tove"),
        ("灯台\u3000ft\u3000月", "灯台", "月"),
        ("\tLumen\twith\tTove\t", "Lumen", "Tove"),
        ("Lumen FEATURING Tove with Ama", "Lumen", "Tove with Ama"),
        ("Lumen feat. ", "Lumen", None),
        ("Lumen feat.", "Lumen feat.", None),
        ("With Open Doors", "With Open Doors", None),
        ("\u00a0With Open Doors", "With Open Doors", None),
        ("With Open Doors ft. Ama", "With Open Doors", "Ama"),
        ("Swift Feather", "Swift Feather", None),
        ("Lumen (feat. Tove)", "Lumen (feat. Tove)", None),
        ("  ", "", None),
        (None, None, None),
    ],
)
def test_split_credit(spark, credit, main, feat):
    df = spark.createDataFrame([(credit,)], "artist string")
    m, f = split_credit("artist")
    row = df.select(m.alias("m"), f.alias("f")).first()
    assert (row.m, row.f) == (main, feat)


def test_token_sort(spark):
    assert one_col(spark, ["b a |||  c", "é a ||| z"], token_sort) == ["a b c |||", "a z ||| é"]


def test_round_half_even_scales_like_numpy(spark):
    got = one_col(spark, [0.125, 0.135, 2.5, 1.015], lambda c: round_half_even(c, 2), "double")
    assert got == [0.12, 0.14, 2.5, 1.01]
