"""Stored lookups: hits, misses, failures and restarts; and cascades of country changes.

The service, its tracks and its answers are made up for these tests.
"""

import os

from pyspark.sql import types as T

from quarry.plans.epidemic import cascade
from quarry.sources.lookup import lookup_stored

FIELDS = T.StructType([T.StructField("plays", T.LongType())])


def service(log, down=()):
    """Answers known songs, notes each question as a line of a file, and raises for songs in ``down``."""

    def fetch(title, artist):
        with open(log, "a") as out:
            out.write(f"{title}|{artist}\n")
        if title in down:
            raise TimeoutError(title)
        return {"plays": len(title)} if title in ("ember", "tide") else None

    return fetch


def asked(log):
    return sorted(open(log).read().splitlines()) if os.path.exists(log) else []


def test_lookup_continues_from_its_stored_answers(spark, tmp_path):
    rows = [("ember", "ann"), ("ember", "ann"), ("tide", "bo"), ("nothing", "cy"), (None, "di")]
    keys = spark.createDataFrame(rows, "title string, artist string")
    store, first, second, third = (str(tmp_path / n) for n in ("store", "first", "second", "third"))

    def run(df, log, down=()):
        got = lookup_stored(df, ["title", "artist"], service(log, down), FIELDS, store, pause_seconds=0, batch_keys=2)
        return {(r.title, r.artist): (r.plays, r.outcome) for r in got.collect()}

    got = run(keys.where("artist <> 'cy'"), first, down=("tide",))
    assert got == {("ember", "ann"): (5, "found"), ("tide", "bo"): (None, "failed"), (None, "di"): (None, "not_found")}
    assert asked(first) == ["None|di", "ember|ann", "tide|bo"]

    got = run(keys, second)
    assert got == {
        ("ember", "ann"): (5, "found"), ("tide", "bo"): (4, "found"),
        ("nothing", "cy"): (None, "not_found"), (None, "di"): (None, "not_found"),
    }
    assert asked(second) == ["nothing|cy", "tide|bo"]
    assert run(keys, third) == got and asked(third) == []


def test_country_changes_apply_at_once(spark):
    facts = spark.createDataFrame([(i, c) for i, c in enumerate("ABCDEFG")], "id int, country_code string")
    deleted = spark.createDataFrame([("C",), ("G",)], "country_code string")
    moves = [("A", "B"), ("B", "C"), ("D", "E"), ("E", "D"), ("F", "Y"), ("F", "X")]
    rekeyed = spark.createDataFrame(moves, "old_code string, new_code string")
    got = sorted((r.id, r.country_code) for r in cascade(facts, deleted, rekeyed).collect())
    assert got == [(0, "B"), (1, "C"), (3, "E"), (4, "D"), (5, "X")]
