"""National case totals per country code and day, and their refresh when further reports arrive.

Stored beside the totals are the current rows they were summed from: one per place and day, with the
country code. A refresh reads from them only the countries and days that the new reports touch, sums
these again and hands on what changed, so its cost follows the new reports and not the years stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.codes import attach_country_code
from quarry.operators.timeseries import RESTATEMENT_ORDER, TIE_BREAKS, current_reports, latest_per_key

PLACE, NATION = ["uid", "date"], ["country_code", "date"]
MEASURES = ["places", "confirmed", "deaths", "recovered", "active"]


def coded_reports(reports: DataFrame, aliases: DataFrame) -> DataFrame:
    """The latest report of each place and day, with its country code (NULL if it has none)."""
    return attach_country_code(current_reports(reports), aliases)


def national_totals(coded: DataFrame) -> DataFrame:
    """Sums per country code and day; a sum is NULL when all its values are.

    ``coded`` is unique per place and day, so counting rows counts distinct places.
    """
    sums = [F.sum(c).alias(c) for c in MEASURES[1:]]
    return coded.where("country_code is not null").groupBy(*NATION).agg(F.count("uid").alias("places"), *sums)


@dataclass
class Refresh:
    """What a batch of reports changes."""

    reports: DataFrame  # current rows of the touched places and days, to replace the stored ones
    changes: DataFrame  # per touched country and day: change, new measures, confirmed_before


def _same(df: DataFrame, other: DataFrame, keys: list[str]) -> Column:
    equal = F.lit(True)
    for key in keys:
        equal = equal & df[key].eqNullSafe(other[key])
    return equal


def refresh_totals(stored: DataFrame, totals: DataFrame, arrived: DataFrame, aliases: DataFrame) -> Refresh:
    """Changes to ``totals`` when the reports ``arrived`` are added to the ``stored`` current rows.

    A report only counts if it is later than the stored one of its place and day. ``change`` is
    ``added``, ``updated`` or ``removed``: a restatement may move a place's day to another country.
    """
    new = coded_reports(arrived, aliases).select(stored.columns)
    replaced = stored.join(new.select(PLACE), PLACE, "left_semi")
    order = [c for c in RESTATEMENT_ORDER + TIE_BREAKS if c in stored.columns]
    reports = latest_per_key(replaced.unionByName(new), PLACE, order)

    touched = replaced.select(NATION).union(reports.select(NATION)).where("country_code is not null").distinct()
    # A touched country keeps the rows of its other places on the touched days.
    others = stored.join(touched, NATION, "left_semi").join(new.select(PLACE), PLACE, "left_anti")
    after = national_totals(others.unionByName(reports)).join(touched, NATION, "left_semi").alias("after")
    before = totals.join(touched, NATION, "left_semi").alias("before")
    both = after.join(before, NATION, "full")
    changed = F.lit(False)
    for c in MEASURES:
        changed = changed | ~F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}"))
    kind = F.when(F.col("before.places").isNull(), "added").when(F.col("after.places").isNull(), "removed")
    changes = both.where(changed).select(
        *NATION,
        kind.otherwise("updated").alias("change"),
        *[F.col(f"after.{c}").alias(c) for c in MEASURES],
        F.col("before.confirmed").alias("confirmed_before"),
    )
    return Refresh(reports, changes)


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The totals with changes applied."""
    kept = stored.join(changes.select(NATION), NATION, "left_anti")
    return kept.unionByName(changes.where("change <> 'removed'").select(stored.columns))


def merge_reports(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """The current rows with those of the touched places and days replaced."""
    return stored.join(reports.select(PLACE), PLACE, "left_anti").unionByName(reports)
