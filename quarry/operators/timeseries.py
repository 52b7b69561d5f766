"""Epidemic time-series operators: latest restatement per place-day, rates and window features.

Series are cumulative counters with one row per place and day. Every window here is partitioned
by the place, so each place is one ordered run inside one task and no global ordering is needed.
A place holds at most a few hundred days, so no partition grows with the number of places.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day
from quarry.functions.numbers import percent, ratio

# Order that picks a place-day's current row: latest publication, then the larger counts.
RESTATEMENT_ORDER = ("last_update", "confirmed", "deaths", "recovered")
# Further tie-breaks, so the pick never depends on arrival order or partitioning.
TIE_BREAKS = ("active", "population", "country", "iso_code", "province", "admin2", "report_date")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Keep, per key, the whole row that is greatest by ``order`` (NULL lowest).

    Remaining columns break any tie, so the pick never depends on partitioning. Implemented as
    one hash aggregate of ``max(struct(...))``, which combines map-side before the shuffle,
    so a key repeated many times costs one small record per task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_top")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in list(order) + rest]).select(
        *df.columns
    )


def current_reports(
    reports: DataFrame,
    place: str = "uid",
    date_text: str = "report_date",
    date_col: str = "date",
) -> DataFrame:
    """Current case rows: one per place and parsed day, the latest restatement winning.

    Rows whose place or parsed date is NULL are left out. Ties on publication time go to the
    larger confirmed, then deaths, then recovered count, then the further ``TIE_BREAKS``
    (greater first, NULL lowest). Restatements are collapsed by a map-side combining
    aggregate before anything is shuffled, so a place published many times over never lands
    whole in one task; the per-place windows that follow see at most one row per day.
    """
    placed = reports.filter(F.col(place).isNotNull())
    dated = placed.withColumn(date_col, parse_day(date_text)).filter(F.col(date_col).isNotNull())
    order = [c for c in RESTATEMENT_ORDER + TIE_BREAKS if c in dated.columns]
    return latest_per_key(dated, [place, date_col], order)


def place_window(place: str = "uid", date_col: str = "date"):
    """Rows of one place in date order."""
    return Window.partitionBy(place).orderBy(F.col(date_col).asc_nulls_last())


def doubling_time(current: Column, previous: Column) -> Column:
    """ln 2 / ln(c / p) when p > 0 and c > p, else NULL (the unit is rows, not days)."""
    grows = (previous > 0) & (current > previous)
    return F.when(grows, F.lit(math.log(2.0)) / F.log(current.cast("double") / previous.cast("double")))


def clipped_increase(current: Column, previous: Column) -> Column:
    """current - previous, with a missing side or a negative difference giving 0."""
    return F.greatest(F.coalesce(current - previous, F.lit(0)), F.lit(0))


def per_million(count: str, population: str = "population") -> Column:
    """count / population * 1,000,000; NULL when either is NULL or population is 0."""
    return ratio(count, population) * F.lit(1_000_000.0)


def with_outcome_rates(df: DataFrame) -> DataFrame:
    """Row-wise outcome percentages and computed active cases.

    mortality_rate and recovery_rate are percentages of confirmed; case_fatality_rate is deaths
    over closed cases (recovered + deaths). A zero or NULL divisor gives NULL.
    """
    return df.withColumns(
        {
            "mortality_rate": percent("deaths", "confirmed"),
            "recovery_rate": percent("recovered", "confirmed"),
            "case_fatality_rate": percent("deaths", F.col("recovered") + F.col("deaths")),
            "active_computed": F.col("confirmed") - F.col("recovered") - F.col("deaths"),
        }
    )


def with_per_million(df: DataFrame, population: str = "population") -> DataFrame:
    """cases_per_million and deaths_per_million for every row."""
    return df.withColumns(
        {
            "cases_per_million": per_million("confirmed", population),
            "deaths_per_million": per_million("deaths", population),
        }
    )


def with_window_features(
    df: DataFrame,
    place: str = "uid",
    date_col: str = "date",
    doubling: str | None = "confirmed",
    increases: dict[str, str] | None = None,
    averages: Sequence[str] = (),
    average_rows: int = 7,
) -> DataFrame:
    """Per-place window features over rows in date order.

    doubling_time from ``doubling``; for each ``new -> source`` in ``increases`` the clipped
    difference to the previous row; for each column in ``averages`` a trailing mean over the
    current and up to ``average_rows - 1`` previous rows (non-NULL values only), named
    ``<col>_7d_ma`` for the default width. All features share one window specification, so
    Spark sorts each place once.
    """
    w = place_window(place, date_col)
    trailing = w.rowsBetween(-(average_rows - 1), 0)
    cols: dict[str, Column] = {}
    if doubling:
        cols["doubling_time"] = doubling_time(F.col(doubling), F.lag(doubling).over(w))
    for new, source in (increases or {}).items():
        cols[new] = clipped_increase(F.col(source), F.lag(source).over(w))
    for c in averages:
        cols[f"{c}_{average_rows}d_ma"] = F.avg(c).over(trailing)
    return df.withColumns(cols)


def epidemic_features(
    reports: DataFrame,
    place: str = "uid",
    date_text: str = "report_date",
    per_million_rates: bool = True,
    outcome_rates: bool = True,
    doubling: bool = True,
) -> DataFrame:
    """Current rows per place and day with the configured epidemic features.

    Per-million rates, mortality and recovery percentages (NULL unless confirmed > 0), doubling
    time, new cases and 7-row trailing means of confirmed, deaths and recovered.
    """
    cur = current_reports(reports, place=place, date_text=date_text)
    cols: dict[str, Column] = {}
    if per_million_rates:
        cols["cases_per_million"] = per_million("confirmed")
        cols["deaths_per_million"] = per_million("deaths")
    if outcome_rates:
        positive = F.col("confirmed") > 0
        cols["mortality_rate"] = F.when(positive, percent("deaths", "confirmed"))
        cols["recovery_rate"] = F.when(positive, percent("recovered", "confirmed"))
    out = cur.withColumns(cols)
    return with_window_features(
        out,
        place=place,
        doubling="confirmed" if doubling else None,
        increases={"new_cases": "confirmed"},
        averages=("confirmed", "deaths", "recovered"),
    )


def interpolate_linear(
    df: DataFrame,
    columns: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Fill NULLs of each column linearly over row position within each partition.

    A NULL between known values at positions i < j takes v_i + (v_j - v_i) * (k - i) / (j - i);
    leading gaps take the first known value and trailing gaps the last; a partition with no
    known value stays NULL. Known values are unchanged (as double).

    The previous and next known values come from running frames in both directions, so each
    row costs O(1); a frame reaching to the partition's end would be recomputed per row.
    """
    order = Window.partitionBy(*partition_by).orderBy(*[F.col(c).asc() for c in order_by])
    # Rows are numbered once; both passes order by that number, so rows tied on the order
    # columns still see one consistent sequence.
    fwd = Window.partitionBy(*partition_by).orderBy(F.col("_pos").asc())
    bwd = Window.partitionBy(*partition_by).orderBy(F.col("_pos").desc())
    upto_f = fwd.rowsBetween(Window.unboundedPreceding, 0)
    upto_b = bwd.rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("_pos", F.row_number().over(order).cast("double"))
    tmp: dict[str, Column] = {}
    for c in columns:
        known_pos = F.when(F.col(c).isNotNull(), F.col("_pos"))
        tmp[f"_pv_{c}"] = F.last(F.col(c), ignorenulls=True).over(upto_f)
        tmp[f"_pp_{c}"] = F.last(known_pos, ignorenulls=True).over(upto_f)
        tmp[f"_nv_{c}"] = F.last(F.col(c), ignorenulls=True).over(upto_b)
        tmp[f"_np_{c}"] = F.last(known_pos, ignorenulls=True).over(upto_b)
    out = out.withColumns(tmp)
    filled: dict[str, Column] = {}
    for c in columns:
        pv, pp = F.col(f"_pv_{c}").cast("double"), F.col(f"_pp_{c}")
        nv, np_ = F.col(f"_nv_{c}").cast("double"), F.col(f"_np_{c}")
        between = pv + (nv - pv) * F.try_divide(F.col("_pos") - pp, np_ - pp)
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c).cast("double"))
            .when(pv.isNotNull() & nv.isNotNull(), between)
            .otherwise(F.coalesce(pv, nv))
        )
    out = out.withColumns(filled)
    return out.drop("_pos", *tmp.keys())


def forward_fill(
    df: DataFrame,
    column: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    output: str,
) -> DataFrame:
    """Carry the last non-NULL value of ``column`` forward within each partition; leading
    NULLs stay NULL."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return df.withColumn(output, F.last(F.col(column), ignorenulls=True).over(w))


def forward_fill_bucketed(
    df: DataFrame,
    column: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    output: str,
) -> DataFrame:
    """``forward_fill`` that spreads a partition over ordered buckets (for example the day of
    the order time), for partitions that may hold a large share of all rows. ``order_by``
    lists plain columns, each ascending with NULLs first.

    1. Per partition and bucket, the last non-NULL value is found by a combining aggregate.
    2. Over that small table (one row per bucket), each bucket's carry-in is the last value of
       the buckets before it.
    3. Within each (partition, bucket) a running window fills rows; leading gaps take the
       carry-in. ``bucket`` must not decrease along ``order_by``.
    """
    keys = list(partition_by)
    x = df.withColumns({"_bucket": bucket, "_order": F.struct(*order_by)})
    sort = [c.asc_nulls_first() for c in order_by]
    buckets = x.groupBy(*keys, "_bucket").agg(
        F.max(F.when(F.col(column).isNotNull(), F.struct(F.col("_order"), F.col(column).alias("_v")))).alias("_last")
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*keys, "_bucket", F.last(F.col("_last._v"), ignorenulls=True).over(before).alias("_carry"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*sort).rowsBetween(Window.unboundedPreceding, 0)
    filled = x.withColumn("_within", F.last(F.col(column), ignorenulls=True).over(within))
    out = filled.join(carry, [*keys, "_bucket"], "left")
    return out.withColumn(output, F.coalesce(F.col("_within"), F.col("_carry"))).drop(
        "_bucket", "_order", "_within", "_carry"
    )
