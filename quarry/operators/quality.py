"""Data-quality profiles and rule checks.

Every check over a table is a list of (rule, column, condition) triples counted in a single
aggregate pass; the one-row result is unpivoted into one report row per rule and column. A
comparison with NULL is never a violation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import parse_day
from quarry.functions.text import strip_ws

Rule = tuple[str, str, Column]

# Rows that one task compares when repeats are counted.
PART_ROWS = 250_000


def count_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count rows meeting each rule's condition; one output row (rule, column_name, violations)
    per rule, 0 when clean. All rules share one scan and one aggregate."""
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)]
    one = df.agg(*aggs)
    stacked = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.lit(col).alias("column_name"),
                        F.col(f"r{i}").cast("bigint").alias("violations"),
                    )
                    for i, (rule, col, _) in enumerate(rules)
                ]
            )
        ).alias("r")
    )
    return stacked.select("r.*")


def _row_profile(df: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity and NULL count: the basis of every profile."""
    nulls = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_nulls", nulls)


def profile(df: DataFrame) -> DataFrame:
    """One row: rows, columns, null_cells, null_cell_pct, duplicate_rows, duplicate_pct and
    columns_with_nulls.

    Repeated rows are counted with one aggregate over all columns (repeats combine map-side),
    and every other figure is weighted from those distinct rows, so the table is shuffled once.
    """
    ncols = len(df.columns)
    grouped = _row_profile(df)
    per_col = [F.max(F.col(c).isNull().cast("int")) for c in df.columns]
    out = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(sum(per_col, F.lit(0)), F.lit(0)).cast("int").alias("columns_with_nulls"),
    )
    cells = F.col("rows") * F.lit(ncols)
    return out.select(
        "rows",
        F.lit(ncols).cast("int").alias("columns"),
        "null_cells",
        F.when(cells > 0, F.col("null_cells") * 100.0 / cells).alias("null_cell_pct"),
        "duplicate_rows",
        F.try_divide(F.col("duplicate_rows") * 100.0, F.col("rows")).alias("duplicate_pct"),
        "columns_with_nulls",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile several tables; one row per table."""
    parts = [profile(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Profiles of a table before and after a step, one row each."""
    cols = ["rows", "columns", "null_cells", "duplicate_rows"]
    b = profile(before).select(F.lit("before").alias("stage"), *cols)
    a = profile(after).select(F.lit("after").alias("stage"), *cols)
    return b.unionByName(a)


def date_columns(df: DataFrame, table_name: str) -> DataFrame:
    """For each string column: whether its name suggests a date, the share of its non-NULL
    values that parse as an accepted date, and the decision (name, or a rate of at least 80%)."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(parse_day(c).isNotNull()).alias(f"p{i}"),
        ]
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        low = c.lower()
        by_name = any(word in low for word in ("date", "dt", "time"))
        rate = F.try_divide(F.col(f"p{i}").cast("double"), F.col(f"n{i}").cast("double"))
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(by_name).alias("by_name"),
                rate.alias("parse_rate"),
                (F.lit(by_name) | F.coalesce(rate >= 0.8, F.lit(False))).alias("is_date"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def bad_date(col: str) -> Column:
    """Present but not an accepted date (empty text counts)."""
    return F.col(col).isNotNull() & parse_day(col).isNull()


POPULATION_RANGE = (1_000, 1_500_000_000)


def range_rules(counts: Sequence[str], population: str = "population") -> list[Rule]:
    """Negative counts, and populations outside the plausible range."""
    lo, hi = POPULATION_RANGE
    rules: list[Rule] = [("negative", c, F.col(c) < 0) for c in counts]
    rules.append(("population_range", population, (F.col(population) < lo) | (F.col(population) > hi)))
    return rules


def domain_rules(population: str | None = "population") -> list[Rule]:
    """Epidemic consistency: deaths or recoveries above confirmed, active off its formula."""
    c, d, r, a = (F.col(x) for x in ("confirmed", "deaths", "recovered", "active"))
    rules: list[Rule] = [
        ("deaths_over_confirmed", "deaths", d > c),
        ("recovered_over_confirmed", "recovered", r > c),
        ("active_mismatch", "active", F.abs(a - (c - d - r)) > 1),
    ]
    if population:
        lo, hi = POPULATION_RANGE
        rules.append(("population_range", population, (F.col(population) < lo) | (F.col(population) > hi)))
    return rules


def all_null(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Every column (but those excluded) is NULL."""
    conds = [F.col(c).isNull() for c in df.columns if c not in exclude]
    out = conds[0]
    for cond in conds[1:]:
        out = out & cond
    return out


def surplus_rows(keys: Sequence[str]) -> Column:
    """Aggregate: rows minus distinct key combinations among rows whose keys are all present."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return F.count_if(present) - F.count_distinct(F.when(present, F.struct(*keys)))


def count_surplus(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``repeated_keys``, rows minus distinct keys among rows whose keys are all present,
    and ``repeated_rows``, rows identical in all columns to another one, the first not counted.

    Rows are dealt out by key before anything is counted, into as many parts as keep a part at about
    ``PART_ROWS`` rows, so no task holds more distinct rows when the table grows. Rows without a key
    are dealt out by their content.
    """
    absent = F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // PART_ROWS))
    group = [*keys, "_keyless"]
    dealt = df.withColumn("_keyless", F.when(absent, F.xxhash64(*df.columns))).repartition(parts, *group)
    rows = dealt.groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("_n"))
    held = rows.groupBy(*group).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct"))
    return held.agg(
        F.coalesce(F.sum(F.when(F.col("_keyless").isNull(), F.col("_n") - 1)), F.lit(0)).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("_n") - F.col("_distinct")), F.lit(0)).alias("repeated_rows"),
    )


def cap_at(value: str, cap: str) -> Column:
    """value capped at cap, when both are present; a NULL on either side leaves value as is."""
    v, c = F.col(value), F.col(cap)
    return F.when(v.isNotNull() & c.isNotNull() & (v > c), c).otherwise(v)


def correct_counts(df: DataFrame) -> DataFrame:
    """Cap deaths and recovered at confirmed, row by row, dropping nothing."""
    return df.withColumns({"deaths": cap_at("deaths", "confirmed"), "recovered": cap_at("recovered", "confirmed")})


def case_report_rules(df: DataFrame) -> list[Rule]:
    """Row rules of the case report validation."""
    day = parse_day("report_date")
    return (
        [("bad_date", "report_date", F.col("report_date").isNotNull() & (strip_ws("report_date") != "") & day.isNull())]
        + range_rules(["confirmed", "deaths", "recovered", "active", "population"])
        + [
            ("all_null", "*", all_null(df, exclude=["last_update"])),
            ("missing_key", "*", F.col("uid").isNull() | day.isNull()),
        ]
        + domain_rules(population=None)
    )


def validate_case_reports(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate raw case reports: returns (corrected rows, report).

    The report has one row per rule and column: bad dates, negative counts, implausible
    population, all-NULL rows, missing keys, surplus rows per place and day, and the domain
    rules. The corrected rows cap deaths and recoveries at confirmed.
    """
    rules = case_report_rules(df)
    keyed = df.withColumn("_day", parse_day("report_date"))
    counts = count_rules(keyed, rules)
    dup = keyed.agg(surplus_rows(["uid", "_day"]).cast("bigint").alias("violations")).select(
        F.lit("duplicate_key").alias("rule"), F.lit("*").alias("column_name"), "violations"
    )
    return correct_counts(df), counts.unionByName(dup)


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted array of the names of failed rules (a NULL condition fails nothing)."""
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


INT_MAX = 2_147_483_647


def track_contract_rules() -> list[tuple[str, Column]]:
    """Rules a listening row must pass to load into the tracks table."""
    return [
        ("title_null", F.col("title").isNull() | (strip_ws("title") == "")),
        ("artist_null", F.col("artist").isNull() | (strip_ws("artist") == "")),
        ("listeners_overflow", F.col("lastfm_listeners") > INT_MAX),
        ("listeners_negative", F.col("lastfm_listeners") < 0),
        ("plays_negative", F.col("lastfm_play_count") < 0),
        ("duration_overflow", (F.col("duration_ms") > INT_MAX) | (F.col("duration_ms") < -INT_MAX - 1)),
    ]


def check_contract(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed_rules`` and ``accepted`` to every row."""
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "accepted", F.size("failed_rules") == 0
    )
