"""Epidemic warehouse loads: countries and the three national daily fact tables.

Sub-national reports are reduced to one row per country code and day. Partial sums are
combined map-side before the shuffle on (code, day), so a country holding a large share of
all rows still spreads over as many tasks as it has days. Country populations come from the
small, fixed countries table, broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_day
from quarry.functions.numbers import ratio
from quarry.functions.text import strip_ws
from quarry.operators.cleaning import keep_first
from quarry.operators.codes import attach_country_code
from quarry.operators.timeseries import RESTATEMENT_ORDER, TIE_BREAKS, doubling_time, latest_per_key
from quarry.operators.warehouse import CONTRACTS, project, split_by_contract, unique_ids
from quarry.session import cut_lineage, with_file_order

# The raw country file.
PLACES_SCHEMA = """
country_name string, iso_code string, continent string, population long, gdp_per_capita double,
electricity_access_percent double, rural_population_percent double
"""


@dataclass
class Load:
    """Rows ready for a table and the rows held back, each with the rules it failed."""

    rows: DataFrame
    quarantined: DataFrame


def _quarantine(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    names = [F.when(cond, F.lit(name)) for name, cond in rules]
    tagged = df.withColumn("failed_rules", F.filter(F.array(*names), lambda x: x.isNotNull()))
    return (
        tagged.filter(F.size("failed_rules") == 0).drop("failed_rules"),
        tagged.filter(F.size("failed_rules") > 0),
    )


def build_countries(places: DataFrame, aliases: DataFrame) -> Load:
    """Countries from the raw country file, one row per three-letter code.

    The code is that of the alias equal to the trimmed name, else the delivered code trimmed
    (empty meaning none); rows without a valid three-character code are quarantined; the first
    row in file order wins whole. ``places`` must be a direct file scan.
    """
    ordered = with_file_order(places).withColumn("country_name", strip_ws("country_name"))
    coded = attach_country_code(
        ordered, aliases, code_col="iso_code", name_col="country_name", prefer_alias=True
    )
    code = F.col("country_code")
    ok, bad = _quarantine(
        coded,
        [("code_null", code.isNull()), ("code_length", code.isNotNull() & (F.length(code) != 3))],
    )
    first = keep_first(ok, ["country_code"], "_file_order")
    rounded = first.withColumns(
        {
            c: F.round(F.col(c), 2)
            for c in ("gdp_per_capita", "electricity_access_percent", "rural_population_percent")
        }
    )
    return Load(project(rounded, CONTRACTS["countries"]), bad)


def _populations(countries: DataFrame) -> DataFrame:
    return countries.select(F.col("country_code"), F.col("population").alias("_population"))


def _dated_and_coded(df: DataFrame, aliases: DataFrame, date_text: str) -> tuple[DataFrame, DataFrame]:
    dated = df.withColumn("date", parse_day(date_text))
    coded = attach_country_code(dated, aliases, code_col="iso_code", name_col="country")
    return _quarantine(
        coded,
        [("code_null", F.col("country_code").isNull()), ("date_null", F.col("date").isNull())],
    )


def build_cases(reports: DataFrame, aliases: DataFrame, countries: DataFrame) -> Load:
    """National daily case totals from sub-national reports.

    Exact repeats count once. Each place-day keeps its latest restatement (different rows without
    a place id each count); counts are summed per code and day; rates are fractions of confirmed cases; per-million values
    use the country population; doubling time compares with the code's previous day. Values
    that overflow the contract quarantine their row.
    """
    ok, bad = _dated_and_coded(reports, aliases, "report_date")
    placed = ok.filter(F.col("uid").isNotNull())
    order = [c for c in RESTATEMENT_ORDER + TIE_BREAKS if c in placed.columns]
    current = latest_per_key(placed, ["uid", "date"], order).unionByName(
        ok.filter(F.col("uid").isNull()).dropDuplicates()
    )
    daily = current.groupBy("country_code", "date").agg(
        F.sum("confirmed").alias("confirmed_cases"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recoveries"),
        F.sum("active").alias("active_cases"),
    )
    daily = daily.join(_populations(countries), "country_code", "left")
    w = Window.partitionBy("country_code").orderBy("date")
    positive = F.col("confirmed_cases") > 0
    featured = daily.withColumns(
        {
            "cases_per_million": F.round(ratio("confirmed_cases", "_population") * 1e6, 2),
            "deaths_per_million": F.round(ratio("deaths", "_population") * 1e6, 2),
            "mortality_rate": F.round(F.when(positive, ratio("deaths", "confirmed_cases")), 4),
            "recovery_rate": F.round(F.when(positive, ratio("recoveries", "confirmed_cases")), 4),
            "doubling_time": F.round(
                doubling_time(F.col("confirmed_cases"), F.lag("confirmed_cases").over(w)), 2
            ),
        }
    )
    accepted, overflow = split_by_contract(cut_lineage(featured), CONTRACTS["covid_cases"])
    return Load(unique_ids(accepted.drop("id"), "id"), _held_back(bad, overflow))


def _held_back(raw: DataFrame, totals: DataFrame) -> DataFrame:
    """Rows held back, raw reports with all their columns, so that they can be repaired."""
    values = [c for c in totals.columns if c not in ("country_code", "date", "failed_rules")]
    national = totals.select("country_code", "date", "failed_rules", F.to_json(F.struct(*values)).alias("totals"))
    return raw.unionByName(national, allowMissingColumns=True)


def _national(
    df: DataFrame,
    aliases: DataFrame,
    countries: DataFrame,
    sums: list[str],
    means: dict[str, int],
    scaled: dict[str, tuple[str, float, int]],
    contract: str,
) -> Load:
    """Shared builder for vaccination and testing facts: exact repeats once, regional sums and
    means per code and day, values scaled by country population, contract check, ids."""
    ok, bad = _dated_and_coded(df.dropDuplicates(), aliases, "date")
    aggs = [F.sum(c).alias(c) for c in sums] + [F.avg(c).alias(c) for c in means]
    daily = ok.groupBy("country_code", "date").agg(*aggs)
    daily = daily.join(_populations(countries), "country_code", "left")
    cols = {out: F.round(ratio(src, "_population") * factor, places) for out, (src, factor, places) in scaled.items()}
    cols.update({c: F.round(F.col(c), places) for c, places in means.items()})
    accepted, overflow = split_by_contract(cut_lineage(daily.withColumns(cols)), CONTRACTS[contract])
    return Load(unique_ids(accepted.drop("id"), "id"), _held_back(bad, overflow))


def build_vaccinations(reports: DataFrame, aliases: DataFrame, countries: DataFrame) -> Load:
    """National daily vaccinations: regional sums, per-hundred values from country population."""
    return _national(
        reports, aliases, countries,
        sums=["total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "daily_vaccinations"],
        means={},
        scaled={
            "total_vaccinations_per_hundred": ("total_vaccinations", 100.0, 2),
            "people_vaccinated_per_hundred": ("people_vaccinated", 100.0, 2),
            "people_fully_vaccinated_per_hundred": ("people_fully_vaccinated", 100.0, 2),
        },
        contract="vaccinations",
    )


def build_testing(reports: DataFrame, aliases: DataFrame, countries: DataFrame) -> Load:
    """National daily testing: regional sums of counts, per-thousand values from country
    population, means of regional ratios."""
    return _national(
        reports, aliases, countries,
        sums=["total_tests", "new_tests"],
        means={"tests_per_case": 2, "positive_rate": 4},
        scaled={
            "total_tests_per_thousand": ("total_tests", 1000.0, 3),
            "new_tests_per_thousand": ("new_tests", 1000.0, 3),
        },
        contract="testing",
    )


def orphan_rows(facts: dict[str, DataFrame], countries: DataFrame) -> DataFrame:
    """Fact rows whose country code has no parent in countries, counted per table and code."""
    parents = countries.select("country_code").distinct()
    parts = [
        df.join(parents, "country_code", "left_anti")
        .groupBy("country_code").agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(F.lit(name).alias("table_name"), "country_code", "orphan_rows")
        for name, df in facts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_parent(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Only fact rows whose country code has a parent row."""
    return facts.join(countries.select("country_code").distinct(), "country_code", "left_semi")


def cascade(
    facts: DataFrame, deleted: DataFrame, rekeyed: DataFrame, key: str = "country_code"
) -> DataFrame:
    """Carry country changes to fact rows: rows of deleted codes go, re-keyed codes take
    their new code. ``deleted`` has ``country_code``; ``rekeyed`` has ``old_code`` and
    ``new_code``.

    All changes apply at once to the codes as they were: with ``A`` to ``B`` and ``B`` to ``C``, or
    ``A`` and ``B`` swapped, each row moves one step. Rows that take over a deleted code stay. A
    code with several new codes takes the smallest, so no row is doubled.
    """
    kept = facts.join(deleted.select(F.col("country_code").alias(key)).distinct(), key, "left_anti")
    mapping = rekeyed.groupBy(F.col("old_code").alias(key)).agg(F.min("new_code").alias("new_code"))
    return kept.join(mapping, key, "left").withColumn(
        key, F.coalesce(F.col("new_code"), F.col(key))
    ).drop("new_code")
