"""Countries from files whose headers differ and which may lack columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cleaning import rename_aliases
from quarry.operators.quality import failed_rules
from quarry.operators.warehouse import Contract, contract_rules, with_defaults
from quarry.sources.files import read_csv_as_text

# Headers that may carry each column, in order of preference.
HEADERS = {
    "country_name": ["Country Name", "Country/Region"],
    "country_code": ["ISO_Code", "Country_Code"],
    "continent": ["Continent"],
    "population": ["Population"],
    "gdp_per_capita": ["GDP per capita"],
}
DELIVERED = Contract(
    "countries",
    (("country_name", "string"), ("country_code", "string"), ("continent", "string"), ("population", "bigint"), ("gdp_per_capita", "decimal(10,2)")),
    key=("country_code",),
    required=("country_name",),
    lengths=(("country_code", 3), ("country_name", 255), ("continent", 50)),
    defaults=(("continent", "Unknown"),),
)
SHORT_NAMES = {"country_code": "code", "country_name": "name", "gdp_per_capita": "gdp"}


def read_country_file(spark: SparkSession, path: str) -> DataFrame:
    """A country file under the table's column names, absent columns at their defaults.

    Values stay as delivered, white space and NULL included. A file without a country name fails.
    """
    named = rename_aliases(read_csv_as_text(spark, path), HEADERS, required=["country_name"])
    numbers = {c: F.col(c).cast(t) for c, t in (("population", "bigint"), ("gdp_per_capita", "double")) if c in named.columns}
    full = with_defaults(named.withColumns(numbers) if numbers else named, DELIVERED)
    return full.select(*DELIVERED.names[:-1], F.col("gdp_per_capita").cast("double").alias("gdp_per_capita"))


def check_countries(rows: DataFrame) -> DataFrame:
    """Add ``failed_rules``, the sorted rules of the table that a row breaks, and ``accepted``."""
    rules = []
    for name, broken in contract_rules(DELIVERED):
        column = next(c for c in DELIVERED.names if name.startswith(c))
        rules.append((SHORT_NAMES.get(column, column) + name.removeprefix(column), broken))
    checked = rows.withColumn("failed_rules", F.sort_array(failed_rules(rules)))
    return checked.withColumn("accepted", F.size("failed_rules") == 0)
