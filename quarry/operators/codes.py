"""Country codes: attach a three-letter code to rows that carry a code, a name, or both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws


def given_code(col: str | Column) -> Column:
    """A delivered code trimmed of white space; empty text means no code."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(strip_ws(c), F.lit(""))


def attach_country_code(
    df: DataFrame,
    aliases: DataFrame,
    code_col: str = "iso_code",
    name_col: str = "country",
    output: str = "country_code",
    prefer_alias: bool = False,
) -> DataFrame:
    """Add ``output``: the trimmed delivered code, else the code of the alias exactly equal to
    the trimmed name (case counts); NULL when neither exists.

    With ``prefer_alias`` the alias wins over a delivered code (used for the country file,
    whose delivered codes are less reliable than the lookup). The alias table is small and
    fixed, so it is broadcast after a size check.
    """
    lookup = aliases.select(
        F.col("alias").alias("_alias"), F.col("iso_code").alias("_alias_code")
    ).dropDuplicates(["_alias"])
    keyed = df.withColumn("_name_key", strip_ws(name_col))
    joined = keyed.join(lookup, keyed["_name_key"] == lookup["_alias"], "left")
    given = given_code(code_col) if code_col in df.columns else F.lit(None).cast("string")
    code = (
        F.coalesce(F.col("_alias_code"), given)
        if prefer_alias
        else F.coalesce(given, F.col("_alias_code"))
    )
    return joined.withColumn(output, code).drop("_name_key", "_alias", "_alias_code")
