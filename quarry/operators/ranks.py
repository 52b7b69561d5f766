"""Exact medians, quartiles and other quantiles, whole columns or per group, in bounded memory.

Equal values are counted first. The counts are sorted into ranges over all tasks, and the row totals
of the ranges tell which of them hold the wanted ranks; only those are looked at value by value.
No task ever holds a whole group or a column's distinct values, however unevenly rows are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_run_dir


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Per group of the ``by`` columns: ``quantiles``, an array of doubles, one per share (0 to 1).

    A quantile between two values is interpolated linearly. NULL values don't count, and a group
    without any other value has no row. NULL is a group of its own.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("all"))
    values = df.select(group.alias("_group"), F.col(value).cast("double").alias("_value")).where("_value is not null")
    counts = values.groupBy("_group", "_value").agg(F.count(F.lit(1)).alias("_rows"))
    folder = new_run_dir(df.sparkSession, "ranks")
    ranges = counts.repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id())
    ranges.write.parquet(folder)
    ranges = df.sparkSession.read.parquet(folder)

    def place(share: float) -> Column:
        return F.lit(float(share)) * (F.col("_total") - 1)

    wanted = F.array_distinct(F.array(*[f(place(s)).cast("long") for s in shares for f in (F.floor, F.ceil)]))
    in_group = Window.partitionBy("_group")
    reached = (
        ranges.groupBy("_group", "_range").agg(F.sum("_rows").alias("_held"))
        .withColumn("_total", F.sum("_held").over(in_group))
        .withColumn("_before", F.sum("_held").over(in_group.orderBy("_range")) - F.col("_held"))
        .withColumn("_ranks", F.filter(wanted, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_held"))))
        .where(F.size("_ranks") > 0)
    )
    end = F.col("_before") + F.sum("_rows").over(Window.partitionBy("_group", "_range").orderBy("_value"))
    picked = (
        ranges.join(reached, ["_group", "_range"])
        .withColumn("_end", end)
        .withColumn("_rank", F.explode(F.filter("_ranks", lambda r: (r >= F.col("_end") - F.col("_rows")) & (r < F.col("_end")))))
        .groupBy("_group", "_total")
        .agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at"))
    )

    def quantile(share: float) -> Column:
        low, high = F.floor(place(share)).cast("long"), F.ceil(place(share)).cast("long")
        below, above = F.col("_at")[low], F.col("_at")[high]
        return F.when(below == above, below).otherwise((high - place(share)) * below + (place(share) - low) * above)

    kept = [F.col("_group")[c].alias(c) for c in by]
    return picked.select(*kept, F.array(*[quantile(s) for s in shares]).alias("quantiles"))


def column_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float]) -> dict[str, list[float] | None]:
    """Exact quantiles of each column, all columns in one pass; None for a column without values."""
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    cells = df.select(F.explode(cells).alias("cell")).select("cell.*")
    found = {r["name"]: r["quantiles"] for r in exact_quantiles(cells, ["name"], "value", shares).collect()}
    return {c: found.get(c) for c in columns}
