"""Connected components of a graph given as edges, by repeated minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (``a``, ``b``): ``node``, ``component``.

    Each pass gives a node the smallest label among its neighbours and then jumps to that label's
    own label, so the number of passes grows with the logarithm of the longest path. Minima are
    combined before the shuffle, which keeps nodes with very many neighbours cheap. Every pass is
    written to the shared folder and read back.
    """
    spark, folder = edges.sparkSession, new_run_dir(edges.sparkSession, "components")
    both = edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a"))
    both.distinct().write.parquet(f"{folder}/edges")
    both = spark.read.parquet(f"{folder}/edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    turn, before = 0, None
    while True:
        labels.write.parquet(f"{folder}/labels-{turn}")
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before:  # labels only ever fall, so an equal sum means that none did
            return labels
        before, turn = total, turn + 1
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("via"))
        own = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        labels = lower.join(own, "via").select("node", F.least("via", "further").alias("component"))
