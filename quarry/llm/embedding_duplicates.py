"""Near-duplicate vectors by binary codes of random rotations.

A vector's code holds the signs of its coordinates after several random rotations. Together with
one stored correction factor it gives an unbiased estimate of the inner product with any other
vector and a confidence bound, so only pairs that may reach the threshold are computed exactly,
in double precision. Groups of the same sign bits serve as hash tables that bring likely pairs
together; the number of bits grows with the logarithm of the number of vectors, and that of
tables follows from the recall wanted at the threshold.

Vectors that are NULL, zero or hold NULL or non-finite values link with nothing. Shorter vectors
are read as if zeros followed. Equal vectors are compared once and weighted. Rows of one
``vec_id`` are one vector, NULL ids are left out.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.session import new_run_dir

COSINE = 0.9
RECALL = 0.998
BUCKET = 50  # vectors that a hash table's bucket holds on average
BLOCK = 1024  # vectors of one bucket that are compared together
GROUP_ROWS = 20_000  # rows of one task's group
CERTAINTY = 4.0  # standard errors of the estimate's bound


class Plan(NamedTuple):
    """Dimension, number of tables and sign bits of each."""

    size: int
    tables: int
    bits: int

    def rotations(self) -> np.ndarray:
        """Random orthogonal matrices side by side, enough for the bits of all tables."""
        random = np.random.default_rng(17)
        count = math.ceil(self.tables * self.bits / self.size)
        return np.hstack([np.linalg.qr(random.standard_normal((self.size, self.size)))[0] for _ in range(count)])


def plan_tables(n: int, size: int, cosine: float, recall: float) -> Plan:
    """Choose bits for small buckets and tables for the recall of a pair just at the threshold."""
    bits = max(4, round(math.log2(max(n, 2) / BUCKET)))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return Plan(size, math.ceil(math.log(1 - recall) / math.log(1 - same)), bits)


def _units(column: pa.Array, size: int) -> np.ndarray:
    """Vectors scaled to length one, as rows."""
    out = np.zeros((len(column), size))
    for row, values in zip(out, column):
        found = values.values.to_numpy(zero_copy_only=False)
        row[: len(found)] = found
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _keys(rotated: np.ndarray, plan: Plan) -> np.ndarray:
    """Bucket of each vector in each table."""
    signs = rotated[:, : plan.tables * plan.bits].reshape(len(rotated), plan.tables, plan.bits) > 0
    return signs @ (1 << np.arange(plan.bits, dtype=np.int64))


def _close_pairs(units: np.ndarray, rotated: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with at least the cosine: estimated from the codes, then computed exactly."""
    bits = rotated.shape[1]
    scale = math.sqrt(bits / units.shape[1])  # length of a unit vector after all rotations
    code = np.sign(rotated) / math.sqrt(bits)
    factor = (code * rotated).sum(axis=1) / scale  # the stored correction
    estimate = (code @ rotated.T) / scale / factor[:, None]
    bound = CERTAINTY * np.sqrt((1 - factor**2) / factor**2 / (bits - 1))
    a, b = np.nonzero(np.triu(estimate + bound[:, None] >= cosine, 1))
    exact = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
    return a[exact], b[exact]


def _join(root: np.ndarray, rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows, and all rows they are linked to in turn, one root."""
    before = None
    while before is None or (root[rows] != before).any():
        before = root[rows]
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root[rows] = root[root[rows]]


def _linked(plan: Plan, cosine: float):
    def linked(table: pa.Table) -> pa.Table:
        turn = table["turn"].to_numpy()
        bucket, place = table["bucket"].to_numpy(), table["place"].to_numpy()
        ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
        units = _units(table["embedding"].combine_chunks(), plan.size)
        rotated = units @ plan.rotations()
        keys = _keys(rotated, plan)
        order = np.lexsort((bucket, place, turn))
        change = (np.diff(turn[order]) != 0) | (np.diff(bucket[order]) != 0) | (np.diff(place[order]) != 0)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for rows in np.split(order, np.flatnonzero(change) + 1):
            if len(rows) < 2:
                continue
            a, b = _close_pairs(units[rows], rotated[rows], cosine)
            a, b = rows[a], rows[b]
            if side[rows].any():
                across = side[a] != side[b]
                a, b = a[across], b[across]
            first = (keys[a] == keys[b]).argmax(axis=1) == turn[a]  # a pair counts in one table only
            a, b = a[first], b[first]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _join(root, rows, a, b)
        return pa.table({"id": ids, "links": links, "root": ids[root]})

    return linked


def link_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` and ``component_id``.

    ``n_links`` counts the other vectors found with at least the given cosine, ``component_id`` is
    the smallest ``vec_id`` reachable over such links, itself included.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vectors")
    vectors = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    classes = (
        vectors.where(usable)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    n, size = classes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    plan = plan_tables(n, size, cosine, recall)

    keys = F.arrow_udf(
        lambda v: pa.array(list(_keys(_units(v, size) @ plan.rotations(), plan)), pa.list_(pa.int64())), "array<long>"
    )
    hashed = classes.select("id", F.posexplode(keys("embedding")).alias("turn", "bucket"))
    hashed.write.parquet(f"{folder}/buckets")
    hashed = spark.read.parquet(f"{folder}/buckets")
    sizes = hashed.groupBy("turn", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    # A large bucket is cut into blocks by a hash of the id, and every pair of blocks is compared.
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = (
        hashed.join(sizes.withColumn("blocks", blocks), ["turn", "bucket"])
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("place", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
        .withColumn("side", (F.col("own") > F.col("other")).cast("long"))
    )
    groups = max(1, n * plan.tables // GROUP_ROWS)
    group = F.pmod(F.xxhash64("turn", "bucket", "place"), F.lit(groups))
    rows = dealt.join(classes, "id").select("id", "copies", "embedding", "turn", "bucket", "place", "side", group.alias("group"))
    rows.groupBy("group").applyInArrow(_linked(plan, cosine), "id long, links long, root long").write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    judged = classes.join(links, "id", "left").join(joined, "id", "left")
    judged = judged.select(
        F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return vectors.join(judged, F.col("embedding") == F.col("_embedding"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).distinct()
