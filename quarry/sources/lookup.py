"""Per-key enrichment from an external service, throttled and distributed.

The distinct keys are spread over a fixed number of partitions; each partition calls the
caller's fetch function once per key with a pause between calls, so the total request rate
is bounded by ``partitions / pause`` no matter how many executors run. A key whose fetch
fails gets NULL fields and ``found`` false. Save the result before reuse: calling the service
again would repeat every request.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lookup_enrich(
    keys: DataFrame,
    key_columns: Sequence[str],
    fetch: Callable[..., dict | None],
    fields: T.StructType,
    partitions: int = 4,
    pause_seconds: float = 0.2,
    found: str = "found",
) -> DataFrame:
    """One row per distinct key with the fetched ``fields`` and a ``found`` flag.

    ``fetch(*key_values)`` returns a dict of field values, or None when the service has no
    record; an exception counts as not found.
    """
    distinct = keys.select(*key_columns).distinct().repartition(partitions, *key_columns)
    out_schema = T.StructType(
        [keys.schema[c] for c in key_columns] + list(fields.fields) + [T.StructField(found, T.BooleanType())]
    )
    names = [f.name for f in fields.fields]
    cols = list(key_columns)

    def call(batches):
        import time

        import pandas as pd

        for pdf in batches:
            rows = []
            for rec in pdf[cols].itertuples(index=False, name=None):
                try:
                    got = fetch(*rec)
                except Exception:
                    got = None
                values = [None if got is None else got.get(n) for n in names]
                rows.append(list(rec) + values + [got is not None])
                if pause_seconds:
                    time.sleep(pause_seconds)
            yield pd.DataFrame(rows, columns=cols + names + [found])

    return distinct.mapInPandas(call, out_schema)


# What became of a question: the service had a record, had none, or could not answer.
FOUND, NOT_FOUND, FAILED = "found", "not_found", "failed"


def lookup_stored(
    keys: DataFrame,
    key_columns: Sequence[str],
    fetch: Callable[..., dict | None],
    fields: T.StructType,
    store: str,
    partitions: int = 4,
    pause_seconds: float = 0.2,
    batch_keys: int = 10_000,
) -> DataFrame:
    """``lookup_enrich`` with its answers kept in the Parquet folder ``store``.

    Returns a row per distinct key with the fetched ``fields`` and the ``outcome``: ``found``,
    ``not_found`` or ``failed``. Only keys without an answer in ``store`` are asked, in batches of
    about ``batch_keys`` that are saved one by one: a lookup that was stopped goes on where it
    was, and asks again at most the batch it was in. Keys whose call raised are asked again by the
    next lookup. NULL is a key value like any other.
    """
    spark, names = keys.sparkSession, [f.name for f in fields.fields]
    key_fields = [T.StructField(c, keys.schema[c].dataType) for c in key_columns]
    schema = T.StructType([*key_fields, *fields.fields, T.StructField("outcome", T.StringType())])
    spark.createDataFrame([], schema).write.mode("append").parquet(store)

    def ask(*key):
        try:
            answer = fetch(*key)
        except Exception:
            return {"outcome": FAILED}
        return {"outcome": NOT_FOUND} if answer is None else {**answer, "outcome": FOUND}

    wanted = keys.select(F.struct(*key_columns).alias("_key")).distinct()
    stored = spark.read.schema(schema).parquet(store)
    answered = stored.where(F.col("outcome") != FAILED).select(F.struct(*key_columns).alias("_key"))
    pending = wanted.join(answered, "_key", "left_anti")
    batches = -(-pending.count() // batch_keys)
    with_outcome = T.StructType([*fields.fields, T.StructField("outcome", T.StringType())])
    for batch in range(batches):
        part = pending.where(F.pmod(F.xxhash64("_key"), F.lit(batches)) == batch).select("_key.*")
        got = lookup_enrich(part, key_columns, ask, with_outcome, partitions, pause_seconds, found="_asked")
        got.drop("_asked").write.mode("append").parquet(store)

    answers = spark.read.schema(schema).parquet(store).withColumn("_key", F.struct(*key_columns))
    best = answers.groupBy("_key").agg(
        F.max_by(F.struct(*names, "outcome"), F.col("outcome") != FAILED).alias("_answer")
    )
    return wanted.join(best, "_key").select("_key.*", "_answer.*")


def lookup_coverage(
    asked: DataFrame, key_columns: Sequence[str], group: str, answers: DataFrame, found: str, everything: str = "*"
) -> DataFrame:
    """Distinct keys per value of ``group`` by what the lookup knows of them.

    Columns: the group, ``tracks``, ``found``, ``not_found`` and ``not_looked_up``, which add up to
    ``tracks``. The row named ``everything`` counts each key once over all groups. A key is found if
    any of its rows in ``answers`` is. Each key meets its answers once, with the set of its groups.
    """
    key = F.struct(*key_columns).alias("_key")
    known = answers.groupBy(key).agg(F.coalesce(F.bool_or(found), F.lit(False)).alias("_found"))
    keys = asked.groupBy(key).agg(F.collect_set(F.struct(group)).alias("_groups"))
    whole = F.array(F.struct(F.lit(everything).alias(group)))
    return (
        keys.join(known, "_key", "left")
        .select("_found", F.explode(F.concat("_groups", whole)).alias("_group"))
        .groupBy(F.col("_group")[group].alias(group))
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count_if(F.col("_found")).alias("found"),
            F.count_if(~F.col("_found")).alias("not_found"),
            F.count_if(F.col("_found").isNull()).alias("not_looked_up"),
        )
    )
