"""Order-free comparison of a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import types as T


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _norm(v, dtype):
    if not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and _missing(v):
        return None
    if hasattr(v, "item") and not hasattr(v, "tolist"):
        v = v.item()
    if isinstance(dtype, T.DateType):
        return str(pd.Timestamp(v).date())
    if isinstance(dtype, T.TimestampType):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(dtype, T.BooleanType):
        return bool(v)
    if isinstance(dtype, T.ArrayType):
        items = v.tolist() if hasattr(v, "tolist") else list(v)
        return tuple(_norm(x, dtype.elementType) for x in items)
    if isinstance(dtype, (T.NumericType,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, schema: T.StructType) -> list:
    types = [f.dataType for f in schema.fields]
    out = []
    for rec in pdf[[f.name for f in schema.fields]].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, t) for v, t in zip(rec, types)))

    def key(r):
        return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in r)

    return sorted(out, key=key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame):
    schema = spark_df.schema
    cols = [f.name for f in schema.fields]
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    left = rows_of(spark_df.toPandas(), schema)
    right = rows_of(duck_df, schema)
    assert len(left) == len(right), (len(left), len(right))
    bad = [(a, b) for a, b in zip(left, right) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, (len(bad), bad[:3])
