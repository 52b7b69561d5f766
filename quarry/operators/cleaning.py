"""Generic table cleaning: repeats, gaps, sparse columns, outliers and type inference.

Statistics that decide a fill value, a fence or the output schema are computed in one
aggregate pass over all columns at once; only that single row of numbers reaches the driver,
and it is applied back as literals in a second, fully parallel pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import parse_day
from quarry.functions.text import strip_ws
from quarry.operators.ranks import column_quantiles
from quarry.operators.timeseries import forward_fill, interpolate_linear
from quarry.session import new_run_dir

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows identical in every column to another row (NULL equals NULL).

    A hash aggregate over all columns: repeats are combined map-side before the shuffle.
    """
    return df.dropDuplicates()


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """For each key keep the whole row that is smallest by the ``order`` column.

    ``dropDuplicates(keys)`` would keep an arbitrary row; this is one aggregate of
    ``min(struct(order, ...))`` that combines map-side, so a key held by many rows never
    gathers those rows in one place.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *rest]]).select(
        *df.columns
    )


def fill_numeric(df: DataFrame, columns: Sequence[str], strategy: str = "mean") -> DataFrame:
    """Replace NULLs of each column by its mean or exact median over all non-NULL values.

    Columns become double. A column without any value stays NULL. ``drop`` removes rows with a
    NULL in any of the columns instead.
    """
    if strategy == "drop":
        return df.dropna(subset=list(columns))
    if strategy not in ("mean", "median"):
        raise ValueError(f"unknown numeric fill strategy: {strategy}")
    if strategy == "mean":
        stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    else:
        stats = {c: q and q[0] for c, q in column_quantiles(df, columns, [0.5]).items()}
    return df.withColumns(
        {
            c: F.coalesce(F.col(c).cast("double"), F.lit(stats[c]).cast("double"))
            for c in columns
        }
    )


def fill_categorical(df: DataFrame, columns: Sequence[str], strategy: str = "unknown") -> DataFrame:
    """Replace NULL text by ``Unknown`` or by the column's most frequent value.

    Under ``mode`` ties go to the smallest value by code point, and a column with no value gets
    ``Unknown``. Empty strings are values.
    """
    if strategy == "unknown":
        return df.fillna("Unknown", subset=list(columns))
    if strategy != "mode":
        raise ValueError(f"unknown categorical fill strategy: {strategy}")
    modes = most_frequent(df, columns)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(modes.get(c) if modes.get(c) is not None else "Unknown")) for c in columns}
    )


def most_frequent(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value of each column (ties: smallest by code point).

    Values of all columns are counted in one shuffled aggregate of (column, value) pairs that
    combines map-side, so memory follows the number of distinct values per task rather than
    holding a whole column's distinct values in one buffer. Only one row per column reaches the
    driver.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_c"), F.col(c).cast("string").alias("_v")) for c in columns])
        ).alias("p")
    ).select("p._c", "p._v").filter(F.col("_v").isNotNull())
    counts = pairs.groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("_c").agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("_v"))).alias("_b"))
    return {r["_c"]: r["_b"]["_v"] for r in best.collect()}


def null_shares(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, float | None]:
    """Share of NULL cells per column, in one aggregate pass."""
    cols = list(columns or df.columns)
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    ).first()
    rows = row["_rows"]
    return {c: (row[f"_n{i}"] / rows if rows else None) for i, c in enumerate(cols)}


def drop_sparse_columns(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop each column whose NULL share is strictly above ``threshold``; exactly at it is kept."""
    shares = null_shares(df)
    return df.drop(*[c for c, s in shares.items() if s is not None and s > threshold])


def tukey_fences(
    df: DataFrame, columns: Sequence[str], k: float = 1.5, exact: bool = True, accuracy: int = 10000
) -> dict[str, tuple[float, float] | None]:
    """Tukey fences per column from its quartiles, all columns in one pass.

    Exact quartiles interpolate linearly between order statistics, which sorts the distinct values
    over all tasks; ``exact=False`` uses Spark's quantile sketch instead (rank error at most
    1/accuracy of the rows), which needs no shuffle of values.
    """
    if exact:
        row = column_quantiles(df, columns, [0.25, 0.75])
    else:
        sketches = [F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(c) for c in columns]
        row = df.agg(*sketches).first()
    fences: dict[str, tuple[float, float] | None] = {}
    for c in columns:
        q = row[c]
        if q is None or q[0] is None:
            fences[c] = None
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        fences[c] = (q1 - k * iqr, q3 + k * iqr)
    return fences


def clip_to(df: DataFrame, fences: dict[str, tuple[float, float] | None]) -> DataFrame:
    """Clip each column into its fences, as double; NULL stays NULL."""
    cols = {}
    for c, f in fences.items():
        x = F.col(c).cast("double")
        if f is None:
            cols[c] = x
            continue
        lo, hi = F.lit(f[0]), F.lit(f[1])
        cols[c] = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
    return df.withColumns(cols)


def clip_tukey(
    df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5, exact: bool = True
) -> DataFrame:
    """Clip numeric columns to Tukey's fences [Q1 - k*IQR, Q3 + k*IQR]."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    return clip_to(df, tukey_fences(df, cols, k=k, exact=exact))


def null_zscore(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 3.0) -> DataFrame:
    """Set to NULL values whose |x - mean| / population deviation exceeds ``threshold``.

    A column with deviation 0 or no values is left unchanged; values keep their type.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    out = {}
    for i, c in enumerate(cols):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        if mean is None or not sd:
            continue
        z = F.abs(F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
        out[c] = F.when(z > F.lit(threshold), F.lit(None)).otherwise(F.col(c))
    return df.withColumns(out) if out else df


_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn text columns into timestamp or double columns when every non-NULL value parses.

    A column whose every trimmed value is an accepted date becomes timestamp; else one whose
    every value is a decimal number becomes double; else it stays text unchanged. A column with
    no value stays text. One aggregate pass decides all columns.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return df
    checks = []
    for i, c in enumerate(cols):
        present = F.col(c).isNotNull()
        checks += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & parse_day(c).isNotNull()).alias(f"d{i}"),
            F.count_if(present & strip_ws(c).rlike(_DECIMAL)).alias(f"x{i}"),
        ]
    row = df.agg(*checks).first()
    out = {}
    for i, c in enumerate(cols):
        n = row[f"n{i}"]
        if not n:
            continue
        if row[f"d{i}"] == n:
            out[c] = parse_day(c).cast("timestamp")
        elif row[f"x{i}"] == n:
            out[c] = strip_ws(c).cast("double")
    return df.withColumns(out) if out else df


def clean_table(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    numeric_fill: str = "interpolate",
    categorical_fill: str = "unknown",
    outliers: str = "tukey",
    exact_quartiles: bool = True,
    sparse_threshold: float = 0.5,
    drop_sparse_first: bool = False,
    skip: Sequence[str] = (),
) -> DataFrame:
    """Generic cleaning: drop repeats, fill gaps by type, drop sparse columns, handle outliers on
    every numeric column, infer types of text columns.

    Numeric gaps are interpolated over row position within ``partition_by`` in ``order_by``
    order (or filled by ``mean``/``median``, or rows dropped with ``drop``); timestamp gaps are
    carried forward in that order; text gaps take ``Unknown`` or the mode. Outliers are clipped to
    Tukey fences (``tukey``), set to NULL by z-score (``zscore``) or kept (``none``). Columns in
    ``skip`` (keys, order columns) are not filled or clipped.
    """
    out = dedup_rows(df)
    if drop_sparse_first:
        out = drop_sparse_columns(out, sparse_threshold)
    protected = set(skip) | set(partition_by) | set(order_by)
    nums = [c for c in numeric_columns(out) if c not in protected]
    times = [
        f.name
        for f in out.schema.fields
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))
        and f.name not in protected
    ]
    texts = [c for c in string_columns(out) if c not in protected]
    if nums:
        if numeric_fill == "interpolate":
            if not partition_by or not order_by:
                raise ValueError("interpolation needs partition_by and order_by columns")
            # Ties are broken by all columns. A row without a partition key has no neighbours: it
            # gets a partition of its own, which also spreads such rows over the tasks.
            alone = F.when(
                F.array_contains(F.array(*[F.col(c).isNull() for c in partition_by]), True), F.xxhash64(*out.columns)
            )
            total = [*order_by, *[c for c in out.columns if c not in order_by]]
            out = interpolate_linear(out.withColumn("_alone", alone), nums, [*partition_by, "_alone"], total)
            out = out.drop("_alone")
        else:
            out = fill_numeric(out, nums, numeric_fill)
    if times and order_by:
        for c in times:
            out = forward_fill(out, c, list(partition_by), [F.col(o) for o in order_by], c)
    # The steps below each read all rows to decide something: saved once, the gaps are filled once.
    path = new_run_dir(df.sparkSession, "gaps-filled")
    out.write.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if texts:
        out = fill_categorical(out, texts, categorical_fill)
    if not drop_sparse_first:
        out = drop_sparse_columns(out, sparse_threshold)
    nums = [c for c in numeric_columns(out) if c not in protected]
    if nums and outliers == "tukey":
        out = clip_tukey(out, nums, exact=exact_quartiles)
    elif nums and outliers == "zscore":
        out = null_zscore(out, nums)
    elif outliers not in ("tukey", "zscore", "none"):
        raise ValueError(f"unknown outlier method: {outliers}")
    return infer_types(out, [c for c in string_columns(out) if c not in protected])


def apply_steps(
    df: DataFrame,
    steps: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
) -> DataFrame:
    """Apply named whole-table steps in order."""
    for _, step in steps:
        df = df.transform(step)
    return df


def rename_aliases(
    df: DataFrame,
    aliases: dict[str, Sequence[str]],
    required: Sequence[str] = (),
    normalise_headers: bool = False,
) -> DataFrame:
    """Map delivered headers to canonical names.

    ``aliases`` maps each canonical name to the headers that may carry it, in preference order;
    when several are present they are coalesced in that order. With ``normalise_headers``
    headers are compared lower-cased and stripped. A required canonical column that no header
    provides raises.
    """
    def key(h: str) -> str:
        return h.strip().lower() if normalise_headers else h

    present = {key(c): c for c in df.columns}
    used: set[str] = set()
    cols = []
    for canonical, names in aliases.items():
        hits = [present[key(n)] for n in names if key(n) in present]
        if not hits:
            if canonical in required:
                raise ValueError(f"no column provides {canonical}")
            continue
        used.update(hits)
        cols.append(F.coalesce(*[F.col(f"`{h}`") for h in hits]).alias(canonical))
    rest = [F.col(f"`{c}`") for c in df.columns if c not in used and c not in aliases]
    return df.select(*cols, *rest)
