"""File sources and sinks: CSV, JSON and XML, and landed-file routing and audits."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV layout that round-trips any text: fields holding the separator, quotes or line breaks
# are quoted with inner quotes doubled; leading and trailing white space is kept; NULL is an
# unquoted empty field and empty text a quoted one.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV files with a header, replacing any earlier output at ``path``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("sep", sep).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read CSV files with a header and an explicit schema (no inference)."""
    opts = dict(_CSV_OPTIONS)
    # A quoted "" is empty text and an unquoted empty field NULL; a NUL sentinel as the
    # NULL marker keeps the reader from folding the two together.
    opts["emptyValue"] = ""
    opts["nullValue"] = "\u0000"
    return spark.read.schema(schema).options(**opts).option("sep", sep).option("mode", "FAILFAST").csv(path)


def read_csv_as_text(spark: SparkSession, path: str, sep: str = ",", infer: bool = False) -> DataFrame:
    """Read CSV files by their own header, all columns as text or, on request, as inferred types.

    Empty text and NULL stay apart, as in ``read_csv``.
    """
    opts = _CSV_OPTIONS | {"emptyValue": "", "nullValue": "\u0000", "inferSchema": str(infer).lower(), "mode": "FAILFAST"}
    return spark.read.options(**opts).option("sep", sep).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON records, one object per row, NULL fields written as null."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records with an explicit schema."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_xml(spark: SparkSession, path: str, row_tag: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read XML where each ``row_tag`` element is a row and its child tags are string
    columns; attributes are ignored. With ``columns`` the schema is fixed to those names."""
    reader = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("excludeAttribute", "true")
        .option("inferSchema", "false")
        .option("mode", "FAILFAST")
    )
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.load(path)


# Routing rules on lower-cased file names, first match wins: (words, target tables).
ROUTES: tuple[tuple[tuple[str, ...], tuple[str, ...]], ...] = (
    (("countries", "population"), ("countries",)),
    (("covid", "cases"), ("covid_cases",)),
    (("vaccin",), ("vaccinations",)),
    (("test",), ("testing",)),
    (("enriched",), ("tracks",)),
    (("billboard", "chart"), ("chart_entries",)),
    (("lastfm",), ("tracks", "track_tags")),
)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Every file under ``folder`` (recursively) with its size and the name of the landed
    entry it belongs to: the file itself, or the folder of part files directly under
    ``folder`` that holds it. Contents are not read; zero-length files are not listed
    (they hold nothing to load; ``audit_files`` reports them)."""
    base = folder.rstrip("/").split("/")[-1]
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.col("path"),
            F.regexp_extract("path", "/" + re.escape(base) + "/([^/]+)", 1).alias("file_name"),
            F.col("length"),
        )
    )


def route_files(files: DataFrame, routes=ROUTES, name: str = "file_name") -> DataFrame:
    """One row per file and target table by the first rule whose word the lower-cased name
    contains; files matching no rule get a NULL target."""
    low = F.lower(F.col(name))
    targets = None
    for words, tables in routes:
        cond = None
        for w in words:
            cond = low.contains(w) if cond is None else (cond | low.contains(w))
        value = F.array(*[F.lit(t) for t in tables])
        targets = F.when(cond, value) if targets is None else targets.when(cond, value)
    targets = targets.otherwise(F.array(F.lit(None).cast("string")))
    return files.select(name, F.explode(targets).alias("target_table")).distinct()


def _entry_sizes(spark: SparkSession, folder: str, names: Sequence[str]) -> list[tuple[str, bool, int | None]]:
    """(name, exists, bytes) per expected entry, from the file system's metadata (file
    sources skip zero-length files, which an audit must see)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            out.append((name, True, int(fs.getContentSummary(path).getLength())))
        else:
            out.append((name, False, None))
    return out


def audit_files(spark: SparkSession, folder: str, expected: Sequence[str]) -> DataFrame:
    """Check every expected landed entry under ``folder``: exists, bytes, data rows (lines
    after each part file's header) and ok (exists, non-empty, at least one data row). Missing
    entries are listed with exists false and NULL counts.

    Sizes come from file-system metadata for the expected entries; line counts from one
    distributed aggregate over the files' text, per file and then per entry.
    """
    base = folder.rstrip("/").split("/")[-1]
    entry = F.regexp_extract(F.col("_metadata.file_path"), "/" + re.escape(base) + "/([^/]+)", 1)
    per_file = (
        spark.read.option("recursiveFileLookup", "true").text(folder)
        .select(entry.alias("file_name"), F.col("_metadata.file_path").alias("_file"), "value")
        .groupBy("file_name", "_file")
        .agg(F.count_if(F.length("value") > 0).alias("_lines"))
    )
    lines = per_file.groupBy("file_name").agg(
        (F.sum("_lines") - F.count_if(F.col("_lines") > 0)).alias("_body")
    )
    sizes = spark.createDataFrame(
        _entry_sizes(spark, folder, expected), "file_name string, exists boolean, bytes bigint"
    )
    joined = sizes.join(lines, "file_name", "left")
    data_rows = F.when(F.col("exists"), F.coalesce(F.col("_body"), F.lit(0)))
    return joined.select(
        "file_name",
        "exists",
        "bytes",
        data_rows.cast("bigint").alias("data_rows"),
        (F.col("exists") & (F.col("bytes") > 0) & (F.coalesce(data_rows, F.lit(0)) > 0)).alias("ok"),
    )


def read_any(spark: SparkSession, source, schema: T.StructType | None = None, row_tag: str = "row") -> DataFrame:
    """Read a table from a DataFrame (returned as is), a dict of equal-length columns, or a
    path whose suffix picks the reader (.csv, .json, .xml, .parquet). Anything else raises."""
    if isinstance(source, DataFrame):
        return source
    if isinstance(source, dict):
        names = list(source)
        rows = list(zip(*[source[n] for n in names]))
        return spark.createDataFrame(rows, schema or names)
    if isinstance(source, str):
        low = source.lower().rstrip("/")
        if low.endswith(".csv"):
            if schema is None:
                return read_csv_as_text(spark, source, infer=True)
            return read_csv(spark, source, schema)
        if low.endswith(".json"):
            reader = spark.read.option("multiLine", "true")
            return (reader.schema(schema) if schema is not None else reader).json(source)
        if low.endswith(".xml"):
            return read_xml(spark, source, row_tag, None if schema is None else schema.names)
        if low.endswith(".parquet"):
            return spark.read.parquet(source)
    raise ValueError(f"cannot read a table from {source!r}")


def scan_zone(spark: SparkSession, folder: str, row_tag: str = "row") -> dict[str, DataFrame]:
    """Every CSV, JSON and XML file of a landing zone as a table of its own, by file path.

    Files keep their own columns; ``source_file`` names the file. One that cannot be read raises.
    """
    found = list_files(spark, folder, "*.{csv,json,xml}").select("path").collect()
    return {
        r.path: read_any(spark, r.path, row_tag=row_tag).withColumn("source_file", F.lit(r.path))
        for r in found
    }


def read_json_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON given as one object of columns, each mapping row numbers to values, as rows of text.

    Such a file is a single JSON value, so one task parses it; its cells are then spread out.
    """
    whole = spark.read.text(path, wholetext=True)
    parsed = F.from_json("value", "map<string,map<string,string>>", {"mode": "FAILFAST"})
    columns = whole.select(F.explode(parsed).alias("column", "cells"))
    names = [r["column"] for r in columns.select("column").distinct().orderBy("column").collect()]
    cells = columns.select("column", F.explode("cells").alias("row", "value"))
    return cells.groupBy("row").agg(*[F.max(F.when(F.col("column") == n, F.col("value"))).alias(n) for n in names]).drop("row")


def _json_form(spark: SparkSession, path: str) -> str:
    """``records`` for one array, ``columns`` for one object of objects, else ``lines``."""
    first = spark.read.text(path).where(F.trim("value") != "").select(F.trim("value")).first()
    if first is None or first[0].startswith("["):
        return "records"
    values = spark.sql("SELECT map_values(from_json(:line, 'map<string,string>')) AS v", {"line": first[0]}).first().v
    return "columns" if values is None or all(v is not None and v.startswith("{") for v in values) else "lines"


def _read_landed(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """A landed file as a table of its own columns; one that cannot be read raises."""
    if path.endswith(".csv"):
        return read_csv_as_text(spark, path)
    if path.endswith(".xml"):
        table = read_xml(spark, path, row_tag)
        if not table.columns:
            raise ValueError(f"{path} has no element {row_tag}")
        return table.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in table.columns])  # an empty tag is NULL
    form = _json_form(spark, path)
    if form == "columns":
        return read_json_columns(spark, path)
    return spark.read.option("multiLine", form == "records").option("mode", "FAILFAST").json(path)


def stage_landing_zone(spark: SparkSession, folder: str, staged: str, row_tag: str = "row") -> DataFrame:
    """Stage every CSV, JSON and XML file of a landing folder as a Parquet table of its own.

    Tables are written below ``staged`` under the files' names. Returns a row per file and column:
    ``file_name``, ``column_name``, ``rows`` of the file and ``filled`` cells, those that are not
    NULL; empty text is filled. Other files are left alone.
    """
    names = [r.file_name for r in list_files(spark, folder, "*").select("file_name").distinct().collect()]
    report = spark.createDataFrame([], "file_name string, column_name string, rows long, filled long")
    for name in sorted(n for n in names if n.endswith((".csv", ".json", ".xml"))):
        _read_landed(spark, f"{folder.rstrip('/')}/{name}", row_tag).write.parquet(f"{staged}/{name}")
        table = spark.read.parquet(f"{staged}/{name}")
        cells = [F.struct(F.lit(c).alias("column_name"), F.count(F.col(f"`{c}`")).alias("filled")) for c in table.columns]
        counted = table.agg(F.count("*").alias("rows"), F.array(*cells).alias("cells"))
        report = report.union(counted.select(F.lit(name), "rows", F.inline("cells")).select(F.lit(name), "column_name", "rows", "filled"))
    return report


def write_json_layout(df: DataFrame, path: str, layout: str = "records") -> None:
    """Write JSON in one of the layouts: ``records`` (an object per row with every column),
    ``values`` (an array of values per row), ``index`` (an object keyed by a row number, one
    per row), or ``split`` / ``table`` (the rows as records plus a one-line schema file
    ``_schema.json`` beside them)."""
    if layout == "records":
        write_json(df, path)
        return
    if layout == "values":
        # Each value is written as JSON by itself, so numbers stay numbers and NULL stays null.
        alone = [
            F.regexp_extract(F.to_json(F.struct(F.col(c).alias("v")), {"ignoreNullFields": "false"}), r"(?s)^\{\"v\":(.*)\}$", 1)
            for c in df.columns
        ]
        body = df.select(F.concat(F.lit("["), F.concat_ws(",", *alone), F.lit("]")).alias("value"))
        body.write.mode("overwrite").text(path)
        return
    if layout == "index":
        numbered = df.withColumn("_index", F.monotonically_increasing_id())
        body = numbered.select(
            F.to_json(F.create_map(F.col("_index").cast("string"), F.struct(*df.columns))).alias("value")
        )
        body.write.mode("overwrite").text(path)
        return
    if layout in ("split", "table"):
        write_json(df, f"{path}/data")
        schema = df.sparkSession.createDataFrame([(df.schema.json(),)], "value string")
        schema.coalesce(1).write.mode("overwrite").text(f"{path}/_schema.json")
        return
    raise ValueError(f"unknown JSON layout: {layout}")
