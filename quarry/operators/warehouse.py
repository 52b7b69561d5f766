"""Warehouse tables: contracts, contract checks, serial keys and table lifecycle.

A contract is the ordered column list of a table with Spark SQL types, which columns are
required (NOT NULL) and which form its unique key; it may also limit text lengths and give
defaults for columns that a delivery lacks. Rows are checked against the contract
before loading; rows that would overflow a type or leave a required column empty are
quarantined with the rules they failed instead of being silently truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.quality import failed_rules
from quarry.session import cut_lineage


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    serial: str | None = None
    lengths: tuple[tuple[str, int], ...] = ()  # most characters (code points) of a text column
    defaults: tuple[tuple[str, object], ...] = ()  # for absent columns; a delivered NULL stays NULL

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self) -> T.StructType:
        req = set(self.required) | set(self.key) | ({self.serial} if self.serial else set())
        return T.StructType(
            [T.StructField(c, spark_type(t), c not in req) for c, t in self.columns]
        )


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "smallint": T.ShortType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(), "timestamp": T.TimestampType(),
}


def spark_type(text: str) -> T.DataType:
    """The Spark type named by a contract type string."""
    if text.startswith("decimal("):
        p, s = (int(x) for x in text[8:-1].split(","))
        return T.DecimalType(p, s)
    return _SIMPLE_TYPES[text]


CONTRACTS: dict[str, Contract] = {
    c.name: c
    for c in [
        Contract(
            "countries",
            (("country_code", "string"), ("country_name", "string"), ("continent", "string"),
             ("population", "bigint"), ("gdp_per_capita", "decimal(10,2)"),
             ("electricity_access_percent", "decimal(5,2)"), ("rural_population_percent", "decimal(5,2)")),
            key=("country_code",), required=("country_name",),
        ),
        Contract(
            "covid_cases",
            (("id", "bigint"), ("country_code", "string"), ("date", "date"), ("confirmed_cases", "int"),
             ("deaths", "int"), ("recoveries", "int"), ("active_cases", "int"),
             ("cases_per_million", "decimal(8,2)"), ("deaths_per_million", "decimal(8,2)"),
             ("mortality_rate", "decimal(5,4)"), ("recovery_rate", "decimal(5,4)"),
             ("doubling_time", "decimal(6,2)")),
            key=("country_code", "date"), serial="id",
        ),
        Contract(
            "vaccinations",
            (("id", "bigint"), ("country_code", "string"), ("date", "date"), ("total_vaccinations", "bigint"),
             ("people_vaccinated", "bigint"), ("people_fully_vaccinated", "bigint"),
             ("daily_vaccinations", "bigint"), ("total_vaccinations_per_hundred", "decimal(6,2)"),
             ("people_vaccinated_per_hundred", "decimal(6,2)"),
             ("people_fully_vaccinated_per_hundred", "decimal(6,2)")),
            key=("country_code", "date"), serial="id",
        ),
        Contract(
            "testing",
            (("id", "bigint"), ("country_code", "string"), ("date", "date"), ("total_tests", "bigint"),
             ("new_tests", "bigint"), ("total_tests_per_thousand", "decimal(8,3)"),
             ("new_tests_per_thousand", "decimal(8,3)"), ("tests_per_case", "decimal(8,2)"),
             ("positive_rate", "decimal(5,4)")),
            key=("country_code", "date"), serial="id",
        ),
        Contract(
            "artists",
            (("artist_id", "bigint"), ("name", "string"), ("name_clean", "string"), ("lastfm_mbid", "string")),
            key=("name",), serial="artist_id",
        ),
        Contract(
            "tracks",
            (("track_id", "bigint"), ("title", "string"), ("artist_name", "string"), ("duration_ms", "int"),
             ("lastfm_play_count", "bigint"), ("lastfm_listeners", "int"),
             ("plays_per_listener", "decimal(8,2)"), ("popularity_score", "decimal(6,2)"),
             ("valence", "decimal(5,4)"), ("energy", "decimal(5,4)"), ("danceability", "decimal(5,4)"),
             ("tempo", "decimal(7,3)"), ("audio_match_type", "string"), ("audio_match_score", "smallint")),
            key=("title", "artist_name"), serial="track_id",
        ),
        Contract(
            "chart_entries",
            (("entry_id", "bigint"), ("chart_name", "string"), ("title", "string"), ("artist_name", "string"),
             ("chart_date", "date"), ("rank", "smallint"), ("peak_position", "smallint"),
             ("weeks_on_chart", "smallint"), ("last_week_rank", "smallint"), ("is_new", "boolean"),
             ("chart_velocity", "smallint"), ("longevity_score", "decimal(8,4)"),
             ("peak_ratio", "decimal(8,4)"), ("decade", "smallint")),
            key=("chart_name", "title", "artist_name", "chart_date"), required=("rank",), serial="entry_id",
        ),
        Contract(
            "track_tags",
            (("tag_id", "bigint"), ("title", "string"), ("artist_name", "string"), ("tag_name", "string")),
            key=("title", "artist_name", "tag_name"), serial="tag_id",
        ),
    ]
}

# Load order: parent tables before the fact tables that point to them.
LOAD_ORDER = (
    "countries", "covid_cases", "vaccinations", "testing", "artists", "tracks", "chart_entries", "track_tags",
)

_INT_RANGES = {"smallint": 32767, "int": 2147483647}


def _fits(col: str, type_text: str) -> Column | None:
    """Condition under which a present value does NOT fit the type (NULL fits)."""
    c = F.col(col)
    if type_text in _INT_RANGES:
        hi = _INT_RANGES[type_text]
        return (c > hi) | (c < -hi - 1)
    if type_text.startswith("decimal("):
        p, s = (int(x) for x in type_text[8:-1].split(","))
        limit = 10 ** (p - s)
        return F.abs(F.round(c.cast("double"), s)) >= F.lit(float(limit))
    return None


def contract_rules(contract: Contract, skip: Sequence[str] = ()) -> list[tuple[str, Column]]:
    """(rule, condition) pairs a row fails: a required or key column NULL, or a value that
    overflows its column type."""
    rules: list[tuple[str, Column]] = []
    for c in [*contract.key, *contract.required]:
        if c not in skip and c != contract.serial:
            rules.append((f"{c}_null", F.col(c).isNull()))
    for c, t in contract.columns:
        if c in skip or c == contract.serial:
            continue
        cond = _fits(c, t)
        if cond is not None:
            rules.append((f"{c}_overflow", cond))
    for c, most in contract.lengths:
        if c not in skip:
            rules.append((f"{c}_too_long", F.length(c) > most))
    return rules


def with_defaults(df: DataFrame, contract: Contract) -> DataFrame:
    """Add the contract's columns that ``df`` lacks, with their defaults or else NULL."""
    given, absent = dict(contract.defaults), [(c, t) for c, t in contract.columns if c not in df.columns]
    return df.withColumns({c: F.lit(given.get(c)).cast(t) for c, t in absent}) if absent else df


def split_by_contract(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """(accepted rows cast to the contract, quarantined rows with their failed rules)."""
    present = [c for c in contract.names if c in df.columns]
    rules = contract_rules(contract, skip=[c for c in contract.names if c not in df.columns])
    checked = df.withColumn("failed_rules", failed_rules(rules))
    accepted = checked.filter(F.size("failed_rules") == 0).drop("failed_rules")
    quarantined = checked.filter(F.size("failed_rules") > 0)
    return project(accepted, contract, present), quarantined


def project(df: DataFrame, contract: Contract, present: Sequence[str] | None = None) -> DataFrame:
    """Select the contract's columns in order, cast to their types; absent ones are typed NULLs."""
    cols = []
    have = set(present if present is not None else df.columns)
    for c, t in contract.columns:
        cols.append((F.col(c) if c in have else F.lit(None)).try_cast(t).alias(c))
    return df.select(*cols)


def assign_serial(df: DataFrame, column: str, start: int = 0) -> DataFrame:
    """Number the rows start+1 .. start+n in a new first column, with no gaps.

    The input is saved first so the numbering is stable if tasks are re-run. Each row's
    position in its partition comes from ``monotonically_increasing_id``; a small table of
    per-partition counts (one row per partition) gives each partition's offset. No step
    gathers the rows in one task.
    """
    saved = cut_lineage(df).withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), 33)
    saved = saved.withColumn("_part", part)
    counts = saved.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    within = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    out = saved.join(F.broadcast(offsets), "_part").withColumn(
        column, F.lit(start) + F.col("_offset") + within + F.lit(1)
    )
    return out.select(column, *df.columns)


def unique_ids(df: DataFrame, column: str) -> DataFrame:
    """Add a unique positive id (not dense) as the first column, without any extra pass."""
    return df.select((F.monotonically_increasing_id() + F.lit(1)).alias(column), *df.columns)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


@dataclass
class Warehouse:
    """Tables kept as Parquet folders under ``root`` and registered in the session catalog.

    ``root`` should be shared storage. Tables are external: dropping one unregisters it, and
    replacing or truncating rewrites its folder through Spark's overwrite.
    """

    spark: SparkSession
    root: str
    database: str = "warehouse"
    _created: set[str] = field(default_factory=set)

    def __post_init__(self):
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def create(self, contract: Contract, if_exists: str = "skip") -> bool:
        """Create an empty table from its contract. ``if_exists``: skip, drop or error.
        Returns whether a table was created."""
        if self.exists(contract.name):
            if if_exists == "skip":
                return False
            if if_exists == "error":
                raise ValueError(f"table {contract.name} already exists")
            if if_exists != "drop":
                raise ValueError(f"unknown if_exists: {if_exists}")
            self.drop(contract.name)
        empty = self.spark.createDataFrame([], contract.schema())
        empty.write.mode("overwrite").parquet(self.path(contract.name))
        self._register(contract)
        return True

    def _register(self, contract: Contract):
        cols = ", ".join(f"`{c}` {t}" for c, t in contract.columns)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(contract.name)} ({cols}) USING parquet "
            f"LOCATION '{self.path(contract.name)}'"
        )

    def replace(self, contract: Contract, df: DataFrame) -> DataFrame:
        """Replace the table's rows, keeping its contract; returns the stored table."""
        if not self.exists(contract.name):
            self.create(contract)
        project(df, contract).write.mode("overwrite").parquet(self.path(contract.name))
        self.spark.catalog.refreshTable(f"{self.database}.{contract.name}")
        return self.read(contract.name)

    def append_new(self, contract: Contract, df: DataFrame) -> DataFrame:
        """Append only rows whose key the table does not hold yet; a rerun adds nothing."""
        if not self.exists(contract.name):
            self.create(contract)
        stored = self.read(contract.name)
        fresh = project(df, contract).join(stored.select(*contract.key), list(contract.key), "left_anti")
        if contract.serial:  # numbers continue after the largest stored one
            top = stored.agg(F.max(contract.serial)).first()[0] or 0
            kind = dict(contract.columns)[contract.serial]
            fresh = fresh.withColumn(contract.serial, (F.col(contract.serial) + top).cast(kind))
        fresh = fresh.select(*contract.names)
        fresh = cut_lineage(fresh)
        fresh.write.mode("append").parquet(self.path(contract.name))
        self.spark.catalog.refreshTable(f"{self.database}.{contract.name}")
        return self.read(contract.name)

    def quarantine(self, name: str, rows: DataFrame) -> None:
        """Keep rows that a load held back, with their failed rules, beside the table."""
        rows.write.mode("append").parquet(self.path(f"{name}_quarantined"))

    def write(self, contract: Contract, df: DataFrame, if_exists: str = "replace") -> DataFrame:
        """Load rows: ``replace`` the table's rows, ``append`` only new keys, or ``fail`` when
        the table already holds rows. Returns the stored table."""
        if if_exists == "replace":
            return self.replace(contract, df)
        if if_exists == "append":
            return self.append_new(contract, df)
        if if_exists == "fail":
            if self.exists(contract.name) and self.read(contract.name).limit(1).count() > 0:
                raise ValueError(f"table {contract.name} already holds rows")
            return self.replace(contract, df)
        raise ValueError(f"unknown if_exists: {if_exists}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def truncate(self, contract: Contract):
        """Remove every row, keeping the table and its contract."""
        empty = self.spark.createDataFrame([], contract.schema())
        empty.write.mode("overwrite").parquet(self.path(contract.name))
        self.spark.catalog.refreshTable(f"{self.database}.{contract.name}")

    def drop(self, name: str):
        """Unregister the table (its folder is left to the storage's retention)."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def inventory(self, contracts: Sequence[Contract]) -> DataFrame:
        """One row per table and column: type, nullability, row count, and whether every
        listed table exists."""
        ready = all(self.exists(c.name) for c in contracts)
        parts = []
        for c in contracts:
            if not self.exists(c.name):
                continue
            count = self.read(c.name).groupBy().count()
            fields = [
                F.struct(
                    F.lit(c.name).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(f.nullable).alias("nullable"),
                )
                for f in c.schema().fields
            ]
            parts.append(
                count.select(F.explode(F.array(*fields)).alias("f"), F.col("count").alias("row_count"))
                .select("f.*", "row_count", F.lit(ready).alias("ready"))
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
