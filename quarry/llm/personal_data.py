"""Find personal data in texts, with DataFrame functions only.

Four kinds are known by their form: e-mail addresses, IPv4 addresses, card numbers and phone
numbers. They seed a bootstrapped extraction of identifiers whose form is not known beforehand:
the two words before a seed are a lexical pattern, a pattern is trusted when most places in the
corpus where its words stand are followed by known identifiers, and trusted patterns make the
digit-bearing words that follow them known as well, which can support further patterns. A word only
counts as an identifier if it stands behind trusted patterns at least as often as behind other words,
and a plain number only if more often, so a year that once follows such a pattern stays a year. Patterns and identifiers thus form a graph that is scored in
passes over small tables until a pass finds nothing new.

Words of fewer than ``LEAST_LENGTH`` characters are no identifiers to be discovered.

Offsets count characters from 0, ends are exclusive. NULL is read as an empty text and has no
spans. Rows that share a ``doc_id`` (NULL included) share their discovered spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.saved import save_beside
from quarry.session import new_run_dir

# The kinds known by form, in the order in which spans of equal start are listed, and then the
# discovered kind. The patterns are written so that a search never rereads a run of characters.
LOCAL, LABEL = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@(?={LABEL}++\.{LABEL})[A-Za-z0-9.-]*?(?=\.?(?:[^A-Za-z0-9.-]|\z)|\.\.)",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
DISCOVERED = "id"
KINDS = [*PATTERNS, DISCOVERED]
# A cheap test that a text can hold the kind at all.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
DIGIT_WORD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
SPAN = "array<struct<start:long,end:long,value:string,before:string>>"

LEAST_SEEDS = 3  # different identifiers that a pattern must be seen with
LEAST_SHARE = 0.5  # of the pattern's places must be followed by known identifiers
LEAST_LENGTH = 4  # of a discovered identifier
CONTEXT = 80  # characters before an identifier that are searched for its pattern


def occurrences(df: DataFrame, out: str, pattern: str, possible: Column) -> DataFrame:
    """Add the matches of ``pattern`` in ``text`` with their offsets and the ``CONTEXT`` before each.

    The pieces between matches give the offsets; they are only cut where something matched. The
    context reaches over earlier matches and is carried along, so no text is read twice.
    """
    found = F.when(possible, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    df = df.withColumn("_found", found)
    pieces = F.when(F.size("_found") > 0, F.split("text", pattern, -1))
    df = df.withColumn("_pairs", F.arrays_zip(pieces.alias("before"), F.col("_found").alias("value")))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        before = _last(F.concat(done["near"], _last(pair["before"])))
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        near = _last(F.concat(before, _last(pair["value"])))
        return F.struct(end.alias("at"), near.alias("near"), F.concat(done["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("near"), F.array().cast(SPAN).alias("spans"))
    whole = F.filter("_pairs", lambda p: p["value"].isNotNull())
    spans = F.coalesce(F.aggregate(whole, begin, step, lambda done: done["spans"]), F.array().cast(SPAN))
    return df.withColumn(out, spans).drop("_found", "_pairs")


def _last(text: Column) -> Column:
    return F.substring(text, -CONTEXT, CONTEXT)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right counts double, less 9 when that has two digits."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(
        digits,
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _tagged(spans: str, kind: str) -> Column:
    """Valid spans as structs that sort by start and then by the order of the kinds."""
    return F.transform(
        F.filter(spans, lambda s: _valid(kind, s["value"])),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("turn"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def known_by_form(docs: DataFrame) -> DataFrame:
    """Add ``base``: the sorted spans of the four kinds known by form."""
    names = []
    for kind, pattern in PATTERNS.items():
        possible = F.col("text").contains(NEEDS[kind]) if NEEDS[kind] else F.lit(True)
        docs = occurrences(docs, f"_{kind}", pattern, possible)
        names.append(f"_{kind}")
    return docs.withColumn("base", F.sort_array(F.concat(*[_tagged(f"_{k}", k) for k in PATTERNS]))).drop(*names)


def _candidates(docs: DataFrame) -> DataFrame:
    """Known spans, and digit-bearing words outside them, each with the pattern before it.

    The pattern is NULL where fewer than two words stand before; such places can still hold
    identifiers that are discovered elsewhere. It is ``plain`` if its words hold no digits: only such
    words tell what the value is when it is no identifier.
    """
    text = F.col("text")
    known = F.transform(
        "base",
        lambda s: F.struct(
            s["start"].alias("start"),
            F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("value"),
            F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("before"),
            F.lit(True).alias("known"),
        ),
    )
    free = F.filter("_words", lambda w: ~F.exists("base", lambda s: (s["start"] < w["end"]) & (s["end"] > w["start"])))
    other = F.transform(
        free,
        lambda w: F.struct(
            w["start"].alias("start"), w["value"].alias("value"), w["before"].alias("before"), F.lit(False).alias("known")
        ),
    )
    words = occurrences(docs, "_words", DIGIT_WORD, F.lit(True)).select("doc_id", F.explode(F.concat(known, other)).alias("w"))
    value = F.regexp_replace("w.value", r"^[\"'(\[]+|[\"')\].,;:!?]+$", "")
    context = F.regexp_extract("w.before", r"(?:^|\s)(\S+\s+\S+)\s+$", 1)
    start = F.col("w.start") + F.instr("w.value", value) - 1
    return words.select(
        "doc_id",
        start.alias("start"),
        (start + F.length(value)).alias("end"),
        value.alias("value"),
        F.when(context != "", _pattern_hash(F.split(context, r"\s+"))).alias("pattern"),
        (~context.rlike("[0-9]") & (context != "")).alias("plain"),
        F.col("w.known").alias("known"),
    ).where(F.length("value") >= LEAST_LENGTH)


def _pattern_hash(pair: Column) -> Column:
    return F.xxhash64(F.lower(F.get(pair, F.lit(0))), F.lower(F.get(pair, F.lit(1))))


def _places(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often the two words of each pattern stand anywhere in the corpus."""
    words = docs.select(F.split(F.lower("text"), r"\s+").alias("w")).withColumn("later", F.slice("w", 2, F.size("w")))
    pairs = words.select(F.explode(F.zip_with("w", "later", lambda a, b: F.xxhash64(a, b))).alias("pattern"))
    return pairs.join(patterns, "pattern", "left_semi").groupBy("pattern").agg(F.count("*").alias("places"))


def _trust(pairs: DataFrame, totals: DataFrame, places: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Trusted patterns (``pattern``) and the identifiers they make known (``value``).

    ``pairs`` counts each pattern with each value, ``totals`` the places of each value behind plain
    patterns and ``places`` those of each pattern. Every pass writes only the identifiers that are new. More of them never
    make a pattern less trusted, nor more patterns an identifier, so the passes end when one adds none.
    """
    spark = pairs.sparkSession
    pairs = pairs.join(places, "pattern")
    found, parts = spark.createDataFrame([], "value string"), []
    while True:
        marked = pairs.join(found.withColumn("_found", F.lit(True)), "value", "left")
        hits = marked.withColumn("hits", F.when(F.col("_found"), F.col("n")).otherwise(F.col("by_form"))).where("hits > 0")
        known = hits.groupBy("pattern", "places").agg(F.count("*").alias("seeds"), F.sum("hits").alias("hits"))
        trusted = known.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("hits") >= LEAST_SHARE * F.col("places"))).select("pattern")
        behind = pairs.join(trusted, "pattern", "left_semi").groupBy("value").agg(F.sum("n").alias("behind"), F.sum("plain").alias("plain"))
        elsewhere = F.col("total") - F.col("plain") + F.when(F.col("value").rlike("^[0-9]+$"), 1).otherwise(0)
        sure = behind.join(totals, "value").where(F.col("behind") >= elsewhere).select("value")
        parts.append(f"{folder}/found-{len(parts)}")
        sure.join(found, "value", "left_anti").write.parquet(parts[-1])
        if spark.read.parquet(parts[-1]).isEmpty():
            return trusted, found
        found = spark.read.parquet(*parts)


def _known_values(read: DataFrame, candidates: DataFrame, folder: str) -> DataFrame:
    """Identifiers known by form or behind trusted patterns: ``value``.

    The places of a pattern that digit-bearing words follow are never more than all its places, so a
    first run over those finds every pattern that can be trusted. Their words are then counted, first
    in the texts that can hold an e-mail address or a phone number: a pattern that stands there too
    often already cannot be trusted. All places in the corpus are counted for the rest.
    """
    spark = read.sparkSession
    counts = [F.count("*").alias("n"), F.count_if("known").alias("by_form"), F.count_if("plain").alias("plain")]
    candidates.groupBy("pattern", "value").agg(*counts).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    totals = pairs.groupBy("value").agg(F.sum("plain").alias("total"))
    pairs, by_form = pairs.where("pattern is not null"), pairs.where("by_form > 0").select("value")
    seen = pairs.groupBy("pattern").agg(F.sum("n").alias("places"))
    possible, _ = _trust(pairs, totals, seen, f"{folder}/possible")
    most = save_beside(seen.join(possible, "pattern").select("pattern", (F.col("places") / LEAST_SHARE).alias("most")), f"{folder}/most")
    likely = read.where(F.col("text").contains(NEEDS["email"]) | F.col("text").contains(NEEDS["phone"]))
    often = _places(likely, most).join(most, "pattern").where("places > most").select("pattern")
    rest = save_beside(most.join(often, "pattern", "left_anti").select("pattern"), f"{folder}/patterns")
    _places(read, rest).write.parquet(f"{folder}/places")
    _, found = _trust(pairs, totals, spark.read.parquet(f"{folder}/places"), f"{folder}/sure")
    return by_form.union(found).distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``spans`` (structs of ``start``, ``turn``, ``end``, ``kind``) to each row."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "personal-data")
    read = docs.withColumn("text", F.coalesce("text", F.lit("")))
    _candidates(known_by_form(read)).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    values = _known_values(read, candidates, folder)
    span = F.struct("start", F.lit(KINDS.index(DISCOVERED)).alias("turn"), "end", F.lit(DISCOVERED).alias("kind"))
    discovered = (
        candidates.where(~F.col("known"))
        .join(values, "value", "left_semi")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_set(span).alias("_more"))
    )
    discovered = save_beside(discovered, f"{folder}/discovered")
    based = known_by_form(read).join(discovered, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    spans = F.when(F.col("_more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "_more")))
    return based.withColumn("spans", spans).drop("_id", "_more")


def describe(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlaps go as one."""

    def step(done: Column, s: Column) -> Column:
        between = F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"])
        longer = F.concat(done["out"], between, F.lit("<"), s["kind"], F.lit(">"))
        out = F.when(s["start"] >= done["at"], longer).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(spans, begin, step, rest))
