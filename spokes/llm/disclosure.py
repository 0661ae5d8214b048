"""Personal data and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern
and validity.  They are the protected entities.  A term can reveal one too, say a
nickname that only ever stands beside one address.  How strongly it does is estimated
from the whole corpus: the information that the term carries about the entity, their
pointwise mutual information, as a share of all the information in the entity.  Terms
over ``DISCLOSURE`` are masked in every document that has the entity near them.

Copies of a passage are one piece of evidence: co-occurrences are counted over
different surroundings, and ``MIN_CONTEXTS`` of them are needed.

Null and empty texts have no spans.  Repeated rows get equal spans.  Positions are in
code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.storage import prepare, stored

# A run of characters is entered at its start only (or where the last match ended), so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
SPACE = r"[ \t-\r]"
#: Characters of text on each side of an entity whose whole words are its surroundings.
REACH = 60
MIN_CONTEXTS = 3
DISCLOSURE = 0.8


def located(text: Column, pattern: Column) -> Column:
    """``start, end, value`` of all leftmost matches: what lies between them gives their places."""
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    kind = "array<struct<start:int,end:int,value:string>>"

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
        return F.struct(end.alias("at"), F.concat(done["found"], found).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("value")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")), add)["found"]


def luhn(value: Column) -> Column:
    """14 to 19 digits whose check sum is right."""
    digits = F.reverse(F.regexp_replace(value, "[ -]", ""))
    single = F.split(F.when(F.length(digits) <= 19, digits), "")
    doubled = F.transform(
        single, lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
    )
    return F.coalesce(F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0, F.lit(False))


def digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda x: F.coalesce(x.try_cast("int") <= 255, F.lit(False))),
    "card": luhn,
    "phone": lambda v: digit_count(v).between(10, 15),
}
#: What a text must contain for a match at all.
HINT = {"email": "@", "ip": ".", "card": None, "phone": "+"}


def matches_of(text: Column, kind: str) -> Column:
    """The valid matches of one kind."""
    number, valid, hint = KINDS.index(kind), VALID[kind], HINT[kind]
    has = text.rlike(PATTERNS[kind])
    found = F.filter(located(text, F.lit(PATTERNS[kind])), lambda m: valid(m["value"]))
    rows = F.transform(found, lambda m: as_span(m, number))
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return F.when(F.contains(text, F.lit(hint)) & has if hint else has, rows).otherwise(nothing)


def as_span(match: Column, kind: int) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(kind).alias("kind"), match["end"].alias("end"), match["value"].alias("value"))


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def entities(text: Column) -> Column:
    """All valid matches as ``start, kind, end, value``, sorted; ``kind`` is a place in ``KINDS``."""
    every = [matches_of(text, kind) for kind in PATTERNS]
    return F.array_sort(F.concat(*every))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``row_key, terms``: for documents of ``found``, terms near an entity that reveal it."""
    span = F.col("span")
    left = F.substring(F.col("text"), F.greatest(span["start"] - REACH, F.lit(0)) + 1, F.least(span["start"], F.lit(REACH)))
    right = F.substring(F.col("text"), span["end"] + 1, F.lit(REACH))
    near = (
        found.where(F.size("spans") > 0)
        .select("row_key", "text", F.explode("spans").alias("span"))
        .select("row_key", F.lower(span["value"]).alias("entity"), left.alias("left"), right.alias("right"))
        # The outermost words may be cut off.
        .select("row_key", "entity", F.xxhash64("left", "right").alias("context"), F.concat(
            F.slice(words_of("left"), 2, REACH), F.reverse(F.slice(F.reverse(words_of("right")), 2, REACH))).alias("terms"))
        .select("row_key", "entity", "context", F.explode(F.array_distinct(F.transform("terms", F.lower))).alias("term"))
        .where(F.col("term").rlike("^[^0-9@]{3,}$"))
    )
    near = stored(near, "surroundings")
    together = near.groupBy("entity", "term").agg(F.countDistinct("context").alias("both")).where(F.col("both") >= MIN_CONTEXTS)
    alone = near.groupBy("entity").agg(F.countDistinct("context").alias("contexts"))
    uses = stored(docs.select(F.explode(words_of("text")).alias("term")).groupBy(F.lower("term").alias("term")).agg(F.count("*").alias("uses")), "term-uses")
    total = uses.agg(F.coalesce(F.sum("uses"), F.lit(1)).alias("total"))
    # Both are taken over stretches of text as long as the surroundings of one entity.
    about = F.log(F.col("both") / F.col("contexts") * F.col("total") / F.col("uses"))
    entity_information = F.log(F.col("total") / F.col("contexts"))
    strong = (
        together.join(alone, "entity").join(uses, "term").join(F.broadcast(total))
        .where(about >= DISCLOSURE * entity_information)
        .select("entity", "term")
    )
    return near.join(strong, ["entity", "term"]).groupBy("row_key").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal(docs: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` per row of ``docs``; spans as from :func:`entities`, revealing terms included."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = docs.withColumn("spans", entities(F.col("text")))
    terms = revealing_terms(found, docs)
    quoted = F.array_join(F.transform("terms", lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))), "|")
    pattern = F.concat(F.lit(r"(?iu)(?<![^ \t-\r])(?:"), quoted, F.lit(r")(?![^ \t-\r])"))
    known = KINDS.index("term")
    extra = F.transform(located(F.col("text"), F.col("pattern")), lambda m: as_span(m, known))
    return found.join(terms.select("row_key", pattern.alias("pattern")), "row_key", "left").select(
        "doc_id", "text", F.when(F.col("pattern").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", extra))).alias("spans")
    )


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        more = F.when(span["start"] >= done["at"], F.concat(gap, F.element_at(names, span["kind"] + 1))).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], more).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.char_length(text))))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document of the folder."""
    prepare(spark)
    found = find_personal(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [count_kind(F.col("spans"), k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
