"""Station-status feed documents and queue messages, decoded with Spark's variant type.

Parsing into a variant keeps the difference between an absent key and an
explicit null, and the JSON type of every value, which a fixed-schema JSON
reader loses.  Everything runs as native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.schemas import STATUS_FIELDS

INT_FIELDS = {"is_installed", "is_renting", "is_returning"}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
FEED_STATION_COLUMNS = ["doc_id", "fetched_at", "last_updated"] + STATUS_FIELDS

# Rejection reasons of a status message, in the order they are tested.
REASONS = ("not_json", "not_object", "missing_station_id", "missing_last_reported", "bad_value")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def whole_json(c: str) -> Column:
    """The JSON value that a text consists of, as a variant; NULL if it isn't one value and nothing else.

    Spark's parser ignores what follows a value, so the text is read as the first element of an array that
    ends with the text's digest.
    """
    ends = F.md5(c)
    both = F.try_parse_json(F.concat(F.lit("["), F.col(c), F.lit(',"'), ends, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == ends, F.try_variant_get(both, "$[0]", "variant"))


def with_json(df: DataFrame, c: str) -> DataFrame:
    """``df`` with the JSON value of text ``c`` as ``_v``.

    The explode of one element keeps the optimizer from writing the parser into every later use of the value.
    """
    return df.select("*", F.explode(F.array(whole_json(c))).alias("_v"))


def strict_integer(v: Column, name: str) -> Column:
    """A field's value if it is a JSON integer (within int range for flag fields), else NULL."""
    f = _field(v, name)
    value = F.when(_kind(f) == "BIGINT", F.try_variant_get(f, "$", "bigint"))
    if name in INT_FIELDS:
        return F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))
    return value


def strict_string(v: Column, name: str) -> Column:
    f = _field(v, name)
    return F.when(_kind(f) == "STRING", F.try_variant_get(f, "$", "string"))


def feed_stations(docs: DataFrame) -> DataFrame:
    """One row per element of ``data.stations`` of every parseable document.

    A value that is absent, null or of the wrong JSON type is NULL; unknown
    keys are ignored; an entry listed twice gives two rows.
    """
    parsed = with_json(docs, "body")
    entries = parsed.select(
        "doc_id",
        "fetched_at",
        strict_integer(F.col("_v"), "last_updated").alias("last_updated"),
        F.posexplode(F.try_variant_get("_v", "$.data.stations", "array<variant>")).alias("entry_index", "_e"),
    )
    fields = [
        strict_string(F.col("_e"), c).alias(c) if c == "station_id" else strict_integer(F.col("_e"), c).alias(c)
        for c in STATUS_FIELDS
    ]
    return entries.select("doc_id", "fetched_at", "last_updated", "entry_index", *fields, F.col("_e").alias("entry"))


def lenient_integer(f: Column, kind: Column, as_int: bool) -> tuple[Column, Column]:
    """(value, bad) for a message field given its variant ``f`` and JSON ``kind``.

    Integers, integer strings, booleans (1 and 0) and numbers rounded half away
    from zero are accepted; anything else present and non-null is bad.
    """
    present = f.isNotNull() & (kind != "VOID")
    text = F.try_variant_get(f, "$", "string")
    numeric = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    value = (
        F.when(kind.isin("BIGINT", "STRING"), text.try_cast("bigint"))
        .when(kind == "BOOLEAN", (text == "true").cast("bigint"))
        .when(numeric, F.round(text.try_cast("decimal(38,9)"), 0).try_cast("bigint"))
    )
    if as_int:
        value = F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))
    return value, present & value.isNull()


def lenient_text(f: Column, kind: Column) -> tuple[Column, Column]:
    """(value, bad) for a text field: strings as they are, numbers and booleans as text."""
    present = f.isNotNull() & (kind != "VOID")
    scalar = ~(kind.startswith("ARRAY") | kind.startswith("OBJECT"))
    value = F.when(present & scalar, F.try_variant_get(f, "$", "string"))
    return value, present & value.isNull()


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every delivery with its ten typed fields, ``valid`` and the first failing ``reason``.

    A delivery is valid when ``data`` parses as a JSON object holding the keys
    station_id and last_reported (either may be null) and every present,
    non-null field converts to its type.  Verdicts depend only on ``data``.
    """
    parsed = with_json(messages, "data")
    # Each field's variant and JSON type are projected once, then converted.
    fields = parsed.select(
        "*",
        F.schema_of_variant("_v").alias("_kind"),
        *[_field(F.col("_v"), name).alias(f"_f_{name}") for name in STATUS_FIELDS],
    ).select("*", *[_kind(F.col(f"_f_{name}")).alias(f"_k_{name}") for name in STATUS_FIELDS])
    typed = {}
    bad = []
    for name in STATUS_FIELDS:
        f, kind = F.col(f"_f_{name}"), F.col(f"_k_{name}")
        value, is_bad = lenient_text(f, kind) if name == "station_id" else lenient_integer(f, kind, name in INT_FIELDS)
        typed[name] = value
        bad.append(F.coalesce(is_bad, F.lit(False)).alias(f"_b_{name}"))
    converted = fields.select(
        *messages.columns, "_v", "_kind", "_f_station_id", "_f_last_reported",
        *[typed[c].alias(c) for c in STATUS_FIELDS], *bad,
    )
    any_bad = F.greatest(*[F.col(f"_b_{name}") for name in STATUS_FIELDS])
    reason = (
        F.when(F.col("_v").isNull(), "not_json")
        .when(~F.col("_kind").startswith("OBJECT"), "not_object")
        .when(F.col("_f_station_id").isNull(), "missing_station_id")
        .when(F.col("_f_last_reported").isNull(), "missing_last_reported")
        .when(any_bad, "bad_value")
    )
    # Exploded like the JSON value, so that a filter by verdict doesn't repeat all of the above.
    judged = converted.select(*messages.columns, *STATUS_FIELDS, F.explode(F.array(reason)).alias("reason"))
    return judged.select(*messages.columns, *STATUS_FIELDS, F.col("reason").isNull().alias("valid"), "reason")
