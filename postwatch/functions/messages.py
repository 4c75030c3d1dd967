"""Message payloads: decoding, post messages, envelopes and snapshots.

The live consumers exchange UTF-8 payloads in four shapes: a bare line, a
post (a JSON object, or a Python dict literal from older producers), an
envelope (a JSON array of tagged items) and a snapshot (a JSON array whose
items are JSON strings).  Everything here is a Spark built-in, so parsing
runs in the JVM in Arrow-free, codegen'd batches; no payload is evaluated
as code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch import schemas

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}

# Escapes of Python string literals rewritten to JSON: \xNN is U+00NN.  An
# escaped backslash before the x is left alone.
PY_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
PY_HEX_REPLACEMENT = r"$1\\u00$2"
# A \U escape (astral code point) has no JSON form; such values are corrupt.
PY_WIDE_ESCAPE = r"(?<!\\)(?:\\\\)*\\U"
# Python's None outside string literals becomes JSON null.  \G keeps every
# match aligned to the end of the previous one, so the scan never starts
# inside a string literal.
PY_NONE = (r"\G((?:[^'\"N]++|'[^'\\]*+(?:\\.[^'\\]*+)*+'"
           r"|\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\"|N(?!one\b))*+)None\b")
# A number outside string literals, found in the same way.
NUMBER = (r"\G((?:[^'\"\-0-9]++|'[^'\\]*+(?:\\.[^'\\]*+)*+'|\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\")*+)"
          r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![\w.+-])")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value="value") -> Column:
    """Message bytes as text; each invalid UTF-8 subpart becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value="value") -> Column:
    return F.is_valid_utf8(_col(value).cast("string"))


def is_json_array(text) -> Column:
    return F.regexp_like(_col(text), F.lit(r"^\s*\["))


def is_json_object(text) -> Column:
    return F.regexp_like(_col(text), F.lit(r"^\s*\{"))


def python_literal_to_json(text) -> Column:
    """Rewrite the parts of a Python dict literal that JSON lacks, and quote
    numbers, so that they keep their written form."""
    hexed = F.regexp_replace(_col(text), PY_HEX_ESCAPE, PY_HEX_REPLACEMENT)
    return F.regexp_replace(F.regexp_replace(hexed, PY_NONE, "$1null"), NUMBER, '$1"$2"')


def is_one_value(text, options: dict[str, str]) -> Column:
    """Whether ``text`` is one JSON value with nothing after it.

    The parser stops after the first value.  In a list with a mark behind
    it, whatever else the text holds breaks or lengthens the list.
    """
    held = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',"end"]')), "array<string>", options)
    return F.coalesce((F.size(held) == 2) & (F.get(held, F.lit(1)) == "end"), F.lit(False))


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_post(text) -> Column:
    """Parse a post message into the five string fields plus ``corrupt``.

    JSON objects and Python dict literals (single or double quotes, None,
    \\xNN escapes) parse; numbers keep their written form as strings.  Junk,
    empty values, non-objects and \\U escapes are corrupt, with every field
    null.
    """
    t = _col(text)
    json = python_literal_to_json(t)
    parsed = F.from_json(json, _with_corrupt(schemas.POST_MESSAGE), JSON_OPTIONS)
    ok = (t.isNotNull() & is_json_object(t) & ~F.regexp_like(t, F.lit(PY_WIDE_ESCAPE))
          & parsed.isNotNull() & parsed[CORRUPT].isNull() & is_one_value(json, JSON_OPTIONS))
    ok = F.coalesce(ok, F.lit(False))
    fields = [F.when(ok, parsed[f.name]).alias(f.name) for f in schemas.POST_MESSAGE.fields]
    return F.struct(*fields, (~ok).alias("corrupt"))


def encode_post(title="title", text="text", url="url", upvotes="upvotes",
                comments="comments") -> Column:
    """A post as a JSON object: three strings (or null) and two integers."""
    return F.to_json(F.struct(_col(title).alias("title"), _col(text).alias("text"),
                              _col(url).alias("url"), _col(upvotes).cast("long").alias("upvotes"),
                              _col(comments).cast("long").alias("comments")),
                     {"ignoreNullFields": "false"})


def cast_count(text) -> Column:
    """A count sent as text, as a 64-bit integer.

    The trimmed text must be an optional sign and ASCII digits that fit in
    64 bits; anything else ('12.7', 'n/a', '', overflow, null) is null.
    """
    trimmed = F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")
    return F.when(F.regexp_like(trimmed, F.lit(r"^[+-]?[0-9]+$")), trimmed.try_cast("long"))


# Envelopes and snapshots are strict JSON written by Spark or json.dumps.
STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def envelope_items(text, item_schema: T.DataType) -> Column:
    """The items of a JSON array envelope; null when the value is no array.

    Where objects are expected, any other item is null.  One such item makes
    Spark give up the array, so then the items are parsed one by one.
    """
    t = _col(text)
    items = F.from_json(t, T.ArrayType(item_schema), STRICT_JSON)
    if isinstance(item_schema, T.StructType):
        single = F.transform(F.from_json(t, "array<variant>"), lambda v: F.when(
            F.schema_of_variant(v).startswith("OBJECT"), F.from_json(F.to_json(v), item_schema, STRICT_JSON)))
        items = F.coalesce(items, single)
    return F.when(is_json_array(t) & is_one_value(t, STRICT_JSON), items)


def unpack_envelopes(df: DataFrame, item_schema: T.StructType, text="text",
                     keep=("topic", "partition", "offset")) -> DataFrame:
    """One row per envelope element with its 0-based ``pos``.

    ``[]`` and values that are not JSON arrays give no rows; repeated
    elements stay; an element that is no object has null fields.
    """
    items = envelope_items(text, item_schema)
    return (df.select(*keep, F.posexplode(items).alias("pos", "item"))
              .select(*keep, "pos", "item.*"))


def unpack_snapshots(df: DataFrame, text="text",
                     keep=("topic", "partition", "offset")) -> DataFrame:
    """Decode doubly encoded snapshots: a JSON array of JSON-object strings.

    One row per item that parses, with ``entity``, ``domain``, ``n``,
    ``upvotes`` and ``comments``; a key that is missing gives null.
    """
    items = envelope_items(text, T.StringType())
    exploded = df.select(*keep, F.posexplode(items).alias("pos", "raw"))
    obj = F.from_json(F.col("raw"), _with_corrupt(schemas.SNAPSHOT_ITEM), STRICT_JSON)
    parsed = exploded.select(*keep, "pos", F.col("raw"), obj.alias("o"))
    good = parsed.where(F.col("raw").isNotNull() & is_json_object(F.col("raw"))
                        & F.col("o").isNotNull() & F.col(f"o.{CORRUPT}").isNull()
                        & is_one_value("raw", STRICT_JSON))
    return good.select(
        *keep, "pos",
        F.col("o.ID").alias("entity"),
        F.col("o.domain").alias("domain"),
        cast_count(F.col("o.count")).alias("n"),
        cast_count(F.col("o").getField("sum(upvotes)")).alias("upvotes"),
        cast_count(F.col("o").getField("sum(comments)")).alias("comments"),
    )
