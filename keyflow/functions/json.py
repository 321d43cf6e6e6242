"""Strict JSON payload decoding and encoding as column expressions.

Payloads are parsed once into Spark's ``VARIANT`` type; field types are then read from the variant
(``schema_of_variant``) so a decoder can tell a string from a number, a null from a missing field,
and reject unknown fields. Spark's ``from_json`` cannot make those distinctions: it turns numbers
into text for string fields, silently nulls quoted numbers for integer fields and ignores extra
fields.

Field kinds accepted by :func:`decode_columns`:

* ``"text"``: a JSON string (taken as decoded) or number (taken as its text); null or missing give
  null.
* ``"int"``: a JSON integer, or a string holding an optionally signed decimal integer with
  surrounding white space ignored; null or missing give null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names of JSON integers and of other JSON numbers.
INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# An optionally signed decimal integer between ASCII white space.
INTEGER_TEXT = r"^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$"
# What lies between two numbers of a JSON text, strings included, and the second number.
NUMBERS = r'''(?s)\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'''
# The schema a worker with embedded schemas writes for a plain string value.
STRING_SCHEMA = {"type": "string", "optional": False}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str) -> Column:
    """JSON text to a variant; null when the text is not exactly one JSON value.

    The parser stops after the first value and ignores what follows. So the text is parsed as the
    first element of an array whose second is a hash of the text: text after the value breaks the
    array, or puts something else in the second place.
    """
    t = _col(text)
    seal = F.xxhash64(t)
    sealed = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), seal.cast("string"), F.lit("]")))
    whole = F.filter(F.array(sealed), lambda v: F.try_variant_get(v, "$[1]", "bigint") == seal)
    return F.variant_get(F.get(whole, 0), "$[0]", "variant")


def kind(v: Column, path: str) -> Column:
    """Variant type name at ``path``: 'STRING', 'BIGINT', 'VOID' for JSON null, null when absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_integer_kind(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS)


def is_number_kind(k: Column) -> Column:
    return is_integer_kind(k) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def object_keys(v: Column) -> Column:
    """Top-level field names of a JSON object; null when the value is not an object."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def number_text(text: Column, path: str) -> Column:
    """The number at ``path`` as the JSON text has it.

    The parser rewrites numbers such as 1.50 and 1e3, so all numbers are put in quotes before it reads
    the text again. Use it behind a condition: few fields that hold text arrive as numbers.
    """
    return F.try_variant_get(parse(F.regexp_replace(text, NUMBERS, '$1"$2"')), path, "string")


def text_at(v: Column, path: str, text: Column | None = None) -> tuple[Column, Column]:
    """(value, ok) for a text field: strings as decoded, numbers as the JSON ``text`` has them."""
    k = kind(v, path)
    value = F.when(k == "STRING", F.try_variant_get(v, path, "string")).when(
        is_number_kind(k), F.try_variant_get(v, path, "string") if text is None else number_text(text, path)
    )
    return value, k.isNull() | (k == "VOID") | (k == "STRING") | is_number_kind(k)


def int_at(v: Column, path: str) -> tuple[Column, Column]:
    """(value, ok) for an integer field that may also arrive as integer text."""
    k = kind(v, path)
    as_text = F.try_variant_get(v, path, "string")
    text_ok = (k == "STRING") & as_text.rlike(INTEGER_TEXT)
    value = (
        F.when(is_integer_kind(k), F.try_variant_get(v, path, "bigint"))
        .when(text_ok, F.regexp_replace(as_text, r"[ \t\r\n]", "").try_cast("bigint"))
    )
    ok = k.isNull() | (k == "VOID") | (value.isNotNull() & (is_integer_kind(k) | text_ok))
    return value, ok


def string_at(v: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string, else null."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


_READERS = {"text": text_at, "int": int_at}


def object_ok(v: Column, fields: Mapping[str, str], strict: bool = True) -> Column:
    """True when variant ``v`` is an object meeting the field rules of :func:`decode_columns`."""
    keys = object_keys(v)
    ok = v.isNotNull() & keys.isNotNull()
    if strict:
        allowed = F.array(*[F.lit(n) for n in fields])
        ok = ok & (F.size(F.array_except(keys, allowed)) == 0)
    for name, how in fields.items():
        ok = ok & _READERS[how](v, f"$.{name}")[1]
    return F.coalesce(ok, F.lit(False))


def object_fields(v: Column, fields: Mapping[str, str]) -> list[Column]:
    """The decoded ``fields`` of variant ``v``, named as the fields."""
    return [_READERS[how](v, f"$.{name}")[0].alias(name) for name, how in fields.items()]


def encode_object(*cols: Column | str) -> Column:
    """Columns as one JSON object, null fields written as ``null``."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def wrap_envelope(payload: Column | str) -> Column:
    """A string value wrapped as ``{"schema": {...}, "payload": value}``."""
    schema = F.struct(
        F.lit(STRING_SCHEMA["type"]).alias("type"),
        F.lit(STRING_SCHEMA["optional"]).alias("optional"),
    )
    return F.to_json(
        F.struct(schema.alias("schema"), _col(payload).alias("payload")),
        {"ignoreNullFields": "false"},
    )


def unwrap_envelope(text: Column | str) -> Column:
    """Struct (line, valid) of a schema-and-payload envelope.

    Valid when the text is a JSON object with exactly the fields ``schema`` and ``payload`` and
    the payload is a string or null. A null input gives a null line and flag.
    """
    t = _col(text)
    v = parse(t)
    keys = object_keys(v)
    k = kind(v, "$.payload")
    ok = (
        v.isNotNull()
        & (F.size(keys) == 2)
        & F.array_contains(keys, "schema")
        & F.array_contains(keys, "payload")
        & k.isin("STRING", "VOID")
    )
    ok = F.coalesce(ok, F.lit(False))
    line = F.when(ok & (k == "STRING"), F.try_variant_get(v, "$.payload", "string"))
    return F.struct(line.alias("line"), F.when(t.isNotNull(), ok).alias("valid"))


def decode_columns(
    df: DataFrame,
    text: Column,
    fields: Mapping[str, str],
    strict: bool = True,
    valid: str = "valid",
) -> DataFrame:
    """Add the decoded ``fields`` and a ``valid`` flag to ``df``, parsing ``text`` once.

    The value is valid when it parses as a JSON object, every listed field present has an accepted
    kind, and (with ``strict``) no other field exists. Invalid values give null fields. A null text
    gives null fields and a null flag, since a missing payload is not a decoding error.

    The work is staged: the text is parsed into one variant
    column, field types are read from it into columns, and only then are values and the verdict
    built, so no parse or type lookup is repeated inside one expression. The optimizer keeps the
    stages apart because the parse is not cheap to duplicate.
    """
    base = list(df.columns)
    v = F.col("_jv")
    staged = df.select("*", text.isNotNull().alias("_jpresent"), parse(text).alias("_jv"))
    kinds = [kind(v, f"$.{n}").alias(f"_jk_{n}") for n in fields]
    raw = [F.try_variant_get(v, f"$.{n}", "string").alias(f"_js_{n}") for n in fields]
    staged = staged.select("*", object_keys(v).alias("_jkeys"), *kinds, *raw)
    ok = v.isNotNull() & F.col("_jkeys").isNotNull()
    if strict:
        allowed = F.array(*[F.lit(n) for n in fields])
        ok = ok & (F.size(F.array_except(F.col("_jkeys"), allowed)) == 0)
    values = []
    for n, how in fields.items():
        k, s_ = F.col(f"_jk_{n}"), F.col(f"_js_{n}")
        if how == "text":
            scalar = (k == "STRING") | is_number_kind(k)
            ok = ok & (k.isNull() | (k == "VOID") | scalar)
            values.append((n, F.when(is_number_kind(k), number_text(text, f"$.{n}")).when(scalar, s_)))
        else:
            text_ok = (k == "STRING") & s_.rlike(INTEGER_TEXT)
            value = (
                F.when(is_integer_kind(k), F.try_variant_get(v, f"$.{n}", "bigint"))
                .when(text_ok, F.regexp_replace(s_, r"[ \t\r\n]", "").try_cast("bigint"))
            )
            values.append((n, value))
            ok = ok & (k.isNull() | (k == "VOID") | (value.isNotNull() & (is_integer_kind(k) | text_ok)))
    staged = staged.select(
        "*", *[val.alias(f"_jval_{n}") for n, val in values], F.coalesce(ok, F.lit(False)).alias("_jok")
    )
    ok_c = F.col("_jok")
    out = staged.select(
        *base,
        *[F.when(ok_c, F.col(f"_jval_{n}")).alias(n) for n in fields],
        F.when(F.col("_jpresent"), ok_c).alias(valid),
    )
    return settled(out)


def settled(df: DataFrame) -> DataFrame:
    """The same rows, re-emitted by a generator so later filters stay above this point.

    Catalyst pushes a filter on a derived column down through projections by inlining the
    column's expression. For a decoded payload that inlines the whole decode, with one JSON parse
    per field it reads, below the de-duplication. A filter cannot move below a generator, so
    emitting each row once through ``inline`` keeps every later filter on finished columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
