"""DuckDB SQL fragments shared by the cross-check SQL of the jobs.

The cross-check SQL restates what a job returns in plain SQL over the same tables, so tests can
compare the Spark plan with an independent engine. DuckDB has no lenient UTF-8 decoder, so
:func:`utf8_text` rebuilds one on the hex text of the bytes: well-formed sequences are kept, and
each maximal ill-formed subpart becomes U+FFFD, as the Unicode standard recommends and Spark's
``make_valid_utf8`` does.
"""

from __future__ import annotations

_C = "[89AB][0-9A-F]"
# Well-formed UTF-8 sequences, as hex.
_VALID = "|".join([
    "[0-7][0-9A-F]",
    f"C[2-9A-F]{_C}", f"D[0-9A-F]{_C}",
    f"E0[AB][0-9A-F]{_C}", f"E[1-9A-CEF]{_C}{_C}", f"ED[89][0-9A-F]{_C}",
    f"F0[9AB][0-9A-F]{_C}{_C}", f"F[1-3]{_C}{_C}{_C}", f"F48[0-9A-F]{_C}{_C}",
])
# Maximal ill-formed subparts: a cut-off multi-byte sequence counts once, any other byte alone.
_INVALID = "|".join([
    "E0[AB][0-9A-F]", f"E[1-9A-CEF]{_C}", "ED[89][0-9A-F]",
    f"F0[9AB][0-9A-F](?:{_C})?", f"F[1-3]{_C}(?:{_C})?", f"F48[0-9A-F](?:{_C})?",
    "[0-9A-F]{2}",
])


def utf8_text(blob: str) -> str:
    """SQL for the UTF-8 text of a BLOB expression, ill-formed parts as U+FFFD."""
    marked = f"regexp_replace(hex({blob}), '({_VALID})|({_INVALID})', 'V\\1W\\2', 'g')"
    fixed = f"regexp_replace({marked}, 'VW[0-9A-F]*', 'EFBFBD', 'g')"
    return f"CASE WHEN {blob} IS NULL THEN NULL ELSE decode(unhex(replace(replace({fixed}, 'V', ''), 'W', ''))) END"


# Unicode word characters: letters, marks, decimal digits, letter numbers, connector punctuation
# and the two join controls.
WORD_CLASS = r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+"


def words(text: str) -> str:
    """SQL for the list of lower-cased words of a text expression."""
    return f"regexp_extract_all(lower({text}), '{WORD_CLASS}')"


def be_long(blob: str) -> str:
    """SQL for an 8-byte big-endian signed integer, null for other lengths."""
    u = f"CAST(CAST(('0x' || hex({blob})) AS UBIGINT) AS HUGEINT)"
    return (
        f"CASE WHEN octet_length({blob}) = 8 THEN CAST(CASE WHEN {u} >= 9223372036854775808 "
        f"THEN {u} - 18446744073709551616 ELSE {u} END AS BIGINT) END"
    )


def distinct_records(table: str, topic: str | None = None) -> str:
    """SQL for the distinct records of a topic export."""
    where = f" WHERE topic = '{topic}'" if topic else ""
    return f"(SELECT DISTINCT * FROM {table}{where})"


_JSON_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_INT_TEXT = "'^[ \\t\\r\\n]*[+-]?[0-9]+[ \\t\\r\\n]*$'"


def json_text(j: str, path: str) -> str:
    """SQL for a text field: strings as decoded, numbers as their text, else null."""
    t = f"json_type({j}, '{path}')"
    return f"CASE WHEN {t} = 'VARCHAR' OR {t} IN {_JSON_NUMBER} THEN json_extract_string({j}, '{path}') END"


def json_int(j: str, path: str) -> str:
    """SQL for an integer field that may arrive as integer text."""
    t = f"json_type({j}, '{path}')"
    s = f"json_extract_string({j}, '{path}')"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
        f"WHEN {t} = 'VARCHAR' AND regexp_matches({s}, {_INT_TEXT}) "
        f"THEN TRY_CAST(regexp_replace({s}, '[ \\t\\r\\n]', '', 'g') AS BIGINT) END"
    )


def json_field_ok(j: str, path: str, how: str) -> str:
    t = f"coalesce(json_type({j}, '{path}'), 'NULL')"
    if how == "text":
        return f"({t} IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))"
    return f"({t} = 'NULL' OR {json_int(j, path)} IS NOT NULL)"


def json_object_ok(j: str, fields: dict[str, str], strict: bool = True) -> str:
    """SQL that is true when text ``j`` is a JSON object meeting the field rules."""
    names = ", ".join(f"'{n}'" for n in fields)
    conds = [f"json_valid({j})", f"json_type({j}) = 'OBJECT'"]
    if strict:
        conds.append(f"len(list_filter(json_keys({j}), lambda k: k NOT IN ({names}))) = 0")
    conds += [json_field_ok(j, f"$.{n}", how) for n, how in fields.items()]
    return _nest(conds)


def _nest(conds: list[str]) -> str:
    expr = "true"
    for c in reversed(conds):
        expr = f"CASE WHEN {c} THEN {expr} ELSE false END"
    return expr


def decoded(table: str, fields: dict[str, str]) -> str:
    """SQL for the distinct records of a payload topic with decoded fields and ``valid``."""
    cols = []
    for n, how in fields.items():
        val = json_text("j", f"$.{n}") if how == "text" else json_int("j", f"$.{n}")
        cols.append(f"CASE WHEN ok THEN {val} END AS \"{n}\"")
    return f"""(SELECT *, {', '.join(cols)}, CASE WHEN value IS NULL THEN NULL ELSE ok END AS valid
  FROM (SELECT *, CASE WHEN j IS NULL THEN false ELSE {json_object_ok('j', fields)} END AS ok
        FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS j
              FROM (SELECT DISTINCT * FROM {table}))))"""
