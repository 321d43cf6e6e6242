"""Wire codecs as column expressions: UTF-8 text and 8-byte big-endian integers.

Topic payloads travel as bytes. These helpers turn binary columns into typed columns and
back without leaving the JVM, so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8; each ill-formed sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null for null."""
    return F.is_valid_utf8(_col(c).cast("string"))


def utf8_bytes(c: Column | str) -> Column:
    """Text encoded as UTF-8 bytes."""
    return _col(c).cast("binary")


def be_long(c: Column | str) -> Column:
    """An 8-byte big-endian two's-complement integer; null for any other length."""
    b = _col(c)
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("long"))


def long_be(c: Column | str) -> Column:
    """A 64-bit integer as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(_col(c).cast("long")), 16, "0"))


def decimal_text_bytes(c: Column | str) -> Column:
    """An integer written as decimal ASCII text, as bytes."""
    return _col(c).cast("string").cast("binary")


def byte_length(c: Column | str) -> Column:
    """Length in bytes, a null counting as 0."""
    return F.coalesce(F.octet_length(_col(c)), F.lit(0)).cast("long")
