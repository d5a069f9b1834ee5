"""Charset detection and decoding for response bodies, as hosts often declare the wrong charset."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches Latin-1 text whose first non-ASCII characters look like the start of a UTF-8 sequence.
MOJIBAKE_PATTERN = r"\A[\x00-\x7f]*+[\xc2-\xf4][\x80-\xbf][\x00-\xff]*+\z"


def is_utf8(payload: Column) -> Column:
    """Return whether the entire payload is valid UTF-8."""
    return F.is_valid_utf8(payload.cast("string"))


def detect_body_charset(payload: Column) -> Column:
    """Return the charset that :func:`decode_body` uses: ``utf-8`` or ``latin-1``."""
    return F.when(is_utf8(payload), "utf-8").when(payload.isNotNull(), "latin-1")


def decode_body(payload: Column) -> Column:
    """Decode as UTF-8 and strip the byte order mark, falling back to Latin-1 for invalid UTF-8."""
    text = payload.cast("string")
    stripped = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.when(is_utf8(payload), stripped).otherwise(F.decode(payload, "ISO-8859-1"))


def ungarble(text: Column) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Latin-1. Return null for any other text."""
    mojibake = F.when(text.rlike(MOJIBAKE_PATTERN), text)
    return F.try_validate_utf8(F.encode(mojibake, "ISO-8859-1").cast("string"))
