"""Cleaning of labels, headers and free text."""

import unicodedata
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class body for Unicode whitespace and the separators U+001C-U+001F.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Regex character class body for the characters allowed in a cleaned label.
LABEL_CHARACTERS = r"\p{L}\p{N}_ .,%-"

# HTML special characters and their entities. The ampersand must come first.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def clean_text(text: Column) -> Column:
    """Normalize a label for storage and for use as a join key.

    Whitespace is collapsed, symbols other than ``_ . , % -`` are removed, and the result is trimmed
    and upper-cased. Accents are preserved, as are the spaces on both sides of a removed symbol.
    """
    collapsed = F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")
    cleaned = F.regexp_replace(collapsed, f"[^{LABEL_CHARACTERS}]+", "")
    # Fast path: most text needs neither replacement, and this check costs a quarter as much.
    is_clean = text.rlike(rf"\A[{LABEL_CHARACTERS}]*+\z") & ~text.contains("  ")
    return F.upper(F.trim(F.when(is_clean, text).otherwise(cleaned)))


def squeeze(text: Column) -> Column:
    """Trim ASCII whitespace and collapse consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def escape_html(text: Column) -> Column:
    """Escape HTML special characters."""
    for character, entity in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def strip_accents(text: Column) -> Column:
    """Decompose text (NFD) and remove non-spacing marks, returning ``struct<plain, n_removed>``.

    Spark has no Unicode normalization, so this uses Arrow's vectorized kernels.
    """

    @F.arrow_udf("plain string, n_removed int")
    def remove_marks(texts: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(texts, "NFD")
        plain = pc.replace_substring_regex(decomposed, r"\p{Mn}+", "")
        n_removed = pc.subtract(pc.utf8_length(decomposed), pc.utf8_length(plain))
        return pa.StructArray.from_arrays(
            [plain, n_removed.cast("int32")], ["plain", "n_removed"]
        )

    return remove_marks(text)


def strip_latin_accents(text: Column) -> Column:
    """Strip accents from the letters A to Z only, without leaving the JVM."""
    accented, bases = _accented_latin_letters()
    return F.regexp_replace(F.translate(text, accented, bases), r"\p{Mn}+", "")


@cache
def _accented_latin_letters() -> tuple[str, str]:
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0x80, 0x2200)
    }
    latin = {
        letter: base
        for letter, base in bases.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(latin), "".join(latin.values())


def skeleton(text: Column) -> Column:
    """Reduce a name to unaccented upper-case letters so that matching ignores footnote markers."""
    return F.regexp_replace(F.upper(strip_accents(text)["plain"]), r"\P{L}+", "")


def column_name(header: Column) -> Column:
    """Convert a header to upper snake case without accents or digits: ``% anual`` -> ``ANUAL``."""
    without_digits = F.regexp_replace(strip_accents(header)["plain"], r"\p{Nd}+", "")
    return F.upper(
        F.btrim(F.regexp_replace(without_digits, r"[^\p{L}\p{N}]+", "_"), F.lit("_"))
    )
