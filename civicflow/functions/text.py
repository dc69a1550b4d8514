"""Text normalisation. White space is any Unicode white space (tabs, no-break
spaces, ...), which Spark's `trim` alone would keep."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points of the Unicode White_Space characters: tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
_INNER_SPACE = r"(?U)\s+"


def empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def strip_text(c: Column) -> Column:
    """Strip leading and trailing white space; empty text becomes NULL.

    `btrim` with the white-space set scans only the ends of the text, so long
    free text costs no regular-expression pass.
    """
    return empty_to_null(F.btrim(c, F.lit(WHITE_SPACE)))


def collapse_upper(c: Column) -> Column:
    """Strip, collapse inner white-space runs to one blank, upper-case; empty becomes NULL."""
    stripped = F.btrim(c, F.lit(WHITE_SPACE))
    return empty_to_null(F.upper(F.regexp_replace(stripped, _INNER_SPACE, " ")))
