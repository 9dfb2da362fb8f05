"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, line
# tabulation, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad .. hair space (U+2000-U+200A), line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.  Ids are stripped of these at both ends, as Python's
# ``str.strip()`` does; Spark's one-argument ``trim`` only removes U+0020.
UNICODE_BLANKS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_blanks(col: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept.

    A blank-only value becomes the empty string, null stays null.  This is the
    built-in ``trim(BOTH chars FROM x)``, so it stays inside generated code.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(UNICODE_BLANKS))


def first_chars(col: str | Column, n: int) -> Column:
    """First ``n`` characters (not bytes) of a string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)


def blank_missing(df: DataFrame) -> DataFrame:
    """All columns as text with '' for null, for showing a table; stored tables keep their nulls."""
    return df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in df.columns])
