"""Text rules: the cleaner's strip and the data-quality checks' blank test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a value when text is normalised: every Unicode
# white-space character (tab, line feed, vertical tab, form feed, carriage return, space, next
# line, no-break space, ogham space mark, the en quad to hair space range U+2000-U+200A, line
# separator, paragraph separator, narrow no-break space, medium mathematical space, ideographic
# space) plus the information separators U+001C to U+001F. Zero-width characters are kept.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(col: Column) -> Column:
    """NULL becomes '' and white space (as in ``WHITESPACE``) is removed from both ends."""
    return F.btrim(F.coalesce(col.cast("string"), F.lit("")), F.lit(WHITESPACE))


def is_missing(col: Column) -> Column:
    """True when a value is NULL or only spaces (U+0020); a tab is not missing."""
    return col.isNull() | (F.trim(col) == "")
