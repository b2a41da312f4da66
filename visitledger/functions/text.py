"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: every character for which Python's str.isspace() is
# true (ASCII controls 09-0D and 1C-1F, space, NEL, no-break space, Ogham
# space mark, the en quad..hair space block, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def normal_form(c: str | Column) -> Column:
    """Stripped and lower-cased text, the matching form of mapping keys."""
    return F.lower(strip(c))


def is_blank(c: str | Column) -> Column:
    """True when the text is null or only white space."""
    c = col_of(c)
    return c.isNull() | (strip(c) == "")


def label_null(c: str | Column, label: str = "N/A") -> Column:
    """Show a null text as a label, as reports do for missing keys."""
    return F.coalesce(col_of(c), F.lit(label))
