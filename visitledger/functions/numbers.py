"""Number column expressions for the two cleaning profiles.

Text is validated by an anchored pattern before ``try_cast``, so locale
forms, words, ``NaN`` and ``inf`` never reach the cast and nothing fails
under ANSI mode. Casting to a decimal rounds half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitledger.functions.text import col_of, strip
from visitledger.schema import WORK_DECIMAL

# Plain decimal: optional sign, digits and an optional '.' fraction with
# digits on at least one side of the point.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# The same with an optional exponent.
SCIENTIFIC_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wide exact type used before truncating a quantity to an integer.
WIDE_DECIMAL = "decimal(38,10)"


def report_number(c: str | Column) -> Column:
    """Report profile: stripped plain decimal, else null; rounded to 4 places."""
    text = strip(c)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(WORK_DECIMAL))


def _comma_text(c: str | Column) -> Column:
    return strip(F.replace(col_of(c), F.lit(","), F.lit(".")))


def loader_number(c: str | Column) -> Column:
    """Loader profile: ',' is a decimal point; unreadable or not finite gives 0."""
    text = _comma_text(c)
    parsed = F.when(text.rlike(SCIENTIFIC_NUMBER), text.try_cast(WORK_DECIMAL))
    return F.coalesce(parsed, F.lit(0).cast(WORK_DECIMAL))


def loader_integer(c: str | Column) -> Column:
    """Loader profile quantity: the same reading truncated toward zero, else 0."""
    text = _comma_text(c)
    wide = F.when(text.rlike(SCIENTIFIC_NUMBER), text.try_cast(WIDE_DECIMAL))
    return F.coalesce(wide.try_cast("int"), F.lit(0))


def clamp_at_zero(c: str | Column, data_type: str) -> Column:
    """Negative values become 0; null stays null (unlike ``greatest``)."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0)).otherwise(c).cast(data_type)
