"""Parsing of register lines and their text fields.

Register lines are unquoted comma-separated text.  Trailing empty fields do not
count (a line ``a,b,,,`` has two fields), middle empty fields do, and a double
quote is an ordinary character.  Everything here is a built-in expression, so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width digits accepted in counts and amounts, and their ASCII equivalents.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# ASCII white space (space, tab, LF, VT, FF, CR; Java's \s) and the ideographic space.
WHITE_SPACE_RUN = r"[\s　]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(value: Column | str) -> Column:
    # Dropping trailing commas drops trailing empty fields.
    return F.rtrim(_col(value), F.lit(","))


def line_fields(value: Column | str) -> Column:
    """The fields of a line: split at every comma, trailing empty fields dropped."""
    return F.split(_trimmed(value), ",", -1)


def n_fields(value: Column | str) -> Column:
    """Number of fields of a line; an empty or comma-only line has none."""
    trimmed = _trimmed(value)
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, ",", -1)))


def field(fields: Column | str, index: int) -> Column:
    """Field at a 0-based position, NULL past the end of the line."""
    return F.get(_col(fields), index)


def strict_int(text: Column | str) -> Column:
    """A 32-bit integer if the text is an optional sign then only ASCII or
    full-width digits, else NULL.  Padding, decimals, blanks and values out of
    the 32-bit range give NULL; ``+5``, ``05`` and a full-width 5 give 5."""
    ascii_text = F.translate(_col(text), FULL_WIDTH_DIGITS, ASCII_DIGITS)
    return F.when(ascii_text.rlike(r"^[+-]?[0-9]+\z"), ascii_text.try_cast("int"))


def normalize_spaces(text: Column | str) -> Column:
    """Every run of ASCII white space or U+3000 becomes one space; no trimming.
    Other characters, U+00A0 included, are unchanged and NULL stays NULL."""
    return F.regexp_replace(_col(text), WHITE_SPACE_RUN, " ")


def _digits_int(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def sale_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Calendar date from text parts that are only ASCII digits, NULL when the
    parts are not digits or do not form a real date (years 1 to 9999)."""
    y, m, d = _digits_int(_col(year)), _digits_int(_col(month)), _digits_int(_col(day))
    real_year = F.when(y.between(1, 9999), y)
    return F.try_make_timestamp_ntz(real_year, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def hour_of_day(hour: Column | str) -> Column:
    """Hour 0-23 from one or two ASCII digits ('9' and '09' are both 9), else NULL."""
    h = _col(hour)
    value = F.when(h.rlike(r"^[0-9]{1,2}\z"), h.try_cast("int"))
    return F.when(value.between(0, 23), value)
