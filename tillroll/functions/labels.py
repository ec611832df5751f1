"""Human-readable labels for buyer codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import AGE_BANDS, SEX_CODES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_label(code: Column | str) -> Column:
    """The code followed by its band name ('1' gives '1子供'); other values,
    '' and NULL included, are returned unchanged."""
    c = _col(code)
    suffix = F.lit("")
    for value, name in reversed(list(AGE_BANDS.items())):
        suffix = F.when(c == value, F.lit(name)).otherwise(suffix)
    return F.concat(c, suffix)


def sex_label(code: Column | str) -> Column:
    """男性 for '1', 女性 for '2', NULL for anything else."""
    c = _col(code)
    out = None
    for value, name in SEX_CODES.items():
        out = F.when(c == value, F.lit(name)) if out is None else out.when(c == value, F.lit(name))
    return out
