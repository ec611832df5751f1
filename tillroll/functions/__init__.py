"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tillroll.functions.fields import (
    field,
    line_fields,
    n_fields,
    normalize_spaces,
    sale_date,
    strict_int,
    hour_of_day,
)
from tillroll.functions.labels import age_label, sex_label

__all__ = [
    "field",
    "line_fields",
    "n_fields",
    "normalize_spaces",
    "sale_date",
    "strict_int",
    "hour_of_day",
    "age_label",
    "sex_label",
]
