"""Column layout of register data and the default report parameters.

A register line is 20 comma-separated positional fields.  Every field is text
except the three measures, which are 32-bit integers once parsed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Positional fields of a register line, in file order (field 1 first).
POS_COLUMNS: tuple[str, ...] = (
    "location",
    "receipt_id",
    "year",
    "month",
    "day",
    "weekday_flag",
    "is_holiday",
    "hour",
    "minute",
    "second",
    "buyer_sex",
    "buyer_age",
    "item_name",
    "jan_code",
    "unit_price",
    "item_count",
    "total_price",
    "maker",
    "category_code",
    "category_name",
)

N_FIELDS = len(POS_COLUMNS)

# The three measures; every other field stays text.
INT_COLUMNS: tuple[str, ...] = ("unit_price", "item_count", "total_price")


def field_index(name: str) -> int:
    """0-based position of a named field in a register line."""
    return POS_COLUMNS.index(name)


POS_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in INT_COLUMNS else T.StringType(), True)
        for c in POS_COLUMNS
    ]
)

# Raw lines: the file a line came from, its byte offset in that file and its text.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("byte_offset", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# The seven product categories the sales reports cover by default.
DEFAULT_CATEGORIES: tuple[str, ...] = (
    "チルドムース",
    "フルーツ入りヨーグルト",
    "チルドプリン",
    "ドリンクヨーグルト",
    "半生ケーキ",
    "常温ゼリー",
    "チョコレート菓子",
)

# Buyer age-band codes and their labels: child, young, adult, older adult.
AGE_BANDS: dict[str, str] = {
    "1": "子供",
    "2": "若者",
    "3": "大人",
    "4": "実年",
}

# Buyer sex codes and their labels: male, female.
SEX_CODES: dict[str, str] = {
    "1": "男性",
    "2": "女性",
}

REGISTER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("register_id", T.StringType(), True),
        T.StructField("receipt_id", T.StringType(), True),
        T.StructField("sold_at", T.TimestampNTZType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), True),
        T.StructField("jan_code", T.StringType(), True),
        T.StructField("item_name", T.StringType(), True),
        T.StructField("category_name", T.StringType(), True),
        T.StructField("item_count", T.IntegerType(), True),
        T.StructField("total_price", T.IntegerType(), True),
        T.StructField("buyer_age", T.StringType(), True),
        T.StructField("buyer_sex", T.StringType(), True),
    ]
)
