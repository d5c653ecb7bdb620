"""Text rules for order fields: masking and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schemas import AMOUNT

#: Seven stars replace the first seven characters of a phone number.
PHONE_MASK = "*******"
#: A decimal number with a dot as separator and an optional sign.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
#: An integer with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def mask_phone(tel: Column) -> Column:
    """``*******`` followed by the characters from the eighth on; NULL stays NULL."""
    return F.when(tel.isNotNull(), F.concat(F.lit(PHONE_MASK), F.substring(tel, 8, 1 << 30)))


def to_amount(text: Column, dtype=AMOUNT) -> Column:
    """Read money text as a decimal rounded half-up; NULL unless it is a dot decimal."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def to_int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def is_amount_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
