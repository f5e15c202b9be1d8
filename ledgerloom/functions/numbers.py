"""Amount and quantity cells: exact decimals and whole units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from ledgerloom.functions.text import strip_ws

MONEY = DecimalType(18, 4)
MONEY_SUM = DecimalType(38, 4)

# A plain decimal: optional sign, digits and at most one point.  Exponents,
# thousands separators, currency signs and words are not numbers here.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def plain_decimal(c: Column | str) -> Column:
    """The trimmed cell as decimal(18,4), NULL unless it is a plain decimal."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(MONEY))


def amount_or_zero(c: Column | str) -> Column:
    """Signed amount; blank, '/', '1,200.5' and other text count as 0."""
    return F.coalesce(plain_decimal(c), F.lit(0).cast(MONEY))


def _whole_part(t: Column) -> Column:
    """The whole part of a plain decimal, read from its text so that no digit
    is rounded; NULL for other text and numbers beyond a long."""
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(
        t.rlike(PLAIN_DECIMAL), F.when(whole != "", whole.try_cast(LongType())).otherwise(F.lit(0).cast(LongType()))
    )


def quantity_cash(c: Column | str) -> Column:
    """A plain number truncated toward zero, else 1."""
    t = strip_ws(c)
    return F.coalesce(_whole_part(t), F.lit(1).cast(LongType()))


def quantity_margin(c: Column | str) -> Column:
    """A number truncated, else the first run of ASCII digits, else 1."""
    t = strip_ws(c)
    digits = F.regexp_extract(t, r"([0-9]+)", 1)
    first_run = F.when(digits != "", digits.try_cast(LongType()))
    return F.coalesce(_whole_part(t), first_run, F.lit(1).cast(LongType()))


def money(value) -> Column:
    """A literal as decimal(18,4)."""
    return F.lit(value).cast(MONEY)


