"""Text cell cleaning: trimming, placeholders, id normalisation, matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.labels import FILLER_VALUES, WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str, default: str = "") -> Column:
    """Trim Unicode white space and turn a missing cell into ``default``."""
    return F.coalesce(strip_ws(c), F.lit(default))


def is_filler(c: Column | str) -> Column:
    """True for NULL, blank, '-' or 'nan' (any case) after trimming."""
    t = F.lower(strip_ws(c))
    return t.isNull() | t.isin(*FILLER_VALUES)


def filler_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL where the cell only holds a placeholder."""
    return F.when(~is_filler(c), strip_ws(c))


def normalize_id(c: Column | str) -> Column:
    """Drop the '.0' that a float round trip appends to an all-digit id."""
    return F.regexp_replace(strip_ws(c), r"^([0-9]+)\.0$", "$1")


def contains_literal_ci(c: Column | str, needle: str) -> Column:
    """Case-insensitive 'contains' treating ``needle`` as literal text."""
    return F.instr(F.lower(_col(c)), needle.lower()) > 0


def is_blank_arg(value) -> bool:
    """True when a filter argument means 'no filter'."""
    from ledgerloom.labels import ALL_SHOPS

    return value is None or (isinstance(value, str) and value.strip() in ("", ALL_SHOPS))
