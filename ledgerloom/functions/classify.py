"""Transaction classes under the two rule sets, and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.labels import REFUND, REFUND_MARKS, SALE, SUBSIDY, SUBSIDY_MARK


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cash_class(txn_type: Column | str) -> Column:
    """'sale', 'refund', 'subsidy' for the three exact labels, else 'ignored'."""
    t = _col(txn_type)
    return (
        F.when(t == SALE, "sale")
        .when(t == REFUND, "refund")
        .when(t == SUBSIDY, "subsidy")
        .otherwise("ignored")
    )


def margin_class(txn_type: Column | str) -> Column:
    """'refund' when the type mentions after-sales or reversal, else
    'subsidy' when it mentions a subsidy, else 'income'."""
    t = F.coalesce(_col(txn_type), F.lit(""))
    is_refund = F.lit(False)
    for mark in REFUND_MARKS:
        is_refund = is_refund | t.contains(mark)
    return F.when(is_refund, "refund").when(t.contains(SUBSIDY_MARK), "subsidy").otherwise("income")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double precision, 0 when the denominator is 0."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.coalesce(F.try_divide(n, d), F.lit(0.0))
