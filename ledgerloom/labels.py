"""Text labels used by the marketplace exports and by the seller's tools.

These values must match the exports byte for byte, so they are kept together
here in plain text.
"""

# Transaction types of the settlement export (交易类型).
SALE = "销售回款"  # sale payout
REFUND = "销售冲回"  # reversal of a sale (refund)
SUBSIDY = "非商责补贴"  # subsidy for a problem the seller did not cause
CASH_TYPES = (SALE, REFUND, SUBSIDY)

# Margin classification keywords: a type containing one of REFUND_MARKS is a
# refund, else one containing SUBSIDY_MARK is a subsidy, else income.
REFUND_MARKS = ("售后", "冲回")  # "after-sales", "reversal"
SUBSIDY_MARK = "补贴"  # "subsidy"
FINE_MARK = "罚款"  # "fine"

# Type given to after-sales fine lines in the margin ledger.
FINE_TYPE = "售后罚款"  # "after-sales fine"

# Pseudo-shop meaning "every shop" in filters and forms.
ALL_SHOPS = "所有店铺"

# Defaults for export columns that a file may lack entirely.
DEFAULT_CURRENCY = "CNY"
DEFAULT_ORDER_TYPE = "定制品"  # "custom-made goods"
DEFAULT_TXN_TYPE = SALE

# Full-width comma that separates a stock order from its quantity in
# shipment order cells, and the unit word that may follow the quantity.
FULLWIDTH_COMMA = "，"
PIECES = "件"

# Placeholders that stand for "no value" in custom SKU and name cells.
FILLER_VALUES = ("", "-", "nan")

# Unicode white space that the exports' cells are trimmed of: ASCII spaces and
# control separators, next line, no-break, ogham, the en/em space range, line
# and paragraph separators, narrow no-break, medium mathematical and
# ideographic space.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
