"""DuckDB SQL stating what the loaders and reports return.

These statements run over the raw tables registered as views under their own
names (shops, uploads, shipment_rows, payout_rows, fine_rows, product_prices,
price_edits, daily_entries).  They spell out the business rules a second way,
row by row with window functions, so the tests can compare them with the
Spark jobs.  They use the same default parameters as the jobs.
"""

from __future__ import annotations

from ledgerloom.labels import ALL_SHOPS, FINE_TYPE, REFUND, SALE, SUBSIDY, WHITESPACE
from ledgerloom.plans.common import AS_OF, MONTH, YEAR
from ledgerloom.sources.raw import FINE_CELLS, PAYOUT_CELLS, SHIPMENT_CELLS

# White space as a SQL string literal and as a regular-expression class.
WS = "'" + WHITESPACE.replace("'", "''") + "'"
WS_CLASS = "[" + WHITESPACE.replace("'", "''") + "]"
PLAIN = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"


def _amount(expr: str) -> str:
    t = f"trim({expr}, {WS})"
    return f"coalesce(CASE WHEN regexp_matches({t}, {PLAIN}) THEN TRY_CAST({t} AS DECIMAL(18,4)) END, 0)"


def _margin_order_day(expr: str) -> str:
    g = f"regexp_extract({expr}, 'WB([0-9]{{6}})', 1)"
    return (
        f"CASE WHEN {g} <> '' THEN CAST(try_strptime((CASE WHEN CAST(substr({g}, 1, 2) AS INTEGER) >= 69 "
        f"THEN '19' ELSE '20' END) || {g}, '%Y%m%d') AS DATE) END"
    )


def _margin_posting_day(expr: str) -> str:
    t = f"trim({expr}, {WS})"
    return (
        "coalesce("
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) END, "
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({t}, '%Y/%m/%d %H:%M') AS DATE) END, "
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) END, "
        f"CASE WHEN regexp_matches({t}, '^[0-9]+(\\.[0-9]+)?$') AND CAST({t} AS DOUBLE) < 2958466 "
        f"THEN CAST(DATE '1899-12-30' + CAST(floor(CAST({t} AS DOUBLE)) AS INTEGER) AS DATE) END)"
    )


def margin_facts_sql(as_of=AS_OF) -> str:
    """CTEs ship (loaded margin shipments), ledger and daily (inputs)."""
    a = f"DATE '{as_of.isoformat()}'"
    return f"""
up AS (
  SELECT upload_id, any_value(shop_name) AS shop, any_value(uploaded_at) AS uploaded_at
  FROM uploads GROUP BY upload_id
),
sr AS (SELECT DISTINCT ON (upload_id, sheet_no, row_no) * FROM shipment_rows),
sf AS (
  SELECT sr.*, last_value(order_cell IGNORE NULLS) OVER (
    PARTITION BY upload_id, sheet_no ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS order_f
  FROM sr
),
ship_cells AS (
  SELECT sf.upload_id, sf.sheet_no, sf.row_no, up.uploaded_at, up.shop,
    trim(string_split(coalesce(trim(order_f, {WS}), ''), '/')[-1], {WS}) AS cell,
    CASE WHEN custom_sku IS NULL OR lower(trim(custom_sku, {WS})) IN ('', '-', 'nan') THEN NULL
         ELSE trim(custom_sku, {WS}) END AS custom_sku,
    coalesce(spu_id, '') AS spu_id, coalesce(skc_id, '') AS skc_id, coalesce(spec, '') AS spec,
    coalesce(trim(goods_name, {WS}), '') AS name, goods_name, qty_text
  FROM sf JOIN up ON sf.upload_id = up.upload_id
),
ship_digits AS (SELECT *, regexp_extract(cell, '[,，]{WS_CLASS}*([0-9]+){WS_CLASS}*件', 1) AS qd FROM ship_cells),
ship_lines AS (
  SELECT *,
    CASE WHEN qd <> '' THEN trim(regexp_extract(cell, '^([^,，]*)', 1), {WS}) ELSE cell END AS stock_order,
    CASE WHEN qty_text IS NOT NULL THEN coalesce(
        CASE WHEN regexp_matches(trim(qty_text, {WS}), {PLAIN})
             THEN CAST(trunc(CAST(trim(qty_text, {WS}) AS DECIMAL(38,4))) AS BIGINT) END,
        TRY_CAST(nullif(regexp_extract(trim(qty_text, {WS}), '([0-9]+)', 1), '') AS BIGINT), 1)
      ELSE coalesce(TRY_CAST(nullif(qd, '') AS BIGINT), 1) END AS quantity,
    (custom_sku IS NULL AND (goods_name IS NULL OR lower(trim(goods_name, {WS})) IN ('', '-', 'nan'))) AS rejected
  FROM ship_digits
),
ship_kept AS (
  SELECT * FROM ship_lines WHERE NOT rejected
  QUALIFY custom_sku IS NULL
       OR row_number() OVER (PARTITION BY custom_sku ORDER BY uploaded_at, upload_id, sheet_no, row_no) = 1
),
cat AS (
  SELECT shop_name AS shop, coalesce(spu_id, '') AS spu_id, coalesce(skc_id, '') AS skc_id,
         coalesce(spec, '') AS spec, arg_min(declared_price, product_id) AS d, arg_min(cost_price, product_id) AS c
  FROM product_prices GROUP BY ALL
),
don AS (
  SELECT shop_name AS shop, coalesce(skc_id, '') AS skc_id,
         arg_min(declared_price, product_id) AS d, arg_min(cost_price, product_id) AS c
  FROM product_prices WHERE declared_price > 0 OR cost_price > 0 GROUP BY ALL
),
ship_priced AS (
  SELECT ship_kept.*,
    CAST(coalesce(CASE WHEN cat.shop IS NOT NULL THEN cat.d ELSE don.d END, 0) AS DECIMAL(18,4)) AS unit_declared,
    CAST(coalesce(CASE WHEN cat.shop IS NOT NULL THEN cat.c ELSE don.c END, 0) AS DECIMAL(18,4)) AS unit_cost,
    {_margin_order_day('ship_kept.stock_order')} AS d0
  FROM ship_kept
  LEFT JOIN cat ON cat.shop = ship_kept.shop AND cat.spu_id = ship_kept.spu_id AND cat.skc_id = ship_kept.skc_id AND cat.spec = ship_kept.spec
  LEFT JOIN don ON don.shop = ship_kept.shop AND don.skc_id = ship_kept.skc_id
),
ship AS (
  SELECT upload_id, sheet_no, row_no, uploaded_at, shop, stock_order, custom_sku, spu_id, skc_id, name, spec,
    quantity, unit_declared, unit_cost,
    CAST(quantity * unit_declared AS DECIMAL(18,4)) AS declared_total,
    CAST(quantity * unit_cost AS DECIMAL(18,4)) AS cost_total,
    coalesce(d0, {a}) AS day, d0 IS NULL AS day_defaulted
  FROM ship_priced
),
pr AS (SELECT DISTINCT ON (upload_id, sheet_no, row_no) * FROM payout_rows),
tx_cells AS (
  SELECT p.upload_id, p.sheet_no, p.row_no, up.uploaded_at, up.shop,
    coalesce(trim(p.stock_order, {WS}), '') AS stock_order, coalesce(p.sku_id, '') AS sku_id,
    coalesce(trim(p.txn_type, {WS}), '') AS txn_type, {_amount('p.amount_text')} AS amount
  FROM pr p JOIN up ON p.upload_id = up.upload_id
),
tx_dated AS (SELECT *, {_margin_order_day('stock_order')} AS d0 FROM tx_cells),
tx_kept AS (
  SELECT upload_id, sheet_no, row_no, uploaded_at, shop, stock_order, sku_id, coalesce(d0, {a}) AS day,
    txn_type, amount, d0 IS NULL AS day_defaulted
  FROM tx_dated
  QUALIFY row_number() OVER (
    PARTITION BY sku_id, coalesce(d0, {a}), txn_type, stock_order, amount
    ORDER BY uploaded_at, upload_id, sheet_no, row_no) = 1
),
tx AS (
  SELECT upload_id, sheet_no, row_no, uploaded_at, shop, stock_order, sku_id, day, txn_type, amount,
    CAST(CASE WHEN NOT (contains(txn_type, '售后') OR contains(txn_type, '冲回') OR contains(txn_type, '补贴'))
         THEN amount ELSE 0 END AS DECIMAL(18,4)) AS income,
    CAST(CASE WHEN contains(txn_type, '售后') OR contains(txn_type, '冲回') THEN amount ELSE 0 END AS DECIMAL(18,4)) AS refund,
    CAST(CASE WHEN NOT (contains(txn_type, '售后') OR contains(txn_type, '冲回')) AND contains(txn_type, '补贴')
         THEN amount ELSE 0 END AS DECIMAL(18,4)) AS subsidy,
    CAST(0 AS DECIMAL(18,4)) AS fine, CAST(NULL AS VARCHAR) AS violation_id, day_defaulted
  FROM tx_kept
),
fr AS (SELECT DISTINCT ON (upload_id, sheet_no, row_no) * FROM fine_rows),
fine_cells AS (
  SELECT f.upload_id, f.sheet_no, f.row_no, up.uploaded_at, up.shop,
    nullif(trim(f.violation_id, {WS}), '') AS violation_id, coalesce(f.sku_id, '') AS sku_id,
    {_amount('f.amount_text')} AS amount, {_margin_posting_day('f.posted_at')} AS d0
  FROM fr f JOIN up ON f.upload_id = up.upload_id
),
fx AS (
  SELECT upload_id, sheet_no, row_no, uploaded_at, shop, '' AS stock_order, sku_id, coalesce(d0, {a}) AS day,
    '{FINE_TYPE}' AS txn_type, amount, CAST(0 AS DECIMAL(18,4)) AS income, CAST(0 AS DECIMAL(18,4)) AS refund,
    CAST(0 AS DECIMAL(18,4)) AS subsidy, amount AS fine, violation_id, d0 IS NULL AS day_defaulted
  FROM fine_cells WHERE violation_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY violation_id ORDER BY uploaded_at, upload_id, sheet_no, row_no) = 1
),
ledger AS (SELECT * FROM tx UNION ALL SELECT * FROM fx),
de AS (
  SELECT *, CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE) AS day FROM daily_entries
  WHERE shop_name IS NOT NULL AND shop_name <> '{ALL_SHOPS}' AND trim(shop_name, {WS}) <> ''
    AND regexp_matches(day_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    AND try_strptime(day_text, '%Y-%m-%d') IS NOT NULL
),
daily AS (
  SELECT shop_name AS shop, day,
    CAST(coalesce(arg_max(activity, {{'t': entered_at, 'i': entry_id}}) FILTER (WHERE activity IS NOT NULL), 0) AS DECIMAL(18,4)) AS activity,
    CAST(coalesce(arg_max(service, {{'t': entered_at, 'i': entry_id}}) FILTER (WHERE service IS NOT NULL), 0) AS DECIMAL(18,4)) AS service,
    CAST(coalesce(arg_max(ad, {{'t': entered_at, 'i': entry_id}}) FILTER (WHERE ad IS NOT NULL), 0) AS DECIMAL(18,4)) AS ad,
    CAST(coalesce(arg_max(delivery_fine, {{'t': entered_at, 'i': entry_id}}) FILTER (WHERE delivery_fine IS NOT NULL), 0) AS DECIMAL(18,4)) AS delivery_fine,
    CAST(arg_max(manual_cost, {{'t': entered_at, 'i': entry_id}}) FILTER (WHERE manual_cost IS NOT NULL) AS DECIMAL(18,4)) AS manual_cost
  FROM de GROUP BY shop_name, day
)"""


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0), 0)"


def _inputs(period: str, where: str) -> str:
    """Stacked inputs per period over ship, ledger and daily."""
    return f"""
inputs AS (
  SELECT {period} AS period, quantity AS qty, 1 AS ship_rows, 0 AS n, declared_total AS declared,
    cost_total AS cost, 0 AS activity, 0 AS service, 0 AS ad, 0 AS delivery_fine, NULL AS manual_cost,
    0 AS income, 0 AS subsidy, 0 AS refund_sum, 0 AS fine FROM ship WHERE {where}
  UNION ALL
  SELECT {period}, 0, 0, 1, 0, 0, 0, 0, 0, 0, NULL, income, subsidy, refund, fine FROM ledger WHERE {where}
  UNION ALL
  SELECT {period}, 0, 0, 0, 0, 0, activity, service, ad, delivery_fine, manual_cost, 0, 0, 0, 0
  FROM daily WHERE {where}
),
sums AS (
  SELECT period, CAST(sum(qty) AS BIGINT) AS qty, CAST(sum(ship_rows) AS BIGINT) AS ship_rows,
    CAST(sum(n) AS BIGINT) AS n, sum(declared) AS declared, sum(cost) AS cost, sum(activity) AS activity,
    sum(service) AS service, sum(ad) AS ad, sum(delivery_fine) AS delivery_fine,
    coalesce(sum(manual_cost), 0) AS manual_cost, sum(income) AS income, sum(subsidy) AS subsidy,
    abs(sum(refund_sum)) AS refund, sum(fine) AS fine
  FROM inputs GROUP BY period
)"""


def _payout_select(label: str, diff: bool) -> str:
    gp = "(income - ad - cost - service - refund - subsidy - abs(fine) - delivery_fine)"
    d = f"{_ratio('income', 'declared')} - {_ratio('activity', 'declared')}" if diff else "0.0"
    return f"""
  SELECT period AS {label}, qty, declared, cost, activity, service, ad, delivery_fine, income, subsidy, refund,
    fine, n, {gp} AS gross_profit,
    {_ratio(gp, 'cost + service')} AS roi, {_ratio('declared', 'qty')} AS declared_per_ticket,
    {_ratio(gp, 'qty')} AS profit_per_ticket, {_ratio('refund', 'income')} AS refund_rate,
    {_ratio('activity', 'declared')} AS activity_discount, {_ratio('n', 'qty')} AS settle_count_ratio,
    {_ratio('income', 'declared')} AS settle_amount_discount, {_ratio('income', 'activity')} AS settle_amount_progress,
    {d} AS discount_diff, {_ratio('abs(fine)', 'income')} AS after_sales_rate,
    {_ratio('delivery_fine', 'income')} AS delivery_fine_rate"""


def _shipment_select(label: str) -> str:
    gp = "(activity - cost - service - fine - refund - ad)"
    return f"""
  SELECT period AS {label}, qty, declared, cost, activity, service, ad, fine, refund, {gp} AS gross_profit,
    {_ratio(gp, 'cost')} AS roi, {_ratio('declared', 'qty')} AS declared_per_ticket,
    {_ratio(gp, 'qty')} AS profit_per_ticket, {_ratio('refund', 'activity')} AS refund_rate,
    {_ratio('activity', 'declared')} AS actual_discount_rate, {_ratio('ad', 'activity')} AS ad_sales_ratio,
    {_ratio('ad', gp)} AS ad_profit_ratio, {_ratio('cost', 'activity')} AS cost_sales_ratio,
    {_ratio(gp, 'activity')} AS sales_profit_rate"""


def _year(year: int) -> str:
    return f"day >= DATE '{year}-01-01' AND day < DATE '{year + 1}-01-01'"


def _month(year: int, month: int) -> str:
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"day >= DATE '{year}-{month:02d}-01' AND day < DATE '{ny}-{nm:02d}-01'"


def payout_profit_monthly_sql(year: int = YEAR, as_of=AS_OF) -> str:
    """payout_profit_monthly for all shops."""
    return (
        "WITH" + margin_facts_sql(as_of) + "," + _inputs("CAST(date_trunc('month', day) AS DATE)", _year(year))
        + "\nSELECT * FROM (" + _payout_select("month", False) + "\n  FROM sums)"
        + " WHERE income <> 0 OR qty <> 0 ORDER BY month DESC"
    )


def payout_profit_daily_sql(year: int = YEAR, month: int = MONTH, as_of=AS_OF) -> str:
    """payout_profit_daily for all shops; manual cost replaces cost when > 0."""
    return (
        "WITH" + margin_facts_sql(as_of) + "," + _inputs("day", _month(year, month))
        + ",\nfixed AS (SELECT * REPLACE (CASE WHEN manual_cost > 0 THEN manual_cost ELSE cost END AS cost) FROM sums WHERE n > 0)"
        + "\n" + _payout_select("day", True) + "\n  FROM fixed ORDER BY day DESC"
    )


def shipment_profit_monthly_sql(year: int = YEAR, as_of=AS_OF) -> str:
    """shipment_profit_monthly for all shops."""
    return (
        "WITH" + margin_facts_sql(as_of) + "," + _inputs("CAST(date_trunc('month', day) AS DATE)", _year(year))
        + "\n" + _shipment_select("month") + "\n  FROM sums WHERE qty > 0 OR activity > 0 ORDER BY month DESC"
    )


def shipment_profit_daily_sql(year: int = YEAR, month: int = MONTH, as_of=AS_OF) -> str:
    """shipment_profit_daily for all shops; manual cost replaces cost when > 0."""
    return (
        "WITH" + margin_facts_sql(as_of) + "," + _inputs("day", _month(year, month))
        + ",\nfixed AS (SELECT * REPLACE (CASE WHEN manual_cost > 0 THEN manual_cost ELSE cost END AS cost) FROM sums WHERE ship_rows > 0)"
        + "\n" + _shipment_select("day") + "\n  FROM fixed ORDER BY day DESC"
    )


def load_margin_shipments_sql(as_of=AS_OF) -> str:
    return (
        "WITH" + margin_facts_sql(as_of) + "\nSELECT upload_id, sheet_no, row_no, shop, stock_order, custom_sku, "
        "spu_id, skc_id, name, spec, quantity, declared_total, cost_total, day, day_defaulted FROM ship"
    )


def unified_ledger_sql(as_of=AS_OF) -> str:
    return (
        "WITH" + margin_facts_sql(as_of) + "\nSELECT upload_id, sheet_no, row_no, shop, stock_order, sku_id, day, "
        "txn_type, amount, income, refund, subsidy, fine, violation_id FROM ledger"
    )


def upsert_daily_inputs_sql() -> str:
    return "WITH" + margin_facts_sql() + "\nSELECT * FROM daily"


# --------------------------------------------------------------------------
# Cash rules
# --------------------------------------------------------------------------


def _clean(expr: str) -> str:
    return f"coalesce(trim({expr}, {WS}), '')"


def _cash_order_day(expr: str) -> str:
    def wb(prefix: str) -> str:
        g = f"regexp_extract({expr}, '{prefix}([0-9]{{6}})', 1)"
        return f"CASE WHEN {g} <> '' THEN CAST(try_strptime('20' || {g}, '%Y%m%d') AS DATE) END"

    embedded = (
        f"list_filter(list_transform(regexp_extract_all({expr}, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), "
        f"lambda x: CAST(try_strptime(x, '%Y-%m-%d') AS DATE)), lambda x: x IS NOT NULL)[1]"
    )
    return f"coalesce({wb('WB')}, {wb('WB-')}, {wb('WB_')}, {embedded})"


def _cash_posting_day(expr: str) -> str:
    return (
        f"CASE WHEN length({expr}) >= 10 AND regexp_matches(substr({expr}, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime(substr({expr}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def cash_facts_sql() -> str:
    """CTEs ctx (loaded cash transactions) and cpen (loaded penalties)."""
    return f"""
cup AS (
  SELECT u.upload_id, any_value(trim(u.shop_name, {WS})) AS shop, any_value(u.uploaded_at) AS uploaded_at
  FROM uploads u GROUP BY u.upload_id
),
kup AS (SELECT cup.* FROM cup JOIN shops s ON s.shop_name = cup.shop),
cpr AS (SELECT DISTINCT ON (upload_id, sheet_no, row_no) * FROM payout_rows),
cash_tx_cells AS (
  SELECT p.upload_id, p.sheet_no, p.row_no, k.uploaded_at, k.shop,
    {_clean('p.stock_order')} AS stock_order, {_clean('p.order_id')} AS order_id,
    {_clean('p.after_sale_id')} AS after_sale_id, {_clean('p.order_type')} AS order_type,
    {_clean('p.sku_id')} AS sku_id, {_clean('p.sku_code')} AS sku_code, {_clean('p.goods_name')} AS name,
    {_clean('p.spec')} AS spec,
    coalesce(CASE WHEN regexp_matches(trim(p.qty_text, {WS}), {PLAIN})
      THEN TRY_CAST(trunc(TRY_CAST(trim(p.qty_text, {WS}) AS DECIMAL(38,4))) AS BIGINT) END, 1) AS quantity,
    {_amount('p.coupon_text')} AS coupon, {_amount('p.store_coupon_text')} AS store_coupon,
    {_amount('p.declared_discount_text')} AS declared_discount, {_clean('p.txn_type')} AS txn_type,
    {_amount('p.amount_text')} AS amount, {_clean('p.currency')} AS currency, coalesce(p.posted_at, '') AS posted_at
  FROM cpr p JOIN kup k ON p.upload_id = k.upload_id
),
cash_tx_dated AS (SELECT *, coalesce({_cash_order_day('stock_order')}, {_cash_posting_day(_clean('posted_at'))}) AS day FROM cash_tx_cells),
ctx AS (
  SELECT * FROM cash_tx_dated
  QUALIFY day IS NULL OR upload_id = first_value(upload_id) OVER (
    PARTITION BY shop, sku_id, posted_at, txn_type, day ORDER BY uploaded_at, upload_id)
),
cfr AS (SELECT DISTINCT ON (upload_id, sheet_no, row_no) * FROM fine_rows),
pen_cells AS (
  SELECT f.upload_id, f.sheet_no, f.row_no, k.uploaded_at, k.shop,
    {_clean('f.violation_id')} AS violation_id, {_clean('f.sku_id')} AS sku_id, {_clean('f.goods_name')} AS name,
    {_clean('f.amount_text')} AS amount_t, {_clean('f.currency')} AS currency, {_clean('f.posted_at')} AS posted_at
  FROM cfr f JOIN kup k ON f.upload_id = k.upload_id
),
pen_parsed AS (
  SELECT *, CASE WHEN amount_t = '' THEN CAST(0 AS DECIMAL(18,4))
                 WHEN regexp_matches(amount_t, {PLAIN}) THEN TRY_CAST(amount_t AS DECIMAL(18,4)) END AS amount,
    {_cash_posting_day('posted_at')} AS day
  FROM pen_cells
),
cpen AS (
  SELECT upload_id, sheet_no, row_no, uploaded_at, shop, violation_id, sku_id, name, amount, currency, posted_at, day
  FROM pen_parsed WHERE amount IS NOT NULL
  QUALIFY day IS NULL OR upload_id = first_value(upload_id) OVER (
    PARTITION BY shop, violation_id, sku_id, posted_at, day ORDER BY uploaded_at, upload_id)
),
cstack AS (
  SELECT shop, day, CASE WHEN txn_type = '{SALE}' THEN amount ELSE 0 END AS sales,
    CASE WHEN txn_type = '{REFUND}' THEN amount ELSE 0 END AS refunds,
    CASE WHEN txn_type = '{SUBSIDY}' THEN amount ELSE 0 END AS subsidies, 0 AS penalties,
    CAST(txn_type = '{SALE}' AS BIGINT) AS n_sales, CAST(txn_type = '{REFUND}' AS BIGINT) AS n_refunds,
    CAST(txn_type = '{SUBSIDY}' AS BIGINT) AS n_subsidies, 0 AS n_penalties
  FROM ctx WHERE day IS NOT NULL
  UNION ALL
  SELECT shop, day, 0, 0, 0, amount, 0, 0, 0, 1 FROM cpen WHERE day IS NOT NULL
)"""


def load_cash_transactions_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "\nSELECT upload_id, sheet_no, row_no, shop, stock_order, order_id, after_sale_id, "
        "order_type, sku_id, sku_code, name, spec, quantity, coupon, store_coupon, declared_discount, txn_type, "
        "amount, currency, posted_at, day FROM ctx"
    )


def load_cash_penalties_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "\nSELECT upload_id, sheet_no, row_no, shop, violation_id, sku_id, name, amount, "
        "currency, posted_at, day FROM cpen"
    )


def daily_summary_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "\nSELECT shop, day, sum(sales) AS total_sales, sum(refunds) AS total_refunds, "
        "sum(subsidies) AS total_subsidies, sum(penalties) AS total_after_sales FROM cstack GROUP BY shop, day"
    )


def statement_all_shops_sql() -> str:
    sums = (
        "sum(sales) AS sales, sum(refunds) AS refunds, sum(subsidies) AS subsidies, sum(penalties) AS penalties, "
        "CAST(sum(n_sales) AS BIGINT) AS n_sales, CAST(sum(n_refunds) AS BIGINT) AS n_refunds, "
        "CAST(sum(n_subsidies) AS BIGINT) AS n_subsidies, CAST(sum(n_penalties) AS BIGINT) AS n_penalties, "
        "sum(sales) + sum(subsidies) - sum(refunds) - sum(penalties) AS net"
    )
    return (
        "WITH" + cash_facts_sql() + ",\nm AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM cstack)\n"
        f"SELECT shop, month, day, {sums} FROM m GROUP BY shop, month, day\n"
        f"UNION ALL SELECT shop, month, NULL, {sums} FROM m GROUP BY shop, month"
    )


def cash_shipments_sql() -> str:
    """CTE cship: loaded cash shipments, priced from the catalogue after the
    load (product_prices, then products discovered from first lines)."""
    cell_after = f"regexp_extract(trim(split_part(cell, '，', 2), {WS}), '^([0-9]+)', 1)"
    return f"""
csr AS (SELECT DISTINCT ON (upload_id, sheet_no, row_no) * FROM shipment_rows),
cship_cells AS (
  SELECT s.upload_id, s.sheet_no, s.row_no, k.uploaded_at, k.shop, {_clean('s.order_cell')} AS cell,
    {_clean('s.spu_id')} AS spu_id, {_clean('s.skc_id')} AS skc_id, {_clean('s.sku_id')} AS sku_id,
    {_clean('s.goods_name')} AS name, {_clean('s.spec')} AS spec,
    coalesce(CASE WHEN regexp_matches(trim(s.declared_price_text, {WS}), {PLAIN})
      THEN TRY_CAST(trim(s.declared_price_text, {WS}) AS DECIMAL(18,4)) END, 0) AS file_declared
  FROM csr s JOIN kup k ON s.upload_id = k.upload_id
),
cship_split AS (
  SELECT *,
    CASE WHEN contains(cell, '，') THEN trim(split_part(cell, '，', 1), {WS}) ELSE cell END AS stock_order,
    CASE WHEN contains(cell, '，') THEN coalesce(
      CASE WHEN regexp_matches({cell_after}, '^[0-9]+$') THEN TRY_CAST({cell_after} AS BIGINT) END, 1) ELSE 1 END AS quantity
  FROM cship_cells
),
cship_dated AS (SELECT *, {_cash_order_day('stock_order')} AS day FROM cship_split),
ccat0 AS (
  SELECT {_clean('shop_name')} AS shop, {_clean('spu_id')} AS spu_id, {_clean('spec')} AS spec,
    arg_min(declared_price, product_id) AS unit_price
  FROM product_prices GROUP BY ALL
),
cdisc AS (
  SELECT shop, spu_id, spec,
    arg_min(file_declared, {{'t': uploaded_at, 'u': upload_id, 's': sheet_no, 'r': row_no}}) AS unit_price
  FROM cship_dated GROUP BY ALL
),
ccat AS (
  SELECT * FROM ccat0
  UNION ALL SELECT d.* FROM cdisc d ANTI JOIN ccat0 c ON c.shop = d.shop AND c.spu_id = d.spu_id AND c.spec = d.spec
),
cship AS (
  SELECT cship_dated.upload_id, cship_dated.sheet_no, cship_dated.row_no, cship_dated.uploaded_at, cship_dated.shop, cship_dated.stock_order, cship_dated.spu_id, cship_dated.skc_id,
    cship_dated.sku_id, cship_dated.name, cship_dated.spec, cship_dated.quantity, CAST(coalesce(ccat.unit_price, 0) AS DECIMAL(18,4)) AS unit_price,
    CAST(cship_dated.quantity * coalesce(ccat.unit_price, 0) AS DECIMAL(18,4)) AS total_amount, cship_dated.day
  FROM cship_dated LEFT JOIN ccat ON ccat.shop = cship_dated.shop AND ccat.spu_id = cship_dated.spu_id AND ccat.spec = cship_dated.spec
  QUALIFY row_number() OVER (
    PARTITION BY cship_dated.shop, cship_dated.stock_order, cship_dated.sku_id ORDER BY cship_dated.uploaded_at, cship_dated.upload_id, cship_dated.sheet_no, cship_dated.row_no) = 1
)"""


def load_cash_shipments_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + "\nSELECT upload_id, sheet_no, row_no, shop, stock_order, "
        "spu_id, skc_id, sku_id, name, spec, quantity, unit_price, total_amount, day FROM cship"
    )


def reconcile_shipments_sql() -> str:
    """reconcile_shipments for the first shop of the board, all days."""
    first_shop = "(SELECT shop_name FROM shops ORDER BY display_order LIMIT 1)"
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + f""",
rs AS (
  SELECT stock_order, spu_id, spec,
    arg_min({{'skc_id': skc_id, 'sku_id': sku_id, 'name': name, 'day': day}},
            {{'t': uploaded_at, 'u': upload_id, 's': sheet_no, 'r': row_no}}) AS f,
    CAST(sum(quantity) AS BIGINT) AS shipped_qty, sum(total_amount) AS shipped_amount
  FROM cship WHERE shop = {first_shop} GROUP BY ALL
),
rp AS (
  SELECT stock_order, sum(amount) AS paid_amount, CAST(sum(quantity) AS BIGINT) AS paid_qty, count(*) AS paid_count
  FROM ctx WHERE shop = {first_shop} AND txn_type = '{SALE}' GROUP BY ALL
)
SELECT rs.stock_order, rs.spu_id, rs.spec, f.skc_id, f.sku_id, f.name, f.day, shipped_qty, shipped_amount,
  coalesce(paid_amount, 0) AS paid_amount, CAST(coalesce(paid_qty, 0) AS BIGINT) AS paid_qty,
  CAST(coalesce(paid_count, 0) AS BIGINT) AS paid_count,
  CASE WHEN shipped_amount > 0 THEN 100.0 * CAST(coalesce(paid_amount, 0) AS DOUBLE) / CAST(shipped_amount AS DOUBLE)
       ELSE 0.0 END AS rate
FROM rs LEFT JOIN rp ON rp.stock_order = rs.stock_order"""
    )


def unpaid_orders_sql(as_of=AS_OF) -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + f"""
SELECT shop, stock_order, min(day) AS day, CAST(sum(quantity) AS BIGINT) AS shipped_qty,
  sum(total_amount) AS shipped_amount, CAST(DATE '{as_of.isoformat()}' - min(day) AS INTEGER) AS age_days
FROM cship s
WHERE day IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ctx t WHERE t.shop = s.shop AND t.stock_order = s.stock_order AND t.txn_type = '{SALE}')
GROUP BY shop, stock_order"""
    )


def all_shop_summary_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "\nSELECT shop, day, sum(sales) AS total_sales, sum(refunds) AS total_refunds, "
        "sum(subsidies) AS total_subsidies, sum(penalties) AS total_after_sales FROM cstack GROUP BY GROUPING SETS ((shop, day), (day))"
    )


def daily_net_income_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "\nSELECT shop, day, sum(sales) + sum(subsidies) AS income, "
        "sum(refunds) + sum(penalties) AS expense, sum(sales) + sum(subsidies) - sum(refunds) - sum(penalties) AS net "
        "FROM cstack GROUP BY shop, day"
    )


def monthly_statement_sql(year: int = YEAR, month: int = MONTH) -> str:
    """monthly_statement for all shops together."""
    return (
        "WITH" + cash_facts_sql() + "\nSELECT day, sum(sales) AS sales, sum(refunds) AS refunds, sum(subsidies) AS subsidies, "
        "sum(penalties) AS penalties, CAST(sum(n_sales) AS BIGINT) AS n_sales, CAST(sum(n_refunds) AS BIGINT) AS n_refunds, "
        "CAST(sum(n_subsidies) AS BIGINT) AS n_subsidies, CAST(sum(n_penalties) AS BIGINT) AS n_penalties, "
        "sum(sales) + sum(subsidies) - sum(refunds) - sum(penalties) AS net "
        f"FROM cstack WHERE {_month(year, month)} GROUP BY day ORDER BY day"
    )


def active_days_sql() -> str:
    return "WITH" + cash_facts_sql() + "\nSELECT DISTINCT shop, day FROM cstack"


def classify_transactions_sql() -> str:
    t = f"coalesce(trim(txn_type, {WS}), '')"
    return f"""
WITH types AS (SELECT DISTINCT {t} AS txn_type FROM payout_rows)
SELECT 'cash' AS rules, txn_type, CASE txn_type WHEN '{SALE}' THEN 'sale' WHEN '{REFUND}' THEN 'refund'
  WHEN '{SUBSIDY}' THEN 'subsidy' ELSE 'ignored' END AS class FROM types
UNION ALL
SELECT 'margin', txn_type, CASE WHEN contains(txn_type, '售后') OR contains(txn_type, '冲回') THEN 'refund'
  WHEN contains(txn_type, '补贴') THEN 'subsidy' ELSE 'income' END FROM types"""


def coerce_amounts_sql() -> str:
    return (
        "SELECT DISTINCT ON (upload_id, sheet_no, row_no) upload_id, sheet_no, row_no, "
        f"{_amount('amount_text')} AS amount, {_amount('coupon_text')} AS coupon, "
        f"{_amount('store_coupon_text')} AS store_coupon, {_amount('declared_discount_text')} AS declared_discount "
        "FROM payout_rows"
    )


def monthly_totals_sql(year: int = YEAR, month: int = MONTH) -> str:
    """monthly_totals for all shops together."""
    return (
        "WITH" + cash_facts_sql() + f""",
m AS (SELECT * FROM cstack WHERE {_month(year, month)})
SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(38,4)) AS sales, CAST(coalesce(sum(refunds), 0) AS DECIMAL(38,4)) AS refunds,
  CAST(coalesce(sum(subsidies), 0) AS DECIMAL(38,4)) AS subsidies, CAST(coalesce(sum(penalties), 0) AS DECIMAL(38,4)) AS penalties,
  CAST(coalesce(sum(n_sales + n_refunds + n_subsidies), 0) AS BIGINT) AS n_transactions,
  CAST(coalesce(sum(n_penalties), 0) AS BIGINT) AS n_penalties,
  coalesce(sum(sales), 0) + coalesce(sum(subsidies), 0) AS income,
  coalesce(sum(refunds), 0) + coalesce(sum(penalties), 0) AS expense,
  coalesce(sum(sales), 0) + coalesce(sum(subsidies), 0) - coalesce(sum(refunds), 0) - coalesce(sum(penalties), 0) AS net
FROM m"""
    )


def _contains_ascii_ci(col: str, needle: str) -> str:
    return f"contains(lower({col}), '{needle.lower()}')"


def search_transactions_sql(stock_order: str = "WB25") -> str:
    return (
        "WITH" + cash_facts_sql() + f"""
SELECT upload_id, sheet_no, row_no, shop, stock_order, order_id, sku_id, txn_type, amount, posted_at, day
FROM ctx WHERE {_contains_ascii_ci('stock_order', stock_order)}
ORDER BY day DESC NULLS LAST, posted_at DESC, upload_id, sheet_no, row_no"""
    )


def search_penalties_sql(violation_id: str = "vl") -> str:
    return (
        "WITH" + cash_facts_sql() + f"""
SELECT upload_id, sheet_no, row_no, shop, violation_id, sku_id, amount, posted_at, day
FROM cpen WHERE {_contains_ascii_ci('violation_id', violation_id)}
ORDER BY day DESC NULLS LAST, posted_at DESC, upload_id, sheet_no, row_no"""
    )


def date_coverage_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + """,
t AS (SELECT 'transactions' AS tbl, day FROM ctx UNION ALL SELECT 'penalties', day FROM cpen
      UNION ALL SELECT 'shipments', day FROM cship)
SELECT tbl AS "table", min(day) AS first_day, max(day) AS last_day, CAST(count(DISTINCT day) AS BIGINT) AS days,
  CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS rows_without_day
FROM t GROUP BY tbl"""
    )


def available_dates_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + """,
t AS (SELECT 'transactions' AS tbl, day FROM ctx UNION ALL SELECT 'penalties', day FROM cpen
      UNION ALL SELECT 'shipments', day FROM cship)
SELECT DISTINCT tbl AS "table", day FROM t WHERE day IS NOT NULL ORDER BY "table", day DESC"""
    )


def preview_rows_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "\nSELECT DISTINCT stock_order, day FROM ctx WHERE day IS NOT NULL "
        "ORDER BY day DESC, stock_order LIMIT 10"
    )


def _trend_sql(source: str, value: str, out: str, cast: str, year: int, month: int | None) -> str:
    label = "strftime(day, '%Y-%m-%d')" if month else "strftime(day, '%Y-%m')"
    where = _month(year, month) if month else _year(year)
    return f"SELECT {label} AS label, CAST(sum({value}) AS {cast}) AS {out} FROM {source} WHERE {where} GROUP BY 1 ORDER BY 1"


def shipment_trend_sql(year: int = YEAR) -> str:
    return "WITH" + margin_facts_sql() + "\n" + _trend_sql("ship", "quantity", "units", "BIGINT", year, None)


def income_trend_sql(year: int = YEAR) -> str:
    return "WITH" + margin_facts_sql() + "\n" + _trend_sql("ledger", "income", "income", "DECIMAL(38,4)", year, None)


def shop_volume_share_sql(year: int = YEAR) -> str:
    return (
        "WITH" + margin_facts_sql() + f"\nSELECT shop, CAST(sum(quantity) AS BIGINT) AS units FROM ship "
        f"WHERE {_year(year)} GROUP BY shop ORDER BY units DESC, shop"
    )


def funds_mix_sql(year: int = YEAR) -> str:
    return (
        "WITH" + margin_facts_sql() + f""",
t AS (SELECT coalesce(sum(income), 0) AS income, abs(coalesce(sum(refund), 0)) AS refunds,
             abs(coalesce(sum(fine), 0)) AS fines FROM ledger WHERE {_year(year)})
SELECT 'income' AS component, CAST(income AS DECIMAL(38,4)) AS amount FROM t
UNION ALL SELECT 'refunds', CAST(refunds AS DECIMAL(38,4)) FROM t
UNION ALL SELECT 'fines', CAST(fines AS DECIMAL(38,4)) FROM t"""
    )


def filter_period_sql(year: int = YEAR, month: int = MONTH) -> str:
    return (
        "WITH" + margin_facts_sql() + f"\nSELECT upload_id, sheet_no, row_no, shop, day FROM ledger WHERE {_month(year, month)}"
    )


def headline_kpis_sql(as_of=AS_OF) -> str:
    a = f"DATE '{as_of.isoformat()}'"
    return (
        "WITH" + margin_facts_sql(as_of) + f"""
SELECT CAST(coalesce((SELECT sum(activity) FROM daily WHERE day = {a}), 0) AS DECIMAL(38,4)) AS today_activity,
  CAST(coalesce((SELECT sum(quantity) FROM ship WHERE day = {a}), 0) AS BIGINT) AS today_units,
  CAST(coalesce((SELECT sum(income) FROM ledger WHERE day = {a}), 0) AS DECIMAL(38,4)) AS today_income,
  CAST(coalesce((SELECT sum(activity) FROM daily), 0) - coalesce((SELECT sum(income) FROM ledger), 0) AS DECIMAL(38,4)) AS pending"""
    )


def payout_profit_by_shop_month_sql(as_of=AS_OF) -> str:
    gp = "(income - ad - cost - service - refund - subsidy - abs(fine) - delivery_fine)"
    return (
        "WITH" + margin_facts_sql(as_of) + f""",
inputs AS (
  SELECT shop, CAST(date_trunc('month', day) AS DATE) AS period, quantity AS qty, 0 AS n, cost_total AS cost,
    0 AS service, 0 AS ad, 0 AS delivery_fine, 0 AS income, 0 AS subsidy, 0 AS refund_sum, 0 AS fine FROM ship
  UNION ALL SELECT shop, CAST(date_trunc('month', day) AS DATE), 0, 1, 0, 0, 0, 0, income, subsidy, refund, fine FROM ledger
  UNION ALL SELECT shop, CAST(date_trunc('month', day) AS DATE), 0, 0, 0, service, ad, delivery_fine, 0, 0, 0, 0 FROM daily
),
sums AS (
  SELECT CASE WHEN grouping(shop) = 0 THEN shop END AS shop, period, CAST(sum(qty) AS BIGINT) AS qty,
    CAST(sum(n) AS BIGINT) AS n, sum(cost) AS cost, sum(service) AS service, sum(ad) AS ad,
    sum(delivery_fine) AS delivery_fine, sum(income) AS income, sum(subsidy) AS subsidy,
    abs(sum(refund_sum)) AS refund, sum(fine) AS fine
  FROM inputs GROUP BY GROUPING SETS ((shop, period), (period))
)
SELECT shop, period AS month, qty, income, refund, fine, cost, ad, {gp} AS gross_profit,
  {_ratio(gp, 'cost + service')} AS roi, {_ratio('refund', 'income')} AS refund_rate, {_ratio('n', 'qty')} AS settle_count_ratio
FROM sums WHERE income <> 0 OR qty <> 0"""
    )


# --------------------------------------------------------------------------
# Cleaning steps, catalogue and remaining margin views
# --------------------------------------------------------------------------

_DISTINCT_SHIP = "(SELECT DISTINCT ON (upload_id, sheet_no, row_no) * FROM shipment_rows)"
_DISTINCT_PAY = "(SELECT DISTINCT ON (upload_id, sheet_no, row_no) * FROM payout_rows)"


def _cash_qty(expr: str) -> str:
    t = f"trim({expr}, {WS})"
    return (
        f"coalesce(CASE WHEN regexp_matches({t}, {PLAIN}) THEN TRY_CAST(regexp_extract('0' || ltrim({t}, '+-'), '^([0-9]+)', 1) AS BIGINT) * (CASE WHEN {t} LIKE '-%' THEN -1 ELSE 1 END) END, 1)"
    )


def _margin_qty(expr: str) -> str:
    t = f"trim({expr}, {WS})"
    return (
        f"coalesce(CASE WHEN regexp_matches({t}, {PLAIN}) THEN TRY_CAST(regexp_extract('0' || ltrim({t}, '+-'), '^([0-9]+)', 1) AS BIGINT) * (CASE WHEN {t} LIKE '-%' THEN -1 ELSE 1 END) END, "
        f"TRY_CAST(nullif(regexp_extract({t}, '([0-9]+)', 1), '') AS BIGINT), 1)"
    )


def coerce_quantities_sql() -> str:
    parts = []
    for table, src in (("payout", _DISTINCT_PAY), ("shipment", _DISTINCT_SHIP)):
        parts.append(f"SELECT 'cash' AS rules, '{table}' AS \"table\", upload_id, sheet_no, row_no, {_cash_qty('qty_text')} AS quantity FROM {src}")
        parts.append(f"SELECT 'margin', '{table}', upload_id, sheet_no, row_no, {_margin_qty('qty_text')} FROM {src}")
    return "\nUNION ALL ".join(parts)


def normalize_ids_sql() -> str:
    parts = [f"SELECT '{c}' AS \"column\", {c} AS raw FROM shipment_rows WHERE {c} IS NOT NULL" for c in ("spu_id", "skc_id", "sku_id")]
    parts.append("SELECT 'sku_id', sku_id FROM payout_rows WHERE sku_id IS NOT NULL")
    return (
        "WITH ids AS (SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + "))\n"
        f"SELECT \"column\", raw, regexp_replace(trim(raw, {WS}), '^([0-9]+)\\.0$', '\\1') AS id FROM ids"
    )


def drop_filler_rows_sql() -> str:
    sku = f"CASE WHEN custom_sku IS NULL OR lower(trim(custom_sku, {WS})) IN ('', '-', 'nan') THEN NULL ELSE trim(custom_sku, {WS}) END"
    name_filler = f"(goods_name IS NULL OR lower(trim(goods_name, {WS})) IN ('', '-', 'nan'))"
    return (
        f"SELECT upload_id, sheet_no, row_no, {sku} AS custom_sku, {_clean('goods_name')} AS goods_name FROM {_DISTINCT_SHIP} s "
        f"WHERE NOT ({sku} IS NULL AND {name_filler})"
    )


def fill_merged_cells_sql() -> str:
    w = "OVER (PARTITION BY upload_id, sheet_no ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return (
        f"SELECT upload_id, sheet_no, row_no, last_value(order_cell IGNORE NULLS) {w} AS order_cell, "
        f"last_value(shop_cell IGNORE NULLS) {w} AS shop_cell FROM {_DISTINCT_SHIP}"
    )


def keep_first_per_key_sql() -> str:
    sku = f"CASE WHEN custom_sku IS NULL OR lower(trim(custom_sku, {WS})) IN ('', '-', 'nan') THEN NULL ELSE trim(custom_sku, {WS}) END"
    return f"""
WITH s AS (
  SELECT s.upload_id, s.sheet_no, s.row_no, u.uploaded_at, {sku} AS custom_sku
  FROM {_DISTINCT_SHIP} s JOIN (SELECT upload_id, any_value(uploaded_at) AS uploaded_at FROM uploads GROUP BY 1) u
    ON s.upload_id = u.upload_id
)
SELECT upload_id, sheet_no, row_no, custom_sku FROM s
QUALIFY custom_sku IS NULL OR row_number() OVER (PARTITION BY custom_sku ORDER BY uploaded_at, upload_id, sheet_no, row_no) = 1"""


def clean_text_sql() -> str:
    cols = ["stock_order", "order_id", "after_sale_id", "order_type", "sku_id", "sku_code", "goods_name", "spec",
            "txn_type", "currency", "posted_at"]
    return "SELECT upload_id, sheet_no, row_no, " + ", ".join(f"{_clean(c)} AS {c}" for c in cols) + f" FROM {_DISTINCT_PAY}"


def derive_order_dates_sql(as_of=AS_OF) -> str:
    a = f"DATE '{as_of.isoformat()}'"
    return f"""
WITH o AS (SELECT DISTINCT coalesce(trim(stock_order, {WS}), '') AS stock_order FROM payout_rows)
SELECT 'cash' AS rules, stock_order, {_cash_order_day('stock_order')} AS day, false AS defaulted FROM o
UNION ALL
SELECT 'margin', stock_order, coalesce({_margin_order_day('stock_order')}, {a}), {_margin_order_day('stock_order')} IS NULL FROM o"""


def derive_posting_dates_sql(as_of=AS_OF) -> str:
    a = f"DATE '{as_of.isoformat()}'"
    return f"""
WITH p AS (SELECT DISTINCT coalesce(posted_at, '') AS posted_at FROM
  (SELECT posted_at FROM payout_rows UNION ALL SELECT posted_at FROM fine_rows))
SELECT 'cash' AS rules, posted_at, {_cash_posting_day(f"trim(posted_at, {WS})")} AS day, false AS defaulted FROM p
UNION ALL
SELECT 'margin', posted_at, coalesce({_margin_posting_day('posted_at')}, {a}), {_margin_posting_day('posted_at')} IS NULL FROM p"""


def attach_shops_sql() -> str:
    return f"""
SELECT u.upload_id, trim(u.shop_name, {WS}) AS shop, s.shop_name IS NOT NULL AS known,
  s.display_order AS display_order, s.shop_name IS NOT NULL AS accepted_cash
FROM uploads u LEFT JOIN shops s ON s.shop_name = trim(u.shop_name, {WS})"""


def unpriced_products_sql() -> str:
    return """
WITH m AS (SELECT * FROM product_prices WHERE declared_price = 0 OR cost_price = 0)
SELECT product_id, shop_name, spu_id, spec, declared_price, cost_price,
  count(*) OVER (PARTITION BY shop_name) AS shop_missing FROM m"""


def search_products_sql(q: str = "6000000") -> str:
    def norm(c: str) -> str:
        return f"regexp_replace(trim({c}, {WS}), '^([0-9]+)\\.0$', '\\1')"

    cond = " OR ".join(f"contains(lower({e}), '{q.lower()}')" for e in (norm("spu_id"), norm("skc_id"), "name"))
    return f"SELECT product_id, shop_name, spu_id, skc_id, name, spec, declared_price, cost_price FROM product_prices WHERE {cond}"


def load_margin_transactions_sql() -> str:
    return (
        "WITH" + margin_facts_sql() + "\nSELECT upload_id, sheet_no, row_no, shop, stock_order, sku_id, day, txn_type, "
        "amount, income, refund, subsidy, fine, violation_id, day_defaulted FROM tx"
    )


def load_margin_fines_sql() -> str:
    return (
        "WITH" + margin_facts_sql() + "\nSELECT upload_id, sheet_no, row_no, shop, stock_order, sku_id, day, txn_type, "
        "amount, income, refund, subsidy, fine, violation_id, day_defaulted FROM fx"
    )


def price_shipments_sql() -> str:
    return (
        "WITH" + margin_facts_sql() + "\nSELECT upload_id, sheet_no, row_no, quantity, unit_declared, unit_cost, "
        "declared_total, cost_total FROM ship"
    )


def inherit_prices_sql(as_of=AS_OF) -> str:
    return (
        "WITH" + margin_facts_sql(as_of) + """,
seen AS (
  SELECT shop, spu_id, skc_id, spec, arg_min(name, {'t': uploaded_at, 'u': upload_id, 's': sheet_no, 'r': row_no}) AS name
  FROM ship GROUP BY ALL
)
SELECT s.shop, s.spu_id, s.skc_id, s.spec, s.name,
  CAST(coalesce(don.d, 0) AS DECIMAL(18,4)) AS declared_price, CAST(coalesce(don.c, 0) AS DECIMAL(18,4)) AS cost_price
FROM seen s
LEFT JOIN don ON don.shop = s.shop AND don.skc_id = s.skc_id
WHERE NOT EXISTS (SELECT 1 FROM cat WHERE cat.shop = s.shop AND cat.spu_id = s.spu_id AND cat.skc_id = s.skc_id AND cat.spec = s.spec)"""
    )


def latest_fines_sql() -> str:
    return (
        "WITH" + margin_facts_sql() + f"""
SELECT CAST(row_number() OVER (ORDER BY day DESC, uploaded_at, upload_id, sheet_no, row_no) AS INTEGER) AS rank,
  upload_id, sheet_no, row_no, shop, day, CASE WHEN stock_order <> '' THEN stock_order ELSE sku_id END AS label, amount
FROM ledger WHERE fine < 0 OR contains(txn_type, '罚款')
ORDER BY day DESC, uploaded_at, upload_id, sheet_no, row_no LIMIT 5"""
    )


def trailing_window_sql(as_of=AS_OF) -> str:
    a = f"DATE '{as_of.isoformat()}'"
    return (
        "WITH" + margin_facts_sql(as_of) + f",\nl AS (SELECT coalesce(max(day), {a}) AS latest FROM ship)\n"
        "SELECT CAST(latest - INTERVAL 29 DAY AS DATE) AS start, latest AS \"end\", latest FROM l"
    )


def shipment_profit_total_sql(year: int = YEAR, as_of=AS_OF) -> str:
    rows = shipment_profit_monthly_sql(year, as_of)
    gp = "gross_profit"
    return f"""
WITH rows AS ({rows}),
t AS (
  SELECT CAST(sum(qty) AS BIGINT) AS qty, sum(declared) AS declared, sum(cost) AS cost, sum(activity) AS activity,
    sum(service) AS service, sum(ad) AS ad, sum(fine) AS fine, sum(refund) AS refund, sum(gross_profit) AS gross_profit,
    count(*) AS n_rows FROM rows
)
SELECT qty, declared, cost, activity, service, ad, fine, refund, gross_profit,
  {_ratio(gp, 'cost')} AS roi, {_ratio('declared', 'qty')} AS declared_per_ticket, {_ratio(gp, 'qty')} AS profit_per_ticket,
  {_ratio('refund', 'activity')} AS refund_rate, {_ratio('activity', 'declared')} AS actual_discount_rate,
  {_ratio('ad', 'activity')} AS ad_sales_ratio, {_ratio('ad', gp)} AS ad_profit_ratio,
  {_ratio('cost', 'activity')} AS cost_sales_ratio, {_ratio(gp, 'activity')} AS sales_profit_rate
FROM t WHERE n_rows > 0"""


def payout_profit_total_sql(year: int = YEAR, as_of=AS_OF) -> str:
    rows = payout_profit_monthly_sql(year, as_of)
    gp = "gross_profit"
    return f"""
WITH rows AS ({rows}),
t AS (
  SELECT CAST(sum(qty) AS BIGINT) AS qty, sum(declared) AS declared, sum(cost) AS cost, sum(activity) AS activity,
    sum(service) AS service, sum(ad) AS ad, sum(delivery_fine) AS delivery_fine, sum(income) AS income,
    sum(subsidy) AS subsidy, sum(refund) AS refund, sum(fine) AS fine, CAST(sum(n) AS BIGINT) AS n,
    sum(gross_profit) AS gross_profit, count(*) AS n_rows FROM rows
)
SELECT qty, declared, cost, activity, service, ad, delivery_fine, income, subsidy, refund, fine, n, gross_profit,
  {_ratio(gp, 'cost + service')} AS roi, {_ratio('declared', 'qty')} AS declared_per_ticket,
  {_ratio(gp, 'qty')} AS profit_per_ticket, {_ratio('refund', 'income')} AS refund_rate,
  {_ratio('activity', 'declared')} AS activity_discount, {_ratio('n', 'qty')} AS settle_count_ratio,
  {_ratio('income', 'declared')} AS settle_amount_discount, {_ratio('income', 'activity')} AS settle_amount_progress,
  0.0 AS discount_diff, {_ratio('abs(fine)', 'income')} AS after_sales_rate,
  {_ratio('delivery_fine', 'income')} AS delivery_fine_rate
FROM t WHERE n_rows > 0"""


def table_counts_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + """,
t AS (
  SELECT 'shops' AS tbl, shop_name AS shop FROM shops
  UNION ALL SELECT 'transactions', shop FROM ctx
  UNION ALL SELECT 'penalties', shop FROM cpen
  UNION ALL SELECT 'shipments', shop FROM cship
  UNION ALL SELECT 'products', """ + _clean("shop_name") + """ FROM product_prices
  UNION ALL SELECT 'products', d.shop FROM cdisc d ANTI JOIN ccat0 c ON c.shop = d.shop AND c.spu_id = d.spu_id AND c.spec = d.spec
)
SELECT tbl AS "table", CASE WHEN grouping(shop) = 0 THEN shop END AS shop, CAST(count(*) AS BIGINT) AS "rows"
FROM t GROUP BY GROUPING SETS ((tbl, shop), (tbl))"""
    )


def shop_board_sql() -> str:
    """shop_board on the latest day of the cash summary."""
    return (
        "WITH" + cash_facts_sql() + """,
sm AS (SELECT shop, day, sum(sales) AS s, sum(refunds) AS r, sum(subsidies) AS b, sum(penalties) AS p FROM cstack GROUP BY ALL),
rowz AS (
  SELECT sh.shop_name AS shop, sh.display_order, coalesce(sm.s, 0) AS total_sales, coalesce(sm.r, 0) AS total_refunds,
    coalesce(sm.b, 0) AS total_subsidies, coalesce(sm.p, 0) AS total_after_sales
  FROM shops sh LEFT JOIN sm ON sm.shop = sh.shop_name AND sm.day = (SELECT max(day) FROM sm)
),
board AS (
  SELECT shop, display_order, total_sales, total_refunds, total_subsidies, total_after_sales, 0 AS g FROM rowz
  UNION ALL
  SELECT NULL, NULL, sum(total_sales), sum(total_refunds), sum(total_subsidies), sum(total_after_sales), 1 FROM rowz
)
SELECT shop, display_order, total_sales, total_refunds, total_subsidies, total_after_sales,
  total_sales + total_subsidies - total_refunds - total_after_sales AS net
FROM board ORDER BY g, display_order"""
    )


def _orders_sql() -> str:
    return """,
ro AS (
  SELECT r.stock_order, sum(r.shipped_amount) AS shipped, max(r.paid_amount) AS paid FROM recon r GROUP BY r.stock_order
),
rated AS (
  SELECT *, CASE WHEN shipped > 0 THEN 100.0 * CAST(paid AS DOUBLE) / CAST(shipped AS DOUBLE) ELSE 0.0 END AS rate FROM ro
)"""


def reconciliation_totals_sql() -> str:
    return (
        "WITH recon AS (" + reconcile_shipments_sql() + ")" + _orders_sql() + """
SELECT CAST(count(*) AS BIGINT) AS orders, CAST(coalesce(sum(shipped), 0) AS DECIMAL(38,4)) AS shipped,
  CAST(coalesce(sum(paid), 0) AS DECIMAL(38,4)) AS paid,
  CASE WHEN coalesce(sum(shipped), 0) > 0 THEN 100.0 * CAST(sum(paid) AS DOUBLE) / CAST(sum(shipped) AS DOUBLE) ELSE 0.0 END AS rate
FROM rated"""
    )


def reconciliation_status_sql() -> str:
    return (
        "WITH recon AS (" + reconcile_shipments_sql() + ")" + _orders_sql() + """,
banded AS (
  SELECT *, CASE WHEN rate >= 100 THEN 'full' WHEN rate >= 80 THEN 'high' WHEN rate >= 50 THEN 'partial'
    WHEN rate > 0 THEN 'low' ELSE 'unpaid' END AS band FROM rated
),
bands AS (SELECT * FROM (VALUES ('full', 0), ('high', 1), ('partial', 2), ('low', 3), ('unpaid', 4)) v(band, o))
SELECT b.band, CAST(count(x.stock_order) AS BIGINT) AS orders, CAST(coalesce(sum(x.shipped), 0) AS DECIMAL(38,4)) AS shipped,
  CAST(coalesce(sum(x.paid), 0) AS DECIMAL(38,4)) AS paid, CAST(count(*) FILTER (WHERE x.rate < 70) AS BIGINT) AS flagged
FROM bands b LEFT JOIN banded x ON x.band = b.band GROUP BY b.band, b.o ORDER BY b.o"""
    )


def search_shipments_sql(stock_order: str = "WB25") -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + f"""
SELECT upload_id, sheet_no, row_no, shop, stock_order, spu_id, sku_id, name, spec, quantity, total_amount, day
FROM cship WHERE {_contains_ascii_ci('stock_order', stock_order)}
ORDER BY day DESC NULLS LAST, uploaded_at DESC, upload_id DESC, row_no DESC, sheet_no DESC"""
    )


def shipment_stats_sql(stock_order: str = "WB25") -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + f"""
SELECT CAST(count(*) AS BIGINT) AS "rows", CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,4)) AS value, CAST(count(DISTINCT stock_order) AS BIGINT) AS orders,
  CAST(count(DISTINCT name) AS BIGINT) AS names
FROM cship WHERE {_contains_ascii_ci('stock_order', stock_order)}"""
    )


def volume_income_trend_sql(as_of=AS_OF) -> str:
    a = f"DATE '{as_of.isoformat()}'"
    return (
        "WITH" + margin_facts_sql(as_of) + f""",
w AS (SELECT coalesce(max(day), {a}) AS latest FROM ship),
b AS (SELECT CAST(latest - INTERVAL 29 DAY AS DATE) AS lo, latest AS hi FROM w),
t AS (
  SELECT day, quantity AS units, 0 AS income FROM ship, b WHERE day BETWEEN lo AND hi
  UNION ALL SELECT day, 0, income FROM ledger, b WHERE day BETWEEN lo AND hi
)
SELECT day, CAST(sum(units) AS BIGINT) AS units, CAST(sum(income) AS DECIMAL(38,4)) AS income FROM t GROUP BY day ORDER BY day"""
    )


def split_order_cells_sql() -> str:
    cell = f"trim(order_cell, {WS})"
    after = f"regexp_extract(trim(split_part({cell}, '，', 2), {WS}), '^([0-9]+)', 1)"
    m_cell = f"trim(string_split({cell}, '/')[-1], {WS})"
    qd = f"regexp_extract({m_cell}, '[,，]{WS_CLASS}*([0-9]+){WS_CLASS}*件', 1)"
    return f"""
WITH s AS (SELECT * FROM {_DISTINCT_SHIP} WHERE order_cell IS NOT NULL)
SELECT 'cash' AS rules, upload_id, row_no,
  CASE WHEN contains({cell}, '，') THEN trim(split_part({cell}, '，', 1), {WS}) ELSE {cell} END AS stock_order,
  CASE WHEN contains({cell}, '，') THEN coalesce(CASE WHEN regexp_matches({after}, '^[0-9]+$') THEN TRY_CAST({after} AS BIGINT) END, 1)
       ELSE 1 END AS quantity
FROM s
UNION ALL
SELECT 'margin', upload_id, row_no,
  CASE WHEN {qd} <> '' THEN trim(regexp_extract({m_cell}, '^([^,，]*)', 1), {WS}) ELSE {m_cell} END,
  coalesce(TRY_CAST(nullif({qd}, '') AS BIGINT), 1)
FROM s"""


def _records_sql(as_of=AS_OF) -> str:
    return "WITH" + margin_facts_sql(as_of) + """,
acc AS (
  SELECT upload_id, count(*) AS n FROM (SELECT upload_id FROM ship UNION ALL SELECT upload_id FROM ledger) GROUP BY 1
),
rec AS (
  SELECT u.upload_id, u.filename, u.shop_name AS shop, u.upload_type AS kind, CAST(u.uploaded_at AS TIMESTAMP) AS uploaded_at,
    CAST(CASE WHEN u.upload_type = 'settlement' AND coalesce(acc.n, 0) = 0 THEN -1 ELSE coalesce(acc.n, 0) END AS BIGINT) AS row_count
  FROM uploads u LEFT JOIN acc ON acc.upload_id = u.upload_id
)"""


def register_uploads_sql(as_of=AS_OF) -> str:
    return _records_sql(as_of) + "\nSELECT * FROM rec"


def upload_history_sql(as_of=AS_OF) -> str:
    return _records_sql(as_of) + """
SELECT *, CASE WHEN row_count = -1 THEN 'failed' WHEN row_count = 0 THEN 'empty' ELSE 'loaded' END AS status
FROM rec ORDER BY uploaded_at DESC, upload_id DESC"""


def revoke_uploads_sql(as_of=AS_OF) -> str:
    return (
        "WITH" + margin_facts_sql(as_of) + """,
rv AS (SELECT upload_id FROM uploads WHERE revoked_at IS NOT NULL)
SELECT 'shipments' AS "table", upload_id, sheet_no, row_no FROM ship WHERE upload_id NOT IN (SELECT upload_id FROM rv)
UNION ALL
SELECT 'ledger', upload_id, sheet_no, row_no FROM ledger WHERE upload_id NOT IN (SELECT upload_id FROM rv)"""
    )


def product_variants_sql() -> str:
    return """
WITH f AS (SELECT shop_name, spu_id FROM product_prices ORDER BY product_id LIMIT 1)
SELECT p.product_id, p.skc_id, p.sku_id, p.name, p.spec, p.declared_price, p.cost_price
FROM product_prices p JOIN f ON p.shop_name = f.shop_name AND p.spu_id = f.spu_id ORDER BY p.spec, p.product_id"""


def refresh_summary_sql() -> str:
    """The refreshed summary equals the summary recomputed over all uploads."""
    return all_shop_summary_sql()


def _upload_records_of(kind: str, as_of=AS_OF) -> str:
    return _records_sql(as_of) + f"""
SELECT upload_id, filename, shop, uploaded_at, row_count,
  CASE WHEN row_count = -1 THEN 'failed' WHEN row_count = 0 THEN 'empty' ELSE 'loaded' END AS status
FROM rec WHERE kind = '{kind}' ORDER BY uploaded_at, upload_id"""


def margin_shipment_upload_sql(as_of=AS_OF) -> str:
    return _upload_records_of("shipment", as_of)


def margin_settlement_upload_sql(as_of=AS_OF) -> str:
    return _upload_records_of("settlement", as_of)


def discover_products_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + f""",
cship_costs AS (
  SELECT cship_dated.*, coalesce(CASE WHEN regexp_matches(trim(c.cost_price_text, {WS}), {PLAIN})
      THEN TRY_CAST(trim(c.cost_price_text, {WS}) AS DECIMAL(18,4)) END, 0) AS file_cost
  FROM cship_dated JOIN csr c ON c.upload_id = cship_dated.upload_id AND c.sheet_no = cship_dated.sheet_no AND c.row_no = cship_dated.row_no
),
firsts AS (
  SELECT shop, spu_id, spec,
    arg_min({{'skc_id': skc_id, 'sku_id': sku_id, 'name': name, 'd': file_declared, 'c': file_cost}},
            {{'t': uploaded_at, 'u': upload_id, 's': sheet_no, 'r': row_no}}) AS f
  FROM cship_costs GROUP BY ALL
)
SELECT shop, spu_id, spec, f.skc_id, f.sku_id, f.name, CAST(f.d AS DECIMAL(18,4)) AS declared_price,
  CAST(f.c AS DECIMAL(18,4)) AS cost_price
FROM firsts x WHERE NOT EXISTS (SELECT 1 FROM ccat0 c WHERE c.shop = x.shop AND c.spu_id = x.spu_id AND c.spec = x.spec)"""
    )


def ledger_daily_summary_sql(as_of=AS_OF) -> str:
    return (
        "WITH" + margin_facts_sql(as_of) + "\nSELECT shop, day, sum(income) AS income, sum(refund) AS refund, "
        "sum(subsidy) AS subsidy, sum(fine) AS fine, CAST(count(*) AS BIGINT) AS n FROM ledger GROUP BY shop, day"
    )


def monthly_close_sql(as_of=AS_OF) -> str:
    """payout_profit_by_shop_month over facts without revoked uploads and
    with shipment totals restated by the price edits."""
    base = payout_profit_by_shop_month_sql(as_of)
    restated = """,
rv AS (SELECT upload_id FROM uploads WHERE revoked_at IS NOT NULL),
ed AS (
  SELECT shop_name AS shop, coalesce(spu_id, '') AS spu_id, coalesce(skc_id, '') AS skc_id, coalesce(spec, '') AS spec,
    arg_max(declared_price, edit_id) FILTER (WHERE declared_price IS NOT NULL) AS d,
    arg_max(cost_price, edit_id) FILTER (WHERE cost_price IS NOT NULL) AS c
  FROM price_edits GROUP BY ALL
),
ship2 AS (
  SELECT s.* REPLACE (
    CASE WHEN ed.d IS NOT NULL THEN CAST(s.quantity * ed.d AS DECIMAL(18,4)) ELSE s.declared_total END AS declared_total,
    CASE WHEN ed.c IS NOT NULL THEN CAST(s.quantity * ed.c AS DECIMAL(18,4)) ELSE s.cost_total END AS cost_total)
  FROM ship s LEFT JOIN ed ON ed.shop = s.shop AND ed.spu_id = s.spu_id AND ed.skc_id = s.skc_id AND ed.spec = s.spec
  WHERE s.upload_id NOT IN (SELECT upload_id FROM rv)
),
ledger2 AS (SELECT * FROM ledger WHERE upload_id NOT IN (SELECT upload_id FROM rv)),
inputs AS ("""
    base = base.replace(",\ninputs AS (", restated, 1)
    return base.replace("FROM ship\n", "FROM ship2\n").replace("FROM ledger\n", "FROM ledger2\n")


def page_results_sql(page: int = 1, per_page: int = 10) -> str:
    return f"""
WITH g AS (SELECT spu_id, count(*) AS n FROM product_prices GROUP BY spu_id),
r AS (SELECT row_number() OVER (ORDER BY spu_id DESC) AS position, spu_id, n, count(*) OVER () AS total FROM g)
SELECT CAST(position AS BIGINT) AS position, spu_id, CAST(n AS BIGINT) AS n_variants, CAST(total AS BIGINT) AS total
FROM r WHERE position > {(page - 1) * per_page} AND position <= {page * per_page} ORDER BY position"""


def trace_order_sql(q: str = "WB2504", as_of=AS_OF) -> str:
    k = q.lower()
    return (
        "WITH" + margin_facts_sql(as_of) + f"""
SELECT * FROM (
  SELECT 'shipment' AS side, upload_id, sheet_no, row_no, shop, stock_order, skc_id AS sku_or_skc, day,
    declared_total AS amount FROM ship
  WHERE contains(lower(stock_order), '{k}') OR contains(lower(coalesce(custom_sku, '')), '{k}')
     OR contains(lower(skc_id), '{k}') OR contains(lower(spu_id), '{k}')
  UNION ALL
  SELECT 'ledger', upload_id, sheet_no, row_no, shop, stock_order, sku_id, day, amount FROM ledger
  WHERE contains(lower(stock_order), '{k}') OR contains(lower(sku_id), '{k}')
) ORDER BY day DESC, side, upload_id, sheet_no, row_no"""
    )


def add_products_sql() -> str:
    return f"""
WITH e AS (
  SELECT edit_id, {_clean('shop_name')} AS shop, {_clean('spu_id')} AS spu_id, {_clean('spec')} AS spec,
    {_clean('new_name')} AS name, declared_price, cost_price
  FROM price_edits WHERE new_name IS NOT NULL
),
last AS (
  SELECT shop, spu_id, spec, arg_max({{'n': name, 'd': declared_price, 'c': cost_price}}, edit_id) AS x
  FROM e WHERE spec <> '' AND shop <> '' AND spu_id <> '' AND name <> '' GROUP BY ALL
),
cat AS (
  SELECT {_clean('shop_name')} AS shop, {_clean('spu_id')} AS spu_id, {_clean('spec')} AS spec,
    arg_min({{'n': name, 'd': declared_price, 'c': cost_price}}, product_id) AS p
  FROM product_prices GROUP BY ALL
)
SELECT coalesce(cat.shop, last.shop) AS shop, coalesce(cat.spu_id, last.spu_id) AS spu_id,
  coalesce(cat.spec, last.spec) AS spec, coalesce(last.x.n, cat.p.n) AS name,
  CAST(coalesce(last.x.d, cat.p.d, 0) AS DECIMAL(18,4)) AS declared_price,
  CAST(coalesce(last.x.c, cat.p.c, 0) AS DECIMAL(18,4)) AS cost_price, cat.shop IS NULL AS added
FROM cat FULL OUTER JOIN last ON cat.shop = last.shop AND cat.spu_id = last.spu_id AND cat.spec = last.spec"""


def reprice_field_sql(as_of=AS_OF) -> str:
    return (
        "WITH" + margin_facts_sql(as_of) + """,
ed AS (
  SELECT shop_name AS shop, coalesce(spu_id, '') AS spu_id, coalesce(skc_id, '') AS skc_id, coalesce(spec, '') AS spec,
    arg_max(declared_price, edit_id) FILTER (WHERE declared_price IS NOT NULL) AS d,
    arg_max(cost_price, edit_id) FILTER (WHERE cost_price IS NOT NULL) AS c
  FROM price_edits GROUP BY ALL
)
SELECT s.upload_id, s.sheet_no, s.row_no, s.shop, s.spu_id, s.skc_id, s.spec, s.quantity,
  CASE WHEN ed.d IS NOT NULL THEN CAST(s.quantity * ed.d AS DECIMAL(18,4)) ELSE s.declared_total END AS declared_total,
  CASE WHEN ed.c IS NOT NULL THEN CAST(s.quantity * ed.c AS DECIMAL(18,4)) ELSE s.cost_total END AS cost_total
FROM ship s LEFT JOIN ed ON ed.shop = s.shop AND ed.spu_id = s.spu_id AND ed.skc_id = s.skc_id AND ed.spec = s.spec"""
    )


def _cash_catalogue_cte() -> str:
    return f""",
cc0 AS (
  SELECT {_clean('shop_name')} AS shop, {_clean('spu_id')} AS spu_id, {_clean('spec')} AS spec,
    arg_min({{'skc_id': {_clean('skc_id')}, 'sku_id': {_clean('sku_id')}, 'name': {_clean('name')},
              'u': declared_price, 'c': cost_price}}, product_id) AS p
  FROM product_prices GROUP BY ALL
),
cship_costs AS (
  SELECT cship_dated.*, coalesce(CASE WHEN regexp_matches(trim(c.cost_price_text, {WS}), {PLAIN})
      THEN TRY_CAST(trim(c.cost_price_text, {WS}) AS DECIMAL(18,4)) END, 0) AS file_cost
  FROM cship_dated JOIN csr c ON c.upload_id = cship_dated.upload_id AND c.sheet_no = cship_dated.sheet_no AND c.row_no = cship_dated.row_no
),
firsts AS (
  SELECT shop, spu_id, spec,
    arg_min({{'skc_id': skc_id, 'sku_id': sku_id, 'name': name, 'u': file_declared, 'c': file_cost}},
            {{'t': uploaded_at, 'u': upload_id, 's': sheet_no, 'r': row_no}}) AS p
  FROM cship_costs GROUP BY ALL
),
ccfull AS (
  SELECT shop, spu_id, spec, p.skc_id, p.sku_id, p.name, CAST(p.u AS DECIMAL(18,4)) AS unit_price,
    CAST(p.c AS DECIMAL(18,4)) AS cost_price, false AS discovered FROM cc0
  UNION ALL
  SELECT f.shop, f.spu_id, f.spec, f.p.skc_id, f.p.sku_id, f.p.name, CAST(f.p.u AS DECIMAL(18,4)),
    CAST(f.p.c AS DECIMAL(18,4)), true FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM cc0 c WHERE c.shop = f.shop AND c.spu_id = f.spu_id AND c.spec = f.spec)
)"""


def cash_catalogue_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + _cash_catalogue_cte()
        + "\nSELECT shop, spu_id, spec, skc_id, sku_id, name, unit_price, cost_price, discovered FROM ccfull"
    )


def product_sales_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + _cash_catalogue_cte() + """,
sold AS (SELECT shop, spu_id, spec, sum(quantity) AS units, sum(total_amount) AS value FROM cship GROUP BY ALL)
SELECT c.shop, c.spu_id, c.spec, c.skc_id, c.sku_id, c.name, c.unit_price, c.cost_price,
  CAST(coalesce(s.units, 0) AS BIGINT) AS units, CAST(coalesce(s.value, 0) AS DECIMAL(38,4)) AS value
FROM ccfull c LEFT JOIN sold s ON s.shop = c.shop AND s.spu_id = c.spu_id AND s.spec = c.spec
ORDER BY c.shop, c.spu_id, c.spec"""
    )


def search_by_keyword_sql(keyword: str = "WB2504") -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + f"""
SELECT 'shipments' AS kind, upload_id, sheet_no, row_no, stock_order AS matched
FROM cship WHERE {_contains_ascii_ci('stock_order', keyword)}
ORDER BY day DESC NULLS LAST, uploaded_at DESC, upload_id DESC, row_no DESC, sheet_no DESC"""
    )


def reset_tables_sql() -> str:
    others = ", ".join(f"('{t}')" for t in (
        "uploads", "products", "shipments", "transactions", "penalties", "ledger", "daily_inputs", "daily_summary"
    ))
    return (
        'SELECT \'shops\' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM shops\n'
        f'UNION ALL SELECT t, CAST(0 AS BIGINT) FROM (VALUES {others}) v(t)'
    )


def reprice_products_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + _cash_catalogue_cte() + f""",
e AS (
  SELECT edit_id, {_clean('shop_name')} AS shop, {_clean('spu_id')} AS spu_id, {_clean('spec')} AS espec,
    declared_price, cost_price, new_name
  FROM price_edits WHERE declared_price IS NOT NULL OR cost_price IS NOT NULL OR new_name IS NOT NULL
),
t AS (
  SELECT c.shop, c.spu_id, c.spec,
    arg_max(e.declared_price, e.edit_id) FILTER (WHERE e.declared_price IS NOT NULL) AS d,
    arg_max(e.cost_price, e.edit_id) FILTER (WHERE e.cost_price IS NOT NULL) AS cc,
    arg_max(e.new_name, e.edit_id) FILTER (WHERE e.new_name IS NOT NULL) AS n
  FROM ccfull c JOIN e ON e.shop = c.shop AND e.spu_id = c.spu_id AND (e.espec = '' OR e.espec = c.spec)
  GROUP BY c.shop, c.spu_id, c.spec
),
cnt AS (SELECT shop, spu_id, spec, count(*) AS k FROM cship GROUP BY ALL)
SELECT c.shop, c.spu_id, c.spec, coalesce(t.n, c.name) AS name,
  CAST(coalesce(t.d, c.unit_price) AS DECIMAL(18,4)) AS unit_price,
  CAST(coalesce(t.cc, c.cost_price) AS DECIMAL(18,4)) AS cost_price,
  CAST(CASE WHEN t.shop IS NOT NULL THEN coalesce(cnt.k, 0) ELSE 0 END AS BIGINT) AS restated
FROM ccfull c
LEFT JOIN t ON t.shop = c.shop AND t.spu_id = c.spu_id AND t.spec = c.spec
LEFT JOIN cnt ON cnt.shop = c.shop AND cnt.spu_id = c.spu_id AND cnt.spec = c.spec"""
    )


def resync_shipment_prices_sql() -> str:
    """resync for every product of the first shop of the board."""
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + _cash_catalogue_cte() + """,
fs AS (SELECT shop_name AS shop FROM shops ORDER BY display_order LIMIT 1),
x AS (
  SELECT s.*, c.name AS cname, c.unit_price AS cunit,
    (s.shop = (SELECT shop FROM fs) AND c.unit_price IS NOT NULL) AS hit
  FROM cship s LEFT JOIN ccfull c ON c.shop = s.shop AND c.spu_id = s.spu_id AND c.spec = s.spec
),
y AS (
  SELECT upload_id, sheet_no, row_no, name AS old_name, unit_price AS old_unit, total_amount AS old_total,
    CASE WHEN hit THEN cname ELSE name END AS name,
    CAST(CASE WHEN hit THEN cunit ELSE unit_price END AS DECIMAL(18,4)) AS unit_price,
    CASE WHEN hit THEN CAST(quantity * cunit AS DECIMAL(18,4)) ELSE total_amount END AS total_amount
  FROM x
)
SELECT upload_id, sheet_no, row_no, name, unit_price, total_amount,
  NOT (name IS NOT DISTINCT FROM old_name AND unit_price IS NOT DISTINCT FROM old_unit
       AND total_amount IS NOT DISTINCT FROM old_total) AS changed
FROM y"""
    )


def monthly_product_sales_sql(year: int = YEAR, month: int = MONTH) -> str:
    """monthly_product_sales for the shop with the largest shipped value."""
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + _cash_catalogue_cte() + f""",
m AS (SELECT * FROM cship WHERE {_month(year, month)}),
top AS (SELECT shop FROM m GROUP BY shop ORDER BY sum(total_amount) DESC, shop LIMIT 1),
a AS (
  SELECT m.spu_id, m.spec,
    arg_min(m.name, {{'t': m.uploaded_at, 'u': m.upload_id, 's': m.sheet_no, 'r': m.row_no}}) AS name,
    CAST(sum(m.quantity) AS BIGINT) AS units, CAST(sum(m.total_amount) AS DECIMAL(38,4)) AS value,
    CAST(coalesce(sum(m.quantity * coalesce(c.cost_price, 0)), 0) AS DECIMAL(38,4)) AS cost,
    CAST(count(DISTINCT m.stock_order) AS BIGINT) AS orders
  FROM m JOIN top ON top.shop = m.shop
  LEFT JOIN ccfull c ON c.shop = m.shop AND c.spu_id = m.spu_id AND c.spec = m.spec
  GROUP BY m.spu_id, m.spec
)
SELECT * FROM a WHERE units > 0 OR value > 0 ORDER BY value DESC, units DESC, spu_id, spec"""
    )


def _cash_outcomes_cte() -> str:
    return """,
cl_tx AS (
  SELECT p.upload_id, count(*) AS lines, count(*) FILTER (WHERE k.upload_id IS NULL) AS rej
  FROM cpr p JOIN cup u ON u.upload_id = p.upload_id LEFT JOIN kup k ON k.upload_id = p.upload_id GROUP BY 1
),
cl_pen AS (
  SELECT f.upload_id, count(*) AS lines, count(*) FILTER (WHERE k.upload_id IS NULL) AS rej
  FROM cfr f JOIN cup u ON u.upload_id = f.upload_id LEFT JOIN kup k ON k.upload_id = f.upload_id GROUP BY 1
),
bad_pen AS (SELECT upload_id, count(*) AS bad FROM pen_parsed WHERE amount IS NULL GROUP BY 1),
cl_ship AS (
  SELECT s.upload_id, count(*) AS lines, count(*) FILTER (WHERE k.upload_id IS NULL) AS rej
  FROM csr s JOIN cup u ON u.upload_id = s.upload_id LEFT JOIN kup k ON k.upload_id = s.upload_id GROUP BY 1
),
ins_tx AS (SELECT upload_id, count(*) AS n FROM ctx GROUP BY 1),
ins_pen AS (SELECT upload_id, count(*) AS n FROM cpen GROUP BY 1),
ins_ship AS (SELECT upload_id, count(*) AS n FROM cship GROUP BY 1),
cash_out AS (
  SELECT l.upload_id, 'transactions' AS target, coalesce(i.n, 0) AS inserted, l.rej AS rejected, l.lines
  FROM cl_tx l LEFT JOIN ins_tx i ON i.upload_id = l.upload_id
  UNION ALL
  SELECT l.upload_id, 'penalties', coalesce(i.n, 0), l.rej + coalesce(b.bad, 0), l.lines
  FROM cl_pen l LEFT JOIN ins_pen i ON i.upload_id = l.upload_id LEFT JOIN bad_pen b ON b.upload_id = l.upload_id
  UNION ALL
  SELECT l.upload_id, 'shipments', coalesce(i.n, 0), l.rej, l.lines
  FROM cl_ship l LEFT JOIN ins_ship i ON i.upload_id = l.upload_id
)"""


def cash_import_sql() -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + _cash_outcomes_cte() + """
SELECT upload_id, target, CAST(inserted AS BIGINT) AS inserted, CAST(lines - inserted - rejected AS BIGINT) AS skipped,
  CAST(rejected AS BIGINT) AS rejected FROM cash_out"""
    )


def load_outcomes_sql(as_of=AS_OF) -> str:
    return (
        "WITH" + cash_facts_sql() + "," + cash_shipments_sql() + _cash_outcomes_cte() + "," + margin_facts_sql(as_of) + """,
m_out AS (
  SELECT l.upload_id, 'shipments' AS target, coalesce(i.n, 0) AS inserted, l.rej AS rejected, l.lines
  FROM (SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE rejected) AS rej FROM ship_lines GROUP BY 1) l
  LEFT JOIN (SELECT upload_id, count(*) AS n FROM ship GROUP BY 1) i ON i.upload_id = l.upload_id
  UNION ALL
  SELECT l.upload_id, 'transactions', coalesce(i.n, 0), 0, l.lines
  FROM (SELECT upload_id, count(*) AS lines FROM tx_cells GROUP BY 1) l
  LEFT JOIN (SELECT upload_id, count(*) AS n FROM tx GROUP BY 1) i ON i.upload_id = l.upload_id
  UNION ALL
  SELECT l.upload_id, 'fines', coalesce(i.n, 0), l.rej, l.lines
  FROM (SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE violation_id IS NULL) AS rej FROM fine_cells GROUP BY 1) l
  LEFT JOIN (SELECT upload_id, count(*) AS n FROM fx GROUP BY 1) i ON i.upload_id = l.upload_id
)
SELECT 'cash' AS rules, upload_id, CASE WHEN target = 'penalties' THEN 'fines' ELSE target END AS target,
  CAST(inserted AS BIGINT) AS inserted, CAST(lines - inserted - rejected AS BIGINT) AS skipped, CAST(rejected AS BIGINT) AS rejected
FROM cash_out
UNION ALL
SELECT 'margin', upload_id, target, CAST(inserted AS BIGINT), CAST(lines - inserted - rejected AS BIGINT), CAST(rejected AS BIGINT)
FROM m_out"""
    )


def margin_catalogue_sql(as_of=AS_OF) -> str:
    new = inherit_prices_sql(as_of).split("\nSELECT s.shop", 1)
    return (
        new[0] + """,
reg AS (
  SELECT s.shop, s.spu_id, s.skc_id, s.spec, s.name,
    CAST(coalesce(don.d, 0) AS DECIMAL(18,4)) AS declared_price, CAST(coalesce(don.c, 0) AS DECIMAL(18,4)) AS cost_price
  FROM seen s LEFT JOIN don ON don.shop = s.shop AND don.skc_id = s.skc_id
  WHERE NOT EXISTS (SELECT 1 FROM cat WHERE cat.shop = s.shop AND cat.spu_id = s.spu_id AND cat.skc_id = s.skc_id AND cat.spec = s.spec)
)
SELECT CAST(product_id AS BIGINT) AS product_id, shop_name AS shop, coalesce(spu_id, '') AS spu_id,
  coalesce(skc_id, '') AS skc_id, sku_id, name, coalesce(spec, '') AS spec,
  CAST(declared_price AS DECIMAL(18,4)) AS declared_price, CAST(cost_price AS DECIMAL(18,4)) AS cost_price
FROM product_prices
UNION ALL
SELECT NULL, shop, spu_id, skc_id, NULL, name, spec, declared_price, cost_price FROM reg"""
    )


def product_profit_sql() -> str:
    return f"""
    WITH s AS ({load_margin_shipments_sql()}), l AS ({unified_ledger_sql()}),
    arrived AS (SELECT s.*, r.sku_id, u.uploaded_at FROM s JOIN shipment_rows r USING (upload_id, sheet_no, row_no) JOIN uploads u USING (upload_id)),
    facts AS (
        SELECT shop, sku_id, name, uploaded_at, upload_id, sheet_no, row_no, quantity, cost_total, 0 AS income, 0 AS refund, 0 AS subsidy, 0 AS fine FROM arrived
        UNION ALL
        SELECT shop, sku_id, NULL, NULL, NULL, NULL, NULL, 0, 0, income, refund, subsidy, fine FROM l
    ),
    sums AS (
        SELECT shop, regexp_replace(trim(coalesce(sku_id, '')), '^([0-9]+)\\.0$', '\\1') AS sku_id,
            first(name ORDER BY uploaded_at, upload_id, sheet_no, row_no) FILTER (upload_id IS NOT NULL) AS name,
            sum(quantity)::BIGINT AS qty, sum(cost_total) AS cost, sum(income) AS income, abs(sum(refund)) AS refund,
            sum(subsidy) AS subsidy, abs(sum(fine)) AS fine
        FROM facts GROUP BY 1, 2
    )
    SELECT *, income - cost - refund - subsidy - fine AS gross_profit,
        CASE WHEN cost = 0 THEN 0 ELSE (income - cost - refund - subsidy - fine)::DOUBLE / cost::DOUBLE END AS roi,
        CASE WHEN income = 0 THEN 0 ELSE refund::DOUBLE / income::DOUBLE END AS refund_rate
    FROM sums"""


def repeated_uploads_sql() -> str:
    tables = {"shipment_rows": SHIPMENT_CELLS, "payout_rows": PAYOUT_CELLS, "fine_rows": FINE_CELLS}
    found = " UNION ALL ".join(
        f"SELECT upload_id, first_value(upload_id) OVER (PARTITION BY {', '.join(cells)} ORDER BY uploaded_at, upload_id) AS first_upload_id "
        f"FROM {table} JOIN uploads USING (upload_id)"
        for table, cells in tables.items()
    )
    return f"""
    WITH found AS ({found}),
    pairs AS (SELECT upload_id, first_upload_id, count(*) AS repeated FROM found GROUP BY ALL),
    shares AS (SELECT *, sum(repeated) OVER (PARTITION BY upload_id)::BIGINT AS lines FROM pairs)
    SELECT upload_id, first_upload_id, u.shop_name AS shop, f.shop_name AS first_shop,
        trim(coalesce(u.shop_name, '')) <> trim(coalesce(f.shop_name, '')) AS other_shop,
        repeated, lines, repeated / lines AS share
    FROM shares JOIN uploads u USING (upload_id) JOIN uploads f ON f.upload_id = first_upload_id
    WHERE upload_id <> first_upload_id"""


def payout_cohorts_sql() -> str:
    return f"""
    WITH s AS ({load_cash_shipments_sql()}), t AS ({load_cash_transactions_sql()}),
    orders AS (SELECT shop, stock_order, date_trunc('month', day)::DATE AS month, sum(total_amount) AS value FROM s WHERE day IS NOT NULL GROUP BY ALL),
    posted AS (
        SELECT *, coalesce(
            try_cast(regexp_extract(replace(trim(posted_at), '/', '-'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE),
            DATE '1899-12-30' + try_cast(floor(try_cast(trim(posted_at) AS DOUBLE)) AS INTEGER)
        ) AS posted FROM t WHERE txn_type = '销售回款'
    ),
    lags AS (
        SELECT shop, month, datediff('month', month, posted) AS lag, amount FROM orders JOIN posted USING (shop, stock_order)
        UNION ALL SELECT DISTINCT shop, month, 0, 0 FROM orders
    ),
    paid AS (SELECT shop, month, lag, sum(amount) AS paid FROM lags GROUP BY ALL),
    shipped AS (SELECT shop, month, sum(value) AS shipped FROM orders GROUP BY ALL),
    so_far AS (SELECT *, sum(paid) OVER (PARTITION BY shop, month ORDER BY lag NULLS LAST) AS paid_to_date FROM paid)
    SELECT shop, month, lag::INTEGER AS lag, shipped, paid, paid_to_date,
        CASE WHEN shipped > 0 THEN 100 * paid_to_date::DOUBLE / shipped::DOUBLE ELSE 0 END AS rate
    FROM so_far JOIN shipped USING (shop, month)"""
