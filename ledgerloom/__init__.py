"""Marketplace shipment, payout and profit analytics on Spark.

A seller who runs several shops on one marketplace uploads the marketplace's
shipment and settlement exports, keeps a priced product catalogue and types in
daily figures by hand.  This package loads those exports (cleaning,
deduplicating and pricing them), keeps the stored tables, and reports cash flow,
profit, reconciliation and search results -- every step a DataFrame job.

Two rule sets coexist because the business grew two bookkeeping habits:

* ``cash`` -- a cash-flow ledger: exact transaction types, per-shop daily
  summaries, statements and shipment/payout reconciliation.
* ``margin`` -- a margin ledger: tolerant loaders, a unified income/refund/
  subsidy/fine ledger and shipment- and payout-basis profit reports.

Subpackages:

* ``functions`` -- column expressions for cleaning cells (text, numbers, dates,
  order cells, transaction classes, ratios).
* ``operators`` -- DataFrame-to-DataFrame jobs (loaders, reports, searches,
  corrections).
* ``sources`` -- reading raw tables and export files, writing stored tables and
  CSV exports.
* ``plans`` -- end-to-end jobs over a folder of raw tables.
* ``streaming`` -- the landing-folder ingest stream.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
