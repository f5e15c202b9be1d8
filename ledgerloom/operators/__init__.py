"""DataFrame-to-DataFrame jobs: loaders, reports, searches and corrections.

Operators take and return DataFrames and never read paths themselves, so the
same operator runs on raw exports, on stored tables or on a stream's
micro-batch.
"""
