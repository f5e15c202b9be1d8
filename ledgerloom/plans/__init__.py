"""End-to-end jobs over a folder of raw tables.

Each job takes ``(spark, data_dir)`` plus the parameters a report page
offers, reads the raw tables, runs the operators and returns a DataFrame.
Jobs that write stored tables create a fresh store under the session's
``spark.checkpoint.dir``.  ``reference_sql`` states what many of the jobs
return as DuckDB SQL, for tests.
"""
