"""Ready-to-run jobs.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame, with the documented defaults of the hourly run (run time
2026-01-17 03:10:00 UTC, 30-day window, lead time 7, safety factor 0.3,
overstock limit 60 days, opening stock 100).  The ``*_sql`` modules hold
DuckDB statements of the same results, used by the tests.
"""
