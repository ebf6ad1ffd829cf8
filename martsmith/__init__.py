"""martsmith: dashboard-ready commerce and mobility marts built on Spark.

The library turns raw shop exports and yellow-taxi trip records into order
and trip facts, a set of aggregate marts, dashboard slices and headline
insights, and it loads, stores, validates and exports them.  Every operator
is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans it and executors run it in parallel.

Subpackages:

* ``functions``  -- shared column expressions (exact rounding, calendar buckets)
* ``sources``    -- readers: raw shop tables, trip files, zone lookup, CSV
* ``operators``  -- the facts, marts, dashboard queries and data-quality checks
* ``sinks``      -- stored tables with a lookup-friendly layout, CSV export
* ``plans``      -- end-to-end jobs (load, materialize, validate, refresh)
* ``streaming``  -- continuous trip ingest and a continuously updated mart
"""

__version__ = "0.1.0"
