"""tradeloom: generate, store, check, rank and lay out large contract-reporting tables on Spark.

Every job is a plain function over DataFrames built from Spark's own operators, so
Catalyst prunes columns, pushes filters into the scan and plans shuffles itself.

Sub-packages:

* ``functions`` -- column expressions: reproducible hash draws, generators, time helpers.
* ``sources``   -- reading the raw tables, catalog steps, managed tables, load requests.
* ``operators`` -- DataFrame-to-DataFrame building blocks: windows (with skew-safe
  ordered scans), layouts and profiles, data-quality checks, sketches.
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming ingestion, running totals and de-duplication.
"""

__version__ = "0.1.0"
