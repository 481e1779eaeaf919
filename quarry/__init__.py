"""quarry: everyday table analytics on Spark.

The library reads raw exports (Parquet, delimited text, stored JSON responses),
checks and normalises them, and answers the questions a data team asks of
ticket sales, court cases, movie ratings, stock prices, vote counts and
business listings.  Every job is a function from DataFrames to a DataFrame,
built from Spark's own expressions so that Catalyst plans it and the work
stays on the executors.

Subpackages:

* ``sources``   -- declared schemas and readers/writers (Parquet, CSV, JSON
  payloads, catalog tables, JDBC).
* ``functions`` -- column expressions (percentages, NaN handling, time).
* ``operators`` -- reusable table operators (de-duplication, top-k, dense
  keys, equal-width bins, profiling, constraint checks).
* ``plans``     -- the analytic jobs, one module per subject area.
* ``streaming`` -- Structured Streaming versions of the running totals.
* ``jobs``      -- the registry of named jobs; ``python -m quarry`` runs one.
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
