"""Retail customer and sales layers on Spark.

Raw landing files of a retail chain are cleaned into a processed layer, joined into
two gold tables (customers and sale lines) and profiled for data quality at every
layer. Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs on a laptop or on a cluster.

Subpackages:

* ``sources``   - table contracts, readers and writers (Parquet, JSON Lines, calendar)
* ``functions`` - column expressions shared by the operators
* ``operators`` - generic building blocks: cleaning, joins, profiling, dedup, windows
* ``plans``     - the jobs and reports of the customer and sales domains
* ``streaming`` - Structured Streaming versions of the receipt loads
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
