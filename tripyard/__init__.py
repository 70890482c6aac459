"""tripyard: ride-hailing analytics and warehousing on Spark.

The package turns raw ride operations data (flat daily ride files, the
operational trip store and raw movie-catalog API captures) into cleaned
tables, normalized lookups, star schemas and reports. Every job is a
function from DataFrames to DataFrames; reading and writing stay at the
edges (``tripyard.sources`` and ``tripyard.operators.storage``).

Sub-packages:

* ``functions``  column expressions (text cleaning, money, time, parsing)
* ``operators``  reusable table operators (rule checks, keys, ranks, ordered sequences)
* ``sources``    readers for Parquet tables, CSV ride files and JSON landing folders
* ``plans``      the reports and jobs themselves
* ``streaming``  Structured Streaming ingestion of daily ride files
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
