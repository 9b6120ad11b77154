"""riskframe: Spark-native profiling, cleaning, feed maintenance and binary risk
modelling for card-account data.

Every operator takes and returns Spark DataFrames (or fitted Spark ML models),
so the same code runs on a laptop session or a large cluster.  The package is
laid out as:

* ``sources``   – reading tables, delimited exports and raw export lines.
* ``functions`` – reusable Column expressions (recodes, hashing, Pearson).
* ``operators`` – cleaning, profiling, correlation, deduplication and
  statement-feed operators over DataFrames.
* ``plans``     – feature preparation, metrics, model training and selection.
* ``streaming`` – restartable Structured Streaming jobs over the feeds.
* ``jobs``      – ready-made jobs of ``(spark, tables_dir)`` that read the
  account tables and return a result DataFrame.
"""

__version__ = "0.1.0"
