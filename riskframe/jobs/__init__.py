"""Ready-made jobs over a folder of the data set's Parquet tables.

Each job is a function of ``(spark, tables_dir)`` that reads the tables it
needs from ``tables_dir`` and returns its result as a DataFrame.  Jobs that
produce a table write it under the session's output folder (see
``riskframe.session``) and return the written table read back.
"""
