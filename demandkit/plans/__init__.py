"""Jobs: each reads the tables of one folder and returns its result DataFrame.

A job function takes ``(spark, folder)`` where ``folder`` holds one Parquet
file per input table (``<folder>/<table>.parquet``).  Jobs that must write
(clean tables, CSV exports, models) write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
