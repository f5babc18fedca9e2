"""Jobs over named tables in a folder.

Each job function takes ``(spark, folder)``, reads the tables it needs from ``<folder>/<table>.parquet``
and returns its result as a lazy DataFrame. Where a SQL statement over the same tables states the result,
it sits beside the job as a constant ending in ``_SQL`` and the tests compare the two.
"""
