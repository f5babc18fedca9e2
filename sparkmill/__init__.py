"""sparkmill: batch and streaming analytics over text lines, logs and labelled tables on Apache Spark.

Every operator is a plain function from DataFrames (or column expressions) to DataFrames, built from
Spark SQL expressions or Spark ML stages so that Catalyst plans it and it runs at cluster scale.

Packages:
    sources    readers for line tables and delimited or fixed-width text, and key/value and record writers
    functions  column expressions: tokenizing, field splitting, strict casts, time parsing, encryption
    operators  table operators grouped by subject (plays, calls, weather, words, patents, payroll, ...)
    plans      jobs that read named tables from a folder and run a whole computation
    streaming  incremental versions of the jobs over arriving files, and idempotent batch merges
"""

__version__ = "0.1.0"
