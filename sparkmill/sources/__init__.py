"""Readers and writers.

Line tables (``file``, ``line_no``, ``value``) are the common input: one row per line of a source file.
They come either from Parquet tables of that layout or from plain text files read by Spark.
"""

from sparkmill.sources.lines import read_line_table, read_text_lines, read_table
from sparkmill.sources.delimited import read_csv, read_delimited, read_fixed_width, read_pairs
from sparkmill.sources.sinks import write_key_values, write_records, format_key_values, format_records

__all__ = [
    "read_line_table", "read_text_lines", "read_table", "read_csv", "read_delimited", "read_fixed_width",
    "read_pairs", "write_key_values", "write_records", "format_key_values", "format_records",
]
