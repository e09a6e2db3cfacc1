"""Readers and writers: declared-schema scans, text formats, paged APIs, workbooks, JDBC,
tables, CSV and views."""

from tessa.sources.readers import read_delimited, read_edges, read_query, read_table

__all__ = [
    "read_table", "read_delimited", "read_edges", "read_query",
    
]
