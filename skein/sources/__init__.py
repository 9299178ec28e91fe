"""Readers: text lines, typed TSV loads, stored tables and SQL sources."""

from skein.sources.files import (
    load_tsv,
    read_landed_files,
    read_lines,
    read_messages,
    read_query,
    read_table,
    read_table_file,
)

__all__ = ["load_tsv", "read_landed_files", "read_lines", "read_messages", "read_query", "read_table", "read_table_file"]
