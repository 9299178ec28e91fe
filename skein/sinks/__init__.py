"""Writers: text, JSON lines, catalog tables, search-index bulk files and
one file set per event-time window."""

from skein.sinks.files import (
    append_table,
    bulk_action_lines,
    window_label,
    write_bulk_index,
    write_json_lines,
    write_per_window,
    write_text,
)
from skein.sinks.versions import create_divided_table, parts_of, part_of, quoted, replace_parts, replace_table

__all__ = [
    "append_table",
    "bulk_action_lines",
    "quoted",
    "create_divided_table",
    "part_of",
    "parts_of",
    "replace_parts",
    "replace_table",
    "window_label",
    "write_bulk_index",
    "write_json_lines",
    "write_per_window",
    "write_text",
]
