"""Schemas, readers and sinks."""

from paddock.sources.schemas import TABLES, COPY_KEYS
from paddock.sources.readers import (
    read_table, stream_records, expand_payloads, read_csv, literal_table,
    query_frames,
)
from paddock.sources.sinks import write_csv, replace_table, merge_into

__all__ = [
    "TABLES", "COPY_KEYS", "read_table", "stream_records", "expand_payloads",
    "read_csv", "literal_table", "query_frames", "write_csv", "replace_table",
    "merge_into",
]
