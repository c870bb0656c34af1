"""Readers and writers: stored tables, export files and message feeds."""

from delaycast.sources.export import read_export_files, scan_incidents, split_fields
from delaycast.sources.feeds import (
    decode_delay_feed,
    decode_reason_feed,
    read_feed,
    to_envelope,
    write_messages,
)
from delaycast.sources.tables import read_table

__all__ = [
    "decode_delay_feed",
    "decode_reason_feed",
    "read_export_files",
    "read_table",
    "scan_incidents",
    "split_fields",
    "to_envelope",
    "write_messages",
]
