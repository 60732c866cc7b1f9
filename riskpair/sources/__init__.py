"""Sources and sinks: raw CSV and lake readers, streams, catalog tables, publish targets."""

from riskpair.sources.readers import (
    MissingColumnError,
    load_messages,
    load_transactions,
    read_lake,
    read_messages,
    read_table,
    read_transactions,
    stream_messages,
    stream_path,
    stream_transactions,
)

__all__ = [
    "MissingColumnError",
    "load_messages",
    "load_transactions",
    "read_lake",
    "read_messages",
    "read_table",
    "read_transactions",
    "stream_messages",
    "stream_path",
    "stream_transactions",
]
