"""Readers for Kafka topics, text sockets and their landed copies."""

from eddy.sources.kafka import (
    KAFKA_SCHEMA,
    RECORD_ID,
    decode_values,
    distinct_records,
    landed_records,
    select_topics,
    stream_landed_records,
    subscribe,
)
from eddy.sources.socket import SOCKET_SCHEMA, landed_lines, socket_lines, stream_landed_lines
from eddy.sources.tables import read_table

__all__ = [
    "KAFKA_SCHEMA",
    "RECORD_ID",
    "SOCKET_SCHEMA",
    "decode_values",
    "distinct_records",
    "landed_lines",
    "landed_records",
    "read_table",
    "select_topics",
    "socket_lines",
    "stream_landed_lines",
    "stream_landed_records",
    "subscribe",
]
