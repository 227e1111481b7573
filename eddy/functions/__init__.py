"""Column expressions shared by the operators."""

from eddy.functions.text import decode_utf8, epoch_seconds, floor_div, tokens
from eddy.functions.json import (
    JSON_OPTIONS,
    MESSAGE_FIELDS,
    accepted_message,
    field_text,
    parse_messages,
    reject_reason,
    with_json_object,
    with_reject_reason,
)

__all__ = [
    "decode_utf8",
    "epoch_seconds",
    "floor_div",
    "tokens",
    "JSON_OPTIONS",
    "MESSAGE_FIELDS",
    "accepted_message",
    "field_text",
    "parse_messages",
    "reject_reason",
    "with_json_object",
    "with_reject_reason",
]
