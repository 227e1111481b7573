"""A small, slow, independent model of the message and line rules, for checking results.

It parses JSON by recursive descent in plain Python (unquoted names and
single quotes allowed, everything else strict) and computes expected query
results row by row from pyarrow tables. Only for tests on small tables.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

WS = " \t\r\n"
_NUM = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_NAME = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")


class Bad(Exception):
    pass


class Num(str):
    """A JSON number, kept as written."""


def _ws(s: str, i: int) -> int:
    while i < len(s) and s[i] in WS:
        i += 1
    return i


def _string(s: str, i: int) -> tuple[str, int]:
    q = s[i]
    i += 1
    out = []
    while True:
        if i >= len(s):
            raise Bad("open string")
        c = s[i]
        if c == q:
            return "".join(out), i + 1
        if ord(c) < 0x20:
            raise Bad("control char")
        if c == "\\":
            i += 1
            if i >= len(s):
                raise Bad("escape")
            e = s[i]
            if e in "\"\\/":
                out.append(e)
            elif e == "'" and q == "'":
                out.append(e)
            elif e in "bfnrt":
                out.append({"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}[e])
            elif e == "u":
                h = s[i + 1 : i + 5]
                if len(h) < 4 or not re.fullmatch(r"[0-9A-Fa-f]{4}", h):
                    raise Bad("bad unicode escape")
                out.append(chr(int(h, 16)))
                i += 4
            else:
                raise Bad("bad escape")
            i += 1
        else:
            out.append(c)
            i += 1


def _value(s: str, i: int):
    i = _ws(s, i)
    if i >= len(s):
        raise Bad("eof")
    c = s[i]
    if c == "{":
        obj = {}
        i = _ws(s, i + 1)
        if i < len(s) and s[i] == "}":
            return obj, i + 1
        while True:
            i = _ws(s, i)
            if i < len(s) and s[i] in "\"'":
                k, i = _string(s, i)
            else:
                m = _NAME.match(s, i)
                if not m:
                    raise Bad("name")
                k, i = m.group(0), m.end()
            i = _ws(s, i)
            if i >= len(s) or s[i] != ":":
                raise Bad("colon")
            v, i = _value(s, i + 1)
            obj[k] = v
            i = _ws(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "}":
                return obj, i + 1
            raise Bad("object end")
    if c == "[":
        arr = []
        i = _ws(s, i + 1)
        if i < len(s) and s[i] == "]":
            return arr, i + 1
        while True:
            v, i = _value(s, i)
            arr.append(v)
            i = _ws(s, i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            if i < len(s) and s[i] == "]":
                return arr, i + 1
            raise Bad("array end")
    if c in "\"'":
        return _string(s, i)
    for lit, val in (("true", True), ("false", False), ("null", None)):
        if s.startswith(lit, i):
            return val, i + len(lit)
    m = _NUM.match(s, i)
    if m and m.end() > i:
        return Num(m.group(0)), m.end()
    raise Bad("value")


def parse_one(s: str):
    """The single JSON value of ``s`` (white space around allowed); raises Bad otherwise."""
    v, i = _value(s, 0)
    if _ws(s, i) != len(s):
        raise Bad("trailing")
    return v


def reason(raw: bytes | None) -> tuple[str | None, dict | None]:
    """(reject reason or None, parsed object when accepted)."""
    if raw is None:
        return "null", None
    try:
        s = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    if s.strip(WS) == "":
        return "empty", None
    try:
        v = parse_one(s)
    except (Bad, RecursionError):
        return "malformed", None
    if not isinstance(v, dict):
        return "not_object", None
    return None, v


def _compact(v) -> str:
    if isinstance(v, Num):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    if isinstance(v, str):
        import json

        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return "{" + ",".join(f"{_compact(k)}:{_compact(x)}" for k, x in v.items()) + "}"


def text(obj: dict, field: str) -> str | None:
    """A field as text: strings as they are, numbers and booleans as written, nested as JSON."""
    v = obj.get(field)
    if v is None:
        return None
    if isinstance(v, str) and not isinstance(v, Num):
        return v
    return _compact(v)


def message_id(obj: dict) -> int | None:
    v = obj.get("messageId")
    if isinstance(v, Num) and re.fullmatch(r"-?(0|[1-9][0-9]*)", v):
        n = int(v)
        if -(2**63) <= n < 2**63:
            return n
    return None


def epoch_floor(ts) -> int:
    """Whole epoch seconds of a timezone-aware datetime, rounded down."""
    us = (ts.timestamp() * 1_000_000)
    return math.floor(round(us) / 1_000_000)


def distinct_records(path: str) -> list[dict]:
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def java_split(line: str) -> list[str]:
    """Java's ``line.split(" ")``: trailing empty tokens dropped, all-space line gives none."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def topic_a_seconds(records: list[dict]) -> list[tuple[int, str | None]]:
    """(second, messageType) of every accepted topic-a record."""
    out = []
    for r in records:
        why, obj = reason(r["value"])
        if why is None:
            t = text(obj, "topic")
            if t is not None and t.lower() == "a":
                out.append((epoch_floor(r["timestamp"]), text(obj, "messageType")))
    return out


def windows_by_type(secs: list[tuple[int, str | None]], length: int, slide: int) -> Counter:
    c = Counter()
    for sec, mt in secs:
        first = (sec // slide + 1) * slide
        for k in range(length // slide):
            c[(first + k * slide, mt)] += 1
    return c


def window_totals(secs: list[tuple[int, str | None]], length: int, slide: int) -> dict:
    by_type = windows_by_type(secs, length, slide)
    totals = defaultdict(int)
    for (end, _), n in by_type.items():
        totals[end] += n
    lo, hi = min(totals), max(totals)
    return {e: totals.get(e, 0) for e in range(lo, hi + 1, slide)}
