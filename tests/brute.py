"""Plain-Python statements of what the message-log reports return.

They read the same Parquet files with pyarrow and compute each answer row
by row, independently of Spark, for comparison in the tests.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

HEX = re.compile(r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})")


def messages(base: str, topics=None):
    t = pq.read_table(os.path.join(base, "feed_messages.parquet")).to_pylist()
    seen, out = set(), []
    for r in t:
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen or (topics and r["topic"] not in topics):
            continue
        seen.add(k)
        v = r["value"]
        r["text"] = None if v is None else bytes(v).decode("utf-8", "replace")
        r["timestamp"] = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(r)
    return out


def parse_post(text):
    """Five strings and a corrupt flag, by Python's own literal parser."""
    nothing = (None,) * 5 + (True,)
    if not text or not text.lstrip().startswith("{"):
        return nothing
    try:
        obj = json.loads(text)
    except ValueError:
        if re.search(r"(?<!\\)(?:\\\\)*\\U", text):
            return nothing
        try:
            obj = ast.literal_eval(text)
        except (ValueError, SyntaxError, MemoryError, RecursionError):
            return nothing
    if not isinstance(obj, dict):
        return nothing

    def s(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float)):
            return repr(v)
        return v
    return tuple(s(obj.get(k)) for k in ("title", "text", "url", "upvotes", "comments")) + (False,)


def json_array(text):
    if text is None or not text.lstrip().startswith("["):
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def count(text, lit):
    return text.count(lit) if lit else 0


def window_of(ts: dt.datetime, capture=120, pause=30):
    us = int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    cycle = (capture + pause) * 1_000_000
    start = us - us % cycle
    if us - start >= capture * 1_000_000:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)


def keywords(base):
    return [r["keyword"] for r in pq.read_table(os.path.join(base, "relevance_keywords.parquet")).to_pylist()]


def entities(base):
    return pq.read_table(os.path.join(base, "tracked_entities.parquet")).to_pylist()


def relevant_lines(base):
    kws = [k.lower() for k in keywords(base)]
    return [m for m in messages(base, {"reddit_producer"})
            if m["text"] is not None and any(k in m["text"].lower() for k in kws)]


def captured(base):
    out = []
    for m in relevant_lines(base):
        w = window_of(m["timestamp"])
        if w is not None:
            out.append(dict(m, window_start=w))
    return out
