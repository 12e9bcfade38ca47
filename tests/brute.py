"""Plain-Python versions of the feed rules, for brute-force comparison."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

import pyarrow.parquet as pq

SPACE = " \t\n\r\x0b\x0c"
LIVE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
ARCHIVE = re.compile(r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) \+0000 (\d{4})")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def live_time(s):
    if not isinstance(s, str) or not LIVE.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def archive_time(s):
    m = ARCHIVE.fullmatch(s) if isinstance(s, str) else None
    if not m or m.group(2) not in MONTHS:
        return None
    try:
        return dt.datetime(int(m.group(7)), MONTHS.index(m.group(2)) + 1, int(m.group(3)),
                           int(m.group(4)), int(m.group(5)), int(m.group(6)))
    except ValueError:
        return None


def json_object(text):
    if text is None:
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: p)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, list):
        return None
    return dict(pairs)


def fold(text):
    return None if text is None else "".join(c for c in unicodedata.normalize("NFKD", text) if ord(c) < 128)


def terms(folder, limit=99):
    best = {}
    for r in rows(folder, "artist_lines"):
        if 1 <= r["line_no"] <= limit:
            t = r["line"].strip(SPACE).lower()
            if t and (t not in best or r["line_no"] < best[t]):
                best[t] = r["line_no"]
    return [t for t, _ in sorted(best.items(), key=lambda kv: (kv[1], kv[0]))]


def tag(text, term_list):
    low = text.lower()
    return next((t for t in term_list if t in low), None)


def posts(folder):
    """Valid posts of the posts topic, each (partition, offset) once."""
    seen, out = set(), []
    for r in rows(folder, "topic_messages"):
        if r["topic"] != "twitter" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        obj = json_object(r["value"].decode("utf-8", "replace") if r["value"] is not None else None)
        if obj is None or not isinstance(obj.get("text"), str):
            continue
        t = live_time(obj.get("time"))
        if t is not None:
            out.append({"partition": r["partition"], "offset": r["offset"], "text": obj["text"], "time": t})
    return out
