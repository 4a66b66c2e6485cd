"""Decoding of page-view messages that the tests encode byte by byte."""

import os
import struct

from streamlens.plans import pages
from streamlens.sources.page_views import PAGE_VIEW_FIELDS, decode_messages, rejected_messages, valid_views


def number(n):
    n &= 2**64 - 1
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def encoded(**values):
    """A message with these fields, present even if zero or empty."""
    out = b""
    for i, (name, kind) in enumerate(PAGE_VIEW_FIELDS.items(), 1):
        if name in values:
            v = values[name]
            if kind == "string":
                out += number(i << 3 | 2) + number(len(v.encode())) + v.encode()
            elif kind == "double":
                out += number(i << 3 | 1) + struct.pack("<d", v)
            else:
                out += number(i << 3) + number(v)
    return out


FULL = {n: {"string": "é" + n, "double": -0.5, "long": 2**40 + 7, "int": -3}[k] for n, k in PAGE_VIEW_FIELDS.items()}
LEAST = {"event_id": "", "nginx_time_ms": 0, "app_key": -1, "event": "", "event_time_ms": 0}
#: Made up for the test; most are damaged on purpose.
MESSAGES = [
    encoded(**FULL), encoded(**LEAST), encoded(**LEAST) + number(60 << 3 | 2) + b"\x02hi", encoded(**LEAST),
    None, b"", b"ping", encoded(**FULL)[:-3], encoded(**{k: v for k, v in FULL.items() if k not in ("event", "app_key")}),
    encoded(**LEAST) + number(4 << 3 | 2) + b"\x02\xff\xfe",
]


def test_every_message_is_typed_or_rejected(spark):
    rows = [(i, None if m is None else bytearray(m)) for i, m in enumerate(MESSAGES)]
    decoded = decode_messages(spark.createDataFrame(rows, "message_no long, payload binary"))
    views = {r.message_no: r.asDict() for r in valid_views(decoded).collect()}
    nothing = dict.fromkeys(PAGE_VIEW_FIELDS)
    assert views == {0: {"message_no": 0, **FULL}, **{i: {"message_no": i, **nothing, **LEAST} for i in (1, 2, 3)}}
    rejected = {r.message_no: (r.payload and bytes(r.payload), r.reject_reason) for r in rejected_messages(decoded).collect()}
    reasons = ["empty", "empty", "not a message", "not a message", "without app_key, event", "not a message"]
    assert rejected == {i: (MESSAGES[i], reason) for i, reason in enumerate(reasons, 4)}


def test_both_outputs_hold_each_message_once(spark):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        rows = spark.read.parquet(f"{tables}/page_view_messages.parquet")
        views, rest = pages.page_view_ingest(spark, tables), pages.page_view_quarantine(spark, tables)
        assert views.columns == ["message_no", *PAGE_VIEW_FIELDS]
        both = views.select("message_no").unionAll(rest.select("message_no"))
        assert sorted(both.collect()) == sorted(rows.select("message_no").collect())
        # Encoding a row again gives the bytes it came from, but for fields that readers don't know.
        payload = {r.message_no: bytes(r.payload) for r in rows.where("payload is not null").collect()}
        again = [encoded(**{k: v for k, v in r.asDict().items() if k != "message_no" and v is not None}) == payload[r.message_no]
                 for r in views.collect()]
        assert sum(again) > 0.97 * len(again)
