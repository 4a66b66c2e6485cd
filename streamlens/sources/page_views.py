"""Binary page-view messages (protocol buffers) to typed rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The message's fields in the order of their numbers, from 1 on.
PAGE_VIEW_FIELDS = dict(f.split() for f in (
    "event_id string", "nginx_time_ms long", "app_key long", "publish string", "imei string", "mac string",
    "imsi string", "idfa string", "uid string", "lat double", "lon double", "os string", "os_version string",
    "pkg string", "app_version_code long", "sdk_version string", "app_version string", "network string",
    "country string", "device_spec string", "time_zone string", "service_provider string", "language string",
    "channel string", "event string", "event_time_ms long", "content_id string", "content_model string",
    "position int", "module string", "start_no int", "args string", "client_ip string", "user_agent string",
    "x3d double", "y3d double", "z3d double"))
#: Without these a page view cannot be stored.
REQUIRED = ("event_id", "nginx_time_ms", "app_key", "event", "event_time_ms")

KINDS = {"string": ("TYPE_STRING", pa.string()), "long": ("TYPE_INT64", pa.int64()),
         "int": ("TYPE_INT32", pa.int32()), "double": ("TYPE_DOUBLE", pa.float64())}


def message_class(fields: Mapping[str, str]):
    """A message type whose fields are numbered in order and know whether they are present."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    file = descriptor_pb2.FileDescriptorProto(name="message.proto", syntax="proto2")
    message = file.message_type.add(name="Message")
    for number, (name, kind) in enumerate(fields.items(), 1):
        message.field.add(name=name, number=number, label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL,
                          type=getattr(descriptor_pb2.FieldDescriptorProto, KINDS[kind][0]))
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("Message"))


def decode_messages(messages: DataFrame, fields: Mapping[str, str] = PAGE_VIEW_FIELDS,
                    required: Sequence[str] = REQUIRED, payload: str = "payload") -> DataFrame:
    """``messages`` with their decoded ``fields`` and ``reject_reason``, null for a valid message.

    Absent fields are null; a present zero or empty text stays as it is.  Fields
    with other numbers are ignored.  Every message keeps its row: one that cannot
    be read, or lacks a required field, says why.
    """
    from google.protobuf.message import DecodeError

    names, kinds = list(fields), [KINDS[k][1] for k in fields.values()]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in messages.schema),
                        *(f"{n} {k}" for n, k in fields.items()), "reject_reason string"])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = message_class(fields)
        for batch in batches:
            columns, reasons = [[None] * batch.num_rows for _ in names], []
            for row, raw in enumerate(batch[payload].to_pylist()):
                if not raw:
                    reasons.append("empty")
                    continue
                try:
                    found = {f.number: v for f, v in kind.FromString(raw).ListFields()}
                except DecodeError:
                    found = None
                if found is None or any(isinstance(v, bytes) for v in found.values()):  # text that is no UTF-8
                    reasons.append("not a message")
                    continue
                for number, value in found.items():
                    columns[number - 1][row] = value
                missing = [n for n in required if names.index(n) + 1 not in found]
                reasons.append(f"without {', '.join(missing)}" if missing else None)
            yield pa.record_batch([*batch.columns, *map(pa.array, columns, kinds), pa.array(reasons, pa.string())],
                                  [*batch.schema.names, *names, "reject_reason"])

    return messages.mapInArrow(decoded, schema)


def valid_views(decoded: DataFrame) -> DataFrame:
    """The typed rows of the valid messages."""
    return decoded.where("reject_reason is null").select("message_no", *PAGE_VIEW_FIELDS)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """The raw messages that gave no row, and why."""
    return decoded.where("reject_reason is not null").select("message_no", "payload", "reject_reason")
