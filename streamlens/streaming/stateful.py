"""Per-key state on streams: running counts, the rotating first-seen filter
and distance-triggered reports, as ``transformWithStateInPandas`` operators.

State is per key and checkpointed (RocksDB state store), so a restarted query
continues each key where it stopped.  Rows of a key reach the processor per
micro-batch in no particular order; each batch is sorted by the caller's
order first.  The results equal the batch jobs as long as a key's order
never goes backwards between micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(df: DataFrame) -> None:
    """Keep state on the executors' disks, and checkpoint only what a batch changes."""
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    df.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _sorted(rows: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    pdf = pd.concat(list(rows), ignore_index=True)
    return pdf.sort_values(list(order), na_position="first", kind="stable",
                           ignore_index=True)


class RunningCount(StatefulProcessor):
    """Each row with its 1-based position in its key's sequence."""

    def __init__(self, order: Sequence[str], out: str):
        self.order, self.out = list(order), out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        seen = self.count.get()[0] if self.count.exists() else 0
        pdf[self.out] = np.arange(seen + 1, seen + len(pdf) + 1, dtype="int64")
        self.count.update((seen + len(pdf),))
        yield pdf

    def close(self) -> None:
        pass


def running_count_stream(stream: DataFrame, key: str, order: Sequence[str],
                         out: str = "running_count") -> DataFrame:
    """Streaming form of the keyed running count (append mode)."""
    use_rocksdb(stream)
    schema = T.StructType(stream.schema.fields + [T.StructField(out, T.LongType())])
    return stream.groupBy(key).transformWithStateInPandas(
        RunningCount(order, out), schema, "Append", "None")


class RotatingDistinct(StatefulProcessor):
    """Admit a value's first row; forget all values after ``capacity``
    admissions.  The admitted set is map state, so it never exceeds
    ``capacity`` entries per key."""

    def __init__(self, value: str, order: Sequence[str], capacity: int, value_type: str,
                 out: str):
        self.value, self.order, self.capacity = value, list(order), capacity
        self.value_type, self.out = value_type, out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.admitted = handle.getMapState("admitted", f"v {self.value_type}", "seen boolean")
        self.progress = handle.getValueState("progress", "count long, epoch int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        count, epoch = self.progress.get() if self.progress.exists() else (0, 0)
        keep = np.zeros(len(pdf), dtype=bool)
        epochs = np.zeros(len(pdf), dtype=np.int32)
        for i, v in enumerate(pdf[self.value].tolist()):
            if self.admitted.containsKey((v,)):
                continue
            keep[i], epochs[i] = True, epoch
            self.admitted.updateValue((v,), (True,))
            count += 1
            if count == self.capacity:
                self.admitted.clear()
                count, epoch = 0, epoch + 1
        self.progress.update((count, epoch))
        out = pdf[keep].copy()
        out[self.out] = epochs[keep]
        yield out

    def close(self) -> None:
        pass


def first_seen_rotating_stream(stream: DataFrame, key: str, value: str, order: Sequence[str],
                               capacity: int = 32768, out: str = "epoch_no") -> DataFrame:
    """Streaming form of the rotating first-seen filter (exact set)."""
    use_rocksdb(stream)
    value_type = stream.schema[value].dataType.simpleString()
    schema = T.StructType(stream.schema.fields + [T.StructField(out, T.IntegerType())])
    return stream.groupBy(key).transformWithStateInPandas(
        RotatingDistinct(value, order, capacity, value_type, out), schema, "Append", "None")


class TopOnDelta(StatefulProcessor):
    """Distance-triggered reports of the fastest recent reading.

    State: the anchor distance and the readings of the last ``lookback_ms``
    (enough to answer any later trigger's range question).
    """

    def __init__(self, threshold: float, lookback_ms: int):
        self.threshold, self.lookback = threshold, lookback_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.anchor = handle.getValueState("anchor", "distance double")
        self.recent = handle.getListState("recent",
                                          "epoch_ms long, speed int, distance double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = _sorted(rows, ["epoch_ms", "distance"])
        new = new[new["speed"].notna()]
        kept = pd.DataFrame(list(self.recent.get()) if self.recent.exists() else [],
                            columns=["epoch_ms", "speed", "distance"])
        allr = pd.concat([kept, new[["epoch_ms", "speed", "distance"]]], ignore_index=True)
        anchor = self.anchor.get()[0] if self.anchor.exists() else None
        out = []
        epochs = allr["epoch_ms"].to_numpy()
        for r in new.itertuples(index=False):
            if anchor is None:
                anchor = r.distance
                continue
            if r.distance > anchor + self.threshold:
                win = allr[(epochs > r.epoch_ms - self.lookback) & (epochs <= r.epoch_ms)]
                best = win.sort_values(["speed", "epoch_ms", "distance"],
                                       ascending=[False, True, True]).iloc[0]
                out.append((key[0], r.epoch_ms, int(best.speed), int(best.epoch_ms),
                            float(best.distance)))
                anchor = r.distance
        if anchor is not None:
            self.anchor.update((float(anchor),))
        if len(allr):
            newest = allr["epoch_ms"].max()
            keep = allr[allr["epoch_ms"] > newest - self.lookback]
            self.recent.put([(int(e), int(s), float(d)) for e, s, d in
                             keep[["epoch_ms", "speed", "distance"]].itertuples(index=False)])
        yield pd.DataFrame(out, columns=["car_id", "report_epoch_ms", "top_speed",
                                         "top_epoch_ms", "top_distance"])

    def close(self) -> None:
        pass


TOP_SPEED_SCHEMA = T.StructType([
    T.StructField("car_id", T.IntegerType()), T.StructField("report_epoch_ms", T.LongType()),
    T.StructField("top_speed", T.IntegerType()), T.StructField("top_epoch_ms", T.LongType()),
    T.StructField("top_distance", T.DoubleType())])


def top_speed_stream(readings: DataFrame, metres: float = 50,
                     lookback_ms: int = 10_000) -> DataFrame:
    """Streaming form of the distance-triggered top-speed report."""
    use_rocksdb(readings)
    return readings.groupBy("car_id").transformWithStateInPandas(
        TopOnDelta(metres, lookback_ms), TOP_SPEED_SCHEMA, "Append", "None")


class CountWindow(StatefulProcessor):
    """Disjoint groups of ``n`` rows per key; only full groups emit.  State
    holds the at most ``n - 1`` pending values and the group counter."""

    def __init__(self, value: str, order: Sequence[str], last: str, n: int):
        self.value, self.order, self.last, self.n = value, list(order), last, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pending = handle.getListState("pending", "v long, last long")
        self.groups = handle.getValueState("groups", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        pdf = pdf[pdf[self.value].notna()]
        buf = list(self.pending.get()) if self.pending.exists() else []
        done = self.groups.get()[0] if self.groups.exists() else 0
        out = []
        for v, last in zip(pdf[self.value].tolist(), pdf[self.last].tolist()):
            buf.append((int(v), int(last)))
            if len(buf) == self.n:
                done += 1
                out.append((key[0], done, sum(x for x, _ in buf), buf[-1][1]))
                buf = []
        self.groups.update((done,))
        if buf:
            self.pending.put(buf)
        else:
            self.pending.clear()
        yield pd.DataFrame(out, columns=["key", "group_no", "total", "last"])

    def close(self) -> None:
        pass


def count_window_stream(stream: DataFrame, key: str, value: str, order: Sequence[str],
                        last: str, n: int) -> DataFrame:
    """Sum of ``value`` over each full group of ``n`` rows per key, with the
    group's number and its last row's ``last`` column."""
    use_rocksdb(stream)
    schema = T.StructType([T.StructField("key", stream.schema[key].dataType),
                           T.StructField("group_no", T.LongType()),
                           T.StructField("total", T.LongType()),
                           T.StructField("last", T.LongType())])
    return stream.groupBy(key).transformWithStateInPandas(
        CountWindow(value, order, last, n), schema, "Append", "None")


class BetweenMarkers(StatefulProcessor):
    """At each marker row, the values since the previous marker (if any)."""

    def __init__(self, value: str, order: Sequence[str], marker: str, stamp: str):
        self.value, self.order, self.marker, self.stamp = value, list(order), marker, stamp

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.since = handle.getListState("since", "v long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        buf = [r[0] for r in self.since.get()] if self.since.exists() else []
        out = []
        for is_marker, v, stamp in zip(pdf[self.marker].tolist(), pdf[self.value].tolist(),
                                       pdf[self.stamp].tolist()):
            if is_marker:
                if buf:
                    out.append((key[0], None if pd.isna(stamp) else int(stamp), int(v),
                                list(buf), len(buf)))
                buf = []
            else:
                buf.append(int(v))
        if buf:
            self.since.put([(x,) for x in buf])
        else:
            self.since.clear()
        yield pd.DataFrame(out, columns=["key", "marker_stamp", "marker_value", "items",
                                         "item_count"])

    def close(self) -> None:
        pass


def between_markers_stream(stream: DataFrame, key: str, value: str, order: Sequence[str],
                           marker: str, stamp: str) -> DataFrame:
    """Streaming form of the between-markers job; ``marker`` is a boolean column."""
    use_rocksdb(stream)
    schema = T.StructType([T.StructField("key", stream.schema[key].dataType),
                           T.StructField("marker_stamp", T.LongType()),
                           T.StructField("marker_value", T.LongType()),
                           T.StructField("items", T.ArrayType(T.LongType())),
                           T.StructField("item_count", T.IntegerType())])
    return stream.groupBy(key).transformWithStateInPandas(
        BetweenMarkers(value, order, marker, stamp), schema, "Append", "None")


class EveryNAndFinal(StatefulProcessor):
    """Running sum after every ``n``-th row of a window, and a final row when
    the event-time timer at the window's end fires."""

    def __init__(self, value: str, order: Sequence[str], n: int, size_ms: int, final: bool):
        self.value, self.order, self.n = value, list(order), n
        self.size_ms, self.final = size_ms, final

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.acc = handle.getValueState("acc", "k long, total long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        k, total = self.acc.get() if self.acc.exists() else (0, 0)
        if k == 0 and self.final:
            start_ms = int(pd.Timestamp(key[1]).value // 1_000_000)
            self.handle.registerTimer(start_ms + self.size_ms)
        out = []
        for v in pdf[self.value].tolist():
            k += 1
            total += int(v)
            if k % self.n == 0:
                out.append((key[0], key[1], k, False, total))
        self.acc.update((k, total))
        yield pd.DataFrame(out, columns=["code", "window_start", "k", "is_final", "volume"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        k, total = self.acc.get()
        self.acc.clear()
        yield pd.DataFrame([(key[0], key[1], k, True, total)],
                           columns=["code", "window_start", "k", "is_final", "volume"])

    def close(self) -> None:
        pass


EVERY_N_SCHEMA = T.StructType([
    T.StructField("code", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("k", T.LongType()), T.StructField("is_final", T.BooleanType()),
    T.StructField("volume", T.LongType())])


def volume_every_n_stream(trades: DataFrame, n: int = 10, size_s: int = 60,
                          delay: str = "0 seconds", final: bool = True) -> DataFrame:
    """Early results after every ``n``-th trade of a code's window and, with
    ``final``, one result per window when the watermark passes its end."""
    from pyspark.sql import functions as F
    from streamlens.functions.time import floor_micros, micros_to_ts
    use_rocksdb(trades)
    timed = (trades.withWatermark("trade_ts", delay)
                   .withColumn("window_start",
                               micros_to_ts(floor_micros(F.col("trade_ts"), size_s * 1_000_000))))
    return timed.groupBy("code", "window_start").transformWithStateInPandas(
        EveryNAndFinal("volume", ["idx", "seq"], n, size_s * 1000, final), EVERY_N_SCHEMA,
        "Append", "EventTime" if final else "None")


class FirstSeen(StatefulProcessor):
    """The first row (by ``order``) of each key; later rows are suppressed.

    The per-key flag can expire after ``ttl_ms`` of processing time to bound
    state, at the cost of admitting a key again after that long."""

    def __init__(self, order: Sequence[str], ttl_ms: int | None):
        self.order, self.ttl_ms = list(order), ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean", self.ttl_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        if self.seen.exists() or pdf.empty:
            return
        self.seen.update((True,))
        yield pdf.iloc[:1]

    def close(self) -> None:
        pass


def first_seen_ordered_stream(stream: DataFrame, keys: Sequence[str], order: Sequence[str],
                              ttl_ms: int | None = None) -> DataFrame:
    """Streaming distinct on ``keys`` emitting each key's first row by
    ``order`` (the batch first-seen result when order never goes backwards
    between micro-batches)."""
    use_rocksdb(stream)
    return stream.groupBy(*keys).transformWithStateInPandas(
        FirstSeen(order, ttl_ms), stream.schema, "Append", "None")


class RecentBuffer(StatefulProcessor):
    """Every ``tick_ms`` of event time, report the buffered readings, then
    evict those at least ``keep_ms`` older than the newest.  A timer is set
    at each reading's tick; when the watermark passes it the buffer (readings
    before the tick) is reported."""

    def __init__(self, tick_ms: int, keep_ms: int):
        self.tick_ms, self.keep_ms = tick_ms, keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", "epoch_ms long, distance double, speed int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = _sorted(rows, ["epoch_ms", "distance"])
        kept = list(self.buffer.get()) if self.buffer.exists() else []
        for r in new.itertuples(index=False):
            kept.append((int(r.epoch_ms), float(r.distance),
                         None if pd.isna(r.speed) else int(r.speed)))
        for tick in sorted({e - e % self.tick_ms + self.tick_ms for e in new["epoch_ms"]}):
            self.handle.registerTimer(int(tick))
        self.buffer.put(kept)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        tick = expiredTimerInfo.getExpiryTimeInMs()
        kept = list(self.buffer.get()) if self.buffer.exists() else []
        before = [r for r in kept if r[0] < tick]
        if not before:
            return
        first = min(before, key=lambda r: (r[0], r[1]))
        newest = max(r[0] for r in before)
        self.buffer.put([r for r in kept if r[0] > newest - self.keep_ms])
        yield pd.DataFrame([(key[0], tick, len(before), first[0], first[2])],
                           columns=["car_id", "tick_ms", "buffer_size", "first_epoch_ms",
                                    "first_speed"])

    def close(self) -> None:
        pass


RECENT_SCHEMA = T.StructType([
    T.StructField("car_id", T.IntegerType()), T.StructField("tick_ms", T.LongType()),
    T.StructField("buffer_size", T.LongType()), T.StructField("first_epoch_ms", T.LongType()),
    T.StructField("first_speed", T.IntegerType())])


def recent_buffer_stream(readings: DataFrame, tick_ms: int = 100, keep_ms: int = 100,
                         delay: str = "0 seconds") -> DataFrame:
    """Streaming form of the rolling buffer report, driven by event time."""
    from pyspark.sql import functions as F
    use_rocksdb(readings)
    timed = readings.withColumn("_ts", F.timestamp_millis("epoch_ms")).withWatermark("_ts", delay)
    return timed.groupBy("car_id").transformWithStateInPandas(
        RecentBuffer(tick_ms, keep_ms), RECENT_SCHEMA, "Append", "EventTime")


class CountOrTime(StatefulProcessor):
    """Emit and clear every ``n`` rows; emit the remainder when the
    processing-time window that was open at its first row ends."""

    def __init__(self, value: str, order: Sequence[str], n: int, size_ms: int):
        self.value, self.order, self.n, self.size_ms = value, list(order), n, size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", "v long")
        self.chunks = handle.getValueState("chunks", "n long")

    def _emit(self, key, values, reason):
        done = (self.chunks.get()[0] if self.chunks.exists() else 0) + 1
        self.chunks.update((done,))
        return (key[0], done, len(values), sum(values), reason)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted(rows, self.order)
        buf = [r[0] for r in self.pending.get()] if self.pending.exists() else []
        had_pending = bool(buf)
        out = []
        for v in pdf[self.value].tolist():
            buf.append(int(v))
            if len(buf) == self.n:
                out.append(self._emit(key, buf, "count"))
                buf = []
        if buf:
            self.pending.put([(x,) for x in buf])
            if not had_pending:
                now = timerValues.getCurrentProcessingTimeInMs()
                self.handle.registerTimer(now - now % self.size_ms + self.size_ms)
        else:
            self.pending.clear()
        yield pd.DataFrame(out, columns=["key", "chunk_no", "row_count", "total", "reason"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        buf = [r[0] for r in self.pending.get()] if self.pending.exists() else []
        self.pending.clear()
        if buf:
            yield pd.DataFrame([self._emit(key, buf, "time")],
                               columns=["key", "chunk_no", "row_count", "total", "reason"])

    def close(self) -> None:
        pass


def chunk_by_count_or_time_stream(stream: DataFrame, key: str, value: str,
                                  order: Sequence[str], n: int, size_ms: int) -> DataFrame:
    """Chunks of ``n`` rows per key, the remainder flushed at the end of the
    processing-time window in which it began (``reason`` says which)."""
    use_rocksdb(stream)
    schema = T.StructType([T.StructField("key", stream.schema[key].dataType),
                           T.StructField("chunk_no", T.LongType()),
                           T.StructField("row_count", T.LongType()),
                           T.StructField("total", T.LongType()),
                           T.StructField("reason", T.StringType())])
    return stream.groupBy(key).transformWithStateInPandas(
        CountOrTime(value, order, n, size_ms), schema, "Append", "ProcessingTime")
