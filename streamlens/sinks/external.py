"""Concurrent per-row calls to external systems from the executors.

Both operators run inside ``mapInPandas``/``foreachPartition``: each task
opens its own client (from a caller factory, never shipped from the driver)
and keeps at most ``capacity`` requests in flight, so total concurrency is
``capacity x running tasks`` and scales with the cluster, not the driver.
"""

from __future__ import annotations

import concurrent.futures as cf
import queue
import threading
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def enrich_async(df: DataFrame, key: str, make_lookup: Callable[[], Callable[[object], object]],
                 result_type: T.DataType = T.StringType(), capacity: int = 20,
                 timeout_s: float = 10.0, ordered: bool = True,
                 out: str = "result") -> DataFrame:
    """Each row with ``out`` = ``lookup(row[key])`` from an external service.

    ``make_lookup()`` is called once per task and returns the request
    function.  At most ``capacity`` requests are in flight per task; a
    request that fails or takes over ``timeout_s`` itself gives null.  ``ordered``
    keeps the input order within each Arrow batch; otherwise rows are
    emitted as their answers arrive.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, result_type)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = make_lookup()
        for pdf in batches:
            keys, answers = pdf[key].tolist(), queue.SimpleQueue()
            results: list = [None] * len(keys)
            order: list[int] = []
            deadlines: dict[int, float] = {}

            def ask(i: int) -> None:
                try:
                    answers.put((i, lookup(keys[i])))
                except Exception:
                    answers.put((i, None))

            # Threads rather than a pool: a request that hangs holds up neither
            # the others nor the end of the task.
            started = 0
            while started < len(keys) or deadlines:
                while started < len(keys) and len(deadlines) < capacity:
                    deadlines[started] = time.monotonic() + timeout_s
                    threading.Thread(target=ask, args=(started,), daemon=True).start()
                    started += 1
                try:
                    i, answer = answers.get(timeout=max(0.0, min(deadlines.values()) - time.monotonic()))
                    if deadlines.pop(i, None) is not None:
                        results[i] = answer
                        order.append(i)
                except queue.Empty:
                    late = [i for i, end in deadlines.items() if end <= time.monotonic()]
                    for i in late:
                        del deadlines[i]
                    order += late
            outp = pdf.copy()
            outp[out] = results
            yield outp if ordered else outp.iloc[order]

    return df.mapInPandas(run, schema)


def write_concurrent(df: DataFrame, make_client: Callable[[], Callable[[dict], None]],
                     capacity: int = 20, on_error: str = "fail") -> dict:
    """Write every row with non-blocking per-row requests.

    ``make_client()`` runs once per task and returns ``write(row_dict)``.
    At most ``capacity`` writes are in flight per task.  ``on_error="fail"``
    fails the task (Spark retries it, so writes must be idempotent);
    ``"skip"`` counts the failure and goes on.  Returns the job-wide counts
    of written and skipped rows.
    """
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")
    sc = df.sparkSession.sparkContext
    written, skipped = sc.accumulator(0), sc.accumulator(0)

    def run(rows) -> None:
        write = make_client()
        ok = bad = 0
        with cf.ThreadPoolExecutor(max_workers=capacity) as pool:
            pending = set()

            def settle(done):
                nonlocal ok, bad
                for fut in done:
                    try:
                        fut.result()
                        ok += 1
                    except Exception:
                        if on_error == "fail":
                            raise
                        bad += 1

            for row in rows:
                if len(pending) >= capacity:
                    done, pending = cf.wait(pending, return_when=cf.FIRST_COMPLETED)
                    settle(done)
                pending.add(pool.submit(write, row.asDict()))
            done, _ = cf.wait(pending)
            settle(done)
        written.add(ok)
        skipped.add(bad)

    df.foreachPartition(run)
    return {"written": written.value, "skipped": skipped.value}
