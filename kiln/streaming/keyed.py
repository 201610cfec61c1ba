"""Keyed stream operators: union of sources, running state per key, sliding windows.

Inputs are streaming (or batch) DataFrames ``(seq, ts, key, value)`` with text
values; a value counts in a sum when it reads as a signed integer.
"""

from __future__ import annotations

import datetime
import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from kiln.functions.text import read_signed
from kiln.operators.ordered import global_positions, running_max


def union_streams(streams: list[DataFrame]) -> DataFrame:
    """Bag union of several sources with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), streams)


def state_by_key(stream: DataFrame) -> DataFrame:
    """Running total and row count per key since the start of the stream.

    Kept in the state store between micro-batches; in update mode each batch
    emits only the keys it changed.
    """
    return stream.groupBy("key").agg(
        F.coalesce(F.sum(read_signed("value")), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("n_rows"))


def _windowed(stream: DataFrame, length: str, slide: str, watermark: str | None):
    if watermark:
        stream = stream.withWatermark("ts", watermark)
    return stream.groupBy(F.window("ts", length, slide).alias("w"), "key")


def _bounds(df: DataFrame) -> list:
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "key"]


def sum_by_key_window(stream: DataFrame, length: str, slide: str, watermark: str | None = None) -> DataFrame:
    """Per sliding event-time window and key: sum of integer values and row count.

    Without a watermark every row counts however late it arrives and window state
    is kept for the life of the query; a watermark bounds the state and drops
    rows later than it (Spark compares rows with the previous batch's watermark,
    so a row is dropped once the watermark has passed it for a whole batch).
    """
    agg = _windowed(stream, length, slide, watermark).agg(
        F.coalesce(F.sum(read_signed("value")), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.select(*_bounds(agg), "total", "n_rows")


def _latest_before(spark: SparkSession, path: str, batch_id: int):
    """The latest ``ts`` of all batches before this one, from the clock that a sink keeps under ``path``."""
    if not batch_id:
        return None
    return spark.read.parquet(f"{path}/clock").where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]


def clock_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each row to ``<path>/clocked`` with its clock.

    The clock at a row is the latest ``ts`` of all rows, of any key, whose ``seq`` is not above
    its own. Batches must come in ``seq`` order; a repeated one replaces what it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = F.lit(_latest_before(spark, path, batch_id)).cast("timestamp")
        rows = running_max(global_positions(batch, [F.col("seq")], out="_at"), [], "_at", "ts", "clock").drop("_at")
        clocked = f"{path}/clocked/batch_id={batch_id}"
        rows.withColumn("clock", F.greatest("clock", latest)).write.mode("overwrite").parquet(clocked)
        (spark.read.parquet(clocked).agg(F.max("clock").alias("latest"))
         .write.mode("overwrite").parquet(f"{path}/clock/batch_id={batch_id}"))

    return write


def follow_keys(clocked: DataFrame, update: Callable[[tuple | None, pd.DataFrame], tuple], state: str, idle: datetime.timedelta,
                buckets: int = 1024) -> DataFrame:
    """A state per key of ``clocked`` (key, seq, clock, ...) that the caller's function moves on.

    ``update(state, rows)`` takes the key's state, None for a new one, and its next rows in ``seq``
    order, and returns the new state, a tuple with the columns that ``state`` declares. A key whose
    next row comes more than ``idle`` later by the clock starts anew, and the state of idle keys is
    dropped. Each batch returns the key and all states that it changed.

    Spark takes milliseconds to hand over a state, however small. So it keeps the keys in ``buckets``
    by hash, with one entry for all states of a bucket. A task holds the rows that one bucket has in
    one batch. A checkpoint goes on with the number of buckets that it began with.
    """
    micros = idle // datetime.timedelta(microseconds=1)

    def step(bucket: tuple, batches: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
        if held.hasTimedOut:
            held.remove()
            return
        rows = pd.concat(list(batches)).sort_values("seq", kind="stable")
        codes, keys = pd.factorize(rows["key"], use_na_sentinel=False)
        order = np.argsort(codes, kind="stable")
        rows, starts = rows.take(order), np.searchsorted(codes[order], np.arange(len(keys) + 1)).tolist()
        clock = rows.pop("_clock").to_numpy()
        states = pickle.loads(held.get[0]) if held.exists else {}
        found = []
        for key, start, end in zip(keys, starts, starts[1:]):
            key = None if pd.isna(key) else key
            last, current = states.get(key, (clock[start], None))
            gaps = start + np.flatnonzero(np.diff(clock[start:end], prepend=last) > micros)
            edges = [start, *gaps[gaps > start], end]
            if len(gaps) and gaps[0] == start:
                current = None
            for first, stop in zip(edges, edges[1:]):
                current = update(current if first == start else None, rows.iloc[first:stop])
                found.append((key, *current))
            states[key] = int(clock[end - 1]), current
        latest = int(clock.max())
        held.update((pickle.dumps({k: s for k, s in states.items() if latest - s[0] <= micros}),))
        held.setTimeoutTimestamp((latest + micros) // 1000 + 1)
        yield pd.DataFrame(found, columns=names)

    # Spark leaves out rows at or behind the watermark; a second's delay keeps those at the latest clock.
    rows = (clocked.withWatermark("clock", "1 second").withColumn("_clock", F.unix_micros("clock"))
            .withColumn("_bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))))
    names = ["key", *[part.split()[0] for part in state.split(",")]]
    return rows.groupBy("_bucket").applyInPandasWithState(step, f"key string, {state}", "states binary", "update", "EventTimeTimeout")


def running_peak(state: tuple | None, rows: pd.DataFrame) -> tuple:
    """An update for :func:`follow_keys`: first_seq, last_seq, n_rows, peak, n_rises of the column ``number``.

    Null numbers count as rows only. A rise is a number above all earlier ones, the first included.
    """
    seq, numbers = rows["seq"].to_numpy(), rows["number"].to_numpy()
    first, _, n_rows, peak, n_rises = state or (int(seq[0]), None, 0, None, 0)
    for number in numbers[pd.notna(numbers)].tolist():
        if peak is None or number > peak:
            peak, n_rises = int(number), n_rises + 1
    return first, int(seq[-1]), n_rows + len(seq), peak, n_rises


def late_row_sink(path: str, length: str, slide: str, delay: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that tells which rows come too late for their windows.

    The watermark of a batch is the latest ``ts`` of all earlier ones less ``delay``. Under
    ``path``, ``arrived`` takes every row with that watermark, ``late`` one row for each window
    that ended by then, and ``clock`` each batch's latest ``ts``. A repeated batch replaces
    what it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        watermark = F.lit(_latest_before(spark, path, batch_id)).cast("timestamp") - F.expr(f"INTERVAL {delay}")
        arrived = f"{path}/arrived/batch_id={batch_id}"
        batch.withColumn("watermark", watermark).write.mode("overwrite").parquet(arrived)
        rows = spark.read.parquet(arrived)
        ended = rows.withColumn("w", F.window("ts", length, slide)).where("w.end <= watermark")
        (ended.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *batch.columns)
         .write.mode("overwrite").parquet(f"{path}/late/batch_id={batch_id}"))
        rows.agg(F.max("ts").alias("latest")).write.mode("overwrite").parquet(f"{path}/clock/batch_id={batch_id}")

    return write


def sum_by_open_window(arrived: DataFrame, length: str, slide: str, delay: str) -> DataFrame:
    """Sums and row counts of the windows still open when a row arrived, as ``late_row_sink`` wrote it.

    Spark drops the state of a window once the watermark reaches its end.
    """
    rows = arrived.withWatermark("ts", delay).select(F.window("ts", length, slide).alias("w"), "key", "value", "watermark")
    agg = rows.where("watermark IS NULL OR w.end > watermark").groupBy("w", "key").agg(
        F.coalesce(F.sum(read_signed("value")), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.select(*_bounds(agg), "total", "n_rows")


def concat_by_key_window(stream: DataFrame, length: str, slide: str,
                         watermark: str | None = None) -> DataFrame:
    """Per sliding window and key: non-null value texts joined without separator in (ts, seq) order."""
    agg = (_windowed(stream.where(F.col("value").isNotNull()), length, slide, watermark)
           .agg(F.collect_list(F.struct("ts", "seq", "value")).alias("items")))
    ordered = F.transform(F.array_sort("items"), lambda s: s["value"])
    return agg.select(*_bounds(agg), F.array_join(ordered, "").alias("joined"))


def group_by_key_window(stream: DataFrame, length: str, slide: str,
                        watermark: str | None = None) -> DataFrame:
    """Per sliding window and key: every value, nulls included, in (ts, seq) order."""
    agg = (_windowed(stream, length, slide, watermark)
           .agg(F.collect_list(F.struct("ts", "seq", "value")).alias("items")))
    ordered = F.transform(F.array_sort("items"), lambda s: s["value"])
    return agg.select(*_bounds(agg), ordered.alias("vals"), F.size("items").cast("bigint").alias("n_rows"))
