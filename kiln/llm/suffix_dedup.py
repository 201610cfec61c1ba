"""Removal of repeated passages with a suffix order built column by column.

The order of all suffixes of many strings, and the prefixes that neighbours share, can be
built by inserting one symbol per string and round, from the last column to the first.
Over whole documents that takes as many rounds as the longest has bytes. Here only
strings of at most 360 bytes are compared, cut so that no repeat is lost:

* Each window of 200 bytes has an anchor, its 40-byte piece with the smallest hash. Equal
  windows have equal anchors at the same place. Neighbouring windows mostly share theirs;
  they and their anchor make one string.
* Strings whose anchor occurs once hold no repeat. Of equal strings all windows repeat, and
  one of them stands for all.
* The remaining strings are brought together by anchor and aligned at it, so that equal
  windows start in the same column. A window repeats if its suffix shares 200 bytes with a
  neighbour in the order of that column.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kiln.llm.ngrams import text_bytes
from kiln.llm.storage import stored

WINDOW, ANCHOR = 200, 40
SPREAD = WINDOW - ANCHOR + 1  # places an anchor can have in a window
_PIECE = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ANCHORS = "doc long, start int, run int, place int, anchor long, string long"
_STRINGS = "anchor long, string long, place int, run int, members long, data binary"
_REPEATS = "anchor long, string long, first int, last int"


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def find_anchors(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Strings of the texts that lie end to end in ``data``.

    Yields arrays: text, first window's start in it, windows after the first, the anchor's
    place in the first window, hash of the anchor, hash of the string.
    """
    for lo in range(0, len(data) - WINDOW + 1, _PIECE):
        part = data[lo:lo + _PIECE + WINDOW - 1]
        count = len(part) - WINDOW + 1
        own = np.arange(np.searchsorted(starts[1:], lo, "right"), np.searchsorted(starts[:-1], lo + count, "left"))
        change = np.zeros(count + 1, dtype=np.int32)
        begins, ends = np.maximum(starts[own] - lo, 0), np.minimum(starts[own + 1] - WINDOW + 1 - lo, count)
        long_enough = ends > begins
        np.add.at(change, begins[long_enough], 1)
        np.add.at(change, ends[long_enough], -1)
        valid = np.cumsum(change[:-1]) > 0
        if not valid.any():
            continue
        sums = {1: _BYTES[part]}  # hashes of 1, 2, 4, ... bytes from every place
        for size in (1, 2, 4, 8, 16, 32, 64):
            sums[2 * size] = sums[size][:-size] * _power(size) + sums[size][size:]
        anchors = _mix(sums[32][:-8] * _power(8) + sums[8][32:])
        least = (anchors & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
        size = 1
        while 2 * size <= SPREAD:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < SPREAD:
            least = np.minimum(least[:size - SPREAD], least[SPREAD - size:])
        place = (least & _PLACE).astype(np.int64)
        new = valid.copy()
        new[1:] &= ~valid[:-1] | (place[1:] != place[:-1])
        first = np.flatnonzero(new)
        stop = valid.copy()  # the last window of each string
        stop[:-1] &= ~valid[1:] | (place[1:] != place[:-1])
        run = np.flatnonzero(stop) - first
        size = run + WINDOW  # three overlapping pieces of 128 bytes cover any string
        string = _mix(sums[128][first] * _power(3) + sums[128][first + (size - 128) // 2] * _power(5)
                      + sums[128][first + size - 128] + size.astype(np.uint64))
        text = np.searchsorted(starts[1:], first + lo, "right")
        yield text, first + lo - starts[text], run, place[first] - first, anchors[place[first]], string


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for text, start, run, place, anchor, string in find_anchors(*text_bytes(batch.column(1))):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text]), pa.array(start.astype(np.int32)), pa.array(run.astype(np.int32)),
                 pa.array(place.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(string.view(np.int64))],
                ["doc", "start", "run", "place", "anchor", "string"])


def _cut(text: str):
    """The bytes of the strings listed for each text."""
    names = ["anchor", "string", "place", "run", "members", "data"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch[text].cast(pa.string()))
            data = data.tobytes()
            listed = batch["_strings"]
            rows = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
            flat = listed.flatten()
            start = flat.field("start").to_numpy() + starts[rows]
            end = start + flat.field("run").to_numpy() + WINDOW
            for lo in range(0, len(rows), 20_000):
                part = flat.slice(lo, 20_000)
                bytes_ = pa.array([data[a:b] for a, b in zip(start[lo:lo + 20_000], end[lo:lo + 20_000])], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.field(n) for n in names[:-1]), bytes_], names)
    return run


def repeated_windows(groups: np.ndarray, places: np.ndarray, runs: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, ...]:
    """Windows that occur in two strings of a group, as runs: string, first window, last window.

    Strings are aligned at their anchors. Round by round one more column is put in front of
    all suffixes. The new order is the old one sorted by group and symbol, and neighbours
    that got the same symbol share one byte more than the least of all shared between them.
    """
    count = len(strings)
    begin = SPREAD - 1 - places
    end = begin + runs + WINDOW
    columns = np.zeros((SPREAD - 1 + WINDOW, count), dtype=np.uint8)
    for i, s in enumerate(strings):
        columns[begin[i]:end[i], i] = np.frombuffer(s, np.uint8)
    group = np.unique(groups, return_inverse=True)[1].astype(np.int64) << 8
    found = np.zeros((count, SPREAD + 1), dtype=np.int8)
    by_end = np.argsort(-end, kind="stable")
    entered = 0
    order, shared = np.zeros(0, np.int64), np.zeros(0, np.int32)
    for column in range(len(columns) - 1, -1, -1):
        upto = entered
        while upto < count and end[by_end[upto]] > column:
            upto += 1
        # Suffixes that begin here stand first; they share nothing yet.
        order = np.concatenate([by_end[entered:upto], order])
        shared = np.concatenate([np.zeros(upto - entered, np.int32), shared])
        entered = upto
        here = np.flatnonzero(begin[order] <= column)
        key = group[order[here]] | columns[column, order[here]]
        sort = np.argsort(key, kind="stable")
        old, key = here[sort], key[sort]
        order = order[old]
        same = np.flatnonzero(key[1:] == key[:-1])
        longer = np.zeros(len(old) + 1, np.int32)
        if len(same):
            same = same[np.argsort(-old[same + 1])]  # so that reduceat scans only between neighbours
            edges = np.stack([old[same] + 1, old[same + 1] + 1], 1).ravel()
            longer[same + 1] = 1 + np.minimum.reduceat(np.append(shared, 0), edges)[::2]
        shared = longer[:-1]
        if column < SPREAD:
            again = np.maximum(longer[:-1], longer[1:]) >= WINDOW
            rows = order[again]
            found[rows, column - begin[rows]] = 1
    change = np.diff(found, axis=1, prepend=0)
    string, first = np.nonzero(change == 1)
    last = np.nonzero(change == -1)[1] - 1
    return string, first, last


def _compare(batches: Iterator[pa.RecordBatch], limit: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Compare the strings of a partition sorted by anchor, some thousands of whole groups at a time."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        anchor, string = rows["anchor"].to_numpy(), rows["string"].to_numpy()
        which, first, last = repeated_windows(anchor, rows["place"].to_numpy().astype(np.int64),
                                              rows["run"].to_numpy().astype(np.int64), rows["data"].to_pylist())
        return pa.RecordBatch.from_arrays([pa.array(anchor[which]), pa.array(string[which]), pa.array(first.astype(np.int32)),
                                           pa.array(last.astype(np.int32))], ["anchor", "string", "first", "last"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= limit:
            rows = pa.Table.from_batches(held)
            anchor = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1], "left"))  # the last group may go on
            if whole:
                yield solve(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
            size = len(rows) - whole
    if size:
        yield solve(pa.Table.from_batches(held))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every string, as a hash."""
    for batch in batches:
        for i in range(batch.num_rows):
            data, run = batch["data"][i].as_py(), batch["run"][i].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch["anchor"][i].as_py()] * (run + 1)), pa.array([batch["string"][i].as_py()] * (run + 1)),
                 pa.array(range(run + 1), pa.int32()), pa.array([xxh3_128_digest(data[j:j + WINDOW]) for j in range(run + 1)])],
                ["anchor", "string", "first", "window"])


def _repeats(docs: DataFrame, text: str, crowd: int) -> DataFrame:
    """Repeated windows of ``docs`` (_doc, text): _doc and ``_spans``, arrays of (start, end) in bytes."""
    anchors = docs.select(F.col("_doc").alias("doc"), F.col(text).cast("string")).mapInArrow(_scan, _ANCHORS)
    # Stored first, so that the join below is free to split the places of a hot anchor.
    often = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    places = stored(anchors.join(often, "anchor"), "anchors")
    strings = (places.groupBy("anchor", "string")
               .agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "run", "place")).alias("one")))
    groups = (strings.groupBy("anchor").agg(F.count("*").alias("members"), F.min("copies").alias("fewest"))
              .where("members > 1 and fewest = 1").select("anchor", "members"))
    listed = (strings.join(groups, "anchor").groupBy(F.col("one.doc").alias("_doc"))
              .agg(F.collect_list(F.struct("one.start", "one.run", "one.place", "anchor", "string", "members")).alias("_strings")))
    # All columns go along, so that the texts are shuffled once for this join and the last one.
    cut = docs.join(listed, "_doc").mapInArrow(_cut(text), _STRINGS)
    found = (cut.where(F.col("members") <= crowd).repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare, _REPEATS))
    if (groups.agg(F.max("members")).first()[0] or 0) > crowd:
        # Groups too large for one task: their windows are counted one by one.
        windows = cut.where(F.col("members") > crowd).mapInArrow(_windows, "anchor long, string long, first int, window binary")
        counted = windows.distinct().groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
        found = found.unionByName(windows.join(counted, "window").select("anchor", "string", "first", F.col("first").alias("last")))
    whole = strings.where("copies > 1").select("anchor", "string", F.lit(0).alias("first"), F.col("one.run").alias("last"))
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + WINDOW).alias("end"))
    return (places.join(whole.unionByName(found), ["anchor", "string"]).groupBy(F.col("doc").alias("_doc"))
            .agg(F.collect_list(span).alias("_spans")))


def _without(text: Column, spans: Column) -> Column:
    kept = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept_sha256", pa.string()), ("kept_text", pa.string())])

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, listed in batches:
            out = []
            for text, spans in zip(texts, listed):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                parts, at, n_spans = [], 0, 0
                for span in sorted(spans.as_py() or [], key=lambda s: s["start"]):
                    if span["start"] > at or not n_spans:
                        parts.append(data[at:span["start"]])
                        n_spans += 1
                    at = max(at, span["end"])
                left = b"".join([*parts, data[at:]])
                out.append({"n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": n_spans,
                            "kept_sha256": sha256(left).hexdigest(), "kept_text": left.decode("utf-8", "ignore")})
            yield pa.array(out, kept)
    return cut(text, spans)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", crowd: int = 100_000) -> DataFrame:
    """Cut from every text the bytes covered by a 200-byte string that also starts elsewhere.

    All texts are judged as they came in, so every copy of a repeat goes, also within one
    text. Adds n_bytes, n_removed, n_spans (runs removed), kept_sha256 and ``kept_text``, which
    lacks characters that were cut in two; columns of these names are replaced. Null texts
    are empty. Rows that repeat a key and its text are copies of one another. ``crowd`` is the
    number of different strings around one anchor up to which one task compares them.
    """
    rows = docs.withColumn("_doc", F.xxhash64(F.col(key), F.col(text)))
    found = rows.join(_repeats(rows, text, crowd), "_doc", "left")
    found = found.withColumn("_cut", _without(F.col(text).cast("string"), F.col("_spans")))
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    return found.withColumns({n: F.col(f"_cut.{n}") for n in names}).drop("_doc", "_spans", "_cut")
