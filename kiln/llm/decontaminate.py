"""Benchmark decontamination by a prefix-filtered join of word shingles.

A benchmark item is cut into windows of ten consecutive words. A document can only hold a
window if it holds the window's rarest three-word shingle, so only that one, the prefix,
is looked up. A match fixes where the window would start and end; if that lies inside the
document, the words are compared one by one. How rare a shingle is, is counted over all
documents.

The benchmark is taken in blocks of bounded size, each sent to all tasks, so that the
documents' words are never shuffled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, SHINGLE = 10, 3
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOUND = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])

Words = tuple[bytes, ...]
Index = dict[int, dict[Words, list[tuple[int, Words]]]]


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _shingles(sequence: list[bytes] | Words, size: int) -> Iterator[Words]:
    return zip(*(sequence[i:] for i in range(size)))


def windows(items: list[tuple[str | None, str | None]]) -> dict[Words, set[str]]:
    """Every window of the items, with the ids of the items that hold it.

    An item of fewer than ten words is one window; one without words has none. An item
    whose id is null still marks words, but has no id to report.
    """
    found: dict[Words, set[str]] = defaultdict(set)
    for item_id, text in items:
        own = words(text)
        for window in _shingles(own, min(WINDOW, len(own))) if own else ():
            found[window] |= {item_id} - {None}
    return found


def _rarity(docs: DataFrame, known: dict[int, set[Words]]) -> Counter:
    """How often each known shingle occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                own = words(text.as_py())
                for size, wanted in shared.value.items():
                    seen.update(g for g in _shingles(own, size) if g in wanted)
        yield pa.RecordBatch.from_arrays([pa.array([b" ".join(g) for g in seen], pa.binary()),
                                          pa.array(list(seen.values()), pa.int64())], ["shingle", "n"])

    totals = docs.mapInArrow(count, "shingle binary, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return Counter({tuple(bytes(r.shingle).split(b" ")): r.n for r in totals.collect()})  # shingles of one block


def _index(docs: DataFrame, held: dict[Words, set[str]]) -> Index:
    """Each window under its rarest shingle, with the shingle's place in it."""
    known: dict[int, set[Words]] = defaultdict(set)
    for window in held:
        size = min(SHINGLE, len(window))
        known[size].update(_shingles(window, size))
    seen = _rarity(docs, dict(known))
    index: Index = defaultdict(lambda: defaultdict(list))
    for window in held:
        size = min(SHINGLE, len(window))
        prefix, at = min(((g, i) for i, g in enumerate(_shingles(window, size))), key=lambda p: (seen[p[0]], p[0], p[1]))
        index[size][prefix].append((at, window))
    return {size: dict(prefixes) for size, prefixes in index.items()}


def find_windows(own: list[bytes], index: Index, held: dict[Words, set[str]]) -> tuple[list[int], set[str]]:
    """Positions of the words inside any occurrence of a window, and the items found."""
    hits: set[int] = set()
    items: set[str] = set()
    for size, prefixes in index.items():
        for i, gram in enumerate(_shingles(own, size)):
            if gram in prefixes:
                for at, window in prefixes[gram]:
                    start, end = i - at, i - at + len(window)
                    if start >= 0 and end <= len(own) and tuple(own[start:end]) == window:
                        hits.update(range(start, end))
                        items |= held[window]
    return sorted(hits), items


class Benchmark:
    """The items of ``items`` (item_id, text), ready to be searched for in ``docs``.

    ``block_words`` bounds the benchmark words that a task holds at once.
    """

    def __init__(self, docs: DataFrame, items: DataFrame, text: str = "text", block_words: int = 200_000):
        corpus = docs.select(F.col(text).cast("string"))
        rows = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
        size = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
        blocks = max(1, ceil(size / 5 / block_words))
        self._searches = []
        for b in range(blocks):
            part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
            held = dict(windows([tuple(r) for r in part.collect()]))
            self._searches.append(_search(docs.sparkSession.sparkContext.broadcast((_index(corpus, held), held))))
        self.text = text

    def judge(self, docs: DataFrame, key: str = "doc_id") -> DataFrame:
        """Key, n_words, n_hit, n_items, items_sha256, contaminated of every row.

        ``n_hit`` words lie inside an occurrence of a window; ``items_sha256`` is the hash of the
        sorted, comma-joined ids of the items found. Null and empty texts have no words. Repeated
        rows are each judged, further columns are left out.
        """
        text = F.col(self.text).cast("string")
        first = docs.select(F.col(key), F.xxhash64(text).alias("_text"), self._searches[0](text).alias("_found"))
        out = first.select(key, "_text", "_found.n_words", "_found.hits", "_found.items")
        for search in self._searches[1:]:
            more = (docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_same"), search(text).alias("_found"))
                    .where(F.size("_found.hits") > 0).groupBy("_key", "_same")
                    .agg(F.first("_found.hits").alias("_hits"), F.first("_found.items").alias("_items")))
            same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text") == F.col("_same"))
            out = out.join(more, same, "left").select(
                key, "_text", "n_words", F.array_union("hits", F.coalesce("_hits", F.array())).alias("hits"),
                F.array_union("items", F.coalesce("_items", F.array())).alias("items"))
        n_hit = F.size("hits").cast("long")
        return out.select(key, "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                          (n_hit > 0).alias("contaminated"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """The rows that hold no window of the benchmark, with all their columns."""
        for search in self._searches:
            docs = docs.where(F.size(search(F.col(self.text).cast("string"))["hits"]) == 0)
        return docs


def _search(shared) -> Column:
    @F.arrow_udf("n_words long, hits array<int>, items array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, held = shared.value
        for batch in batches:
            out = []
            for text in batch:
                own = words(text.as_py())
                hits, items = find_windows(own, index, held)
                out.append({"n_words": len(own), "hits": hits, "items": sorted(items)})
            yield pa.array(out, _FOUND)
    return search
