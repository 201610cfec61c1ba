"""Ranked search for the documents that share most rare words with each of many queries.

Every task ranks its own documents, term at a time with few accumulators: a query's rarest
terms come first and open an accumulator for each document that holds them. Once the terms
left can't lift a new document to the k-th best partial score, no more are opened, and the
open ones are completed exactly. The best k of each task are then merged.

Documents are read twice, for the term statistics and for the ranking, and never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_DOCS, _TERMS = -1, -2  # rows of the statistics that hold totals


def terms(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return _TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def weight(n_docs: int, holding: int) -> int:
    """Weight of a term that ``holding`` of the documents hold, in thousandths."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def _statistics(docs: DataFrame, known: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each known term, by its number, with the totals of documents and terms."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(1):
                own = terms(text.as_py())
                seen.update(set(map(shared.value.get, own)))
                seen[_DOCS] += bool(own)
                seen[_TERMS] += len(own)
        seen.pop(None, None)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())],
                                         ["term", "n"])

    return dict(docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())


def _postings(texts: pa.Array, known: dict[bytes, int]) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Terms per text, and for each known term the texts that hold it and how often."""
    lengths, found, rows, times = [], [], [], []
    for row, text in enumerate(texts):
        own = terms(text.as_py())
        seen = Counter(map(known.get, own))
        seen.pop(None, None)
        lengths.append(len(own))
        found.extend(seen)
        times.extend(seen.values())
        rows.extend([row] * len(seen))
    term = np.array(found, np.int64)
    order = np.argsort(term, kind="stable")
    numbers, starts = np.unique(term[order], return_index=True)
    row, tf = np.array(rows, np.int64)[order], np.array(times, np.int64)[order]
    ends = np.append(starts, len(order))[1:]
    return np.array(lengths, np.int64), {int(t): (row[a:b], tf[a:b]) for t, a, b in zip(numbers, starts, ends)}


def best_rows(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` highest sums and all that tie with the last of them, and the sums.

    ``lists`` holds (rows, values) for each term, rarest first. Only sums of at least
    ``floor`` and above 0 count.
    """
    left = np.cumsum([values.max(initial=0) for _, values in reversed(lists)])[::-1]
    score = np.zeros(size, np.int64)
    least, opening = max(floor, 1), True
    for (rows, values), bound in zip(lists, left):
        if opening and size > k:
            least = max(least, int(np.partition(score, size - k)[size - k]))
        opening = opening and bound >= least
        if not opening:
            open_ = score[rows] > 0
            rows, values = rows[open_], values[open_]
        score[rows] += values
    if size > k:
        least = max(least, int(np.partition(score, size - k)[size - k]))
    rows = np.flatnonzero(score >= least)
    return rows, score[rows]


def _search(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    """The best ``k`` documents of every task for each item: item, key and score."""
    known = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    stats = _statistics(docs, known)
    n_docs, n_terms = stats.get(_DOCS, 0), stats.get(_TERMS, 0)
    weights = {t: weight(n_docs, n) for t, n in stats.items() if t >= 0}
    queries = {item: sorted({known[t] for t in own} & set(weights), key=lambda t: (stats[t], t)) for item, own in items.items()}
    shared = docs.sparkSession.sparkContext.broadcast((known, weights, queries))
    key_type = docs.schema[0].dataType

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, queries = shared.value
        best: dict[int, list] = defaultdict(list)
        keys_as = None
        for batch in batches:
            keys_as = batch.schema.field(0).type
            lengths, held = _postings(batch.column(1), known)
            if not held:
                continue
            norm = 20 * (50 + 50 * lengths * n_docs // n_terms)
            scored = {t: (rows, weights[t] * (1_000_000_000 * tf // (1000 * tf + norm[rows]))) for t, (rows, tf) in held.items()}
            for item, own in queries.items():
                floor = best[item][-1][0] if len(best[item]) == k else 0
                rows, scores = best_rows([scored[t] for t in own if t in scored], len(lengths), k, floor)
                if len(rows):
                    keys = batch.column(0).take(pa.array(rows)).to_pylist()
                    best[item] = sorted(best[item] + list(zip(scores.tolist(), keys)),
                                        key=lambda f: (-f[0], f[1] is None, f[1]))[:k]
        if keys_as is not None:
            rows = [(item, *f) for item, found in best.items() for f in found]
            item, score, key = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(key, keys_as), pa.array(score, pa.int64())],
                                             ["item", "key", "score"])

    return docs.mapInArrow(rank, f"item long, key {key_type.simpleString()}, score long")


def _first(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
           item_key: str = "item_id", item_text: str = "text", block_chars: int = 1_000_000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: item key, rank, key, score.

    A document scores for each different term of the item that it holds, more for rare and
    repeated terms and less the longer it is. Equal scores are ranked by key, nulls last.
    Rows that share an item key are one item; repeated documents are ranked one by one. Null
    and empty texts hold no terms, and items without terms in any document get no rows.
    Items are taken in blocks of about ``block_chars`` characters, each sent to all tasks.
    """
    spark = docs.sparkSession
    corpus = docs.select(F.col(key), F.col(text).cast("string"))
    rows = items.select(F.col(item_key).alias("name"), F.col(item_text).cast("string").alias("text"))
    blocks = math.ceil((rows.agg(F.sum(F.char_length("text"))).first()[0] or 0) / block_chars)
    name_type = rows.schema["name"].dataType.simpleString()
    out = spark.createDataFrame([], f"{item_key} {name_type}, rank int, {key} {corpus.schema[0].dataType.simpleString()}, score long")
    for b in range(blocks):
        held: dict[object, set[bytes]] = defaultdict(set)
        for name, own in rows.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == b).collect():
            held[name].update(terms(own))
        if any(held.values()):
            found = _search(corpus, dict(enumerate(held.values())), k)
            # Two steps, so that no task merges the results of all others for an item.
            found = _first(found.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(64))), k, "item", "part")
            names = spark.createDataFrame(list(enumerate(held)), f"item long, name {name_type}")
            best = _first(found.drop("rank"), k, "item").join(F.broadcast(names), "item")
            out = out.unionByName(best.select(F.col("name").alias(item_key), "rank", F.col("key").alias(key), "score"))
    return out
