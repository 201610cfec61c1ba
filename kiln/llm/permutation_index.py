"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order of nearness, and posted in the
inverted file of each. A query looks through the files of its own pivots, ranks the
vectors found by the footrule distance of the two orders, and compares the best of them
exactly.

Vectors stay where they are: each task indexes its own rows and answers a block of
queries, and only the best answers of each task are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import scratch_path

_ROWS = 8192  # vectors indexed at a time


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the stated width without null, non-finite or only zero components, and their rows."""
    sizes = np.diff(column.offsets.to_numpy())
    fits = np.flatnonzero((sizes == width) & column.is_valid().to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    good = np.isfinite(flat).all(1) & (flat != 0).any(1)
    return flat[good], fits[good]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def _orders(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The nearest pivots of every vector, nearest first."""
    near = -(_unit(vectors) @ pivots.T)
    first = np.argpartition(near, length - 1, axis=1)[:, :length]
    return np.take_along_axis(first, np.argsort(np.take_along_axis(near, first, 1), axis=1, kind="stable"), 1)


def cosine(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine in double precision; equal vectors get equal values."""
    return (vectors * query).sum(1) / (np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum()))


def _search(ids: np.ndarray, vectors: np.ndarray, queries: tuple, pivots: np.ndarray, length: int, reranked: int,
            k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best of these vectors for each query: query number, ids, scores."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    new = np.append(True, (vectors[1:] != vectors[:-1]).any(1))
    starts = np.flatnonzero(new)
    copy = np.arange(len(ids)) - starts[np.cumsum(new) - 1]
    distinct = vectors[starts]
    # Of equal vectors only the k + 1 smallest ids can be in an answer.
    ids, owner = ids[copy <= k], (np.cumsum(new) - 1)[copy <= k]
    first = np.searchsorted(owner, np.arange(len(distinct) + 1))
    near = _orders(distinct, pivots, length)
    by_pivot = np.argsort(near.ravel(), kind="stable")
    files = np.searchsorted(near.ravel()[by_pivot], np.arange(len(pivots) + 1))
    posted, place = by_pivot // length, by_pivot % length
    query_ids, query_vectors, query_orders = queries
    for q in range(len(query_ids)):
        # The footrule counts an absent pivot as standing behind the last one.
        footrule = np.full(len(distinct), length * (length + 1), dtype=np.int32)
        for rank, pivot in enumerate(query_orders[q]):
            part = slice(files[pivot], files[pivot + 1])
            footrule[posted[part]] -= 2 * length - rank - place[part] - np.abs(rank - place[part])
        best = np.argpartition(footrule, reranked)[:reranked] if reranked < len(distinct) else np.arange(len(distinct))
        score = cosine(query_vectors[q], distinct[best])
        if len(best) > k + 1:  # the query's own vector may be one of them
            top = score >= np.partition(score, -k - 1)[-k - 1]
            best, score = best[top], score[top]
        rows = np.concatenate([np.arange(first[b], first[b + 1]) for b in best])
        score = np.repeat(score, first[best + 1] - first[best])
        other = ids[rows] != query_ids[q]
        rows, score = rows[other], score[other]
        top = np.lexsort((ids[rows], -score))[:k]
        yield q, ids[rows][top], score[top]


class PermutationIndex:
    """An index of ``vectors`` (key, embedding).

    ``pivots`` vectors, chosen by hash, are the only rows the index is fitted to; all rows
    are indexed. A vector is posted under its ``length`` nearest pivots, and ``reranked``
    vectors of each few thousand are compared exactly. Vectors that are null, zero, of
    another width than most, or hold null or non-finite components take no part.
    """

    def __init__(self, vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", pivots: int = 256,
                 length: int = 48, reranked: int = 800):
        self.rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
        usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        good = self.rows.where(usable & F.exists("vector", lambda x: x != 0)).select("vector")
        widths = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
        self.width = widths.width if widths else 0
        same = [r.vector for r in good.where(F.size("vector") == self.width).distinct()
                .orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()]
        self.pivots = _unit(np.array(same)) if same else np.zeros((0, 0))
        self.length, self.reranked = min(length, len(same)), reranked

    def search(self, queries: DataFrame, k: int = 5, key: str = "vec_id", embedding: str = "embedding",
               block: int = 10_000) -> DataFrame:
        """The k nearest rows of each query by cosine: query_id, rank (from 1), key, score.

        A query's own key is no answer to it. Ties go to the smaller key. ``block`` queries at
        a time are sent to all tasks. Repeated query rows are answered once.
        """
        spark = self.rows.sparkSession
        schema = f"query_id long, {key} long, score double"
        asked = queries.select(F.col(key).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
        blocks = max(1, -(-asked.count() // block)) if self.length else 0
        path, written = scratch_path(spark, "neighbours"), []
        for b in range(blocks):
            part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).dropDuplicates(["id"]).toArrow()
            found, rows = _matrix(part.column("vector").combine_chunks(), self.width)
            if len(rows):
                ids = part.column("id").to_numpy()[rows]
                shared = spark.sparkContext.broadcast((ids, found, _orders(found, self.pivots, self.length)))
                answers = self.rows.mapInArrow(self._answer(shared, k, schema), schema)
                order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
                (answers.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .write.parquet(f"{path}/{b}"))
                written.append(f"{path}/{b}")
        out = spark.read.parquet(*written) if written else spark.createDataFrame([], f"{schema}, rank int")
        return out.select("query_id", "rank", key, "score")

    def _answer(self, shared, k: int, schema: str):
        pivots, length, reranked, width = self.pivots, self.length, self.reranked, self.width
        names = [c.split()[0] for c in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = shared.value
            best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries[0])
            for batch in batches:
                for lo in range(0, batch.num_rows, _ROWS):
                    piece = batch.slice(lo, _ROWS)
                    vectors, rows = _matrix(piece.column("vector"), width)
                    if len(rows):
                        ids = piece.column("id").to_numpy()[rows]
                        for q, near, score in _search(ids, vectors, queries, pivots, length, reranked, k):
                            near, score = np.append(best[q][0], near), np.append(best[q][1], score)
                            top = np.lexsort((near, -score))[:k]
                            best[q] = near[top], score[top]
            sizes = [len(near) for near, _ in best]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(queries[0], sizes)), pa.array(np.concatenate([n for n, _ in best])),
                                              pa.array(np.concatenate([s for _, s in best]))], names)
        return run
