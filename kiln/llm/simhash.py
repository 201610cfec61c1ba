"""SimHash near-duplicates, found with a table of Hamming distances to reference fingerprints.

Each distinct fingerprint is described by its distances to 65 references: the empty
one, and 16 for each quarter of the bits that differ from it inside that quarter only.
Two fingerprints at most two bits apart agree in at least two quarters, so their
distances to the references of those quarters, taken relative to the empty one, are
equal. That is the join key. A pair whose distance to any reference differs by more
than the limit is discarded; the rest are verified on the fingerprints.

Many fingerprints may share a key. Those of oversized buckets take another exact way:
each is posted at itself and at every value one bit away. Two values at most two bits
apart share such a post, and no post holds more than 65 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kiln.llm.components import connected_components
from kiln.llm.storage import stored

MAX_BITS = 2
_QUARTERS = range(4)
_PIECE = 1 << 16


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def references() -> list[int]:
    """The empty fingerprint, then 16 references per quarter.

    Fifteen are the rows of a Walsh matrix, whose overlaps with a quarter tell all its bits
    but the first; the one that covers the whole quarter settles that bit.
    """
    walsh = [sum(1 << j for j in range(16) if (i & j).bit_count() % 2) for i in range(1, 16)]
    return [0] + [_signed(pattern << (16 * q)) for q in _QUARTERS for pattern in [*walsh, 0xFFFF]]


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number.

    Words are runs of non-white-space with A-Z lower-cased. A text of fewer words than a
    shingle is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, total, _PIECE):
        part = words[lo:lo + _PIECE + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(min(shingle, len(words))))))
        hashes = np.fromiter((xxh64_intdigest(g, seed) for g in grams), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: fingerprint(t, shingle)).astype("int64")
    return of


def _keys(distances: Column) -> Column:
    """One join key for each pair of quarters."""
    own = [F.transform(F.slice(distances, 2 + 16 * q, 16), lambda d: d - distances[0]) for q in _QUARTERS]
    return F.array(*[F.xxhash64(F.lit(10 * i + j), own[i], own[j]) for i, j in combinations(_QUARTERS, 2)])


def links(prints: DataFrame, max_bits: int = MAX_BITS, bucket: int = 200) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most ``max_bits`` (up to 2) apart.

    ``prints`` holds ``node`` and ``print``, each print once. Fingerprints of buckets with
    more than ``bucket`` members are linked through shared posts rather than in pairs.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    distances = F.array(*[F.bit_count(F.col("print").bitwiseXOR(F.lit(r))).cast("tinyint") for r in references()])
    table = prints.withColumn("distances", distances)
    posted = table.select("node", "print", "distances", F.explode(_keys(F.col("distances"))).alias("key"))
    sizes = posted.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(posted.join(sizes, "key"), "buckets")
    small = shared.where(F.col("members") <= bucket)
    a, b = small.alias("a"), small.alias("b")
    apart = F.exists(F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y)), lambda d: d > max_bits)
    pairs = (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & ~apart
                    & (F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= max_bits))
             .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    crowded = shared.where(F.col("members") > bucket).select("node", "print").distinct()
    flips = [0] if max_bits == 0 else [0] + [_signed(1 << i) for i in range(64)]
    near = crowded.select("node", "print", F.explode(F.array(*[F.col("print").bitwiseXOR(F.lit(f)) for f in flips])).alias("post"))
    if max_bits == 1:  # neighbours of one post may be two bits apart; the post itself must be one of them
        held = crowded.select(F.col("node").alias("a"), F.col("print").alias("post"))
        return pairs.unionByName(near.join(held, "post").where("a < node").select("a", F.col("node").alias("b"))).distinct()
    least = near.groupBy("post").agg(F.sort_array(F.collect_set("node")).alias("nodes")).where(F.size("nodes") > 1)
    stars = least.select(F.col("nodes")[0].alias("a"), F.explode(F.slice("nodes", 2, 64)).alias("b"))
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group the texts of ``docs`` whose fingerprints are linked, directly or through others.

    Returns key, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    key of the group. Null, empty and blank texts share fingerprint 0 and are linked like
    any other. Repeated rows are each returned; an empty table gives no rows; further
    columns are left out.
    """
    prints = stored(docs.select(F.col(key).alias("node"), _fingerprints(shingle)(F.col(text)).alias("print")), "prints")
    classes = prints.groupBy("print").agg(F.min("node").alias("node"))
    groups = connected_components(links(classes, max_bits))
    labels = classes.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "print").select(
        F.col("node").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
