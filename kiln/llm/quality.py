"""Quality filter by importance resampling.

Two generative models of hashed byte n-grams are compared: one of the documents that a
labelled table calls good, one of the whole corpus. A document's importance is the ratio
of its probabilities under the two. Gumbel noise is added to the logarithm and the
largest k sums are kept, which draws k documents without replacement, each in proportion
to its importance.

A few insults hardly change a long text's probability. So the importance is also divided by
how much more often the documents labelled bad hold an n-gram than the good ones do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm import ngrams
from kiln.session import checkpoint_root

# Length and hash bits of the n-grams: short ones for the two models, which need many of each,
# longer ones to tell the words of bad texts apart.
N, BITS = 4, 16
BAD_N, BAD_BITS = 5, 20
_COUNTS = "model string, stratum string, bucket int, n long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's n-grams per bucket.

    Model "corpus" counts those of all texts and "target" those of good ones by stratum.
    "good" and "bad" count the labelled texts that hold an n-gram of the bucket. Bucket -1
    has the bytes of each stratum, and the number of good and bad texts.
    """
    found: dict[tuple[str, str], np.ndarray] = {}
    totals: dict[tuple[str, str], int] = {}

    def add(into: dict, key: tuple[str, str], value) -> None:
        into[key] = into.get(key, 0) + value

    for batch in batches:
        text, stratum, label = batch.columns
        names, labels = np.array(stratum.to_pylist(), dtype=object), np.array(label.to_pylist(), dtype=object)
        add(found, ("corpus", ""), ngrams.counts(text, np.ones(len(text), dtype=bool), N, BITS))
        sizes = np.diff(ngrams.text_bytes(text)[1])
        for name in set(names):
            add(totals, ("corpus", name), int(sizes[names == name].sum()))
            if (picked := (names == name) & (labels == "good")).any():
                part = text.filter(pa.array(picked))
                add(found, ("target", name), ngrams.counts(part, np.ones(len(part), dtype=bool), N, BITS))
        for kind in ("good", "bad"):
            if (picked := labels == kind).any():
                add(found, (kind, ""), ngrams.holders(text.filter(pa.array(picked)), BAD_N, BAD_BITS))
                add(totals, (kind, ""), int(picked.sum()))
    for (model, name), n in found.items():
        full = np.flatnonzero(n)
        yield _rows([model] * len(full), [name] * len(full), full, n[full])
    if totals:
        yield _rows([m for m, _ in totals], [s for _, s in totals], [-1] * len(totals), list(totals.values()))


class Importance(NamedTuple):
    """What each n-gram adds to a text's log importance: by the two models, and less for bad words."""
    ratio: np.ndarray
    evidence: np.ndarray


def _rows(model: list[str], stratum: list[str], bucket, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(model, pa.string()), pa.array(stratum, pa.string()),
                                       pa.array(bucket, pa.int32()), pa.array(n, pa.int64())],
                                      ["model", "stratum", "bucket", "n"])


def _sample(labelled: DataFrame, key: str, label: str, size: int) -> DataFrame:
    return (labelled.select(F.col(key).alias("_key")).where("_key is not null").distinct()
            .orderBy(F.xxhash64("_key"), "_key").limit(size).withColumn("_label", F.lit(label)))


def bad_evidence(good: np.ndarray, bad: np.ndarray, n_good: int, n_bad: int,
                 deviations: float = 4.0, min_ratio: float = 8.0) -> np.ndarray:
    """For every bucket, the log of how much more often bad texts hold its n-grams than good ones.

    Takes the number of texts that hold them. An excess within ``deviations`` standard
    deviations of what the good texts lead to expect may be chance and counts as 0. So does a
    ratio up to ``min_ratio``: passages that texts of both kinds share have many n-grams, and
    small ratios would add up to reject good texts.
    """
    if not n_good or not n_bad:
        return np.zeros(len(good))
    expected = good * (n_bad / n_good)
    ratio = (bad + 1) / (expected + 1)
    clear = ((bad - expected) / np.sqrt(expected + 1) > deviations) & (ratio > min_ratio)
    return np.where(clear, np.log(ratio), 0.0)


def fit_importance(docs: DataFrame, good: DataFrame, bad: DataFrame | None = None, key: str = "doc_id",
                   text: str = "text", stratum: str = "lang", max_labelled: int = 20_000,
                   prior: float = 5.0) -> Importance:
    """Log ratio of the two models, and the evidence of bad text, for every n-gram bucket.

    ``good`` and ``bad`` list keys of labelled documents; at most ``max_labelled`` of each,
    chosen by hash, are used, and a key in both is bad. The corpus model counts every document.
    Good documents are weighted so that each value of ``stratum`` (few, such as languages) has
    the share of text it has in the corpus; otherwise a chance surplus of one language would
    count as quality. ``prior`` n-grams are added to each bucket of both models. Without good
    documents all ratios are 0.
    """
    checkpoint_root(docs.sparkSession)
    picked = _sample(good, key, "good", max_labelled)
    if bad is not None:
        picked = (picked.unionByName(_sample(bad, key, "bad", max_labelled))
                  .groupBy("_key").agg(F.min("_label").alias("_label")))
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"),
                        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"))
            .join(F.broadcast(picked), "_key", "left")  # 2 * max_labelled rows at most
            .select("_text", "_stratum", "_label"))
    found = rows.mapInArrow(_count, _COUNTS).groupBy("model", "stratum", "bucket").agg(F.sum("n").alias("n")).checkpoint()
    totals = {(r.model, r.stratum): r.n for r in found.where("bucket = -1").collect()}  # one row per stratum
    chosen = found.where("model = 'target'")
    share = chosen.groupBy("stratum").agg(F.sum("n").alias("chosen"))
    size = found.where("model = 'corpus' and bucket = -1").select("stratum", F.col("n").alias("size"))
    weights = share.join(size, "stratum").select("stratum", (F.col("size") / F.col("chosen")).alias("weight"))
    target = (chosen.join(F.broadcast(weights), "stratum")  # one row per stratum, as in totals
              .groupBy("bucket").agg(F.sum(F.col("n") * F.col("weight")).alias("n")))

    def table(model: DataFrame, bits: int) -> np.ndarray:
        part = model.where("bucket >= 0").select("bucket", "n").toPandas()  # one row per bucket at most
        out = np.zeros(1 << bits)
        out[part["bucket"]] = part["n"]
        return out

    evidence = bad_evidence(*(table(found.where(F.col("model") == kind), BAD_BITS) for kind in ("good", "bad")),
                            *(totals.get((kind, ""), 0) for kind in ("good", "bad")))
    corpus, good_text = table(found.where("model = 'corpus'"), BITS), table(target, BITS)
    n_chosen = chosen.agg(F.sum("n")).first()[0]
    if not n_chosen or not corpus.sum():
        return Importance(np.zeros(1 << BITS), evidence)
    corpus *= n_chosen / corpus.sum()
    good_text *= n_chosen / good_text.sum()
    return Importance(np.log((good_text + prior) / (corpus + prior)), evidence)


def log_importance(text: Column, model: Importance) -> Column:
    """Logarithm of each text's importance; 0 for null and very short texts."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(ngrams.sums(batch, model.ratio[:, None], N, BITS)[:, 0]
                           - ngrams.sums(batch, model.evidence[:, None], BAD_N, BAD_BITS)[:, 0])
    return score(text)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest of ``value`` to within 2**-20, from counts of ever smaller intervals.

    The counts of one round are at most a few thousand rows.
    """
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None or k <= 0:
        return float("inf")
    while high - low > 2.0 ** -20:
        width = (high - low) / 4096
        slot = F.least(F.floor((F.col("value") - low) / width), F.lit(4095))
        sizes = dict(values.where(F.col("value").between(low, high)).groupBy(slot).count().collect())
        above = values.where(F.col("value") > high).count()
        for i in sorted(sizes, reverse=True):
            above += sizes[i]
            if above >= k:
                break
        low, high = low + i * width, low + (i + 1) * width
    return low


class QualityFilter:
    """An importance model with the cut that keeps k documents of the corpus it was fitted to.

    k is the number of documents whose log importance is above ``floor``. A negative floor
    leaves room for good documents that are too short to tell.
    """

    def __init__(self, docs: DataFrame, good: DataFrame, bad: DataFrame | None = None, key: str = "doc_id",
                 text: str = "text", stratum: str = "lang", floor: float = -5.0, seed: int = 42, **fit):
        self.key, self.text, self.seed = key, text, seed
        self.model = fit_importance(docs, good, bad, key, text, stratum, **fit)
        scored = docs.select(log_importance(F.col(text).cast("string"), self.model).alias("score"), F.col(key)).checkpoint()
        self.k = scored.where(F.col("score") > floor).count()
        self.cut = kth_largest(scored.select((F.col("score") + gumbel(F.col(key), seed)).alias("value")), self.k)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Key, ``log_importance`` and ``kept`` of every row.

        Null and empty texts have log importance 0. Repeated rows, and rows with equal sums,
        are kept or rejected together. An empty table gives no rows.
        """
        scored = docs.select(F.col(self.key), log_importance(F.col(self.text).cast("string"), self.model).alias("log_importance"))
        return scored.withColumn("kept", self._kept(F.col("log_importance")))

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows that are kept, with all their columns."""
        return docs.where(self._kept(log_importance(F.col(self.text).cast("string"), self.model)))

    def _kept(self, score: Column) -> Column:
        return score + gumbel(F.col(self.key), self.seed) >= self.cut
