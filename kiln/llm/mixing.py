"""Mixing weights: how often to repeat each document so that domains reach their target shares.

A naive Bayes model of hashed byte n-grams, fitted to labelled documents, gives every
document a soft membership in each domain. Projected gradient steps then fit nonnegative
rates, starting from one copy of each document, until the expected tokens of each domain,
summed over all documents, are the targets, or as near to them as the steps bring them.

Long documents would make plain steps tiny. So each step is scaled by how much the domains'
tokens move with the rates, summed anew over the documents whose rate is above 0. A rate
follows from a document's own tokens and the steps taken, so no rates are stored, and nothing
but sums per domain reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm import ngrams
from kiln.session import checkpoint_root

N, BITS = 3, 16


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text",
                max_labelled: int = 20_000) -> np.ndarray:
    """Log probability of every n-gram bucket (rows) in every domain (columns).

    ``labelled`` holds key and ``domain``; at most ``max_labelled`` rows, chosen by hash, are
    used. A domain without labelled documents has even probabilities.
    """
    picked = (labelled.where(F.col("domain").isin(domains)).select(F.col(key).alias("_key"), "domain")
              .orderBy(F.xxhash64("_key"), "_key", "domain").limit(max_labelled))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(domains), 1 << BITS), dtype=np.int64)
        for batch in batches:
            names = np.array(batch.column(1).to_pylist())
            for i, domain in enumerate(domains):
                if (same := names == domain).any():
                    total[i] += ngrams.counts(batch.column(0), same, N, BITS)
        row, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(bucket, pa.int32()),
                                          pa.array(total[row, bucket])], ["domain", "bucket", "n"])

    found = (docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))
             .join(F.broadcast(picked), "_key").select("_text", "domain")  # max_labelled rows at most
             .mapInArrow(count, "domain int, bucket int, n long").groupBy("domain", "bucket").agg(F.sum("n").alias("n"))
             .toPandas())  # one row per domain and bucket at most
    counts = np.ones((1 << BITS, len(domains)))
    counts[found["bucket"], found["domain"]] += found["n"]
    return np.log(counts / counts.sum(0))


def memberships(text: Column, model: np.ndarray) -> Column:
    """Struct of a text's ``tokens`` (words) and its ``share`` in each domain.

    The log likelihoods are divided by the square root of the text's n-grams: n-grams
    overlap, and as independent evidence they would make every share 0 or 1. A text
    without n-grams belongs to all domains alike.
    """
    @F.arrow_udf("tokens long, share array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            size = np.diff(ngrams.text_bytes(batch)[1])
            logit = ngrams.sums(batch, model, N, BITS) / np.sqrt(np.maximum(size, 1))[:, None]
            share = np.exp(logit - logit.max(1, keepdims=True))
            share /= share.sum(1, keepdims=True)
            edges = np.arange(0, share.size + 1, share.shape[1], dtype=np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(ngrams.word_counts(batch)), pa.ListArray.from_arrays(pa.array(edges), pa.array(share.ravel()))],
                ["tokens", "share"])
    return score(text)


def _rate(tokens: Column, share: Column, steps: list[np.ndarray]) -> Column:
    """One copy, less each step's change for the document's tokens per domain, never below 0."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(rate - tokens * sum((share[j] * float(x) for j, x in enumerate(step)), F.lit(0.0)), F.lit(0.0))
    return rate


class Mixture:
    """Rates that bring ``docs`` to the ``targets``, a share of all tokens for each domain.

    Fitting stops when every domain is within ``tolerance`` of its target, or when a step no
    longer brings the totals nearer by a hundredth of that: a domain that has no text can't
    reach its target.
    """

    def __init__(self, docs: DataFrame, labelled: DataFrame, targets: dict[str, float], key: str = "doc_id",
                 text: str = "text", tolerance: float = 1e-3, max_labelled: int = 20_000):
        checkpoint_root(docs.sparkSession)
        self.domains, self.key, self.text = list(targets), key, text
        self.model = fit_domains(docs, labelled, self.domains, key, text, max_labelled)
        table = (docs.select(memberships(F.col(text).cast("string"), self.model).alias("m")).select("m.*")
                 .where("tokens > 0").checkpoint())
        total = table.agg(F.sum("tokens")).first()[0] or 0
        self.steps: list[np.ndarray] = []
        self.totals = np.zeros(len(self.domains))
        if total:
            self._fit(table, np.array(list(targets.values())) / sum(targets.values()) * total, tolerance * total)

    def _fit(self, table: DataFrame, wanted: np.ndarray, near: float) -> None:
        self.totals, moved = self._sums(table, self.steps)
        while np.abs(self.totals - wanted).max() > near:
            gap = self.totals - wanted
            scaled = np.linalg.solve(moved + 1e-9 * np.trace(moved) * np.eye(len(gap)), gap)
            # The last two directions are plain ones; they help where no rates reach the targets.
            tried = [scaled * size for size in (1.0, 0.5, 0.1)] + [gap / np.trace(moved) * size for size in (1.0, 0.1)]
            for step in tried:
                totals, found = self._sums(table, [*self.steps, step])
                if np.linalg.norm(totals - wanted) < np.linalg.norm(gap) - near / 100 and np.trace(found) > 0:
                    self.steps.append(step)
                    self.totals, moved = totals, found
                    break
            else:
                break

    def _sums(self, table: DataFrame, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per domain, and products of the domains' tokens where the rate is above 0."""
        k = len(self.domains)
        own = [F.col("tokens") * F.col("share")[j] for j in range(k)]
        rated = table.select(_rate(F.col("tokens"), F.col("share"), steps).alias("rate"),
                             *[o.alias(f"own{j}") for j, o in enumerate(own)])
        row = rated.where("rate > 0").agg(
            *[F.sum(F.col("rate") * F.col(f"own{j}")) for j in range(k)],
            *[F.sum(F.col(f"own{i}") * F.col(f"own{j}")) for i in range(k) for j in range(k)]).first()
        found = np.array([x or 0.0 for x in row])
        return found[:k], found[k:].reshape(k, k)

    def rates(self, docs: DataFrame, *columns: str) -> DataFrame:
        """``columns`` (by default the key), ``tokens`` and ``rate`` of every row.

        Rows without words, null texts among them, keep rate 1: they add no tokens. Repeated
        rows have equal rates. An empty table gives no rows.
        """
        found = memberships(F.col(self.text).cast("string"), self.model)
        rows = docs.select(*[F.col(c) for c in columns or [self.key]], found.alias("_found"))
        return rows.select(*(columns or [self.key]), F.col("_found.tokens").alias("tokens"),
                           _rate(F.col("_found.tokens"), F.col("_found.share"), self.steps).alias("rate"))
