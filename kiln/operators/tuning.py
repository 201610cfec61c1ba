"""Choice of a linear model's penalty by cross-validation, from one pass over the rows.

Least squares needs no more of the rows than their sums of products. These are taken per
fold; every candidate is then fitted to, and judged by, sums of folds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Candidate(NamedTuple):
    """A penalty ``strength * (mix * sum|w| + (1 - mix) / 2 * sum w²)`` with its held-out error."""
    strength: float
    mix: float
    n: int
    rmse: float | None


def fold_products(df: DataFrame, features: str, label: str, fold: Column) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Means of features and label, and per fold the products ``zᵀz`` of the rows z = (1, features, label) less these means.

    Without the means taken off first, large values would drown small differences. A task
    holds one matrix per fold, and the driver gets as many.
    """
    row = F.concat(F.col(features), F.array(F.col(label).cast("double")))
    data = df.where(F.col(label).isNotNull()).select(row.alias("row"), fold.cast("int").alias("fold"))
    totals = (data.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(array_to_vector("row")).alias("s"))
              .select("n", vector_to_array("s").alias("s")).collect())
    if not totals:
        return np.zeros(0), {}
    center = np.sum([t.s for t in totals], axis=0) / sum(t.n for t in totals)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, rows in batch.groupby("fold")["row"]:
                z = np.column_stack([np.ones(len(rows)), np.stack(rows.to_numpy()) - center])
                sums[number] = sums.get(number, 0.0) + z.T @ z
        if sums:
            yield pd.DataFrame({"fold": list(sums), "products": [s.ravel() for s in sums.values()]})

    found = (data.mapInPandas(add_up, "fold int, products array<double>").groupBy("fold")
             .agg(Summarizer.sum(array_to_vector("products")).alias("s")).select("fold", vector_to_array("s").alias("s")).collect())
    return center, {r.fold: np.array(r.s).reshape(len(center) + 1, -1) for r in found}


def elastic_net(products: np.ndarray, l1: float, l2: float, tol: float = 1e-10) -> np.ndarray:
    """Intercept and weights that minimize ``(1/2n)·sum (y - b - w·x)² + l1·sum|w| + (l2/2)·sum w²``.

    Takes the products of the rows (1, x, y). Without an L1 part they solve a linear system;
    with one, the weights are set in turn until none moves by more than ``tol`` of the label's deviation.
    """
    mean = products[0] / products[0, 0]
    spread = products[1:, 1:] / products[0, 0] - np.outer(mean[1:], mean[1:])
    square, cross = spread[:-1, :-1], spread[:-1, -1]
    if l1 == 0:
        weights = np.linalg.lstsq(square + l2 * np.eye(len(cross)), cross)[0]
    else:
        weights, size = np.zeros(len(cross)), np.diag(square)
        moved, enough = np.inf, tol * np.sqrt(max(spread[-1, -1], 0.0))
        while moved > enough:
            moved = 0.0
            for j in np.flatnonzero(size > 0):
                pull = cross[j] - square[j] @ weights + size[j] * weights[j]
                new = np.sign(pull) * max(abs(pull) - l1, 0.0) / (size[j] + l2)
                moved = max(moved, abs(new - weights[j]) * np.sqrt(size[j]))
                weights[j] = new
    return np.append(mean[-1] - weights @ mean[1:-1], weights)


def tune_elastic_net(df: DataFrame, features: str, label: str, fold: Column, strengths: list[float],
                     mixes: list[float]) -> tuple[list[Candidate], int, np.ndarray | None]:
    """Held-out error of every strength and mix, the place of the best one, and its intercept and weights on all rows.

    Each fold is predicted by a model of the others; a fold without others is left out. Rows
    without a label take no part. Without any row there are no weights.
    """
    center, folds = fold_products(df, features, label, fold)
    found = []
    for strength in strengths:
        for mix in mixes:
            n, error = 0, 0.0
            for held in folds:
                others = [p for f, p in folds.items() if f != held]
                if others:
                    model = elastic_net(sum(others), strength * mix, strength * (1 - mix))
                    residual = np.append(-model, 1.0)
                    n += round(folds[held][0, 0])
                    error += residual @ folds[held] @ residual
            found.append(Candidate(strength, mix, n, float(np.sqrt(max(error, 0.0) / n)) if n else None))
    best = min(range(len(found)), key=lambda i: found[i].rmse or 0.0)
    if not folds:
        return found, best, None
    model = elastic_net(sum(folds.values()), found[best].strength * found[best].mix, found[best].strength * (1 - found[best].mix))
    model[0] += center[-1] - model[1:] @ center[:-1]
    return found, best, model
