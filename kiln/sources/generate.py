"""Seeded dataset generators that build their rows on the executors.

Every generator starts from ``spark.range(n)`` and draws from
:mod:`kiln.functions.random`, so a row depends only on ``(seed, id)``: the same
seed gives the same rows whatever the partitioning, and rows never pass through
the driver. Model parameters drawn once (weights, centers, a labelling tree) are
small and are drawn on the driver from the seed, then embedded in the plan as
literals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.random import binomial, normal, uniform
from kiln.functions.text import hash_number, pad_number
from kiln.operators.linalg import block_grid
from kiln.operators.prepare import dot, prune_cold_start, prune_train_pairs


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(0, n, 1, partitions) if partitions else spark.range(n)


def _vec(d: int, draw) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(d - 1)), draw)


def _lit_array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def gen_kv_int(spark: SparkSession, n: int, unique_keys: int, unique_values: int,
               partitions: int | None = None, seed: int = 3333) -> DataFrame:
    """Pairs ``(id, key, value)`` with key in [0, unique_keys) and value in [0, unique_values)."""
    ids = _ids(spark, n, partitions)
    return ids.select("id",
                      F.floor(uniform(seed, F.col("id"), 0) * unique_keys).cast("int").alias("key"),
                      F.floor(uniform(seed, F.col("id"), 1) * unique_values).cast("int").alias("value"))


def gen_kv_string(spark: SparkSession, n: int, unique_keys: int, unique_values: int, width: int = 30,
                  hashed: bool = False, partitions: int | None = None, seed: int = 3333) -> DataFrame:
    """:func:`gen_kv_int` with keys and values as fixed-width padded decimals or hex hash codes."""
    base = gen_kv_int(spark, n, unique_keys, unique_values, partitions, seed)
    enc = (lambda c: hash_number(c, width)) if hashed else (lambda c: pad_number(c, width))
    return base.select("id", enc(F.col("key")).alias("key"), enc(F.col("value")).alias("value"))


def gen_linear(spark: SparkSession, n: int, d: int, intercept: float = 0.0, noise: float = 0.1,
               problem: str = "regression", seed: int = 5, partitions: int | None = None) -> DataFrame:
    """Points ``x ~ U(-1, 1)^d`` with ``y = w·x + b + noise·z``; 'svm' thresholds y at 0."""
    w = np.random.default_rng(seed).uniform(0.0, 1.0, d)
    x = _vec(d, lambda j: uniform(seed, F.col("id"), j + 1) * 2.0 - 1.0)
    pts = _ids(spark, n, partitions).select("id", x.alias("features"))
    y = dot(F.col("features"), _lit_array(w)) + intercept + noise * normal(seed, F.col("id"), -1)
    if problem == "svm":
        y = (y >= 0).cast("double")
    return pts.select("id", y.alias("label"), "features")


def gen_classification(spark: SparkSession, n: int, d: int, p_negative: float = 0.3,
                       noise: float = 1.0, seed: int = 5, partitions: int | None = None) -> DataFrame:
    """Label 0 with probability ``p_negative``; features ``z + label·noise``."""
    label = F.when(uniform(seed, F.col("id"), -1) < p_negative, 0.0).otherwise(1.0)
    base = _ids(spark, n, partitions).select("id", label.alias("label"))
    x = _vec(d, lambda j: normal(seed, F.col("id"), j) + F.col("label") * noise)
    return base.select("id", "label", x.alias("features"))


def gen_categorical(spark: SparkSession, n: int, d: int, p_negative: float = 0.3, seed: int = 5,
                    partitions: int | None = None) -> DataFrame:
    """Label as in :func:`gen_classification`; features uniform whole numbers 0 to 5."""
    label = F.when(uniform(seed, F.col("id"), -1) < p_negative, 0.0).otherwise(1.0)
    x = _vec(d, lambda j: F.floor(uniform(seed, F.col("id"), j) * 6).cast("double"))
    return _ids(spark, n, partitions).select("id", label.alias("label"), x.alias("features"))


def gen_binary(spark: SparkSession, n: int, d: int, p_negative: float = 0.3, seed: int = 5,
               partitions: int | None = None) -> DataFrame:
    """Label and features independent 0/1 draws, each 0 with probability ``p_negative``."""
    label = (uniform(seed, F.col("id"), -1) >= p_negative).cast("double")
    x = _vec(d, lambda j: (uniform(seed, F.col("id"), j) >= p_negative).cast("double"))
    return _ids(spark, n, partitions).select("id", label.alias("label"), x.alias("features"))


def random_tree(d_binary: int, d_categorical: int, d_continuous: int, depth: int, label_type: int,
                seed: int, arity: int = 20) -> dict:
    """A random complete tree of ``depth`` splits that repeats no feature on a path.

    Internal node i has children 2i+1 and 2i+2; a row goes right when its
    feature value exceeds the node's threshold. Leaves carry class labels
    (sibling leaves differ) or, for ``label_type`` 0, uniform real values.
    """
    d = d_binary + d_categorical + d_continuous
    if depth > d:
        raise ValueError("depth exceeds the number of features")
    rng = np.random.default_rng(seed)
    n_internal = 2 ** depth - 1
    feature = [0] * n_internal
    threshold = [0.0] * n_internal

    def build(node: int, used: set[int]) -> None:
        if node >= n_internal:
            return
        f = int(rng.choice([j for j in range(d) if j not in used]))
        feature[node] = f
        if f < d_binary:
            threshold[node] = 0.5
        elif f < d_binary + d_categorical:
            threshold[node] = float(rng.integers(0, arity - 1)) + 0.5
        else:
            threshold[node] = float(rng.uniform(0.0, 1.0))
        build(2 * node + 1, used | {f})
        build(2 * node + 2, used | {f})

    build(0, set())
    n_leaves = 2 ** depth
    if label_type == 0:
        leaves = rng.uniform(0.0, 1.0, n_leaves).tolist()
    else:
        leaves = []
        for _ in range(n_leaves // 2):
            a = int(rng.integers(0, label_type))
            b = (a + 1 + int(rng.integers(0, label_type - 1))) % label_type
            leaves += [float(a), float(b)]
    return {"feature": feature, "threshold": threshold, "leaves": leaves, "depth": depth}


def gen_tree_labeled(spark: SparkSession, n: int, d_binary: int = 4, d_categorical: int = 4,
                     d_continuous: int = 16, depth: int = 5, label_type: int = 2, seed: int = 5,
                     arity: int = 20, partitions: int | None = None) -> DataFrame:
    """Binary, then ``arity``-way, then U(0, 1) features, labelled by :func:`random_tree`.

    The tree is walked per row by an ``aggregate`` over its levels, all in
    generated JVM code.
    """
    tree = random_tree(d_binary, d_categorical, d_continuous, depth, label_type, seed, arity)
    d = d_binary + d_categorical + d_continuous

    def draw(j):
        u = uniform(seed, F.col("id"), j)
        return (F.when(j < d_binary, F.floor(u * 2))
                .when(j < d_binary + d_categorical, F.floor(u * arity))
                .otherwise(u)).cast("double")

    pts = _ids(spark, n, partitions).select("id", _vec(d, draw).alias("features"))
    feats = F.array(*[F.lit(f) for f in tree["feature"]])
    thr = _lit_array(tree["threshold"])
    leaf = F.aggregate(
        F.sequence(F.lit(1), F.lit(depth)), F.lit(0),
        lambda node, _: node * 2 + 1 + (F.element_at(F.col("features"), F.element_at(feats, node + 1) + 1)
                                        > F.element_at(thr, node + 1)).cast("int"))
    label = F.element_at(_lit_array(tree["leaves"]), leaf - F.lit(2 ** depth - 1) + 1)
    return pts.select("id", label.alias("label"), "features")


def gen_kmeans(spark: SparkSession, n: int, d: int, k: int, seed: int = 5,
               partitions: int | None = None) -> DataFrame:
    """Points around ``k`` centers ``U(-1, 1)·c`` (c a whole number in -10…9) with unit noise."""
    rng = np.random.default_rng(seed)
    centers = rng.uniform(-1.0, 1.0, (k, d)) * rng.integers(-10, 10, (k, 1))
    weights = rng.uniform(0.0, 1.0, k)
    cum = np.cumsum(weights / weights.sum())
    cum[-1] = 1.0
    u = uniform(seed, F.col("id"), -1)
    cluster = F.size(F.filter(_lit_array(cum[:-1]), lambda c: c <= u))
    base = _ids(spark, n, partitions).select("id", cluster.alias("cluster"))
    center_lit = F.array(*[_lit_array(c) for c in centers])
    x = _vec(d, lambda j: F.element_at(F.element_at(center_lit, F.col("cluster") + 1), j + 1)
             + normal(seed, F.col("id"), j))
    return base.select("id", F.col("cluster").cast("int"), x.alias("features"))


def gen_matrix(spark: SparkSession, n: int, d: int, dist: str = "normal", seed: int = 5,
               partitions: int | None = None) -> DataFrame:
    """Rows of ``d`` independent standard normal (or U(0, 1)) draws."""
    draw = (lambda j: normal(seed, F.col("id"), j)) if dist == "normal" else \
        (lambda j: uniform(seed, F.col("id"), j))
    return _ids(spark, n, partitions).select("id", _vec(d, draw).alias("features"))


def gen_gaussian_mixture(spark: SparkSession, n: int, d: int, k: int, seed: int = 5,
                         partitions: int | None = None) -> DataFrame:
    """Rows ``F_i·z + mu_i`` of a uniformly drawn component i; F_i and mu_i standard normal."""
    rng = np.random.default_rng(seed)
    fs = rng.standard_normal((k, d, d))
    mus = rng.standard_normal((k, d))
    comp = F.floor(uniform(seed, F.col("id"), -1) * k).cast("int")
    base = _ids(spark, n, partitions).select("id", comp.alias("component"),
                                            _vec(d, lambda j: normal(seed, F.col("id"), j)).alias("z"))
    f_lit = F.array(*[F.array(*[_lit_array(row) for row in f]) for f in fs])
    mu_lit = F.array(*[_lit_array(m) for m in mus])
    fi = F.element_at(f_lit, F.col("component") + 1)
    mi = F.element_at(mu_lit, F.col("component") + 1)
    x = _vec(d, lambda a: dot(F.element_at(fi, a + 1), F.col("z")) + F.element_at(mi, a + 1))
    return base.select("id", "component", x.alias("features"))


def gen_corpus(spark: SparkSession, docs: int, vocabulary: int, length: int, seed: int = 5,
               partitions: int | None = None) -> DataFrame:
    """Term counts ``(doc_id, term, count)`` of documents of ``length`` uniform term draws, counted within each row."""
    drawn = _vec(length, lambda t: F.floor(uniform(seed, F.col("id"), t) * vocabulary).cast("int"))
    # The draws are bound to a name first, so that they are made once per document.
    counted = F.transform(F.array(drawn), lambda terms: F.transform(F.array_distinct(terms), lambda term: F.struct(
        term.alias("term"), F.size(F.filter(terms, lambda t: t == term)).cast("bigint").alias("count"))))
    return _ids(spark, docs, partitions).select(F.col("id").alias("doc_id"), F.inline(counted[0]))


def gen_banded_graph(spark: SparkSession, n: int, degree: int, rings: int = 1) -> DataFrame:
    """Edges from each vertex to its ``degree / 2`` predecessors on a ring, weight 1.

    With ``rings`` > 1 the ``n`` vertices form that many disjoint rings of
    consecutive ids (sizes differ by at most one), planted clusters for graph
    clustering. The edges of ring r then weigh r + 1: vertices of equal degree
    could not be told apart by a walk that starts from the degrees.
    """
    v = spark.range(n).select(F.col("id").alias("src"))
    size_small = n // rings
    extra = n % rings
    # Ring r holds ids [start_r, start_r + size_r); the first `extra` rings are one larger.
    ring = F.when(F.col("src") < extra * (size_small + 1), F.floor(F.col("src") / (size_small + 1))) \
        .otherwise(F.floor((F.col("src") - extra * (size_small + 1)) / F.lit(max(size_small, 1))) + extra)
    start = F.when(ring < extra, ring * (size_small + 1)).otherwise(
        extra * (size_small + 1) + (ring - extra) * size_small)
    size = F.when(ring < extra, F.lit(size_small + 1)).otherwise(F.lit(size_small))
    steps = F.sequence(F.lit(1), F.lit(degree // 2))
    e = v.select("src", start.alias("_start"), size.alias("_size"), (ring + 1.0).alias("weight"), F.explode(steps).alias("s"))
    e = e.where(F.col("s") < F.col("_size"))
    dst = F.col("_start") + F.pmod(F.col("src") - F.col("_start") - F.col("s"), F.col("_size"))
    return e.select(F.col("src").cast("bigint"), dst.cast("bigint").alias("dst"), "weight")


def gen_sentences(spark: SparkSession, n: int, words: int, seed: int = 5,
                  partitions: int | None = None) -> DataFrame:
    """Random walks over word ids, stopping with probability 1/16 before each word."""
    u = uniform(seed, F.col("id"), -1)
    length = F.floor(F.log(F.lit(1.0) - u) / F.log(F.lit(15.0 / 16.0))).cast("int")
    start = F.floor(uniform(seed, F.col("id"), -2) * words).cast("bigint")
    walk = F.aggregate(
        F.sequence(F.lit(1), F.col("_len") - 1), F.array(F.col("_start")),
        lambda acc, i: F.concat(acc, F.array(F.pmod(F.element_at(acc, -1)
                                                    + F.round(normal(seed, F.col("id"), i) * 10).cast("bigint"),
                                                    F.lit(words)))))
    base = _ids(spark, n, partitions).select("id", length.alias("_len"), start.alias("_start"))
    ids = (F.when(F.col("_len") > 1, walk).when(F.col("_len") == 1, F.array(F.col("_start")))
           .otherwise(F.array().cast("array<bigint>")))
    return base.select("id", F.transform(ids, lambda x: x.cast("string")).alias("words"))


def gen_baskets(spark: SparkSession, n: int, avg_size: int, items: int, seed: int = 5,
                partitions: int | None = None) -> DataFrame:
    """Baskets of Binomial(10·avg, 0.1) skewed ids ``floor(items·u^0.1)``, de-duplicated, non-empty."""
    trials = 10 * avg_size
    size = binomial(seed, F.col("id"), trials, 0.1, draw_base=0)
    base = _ids(spark, n, partitions).select("id", size.alias("_n"))
    ids = F.transform(F.sequence(F.lit(1), F.col("_n")),
                      lambda t: F.floor(F.pow(uniform(seed, F.col("id"), t + trials), 0.1) * items).cast("int"))
    out = base.select("id", F.when(F.col("_n") > 0, F.array_sort(F.array_distinct(ids)))
                      .otherwise(F.array().cast("array<int>")).alias("items"))
    return out.where(F.size("items") > 0)


def gen_sequences(spark: SparkSession, n: int, avg_length: int, avg_itemset: int, items: int,
                  seed: int = 5, partitions: int | None = None) -> DataFrame:
    """Sequences of Binomial(10·avg_length, 0.1) itemsets of Binomial(10·avg_itemset, 0.1) skewed ids."""
    lt, it = 10 * avg_length, 10 * avg_itemset
    stride = 1 + it * 2
    n_sets = binomial(seed, F.col("id"), lt, 0.1, draw_base=0)
    base = _ids(spark, n, partitions).select("id", n_sets.alias("_n")).where(F.col("_n") > 0)

    def itemset(s):
        first = lt + s * stride
        size = F.size(F.filter(F.sequence(F.lit(0), F.lit(it - 1)),
                               lambda t: uniform(seed, F.col("id"), t + first) < 0.1))
        ids = F.transform(F.sequence(F.lit(1), size),
                          lambda t: F.floor(F.pow(uniform(seed, F.col("id"), t + first + it), 0.1) * items)
                          .cast("int"))
        return F.when(size > 0, F.array_sort(F.array_distinct(ids))).otherwise(F.array().cast("array<int>"))

    return base.select("id", F.transform(F.sequence(F.lit(0), F.col("_n") - 1), itemset).alias("itemsets"))


def gen_block_matrix(spark: SparkSession, m: int, n: int, block: int, seed: int = 5) -> DataFrame:
    """Standard normal blocks on :func:`block_grid`'s grid, entries in column-major order.

    Each block's entries come from NumPy's generator seeded by ``(seed, bi, bj)``
    inside the task that builds the block, so blocks do not depend on
    partitioning and only the grid coordinates travel through Spark.
    """
    grid = block_grid(spark, m, n, block).repartition("bi", "bj")

    def fill(batches):
        for pdf in batches:
            for i, block in enumerate(pdf.itertuples(index=False)):  # one at a time: blocks are large
                values = np.random.default_rng([seed, int(block.bi), int(block.bj)]).standard_normal(int(block.n_rows) * int(block.n_cols))
                yield pdf.iloc[i:i + 1].assign(values=[values])

    return grid.mapInPandas(fill, "bi int, bj int, n_rows int, n_cols int, values array<double>")


def gen_ratings(spark: SparkSession, users: int, items: int, n: int, implicit: bool = False,
                seed: int = 5, partitions: int | None = None) -> DataFrame:
    """Distinct training and test (user, item) ratings, test a quarter the size, then pruned.

    Rating U(0, 5), or 0/1 when ``implicit``. Each pair is kept once per set
    (its lowest draw id wins). Training pairs also in the test set are removed,
    and test rows whose user or item is not in training.
    """
    def draws(count: int, salt: int) -> DataFrame:
        r = uniform(seed, F.col("id"), salt + 2)
        rating = F.floor(r * 2).cast("double") if implicit else r * 5.0
        rows = _ids(spark, count, partitions).select(
            "id", F.floor(uniform(seed, F.col("id"), salt) * users).cast("int").alias("user"),
            F.floor(uniform(seed, F.col("id"), salt + 1) * items).cast("int").alias("item"),
            rating.alias("rating"))
        return rows.groupBy("user", "item").agg(F.min_by("rating", "id").alias("rating"))

    train, test = draws(n, 0), draws(n // 4, 10)
    train = prune_train_pairs(train, test, ["user", "item"])
    test = prune_cold_start(test, train, "user", "item")
    return (train.select(F.lit("train").alias("split"), "user", "item", "rating")
            .unionByName(test.select(F.lit("test").alias("split"), "user", "item", "rating")))


def gen_glm_uniform(spark: SparkSession, n: int, d: int, label_type: str = "regression",
                    seed: int = 5, partitions: int | None = None) -> DataFrame:
    """U(0, 1) features; label ``w·x``, or 1 where ``w·x`` exceeds ``sum(w) / 2`` for classification."""
    w = np.random.default_rng(seed).uniform(0.0, 1.0, d)
    pts = _ids(spark, n, partitions).select("id", _vec(d, lambda j: uniform(seed, F.col("id"), j))
                                            .alias("features"))
    y = dot(F.col("features"), _lit_array(w))
    if label_type == "classification":
        y = (y > float(w.sum()) / 2).cast("double")
    return pts.select("id", y.alias("label"), "features")
