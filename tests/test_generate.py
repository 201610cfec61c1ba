import math

import numpy as np
import pytest
from kiln.sources import generate as G


def _arr(df, col="features"):
    return np.array([r[0] for r in df.select(col).collect()], dtype=float)


def test_kv_int_seeded_and_partition_independent(spark):
    a = {r.id: (r.key, r.value) for r in G.gen_kv_int(spark, 1000, 10, 100, 5, 3333).collect()}
    b = {r.id: (r.key, r.value) for r in G.gen_kv_int(spark, 1000, 10, 100, 3, 3333).collect()}
    c = {r.id: (r.key, r.value) for r in G.gen_kv_int(spark, 1000, 10, 100, 5, 4444).collect()}
    assert a == b and a != c and len(a) == 1000
    n, p = 1000, 0.1
    counts = np.bincount([k for k, _ in a.values()], minlength=10)
    assert np.all(np.abs(counts - n * p) <= 4 * math.sqrt(n * p * (1 - p)))


@pytest.mark.parametrize("keys,values", [(5, 5), (2, 10), (10, 2)])
def test_kv_int_covers_all_pairs(spark, keys, values):
    rows = G.gen_kv_int(spark, 10000, keys, values, 10, 3333).select("key", "value").distinct().count()
    assert rows == keys * values


@pytest.mark.parametrize("hashed", [False, True])
def test_kv_string_width(spark, hashed):
    rows = G.gen_kv_string(spark, 1000, 10, 100, 30, hashed, 5, 3333).collect()
    assert len(rows) == 1000 and all(len(r.key) == 30 and len(r.value) == 30 for r in rows)
    if not hashed:
        assert all(int(r.key) < 10 and int(r.value) < 100 for r in rows)


def test_linear_recovers_weights(spark):
    df = G.gen_linear(spark, 20000, 10, 0.0, 0.1, "regression", seed=5)
    x, y = _arr(df), _arr(df, "label")
    z = np.hstack([np.ones((len(y), 1)), x])
    b = np.linalg.lstsq(z, y, rcond=None)[0]
    w = np.random.default_rng(5).uniform(0, 1, 10)
    assert abs(b[0]) < 0.01 and np.all(np.abs(b[1:] - w) < 0.01)
    svm = _arr(G.gen_linear(spark, 1000, 10, problem="svm"), "label")
    assert set(svm) <= {0.0, 1.0}


def test_classification_and_binary_shares(spark):
    n = 5000
    lab = _arr(G.gen_classification(spark, n, 5), "label")
    assert abs((lab == 0).mean() - 0.3) <= 4 * math.sqrt(0.21 / n)
    b = G.gen_binary(spark, n, 5)
    x = _arr(b)
    assert np.all(np.abs((x == 0).mean(0) - 0.3) <= 4 * math.sqrt(0.21 / n))
    cat = _arr(G.gen_categorical(spark, n, 5))
    assert set(np.unique(cat)) <= set(range(6))


def test_tree_labels_follow_tree(spark):
    tree = G.random_tree(4, 4, 16, 5, 2, seed=5)
    df = G.gen_tree_labeled(spark, 500, 4, 4, 16, 5, 2, seed=5)
    for r in df.collect():
        node = 0
        path = []
        for _ in range(5):
            path.append(tree["feature"][node])
            node = 2 * node + 1 + int(r.features[tree["feature"][node]] > tree["threshold"][node])
        assert len(set(path)) == 5
        assert r.label == tree["leaves"][node - 31]


def test_kmeans_unit_noise(spark):
    df = G.gen_kmeans(spark, 20000, 5, 4, seed=5)
    rows = df.collect()
    for k in range(4):
        x = np.array([r.features for r in rows if r.cluster == k])
        if len(x) >= 30:
            assert np.all(np.abs(x.var(0, ddof=1) - 1) <= 4 * math.sqrt(2 / (len(x) - 1)))


def test_matrix_moments(spark):
    n = 5000
    x = _arr(G.gen_matrix(spark, n, 10, "normal"))
    assert np.all(np.abs(x.mean(0)) <= 4 / math.sqrt(n))
    assert np.all(np.abs(x.var(0, ddof=1) - 1) <= 4 * math.sqrt(2 / (n - 1)))


def test_gaussian_mixture_shares(spark):
    n = 5000
    comp = _arr(G.gen_gaussian_mixture(spark, n, 4, 5), "component")
    assert np.all(np.abs(np.bincount(comp.astype(int), minlength=5) / n - 0.2) <= 4 * math.sqrt(0.16 / n))


def test_corpus_counts(spark):
    df = G.gen_corpus(spark, 300, 100, 80)
    per_doc = {r.doc_id: r.s for r in df.groupBy("doc_id").agg({"count": "sum"})
               .withColumnRenamed("sum(count)", "s").collect()}
    assert len(per_doc) == 300 and set(per_doc.values()) == {80}


def test_banded_graph(spark):
    rows = G.gen_banded_graph(spark, 50, 20).collect()
    assert len(rows) == 50 * 10
    pairs = {(r.src, r.dst) for r in rows}
    assert len(pairs) == 500 and all(r.src != r.dst for r in rows)
    assert all((r.dst, r.src) not in pairs for r in rows)


def test_sentences_length(spark):
    n = 4000
    lens = np.array([len(r.words) for r in G.gen_sentences(spark, n, 10000).collect()])
    assert abs(lens.mean() - 15) <= 4 * lens.std() / math.sqrt(n)
    assert (lens == 0).any()


def test_baskets_and_sequences(spark):
    rows = G.gen_baskets(spark, 3000, 10, 1000).collect()
    assert rows and all(r["items"] and len(set(r["items"])) == len(r["items"]) for r in rows)
    seqs = G.gen_sequences(spark, 3000, 4, 2, 500).collect()
    lengths = np.array([len(r.itemsets) for r in seqs])
    assert lengths.min() > 0 and abs(lengths.mean() - 4) <= 4 * lengths.std() / math.sqrt(len(seqs)) + 0.5


def test_ratings_pruned(spark):
    rows = G.gen_ratings(spark, 50, 40, 2000).collect()
    train = {(r.user, r.item) for r in rows if r.split == "train"}
    test = [(r.user, r.item) for r in rows if r.split == "test"]
    assert test and not set(test) & train
    assert {u for u, _ in test} <= {u for u, _ in train} and {i for _, i in test} <= {i for _, i in train}


def test_glm_uniform(spark):
    n = 5000
    y = _arr(G.gen_glm_uniform(spark, n, 20, "classification"), "label")
    assert abs(y.mean() - 0.5) <= 4 * math.sqrt(0.25 / n)
