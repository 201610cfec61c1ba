import math

import numpy as np
import pyarrow as pa
import pytest
from kiln.plans import models as P
from tests.oracle import assert_same, duck, sql_rows


def _xy(data_dir, col):
    rows = duck(data_dir).execute(f"SELECT features, {col} FROM points WHERE {col} IS NOT NULL").fetchall()
    return np.array([r[0] for r in rows], dtype=float), np.array([r[1] for r in rows], dtype=float)


def _enet(x, y, l1, l2, iters=50000):
    """Exact elastic-net least squares by coordinate descent on centered data."""
    n = len(y)
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    g, c = xc.T @ xc / n, xc.T @ yc / n
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        old = w.copy()
        for j in range(len(w)):
            r = c[j] - g[j] @ w + g[j, j] * w[j]
            w[j] = np.sign(r) * max(abs(r) - l1, 0.0) / (g[j, j] + l2)
        if np.abs(w - old).max() < 1e-15:
            break
    return np.concatenate([[ym - xm @ w], w])


def _logistic(x, y, l2):
    """Exact L2 logistic regression by Newton's method."""
    ys = 2 * y - 1
    z = np.hstack([np.ones((len(y), 1)), x])
    b = np.zeros(z.shape[1])
    pen = np.eye(z.shape[1]) * l2
    pen[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(ys * (z @ b)))
        grad = -(z.T @ (ys * p)) / len(y) + pen @ b
        hess = (z.T * (p * (1 - p))) @ z / len(y) + pen
        b -= np.linalg.solve(hess, grad)
    return b


def _coef(df):
    d = {r.term: r.coefficient for r in df.collect()}
    return np.array([d["intercept"]] + [d[f"f{j}"] for j in range(24)])


def _close(got, want):
    assert np.abs(got - want).max() <= 1e-4 * np.abs(want).max()


@pytest.mark.parametrize("job,l1,l2", [(P.linear_regression, 0.0, 0.0), (P.ridge_regression, 0.0, 0.1),
                                       (P.lasso_regression, 0.1, 0.0)])
def test_least_squares_minimizers(spark, sf01, job, l1, l2):
    x, y = _xy(sf01, "target")
    _close(_coef(job(spark, sf01)), _enet(x, y, l1, l2))


def test_elastic_net_regression(spark, sf01):
    x, y = _xy(sf01, "target")
    out = P.elastic_net_regression(spark, sf01)
    for mix in (0.0, 1.0):
        _close(_coef(out.where(f"mix = {mix}")), _enet(x, y, 0.01 * mix, 0.01 * (1 - mix)))


def test_logistic_minimizer(spark, sf01):
    x, y = _xy(sf01, "label")
    _close(_coef(P.logistic_regression(spark, sf01)), _logistic(x, y, 0.1))
    ridge_part = P.elastic_net_logistic(spark, sf01).where("mix = 0.0")
    _close(_coef(ridge_part), _logistic(x, y, 0.01))


def test_linear_svm_is_optimal(spark, sf01):
    x, y = _xy(sf01, "label")
    ys = 2 * y - 1
    z = np.hstack([np.ones((len(y), 1)), x])
    b = _coef(P.linear_svm(spark, sf01))

    # The optimum follows from which rows lie on the margin: solve for it and check that it is one.
    slack = 1 - ys * (z @ b)
    on, over = np.flatnonzero(np.abs(slack) < 3e-5), slack >= 3e-5
    d, k = z.shape[1], len(on)
    rows = z[on] * ys[on, None]
    penalty = np.diag(np.append(0.0, np.full(d - 1, 0.1 * len(y))))
    system = np.block([[penalty, -rows.T], [rows, np.zeros((k, k))]])
    right = np.append((z[over] * ys[over, None]).sum(0), np.ones(k))
    found = np.linalg.lstsq(system, right, rcond=None)[0]
    exact, share = found[:d], found[d:]
    assert np.abs(system @ found - right).max() < 1e-6 and share.min() > -1e-6 and share.max() < 1 + 1e-6
    left = 1 - ys * (z @ exact)
    assert (left[over] > -1e-9).all() and (np.delete(left, np.append(on, np.flatnonzero(over))) < 1e-9).all()
    assert np.abs(b[1:] - exact[1:]).max() <= 1e-4 * np.abs(exact).max()


def test_naive_bayes_of_any_labels(spark, tmp_dir):
    rows = [(i, 1.0 if i % 3 else 3.0, 0.0, [float((i + j) % 2) for j in range(24)]) for i in range(60)]
    spark.createDataFrame(rows, "point_id long, label double, target double, features array<double>").write.parquet(f"{tmp_dir}/points.parquet")
    for job in (P.naive_bayes_multinomial, P.naive_bayes_bernoulli):
        got = {r.label: r.value for r in job(spark, tmp_dir).where("term = 'prior'").collect()}
        assert set(got) == {1.0, 3.0} and got[1.0] > got[3.0]


@pytest.mark.parametrize("job,sql", [(P.naive_bayes_multinomial, P.NAIVE_BAYES_MULTINOMIAL_SQL),
                                     (P.naive_bayes_bernoulli, P.NAIVE_BAYES_BERNOULLI_SQL),
                                     (P.naive_bayes_accuracy, P.NAIVE_BAYES_ACCURACY_SQL)])
def test_naive_bayes(spark, sf01, odd, job, sql):
    for d in (sf01, odd):
        assert_same(job(spark, d), d, sql)


def test_linear_regression_rmse(spark, sf01):
    x, y = _xy(sf01, "target")
    b = _enet(x, y, 0, 0)
    want = math.sqrt(np.mean((b[0] + x @ b[1:] - y) ** 2))
    r = P.linear_regression_rmse(spark, sf01).first()
    assert r.n == len(y) and r.rmse == pytest.approx(want, rel=1e-6)


def _baskets(data_dir):
    rows = duck(data_dir).execute("SELECT item_ids FROM baskets WHERE item_ids IS NOT NULL").fetchall()
    return [frozenset(r[0]) for r in rows]


def test_fp_growth_matches_apriori(spark, sf01):
    baskets = _baskets(sf01)
    need = math.ceil(0.01 * len(baskets))
    want, level = {}, {frozenset([i]) for b in baskets for i in b}
    while level:
        counts = {s: sum(1 for b in baskets if s <= b) for s in level}
        kept = {s: c for s, c in counts.items() if c >= need}
        want.update(kept)
        items = sorted({i for s in kept for i in s})
        level = {s | {i} for s in kept for i in items if i not in s}
    got = {frozenset(r["items"]): r.freq for r in P.fp_growth(spark, sf01).collect()}
    assert got == want


def _contains(seq, pattern):
    pos = 0
    for its in pattern:
        while pos < len(seq) and not its <= seq[pos]:
            pos += 1
        if pos == len(seq):
            return False
        pos += 1
    return True


def test_prefix_span_matches_enumeration(spark, sf01):
    rows = duck(sf01).execute("SELECT itemsets FROM item_sequences").fetchall()
    seqs = [[frozenset(s) for s in r[0]] for r in rows]
    need = math.ceil(0.5 * len(seqs))
    items = sorted({i for s in seqs for its in s for i in its})
    frequent_items = [i for i in items if sum(any(i in its for its in s) for s in seqs) >= need]
    want, frontier = {}, [()]
    while frontier:
        nxt = []
        for pat in frontier:
            size = sum(len(p) for p in pat)
            if size >= 10:
                continue
            cands = [pat + (frozenset([i]),) for i in frequent_items]
            if pat:
                cands += [pat[:-1] + (pat[-1] | {i},) for i in frequent_items if i > max(pat[-1])]
            for c in cands:
                f = sum(_contains(s, c) for s in seqs)
                if f >= need:
                    want[tuple(tuple(sorted(p)) for p in c)] = f
                    nxt.append(c)
        frontier = nxt
    got = {tuple(tuple(p) for p in r.pattern): r.freq for r in P.prefix_span(spark, sf01).collect()}
    assert got == want


def test_word2vec_vocabulary(spark, sf01):
    got = P.word2vec(spark, sf01).collect()
    want = {r[0] for r in sql_rows(sf01, P.WORD2VEC_VOCABULARY_SQL)}
    assert {r.word for r in got} == want
    assert all(len(r.vector) == 100 and all(math.isfinite(v) for v in r.vector) for r in got)


def test_trees_beat_constant(spark, sf01):
    rows = {(r.task, r.trees): r for r in P.random_forest_classification(spark, sf01).collect()}
    x, y = _xy(sf01, "label")
    majority = 100 * max(y.mean(), 1 - y.mean())
    assert rows[("classification", 10)].train_value > majority
    reg = P.gbt_regression(spark, sf01).collect()
    _, t = _xy(sf01, "target")
    assert all(r.train_value < t.std() for r in reg if r.trees == 10)


def test_tree_queries_beat_a_constant(spark, sf01):
    share = _xy(sf01, "label")[1].mean()
    constant = {"rmse": _xy(sf01, "target")[1].std(), "accuracy": 100 * max(share, 1 - share)}
    for job in (P.decision_tree, P.random_forest_regression, P.gbt_classification):
        for r in job(spark, sf01).collect():
            assert (r.train_value - constant[r.metric]) * (1 if r.metric == "accuracy" else -1) > 0, r


def test_als_queries_beat_a_constant(spark, sf01):
    for job, implicit in ((P.als_explicit, False), (P.als_implicit, True)):
        error, rated = job(spark, sf01).first(), P._rating_sets(spark, sf01, implicit)[1].toPandas()["rating"]
        assert error.n == len(rated) and error.rmse < (1.5 * rated.std() if not implicit else math.sqrt((rated ** 2).mean()))


def test_kmeans_and_mixture(spark, sf01):
    r = P.kmeans(spark, sf01).first()
    x, _ = _xy(sf01, "point_id")
    assert r.n == len(x) and 0 < r.rmse < math.sqrt(((x - x.mean(0)) ** 2).sum(1).mean())
    g = P.gaussian_mixture(spark, sf01).collect()
    assert len(g) == 20 and sum(row.weight for row in g) == pytest.approx(1.0)


def test_power_iteration_recovers_rings(spark, sf01):
    got = {r.id: r.cluster for r in P.power_iteration_clustering(spark, sf01, rings=3).collect()}
    small, extra = divmod(len(got), 3)
    edges = [k * small + min(k, extra) for k in range(4)]
    groups = [{got[v] for v in range(lo, hi)} for lo, hi in zip(edges, edges[1:])]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3


def test_lda_topics(spark, sf01):
    rows = P.lda_topics(spark, sf01).collect()
    assert {(r.optimizer, r.topic) for r in rows} == {(o, t) for o in ("em", "online") for t in range(20)}
    assert all(r.word for r in rows)


def test_l1_svm_is_optimal(spark, sf01):
    x, y = _xy(sf01, "label")
    ys = 2 * y - 1
    b = _coef(P.linear_svm_l1(spark, sf01))
    slack = 1 - ys * (b[0] + x @ b[1:])
    loss = np.maximum(slack, 0).mean() + 0.1 * np.abs(b[1:]).sum()

    # Any shares of the rows that keep to the dual's limits bound the lowest loss from below.
    on, over, used = np.flatnonzero(np.abs(slack) < 1e-3), slack >= 1e-3, np.flatnonzero(b[1:])
    pull = np.column_stack([np.ones(len(y)), x]) * ys[:, None]
    rows = np.append(0, used + 1)
    right = np.append(0, 0.1 * len(y) * np.sign(b[1:][used])) - pull[over].sum(0)[rows]
    share = over.astype(float)
    middle = np.full(len(on), 0.5)
    share[on] = middle + np.linalg.lstsq(pull[on][:, rows].T, right - pull[on][:, rows].T @ middle, rcond=None)[0]
    share = np.clip(share, 0, 1)
    excess = np.abs(share @ pull[:, 1:]).max() / (0.1 * len(y))
    assert abs(share @ ys) < 1e-6 * len(y) and excess < 1 + 1e-4
    assert 0 < len(used) < 24 and loss - share.mean() / max(excess, 1) < 1e-4


def test_model_test_metrics(spark, sf001):
    from kiln.plans.points import points
    from kiln.operators.prepare import train_test_split
    got = {(r.model, r.split): r for r in P.model_test_metrics(spark, sf001).collect()}
    assert len(got) == 10
    p = train_test_split(points(spark, sf001), "point_id").where("target IS NOT NULL").toPandas()
    x = np.column_stack([np.stack(p.features), np.ones(len(p))])
    y, train = p.target.to_numpy(), (p.split == "train").to_numpy()
    w = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    for split, rows in (("train", train), ("test", ~train)):
        row = got["linear_regression", split]
        assert row.n == rows.sum()
        assert abs(row.value - np.sqrt(((x[rows] @ w - y[rows]) ** 2).mean())) < 1e-3 * row.value
    labelled = train_test_split(points(spark, sf001), "point_id").where("label IS NOT NULL")
    share = {r.split: r.one for r in labelled.groupBy("split").agg({"label": "avg"}).toDF("split", "one").collect()}
    for name in ("logistic_regression", "linear_svm"):
        assert got[name, "train"].value > 100 * max(share["train"], 1 - share["train"])


def test_als_recommendations(spark, sf001):
    from kiln.plans.points import ratings
    rated = ratings(spark, sf001).where("rating IS NOT NULL").toPandas()
    found = P.als_recommendations(spark, sf001).toPandas()
    users = found[found.side == "user"]
    assert set(users.id) == set(rated.user_id)
    assert (users.groupby("id").match_id.nunique() == min(10, rated.item_id.nunique())).all()
    both = users.merge(rated, left_on=["id", "match_id"], right_on=["user_id", "item_id"])
    assert (both.score - both.rating).abs().mean() < (rated.rating - rated.rating.mean()).abs().mean()


def test_topic_perplexity(spark, sf001):
    rows = P.lda_topics_perplexity(spark, sf001).collect()
    assert {r.optimizer for r in rows} == {"em", "online"}
    assert len({(r.n_words, r.n_tokens) for r in rows}) == 1
    for r in rows:
        assert r.perplexity == pytest.approx(np.exp(-r.log_likelihood / r.n_tokens)) and 1 < r.perplexity < 3 * r.n_words
