import numpy as np
import pytest

from kiln.functions.stats import chi2_sf
from kiln.plans import mlprep as M
from kiln.plans import stats as S
from tests.oracle import assert_same, duck

SQL_CASES = [
    (S.column_summary, S.COLUMN_SUMMARY_SQL),
    (S.block_matrix_multiply, S.BLOCK_MATRIX_MULTIPLY_SQL),
    (S.pearson_matrix, S.PEARSON_MATRIX_SQL),
    (S.spearman_matrix, S.SPEARMAN_MATRIX_SQL),
    (S.block_grid, S.BLOCK_GRID_SQL),
    (M.class_distribution, M.CLASS_DISTRIBUTION_SQL),
    (M.label_profile, M.LABEL_PROFILE_SQL),
    (M.reindex_labels, M.REINDEX_LABELS_SQL),
    (M.basket_stats, M.BASKET_STATS_SQL),
    (M.sequence_stats, M.SEQUENCE_STATS_SQL),
    (M.prune_train_pairs, M.PRUNE_TRAIN_PAIRS_SQL),
    (M.prune_cold_start, M.PRUNE_COLD_START_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_against_sql(spark, sf01, odd, job, sql):
    for d in (sf01, odd):
        assert_same(job(spark, d), d, sql, digits=5)


@pytest.mark.parametrize("job,sql", [(S.chi_square_gof, S.CHI_SQUARE_GOF_STATISTIC_SQL),
                                     (S.chi_square_independence, S.CHI_SQUARE_INDEPENDENCE_STATISTIC_SQL)])
def test_chi_square_statistics(spark, odd, job, sql):
    got = job(spark, odd)
    assert_same(got.drop("p_value"), odd, sql, digits=5)
    r = got.first()
    assert r.p_value == pytest.approx(chi2_sf(r.statistic, r.dof))


def test_chi2_tail_known_values():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(0.0, 3) == 1.0
    assert chi2_sf(400.0, 5) < 1e-80


def test_chi_square_features_match_mllib(spark, sf01):
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import ChiSquareTest
    from pyspark.sql import functions as F
    got = {r.feature: r for r in S.chi_square_features(spark, sf01).collect()}
    p = M.points(spark, sf01).where("label IS NOT NULL")
    vec = p.select("label", array_to_vector(F.slice("features", 1, 8)).alias("v"))
    want = ChiSquareTest.test(vec, "v", "label", flatten=True).collect()
    assert len(got) == 8
    for w in want:
        g = got[w.featureIndex]
        assert g.dof == w.degreesOfFreedom
        assert g.statistic == pytest.approx(w.statistic, rel=1e-9, abs=1e-9)
        assert g.p_value == pytest.approx(w.pValue, rel=1e-6, abs=1e-12)


def _feature_matrix(data_dir):
    rows = duck(data_dir).execute("SELECT features FROM points").fetchall()
    return np.array([r[0] for r in rows], dtype=float)


def test_train_test_split_is_stable(spark, sf01):
    a = {r.point_id: r.split for r in M.train_test_split(spark, sf01).collect()}
    b = {r.point_id: r.split for r in M.train_test_split(spark, sf01).repartition(3).collect()}
    c = {r.point_id: r.split for r in M.train_test_split(spark, sf01, seed=7).collect()}
    assert a == b and a != c
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.2) <= 4 * (0.16 / n) ** 0.5


def test_mark_categorical_tags(spark, sf01):
    rows = {r.term: r for r in M.mark_categorical(spark, sf01).collect()}
    assert rows["f0"].kind == "nominal" and rows["f0"].arity == 2
    assert rows["f4"].kind == "nominal" and rows["f4"].arity <= 20
    assert rows["f8"].kind == "numeric" and rows["label"].arity == 2


def test_chi_square_tail_of_very_large_tables():
    from kiln.functions.stats import chi2_sf
    assert abs(chi2_sf(4e8, 400_000_000) - 0.5) < 1e-4


def test_constant_position_has_no_correlation(spark):
    from kiln.operators.stats import correlation_matrix
    rows = [([1.0, float(i), float(i % 3)],) for i in range(20)]
    table = spark.createDataFrame(rows, "x array<double>")
    for method in ("pearson", "spearman"):
        got = {(r.i, r.j): r.r for r in correlation_matrix(table, "x", method).collect()}
        assert all(r is None for (i, j), r in got.items() if 0 in (i, j)) and got[1, 1] == pytest.approx(1)


def test_reindex_many_labels(spark):
    from kiln.operators.prepare import reindex_labels
    table = spark.createDataFrame([(i * 1.5,) for i in range(1200)] + [(None,)], "label double")
    got = reindex_labels(table)[0].collect()
    assert {(r.label, r.label_index) for r in got} == {(i * 1.5, i) for i in range(1200)} | {(None, None)}


def test_mean_ranks_share_ties(spark):
    import pandas as pd
    from kiln.operators.stats import mean_ranks
    rows = [[float(i % 2), float(i * 7 % 3000), 5.0] for i in range(3000)]
    df = spark.createDataFrame([(r,) for r in rows], "features array<double>").repartition(5)
    got = sorted(tuple(r.features) for r in mean_ranks(df, "features").collect())
    assert got == sorted(map(tuple, pd.DataFrame(rows).rank().to_numpy().tolist()))


def test_row_factors_rebuild_the_matrix(spark, sf001):
    x = np.array([r[0] for r in duck(sf001).execute("SELECT features FROM points ORDER BY point_id").fetchall()])
    rows = S.svd_row_factors(spark, sf001).orderBy("point_id").collect()
    u = np.array([r.u for r in rows])
    assert np.allclose(u.T @ u, np.eye(10), atol=1e-6)
    parts = {r.component: (r.sigma, r.v) for r in S.svd_top(spark, sf001).collect()}
    rebuilt = sum(np.outer(u[:, i] * sigma, v) for i, (sigma, v) in parts.items())
    full = np.linalg.svd(x, full_matrices=False)
    assert np.allclose(rebuilt, (full[0][:, :10] * full[1][:10]) @ full[2][:10], atol=1e-6 * np.abs(x).max())
    assert np.allclose([r.residual for r in rows], np.linalg.norm(x - rebuilt, axis=1), atol=1e-6 * np.abs(x).max())
