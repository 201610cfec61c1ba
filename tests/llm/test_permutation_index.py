import numpy as np

from kiln.llm.permutation_index import PermutationIndex


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(7)
    centers = rng.normal(size=(40, 16))
    data = centers[rng.integers(40, size=3000)] + 0.4 * rng.normal(size=(3000, 16))
    data[200:1200] = data[100]  # a large group of copies
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(data)]
    odd = [(5000, None, "x"), (5050, [0.0] * 16, "x"), (5100, [float("nan")] * 16, "x"), (5150, [1.0], "x"), (5200, [], "x"),
           (5250, [None] * 16, "x"), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    exact = np.array(table.where("vec_id < 3000").dropDuplicates(["vec_id"]).orderBy("vec_id").toPandas()["embedding"].tolist(), dtype=float)
    found = PermutationIndex(table, reranked=150).search(table.where("vec_id % 50 = 0")).collect()
    assert {r.query_id for r in found} == set(range(0, 3000, 50))
    hit = total = 0
    for q in range(0, 3000, 50):
        score = (exact * exact[q]).sum(1) / np.sqrt((exact ** 2).sum(1) * (exact[q] ** 2).sum())
        want = [i for i in np.lexsort((np.arange(3000), -score.round(12))) if i != q][:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [g[0] for g in got] == [1, 2, 3, 4, 5] and all(abs(g[2] - score[g[1]]) < 1e-12 for g in got)
        hit, total = hit + len({g[1] for g in got} & set(want)), total + 5
    assert hit / total >= 0.95


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    got = PermutationIndex(table).search(table.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id) for r in got) == [(1, 1), (2, 2)]
    assert PermutationIndex(table.limit(0)).search(table).count() == 0
    assert PermutationIndex(table).search(table.limit(0)).count() == 0


def test_the_most_frequent_width_counts(spark):
    rows = [(i, [1.0, float(i)]) for i in range(30)] + [(100 + i, [1.0] * (3 + i)) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = PermutationIndex(table).search(table).collect()
    assert {r.query_id for r in got} == set(range(30)) and len(got) == 150 and all(r.vec_id < 30 for r in got)
