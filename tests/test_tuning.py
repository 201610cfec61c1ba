import math

import numpy as np
from pyspark.sql import functions as F
from kiln.operators.tuning import tune_elastic_net
from kiln.plans.points import points


def test_large_offsets_one_fold_and_no_rows(spark):
    rng = np.random.default_rng(3)
    x = 1e7 + rng.normal(size=(200, 2))
    rows = [(i, [*map(float, v), 5.0], float(1e8 + 2 * (v[0] - 1e7))) for i, v in enumerate(x)] + [(7, [0.0, 0.0, 0.0], None)]
    table = spark.createDataFrame(rows, "id long, x array<double>, y double")
    options = {"strengths": [1e-6], "mixes": [0.0, 1.0]}
    tried, _, model = tune_elastic_net(table, "x", "y", F.col("id") % 5, **options)
    assert all(t.n == 200 and t.rmse < 1e-4 for t in tried) and np.allclose(model[1:], [2, 0, 0], atol=1e-4)
    tried, _, model = tune_elastic_net(table, "x", "y", F.lit(0), **options)
    assert all(t.n == 0 and t.rmse is None for t in tried) and abs(model[1] - 2) < 1e-4
    few = table.where("id < 4").repartition(8, "id")  # some tasks get no row
    assert all(t.n == 4 for t in tune_elastic_net(few, "x", "y", F.col("id") % 5, **options)[0])
    tried, best, model = tune_elastic_net(table.limit(0), "x", "y", F.lit(0), **options)
    assert model is None and best == 0 and len(tried) == 2
