"""Statistics and linear-algebra jobs over the points' feature vectors and the visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import linalg, stats
from kiln.plans.points import BINARY_POSITIONS, CATEGORICAL_POSITIONS, N_FEATURES, points
from kiln.plans.weblog import uservisits
from kiln.session import scratch_path
from kiln.sources.tables import read_table

BLOCK = 1024


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature position: count, mean, variance, extremes, non-zeros, L1 and L2 norms."""
    return stats.column_summary(points(spark, data_dir), "features")


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of feature positions."""
    return stats.correlation_matrix(points(spark, data_dir), "features", "pearson")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every pair of feature positions."""
    return stats.correlation_matrix(points(spark, data_dir), "features", "spearman")


def chi_square_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each binary and categorical position against the label."""
    return stats.chi_square_features(points(spark, data_dir), "features", "label",
                                     BINARY_POSITIONS + CATEGORICAL_POSITIONS)


def _code(c: str):
    return F.upper(F.trim(F.col(c)))


def chi_square_gof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per country against a uniform spread over the observed countries."""
    return stats.chi_square_gof(uservisits(spark, data_dir), _code("countryCode"))


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independence of visitor country and browser language."""
    return stats.chi_square_independence(uservisits(spark, data_dir), _code("countryCode"),
                                         _code("languageCode"))


def block_grid(spark: SparkSession, data_dir: str, n: int = 10000, block: int = BLOCK) -> DataFrame:
    """Block coordinates and sizes of a (points rows) × ``n`` matrix in ``block``-squares."""
    m = read_table(spark, data_dir, "points").count()
    return linalg.block_grid(spark, m, n, block)


def block_matrix_multiply(spark: SparkSession, data_dir: str, block: int = BLOCK) -> DataFrame:
    """AᵀA of the feature matrix, stored as blocks and multiplied blockwise, as entries (i, j, value)."""
    path = scratch_path(spark, "blocks")
    linalg.rows_to_blocks(points(spark, data_dir), "features", N_FEATURES, block).write.parquet(path)
    blocks = spark.read.parquet(path)
    product = linalg.block_multiply(blocks, blocks, transpose_a=True)
    return linalg.blocks_to_entries(product, block)


def svd_top(spark: SparkSession, data_dir: str, rank: int = 10) -> DataFrame:
    """Top singular values and right singular vectors of the uncentered feature matrix."""
    sigma, v = linalg.svd_top(points(spark, data_dir), "features", N_FEATURES, rank)
    rows = [(k, float(sigma[k]), [float(x) for x in v[:, k]]) for k in range(len(sigma))]
    return spark.createDataFrame(rows, "component int, sigma double, v array<double>")


def svd_row_factors(spark: SparkSession, data_dir: str, rank: int = 10) -> DataFrame:
    """Left singular vectors of the feature matrix: each row's entries, and the part of it they leave out."""
    rows = points(spark, data_dir)
    sigma, v = linalg.svd_top(rows, "features", N_FEATURES, rank)
    return linalg.row_factors(rows, "features", sigma, v).select("point_id", "u", "residual")


def pca_project(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Uncentered feature vectors projected on the top principal components."""
    return linalg.pca_project(points(spark, data_dir), "features", k).select("point_id", "projection")


_EXPLODED = """
(SELECT point_id, (generate_subscripts(features, 1) - 1)::INT AS i, unnest(features) AS x FROM points)
"""

COLUMN_SUMMARY_SQL = f"""
SELECT i AS feature, count(*) AS count, avg(x) AS mean, var_samp(x) AS variance, min(x) AS min,
       max(x) AS max, count(*) FILTER (WHERE x <> 0) AS nonzeros, sum(abs(x)) AS norm_l1,
       sqrt(sum(x * x)) AS norm_l2
FROM {_EXPLODED} GROUP BY i
"""

BLOCK_MATRIX_MULTIPLY_SQL = f"""
SELECT a.i, b.i AS j, sum(a.x * b.x) AS value
FROM {_EXPLODED} a JOIN {_EXPLODED} b USING (point_id) GROUP BY a.i, b.i
"""

PEARSON_MATRIX_SQL = f"""
SELECT a.i, b.i AS j,
       CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x) END AS r
FROM {_EXPLODED} a JOIN {_EXPLODED} b USING (point_id) GROUP BY a.i, b.i
"""

SPEARMAN_MATRIX_SQL = f"""
WITH e AS {_EXPLODED},
rk AS (SELECT point_id, i, (rank() OVER w + count(*) OVER (PARTITION BY i, x) - 1 + rank() OVER w) / 2.0 AS x
       FROM e WINDOW w AS (PARTITION BY i ORDER BY x))
SELECT a.i, b.i AS j,
       CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0 THEN corr(a.x, b.x) END AS r
FROM rk a JOIN rk b USING (point_id) GROUP BY a.i, b.i
"""

BLOCK_GRID_SQL = """
WITH m AS (SELECT count(*) AS m FROM points)
SELECT bi::INT AS bi, bj::INT AS bj, least(1024, m - bi * 1024)::INT AS n_rows,
       least(1024, 10000 - bj * 1024)::INT AS n_cols
FROM m, range(0, (m + 1023) // 1024) t(bi), range(0, (10000 + 1023) // 1024) u(bj)
"""

CHI_SQUARE_GOF_STATISTIC_SQL = """
WITH c AS (SELECT upper(trim(countryCode)) AS k, count(*)::DOUBLE AS o FROM uservisits
           WHERE countryCode IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS k, sum(o) AS n FROM c)
SELECT t.k AS n_categories, sum((o - n / t.k) ^ 2 / (n / t.k)) AS statistic, (t.k - 1)::INT AS dof
FROM c, t GROUP BY t.k, t.n
"""

CHI_SQUARE_INDEPENDENCE_STATISTIC_SQL = """
WITH v AS (SELECT upper(trim(countryCode)) AS a, upper(trim(languageCode)) AS b FROM uservisits
           WHERE countryCode IS NOT NULL AND languageCode IS NOT NULL),
ra AS (SELECT a, count(*)::DOUBLE AS r FROM v GROUP BY a),
cb AS (SELECT b, count(*)::DOUBLE AS c FROM v GROUP BY b),
o AS (SELECT a, b, count(*)::DOUBLE AS o FROM v GROUP BY a, b),
n AS (SELECT count(*)::DOUBLE AS n FROM v),
grid AS (SELECT ra.a, cb.b, ra.r * cb.c / n.n AS e, coalesce(o.o, 0) AS o
         FROM ra CROSS JOIN cb CROSS JOIN n LEFT JOIN o ON o.a = ra.a AND o.b = cb.b)
SELECT sum((o - e) ^ 2 / e) AS statistic,
       ((SELECT count(*) FROM ra) - 1) * ((SELECT count(*) FROM cb) - 1) AS dof
FROM grid
"""
