"""Generator jobs sized by the tables: each draws as many rows as its table holds.

The row count of the named table sets the size, so the generated data grows with
the tables; the rows themselves are drawn on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources import generate as gen
from kiln.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str, table: str) -> int:
    return read_table(spark, data_dir, table).count()


def gen_kv_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer pairs, 10 keys and 100 values, as many as kv_pairs rows, seed 3333."""
    return gen.gen_kv_int(spark, _rows(spark, data_dir, "kv_pairs"), 10, 100, partitions=5, seed=3333)


def gen_kv_string(spark: SparkSession, data_dir: str, hashed: bool = False) -> DataFrame:
    """Text pairs of width 30 (padded decimals, or hash codes), as many as kv_pairs rows."""
    return gen.gen_kv_string(spark, _rows(spark, data_dir, "kv_pairs"), 10, 100, width=30,
                             hashed=hashed, partitions=5, seed=3333)


def gen_linear(spark: SparkSession, data_dir: str, problem: str = "regression") -> DataFrame:
    """Noisy linear points, d = 50, as many as points rows."""
    return gen.gen_linear(spark, _rows(spark, data_dir, "points"), 50, 0.0, 0.1, problem, seed=5)


def gen_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-shifted normal points, d = 50, as many as points rows."""
    return gen.gen_classification(spark, _rows(spark, data_dir, "points"), 50, 0.3, 1.0, seed=5)


def gen_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical points (values 0 to 5), d = 50, as many as points rows."""
    return gen.gen_categorical(spark, _rows(spark, data_dir, "points"), 50, 0.3, seed=5)


def gen_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 points, d = 50, as many as points rows."""
    return gen.gen_binary(spark, _rows(spark, data_dir, "points"), 50, 0.3, seed=5)


def gen_tree_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-labelled points laid out like points (4 binary, 4 20-way, 16 continuous), depth 5."""
    return gen.gen_tree_labeled(spark, _rows(spark, data_dir, "points"), 4, 4, 16, depth=5,
                                label_type=2, seed=5)


def gen_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points around 20 random centers, d = 50, as many as points rows."""
    return gen.gen_kmeans(spark, _rows(spark, data_dir, "points"), 50, 20, seed=5)


def gen_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard normal rows of 10 columns, as many as points rows."""
    return gen.gen_matrix(spark, _rows(spark, data_dir, "points"), 10, "normal", seed=5)


def gen_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture of 5 full-covariance Gaussians in 10 dimensions, as many as points rows."""
    return gen.gen_gaussian_mixture(spark, _rows(spark, data_dir, "points"), 10, 5, seed=5)


def gen_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of one document per crawl line, 80 draws over 100 terms."""
    return gen.gen_corpus(spark, _rows(spark, data_dir, "crawl_lines"), 100, 80, seed=5)


def gen_banded_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ring over one vertex per ranked page, each linked to its 10 predecessors."""
    return gen.gen_banded_graph(spark, _rows(spark, data_dir, "rankings"), 20)


def gen_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk sentences over 10000 word ids, one per word_files row."""
    return gen.gen_sentences(spark, _rows(spark, data_dir, "word_files"), 10000, seed=5)


def gen_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewed baskets of mean size 10 over 1000 items, at most one per baskets row."""
    return gen.gen_baskets(spark, _rows(spark, data_dir, "baskets"), 10, 1000, seed=5)


def gen_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemset sequences (mean 4 itemsets of mean size 2, 500 items), at most one per table row."""
    return gen.gen_sequences(spark, _rows(spark, data_dir, "item_sequences"), 4, 2, 500, seed=5)


def gen_block_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A (points rows) × 10000 standard normal matrix in 1024-blocks."""
    return gen.gen_block_matrix(spark, _rows(spark, data_dir, "points"), 10000, 1024, seed=5)


def gen_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned training and test ratings sized like the ratings table."""
    r = read_table(spark, data_dir, "ratings")
    row = r.agg(F.count_distinct("user_id"), F.count_distinct("item_id"), F.count(F.lit(1))).first()
    return gen.gen_ratings(spark, int(row[0]), int(row[1]), int(row[2]), implicit=False, seed=5)


def gen_glm_uniform(spark: SparkSession, data_dir: str, label_type: str = "regression") -> DataFrame:
    """Uniform-feature linear points, d = 50, as many as points rows."""
    return gen.gen_glm_uniform(spark, _rows(spark, data_dir, "points"), 50, label_type, seed=5)


GEN_BANDED_GRAPH_SQL = """
SELECT src, (src - s + n) % n AS dst, 1.0 AS weight
FROM (SELECT count(*) AS n FROM rankings), range(0, n) t(src), range(1, 11) u(s)
"""
