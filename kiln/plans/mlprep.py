"""Data preparation jobs for learners over points, ratings, baskets and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import prepare as ops
from kiln.plans.points import (BINARY_POSITIONS, CATEGORICAL_POSITIONS, N_FEATURES, points,
                               rating_splits)
from kiln.sources.tables import read_table


def train_test_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Each point's split, 'train' or 'test', decided by a hash of (seed, point_id)."""
    return ops.train_test_split(points(spark, data_dir), "point_id", test_fraction, seed) \
        .select("point_id", "split")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per class label over training and test sets together."""
    split = ops.train_test_split(points(spark, data_dir), "point_id")
    return ops.class_distribution(split.where("split = 'train'"), split.where("split = 'test'"))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether label and target look like class labels or real-valued responses."""
    p = points(spark, data_dir)
    return ops.label_profile(p, "label").unionByName(ops.label_profile(p, "target"))


def reindex_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point's label index, labels ranked ascending over training and test sets."""
    split = ops.train_test_split(points(spark, data_dir), "point_id")
    train, test = ops.reindex_labels(split.where("split = 'train'"), split.where("split = 'test'"))
    return train.unionByName(test).select("point_id", "label", "label_index")


def categorical_arities(p: DataFrame) -> dict[int, int]:
    """Arity of each binary and categorical position: its largest value plus one."""
    positions = BINARY_POSITIONS + CATEGORICAL_POSITIONS
    row = p.agg(*[F.max(F.col("features")[i]).alias(f"m{i}") for i in positions]).first()
    return {i: int(row[f"m{i}"]) + 1 for i in positions if row[f"m{i}"] is not None}


def mark_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribute tags tree learners see: per position nominal with its arity, or numeric."""
    p = points(spark, data_dir)
    n_classes = p.where(F.col("label").isNotNull()).select("label").distinct().count()
    tagged = ops.mark_categorical(p, "features", categorical_arities(p), N_FEATURES,
                                  n_classes=n_classes)
    meta = tagged.schema["features_vec"].metadata["ml_attr"]["attrs"]
    rows = [(f"f{a['idx']}", "nominal", a["num_vals"]) for a in meta.get("nominal", [])]
    rows += [(f"f{a['idx']}", "numeric", None) for a in meta.get("numeric", [])]
    lmeta = tagged.schema["label"].metadata["ml_attr"]
    rows.append(("label", lmeta["type"], lmeta["num_vals"]))
    return spark.createDataFrame(rows, "term string, kind string, arity int")


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean sizes of the baskets, and the number of distinct items."""
    return ops.collection_stats(read_table(spark, data_dir, "baskets"), "item_ids")


def sequence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of sequences, mean itemsets per sequence, mean itemset size, distinct items."""
    return ops.sequence_stats(read_table(spark, data_dir, "item_sequences"), "itemsets")


def prune_train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings whose (user, item) pair is not rated in the test period."""
    train, test = rating_splits(spark, data_dir)
    return ops.prune_train_pairs(train, test, ["user_id", "item_id"]) \
        .select("user_id", "item_id", "rating", "rated_at")


def prune_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings whose user and item both appear in the pruned training set."""
    train, test = rating_splits(spark, data_dir)
    pruned = ops.prune_train_pairs(train, test, ["user_id", "item_id"])
    return ops.prune_cold_start(test, pruned, "user_id", "item_id") \
        .select("user_id", "item_id", "rating", "rated_at")


CLASS_DISTRIBUTION_SQL = """
SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS fraction
FROM points WHERE label IS NOT NULL GROUP BY label
"""

LABEL_PROFILE_SQL = """
SELECT 'label' AS column, min(label), max(label), nullif(count(DISTINCT label), 0), bool_or(label <> floor(label)),
       coalesce(count(label) > 0 AND NOT bool_or(label <> floor(label)) AND count(DISTINCT label) <= 1000, false)
FROM points
UNION ALL
SELECT 'target', min(target), max(target), nullif(count(DISTINCT target), 0), bool_or(target <> floor(target)),
       coalesce(count(target) > 0 AND NOT bool_or(target <> floor(target)) AND count(DISTINCT target) <= 1000, false)
FROM points
"""

REINDEX_LABELS_SQL = """
SELECT p.point_id, p.label, r.label_index FROM points p LEFT JOIN
  (SELECT label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_index
   FROM (SELECT DISTINCT label FROM points WHERE label IS NOT NULL)) r ON p.label = r.label
"""

BASKET_STATS_SQL = """
SELECT count(*) AS n_baskets, avg(len(item_ids)) AS mean_size,
       avg(len(list_distinct(item_ids))) AS mean_distinct,
       (SELECT count(DISTINCT i) FROM (SELECT unnest(item_ids) AS i FROM baskets)) AS n_items
FROM baskets WHERE item_ids IS NOT NULL
"""

SEQUENCE_STATS_SQL = """
SELECT (SELECT count(*) FROM item_sequences) AS n_sequences,
       (SELECT avg(coalesce(len(itemsets), 0)) FROM item_sequences) AS mean_itemsets,
       (SELECT avg(coalesce(len(s), 0)) FROM (SELECT unnest(itemsets) AS s FROM item_sequences)) AS mean_itemset_size,
       (SELECT count(DISTINCT i) FROM (SELECT unnest(s) AS i FROM
           (SELECT unnest(itemsets) AS s FROM item_sequences))) AS n_items
"""

_SPLITS = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
tr AS (SELECT * FROM r WHERE rated_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'),
te AS (SELECT * FROM r WHERE rated_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00'),
pruned AS (SELECT * FROM tr WHERE NOT EXISTS
           (SELECT 1 FROM te WHERE te.user_id = tr.user_id AND te.item_id = tr.item_id))
"""

PRUNE_TRAIN_PAIRS_SQL = _SPLITS + "SELECT user_id, item_id, rating, rated_at FROM pruned"

PRUNE_COLD_START_SQL = _SPLITS + """
SELECT user_id, item_id, rating, rated_at FROM te
WHERE user_id IN (SELECT user_id FROM pruned) AND item_id IN (SELECT item_id FROM pruned)
"""
