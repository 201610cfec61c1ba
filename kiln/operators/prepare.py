"""Preparing labelled data for learners: splits, label handling, pruning and size statistics."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.random import uniform
from kiln.operators.ordered import global_positions

# A response is treated as a class label when it is integral with at most this many values.
MAX_CLASSES = 1000


def train_test_split(df: DataFrame, id_col: str = "id", test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' or 'test'), a pure function of ``(seed, id)``.

    Unlike ``randomSplit``, membership does not depend on partitioning or row
    order, so reruns and recomputed tasks agree.
    """
    u = uniform(seed, F.col(id_col), 0)
    return df.withColumn("split", F.when(u < test_fraction, "test").otherwise("train"))


def class_distribution(*parts: DataFrame, label: str = "label") -> DataFrame:
    """Rows and share of rows per non-null label over the union of ``parts``."""
    labelled = parts[0].select(label)
    for p in parts[1:]:
        labelled = labelled.unionByName(p.select(label))
    labelled = labelled.where(F.col(label).isNotNull())
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The window holds one row per label.
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("fraction"))


def label_profile(df: DataFrame, column: str, max_classes: int = MAX_CLASSES) -> DataFrame:
    """Range and distinct values of a response, and whether it is a class label."""
    v = F.col(column)
    prof = df.where(v.isNotNull()).agg(
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.count_distinct(v).alias("n_distinct"),
        F.bool_or(v != F.floor(v)).alias("non_integer"))
    is_class = (F.col("n_distinct") > 0) & ~F.coalesce(F.col("non_integer"), F.lit(True)) \
        & (F.col("n_distinct") <= max_classes)
    return prof.select(F.lit(column).alias("column"), F.col("min").cast("double"),
                       F.col("max").cast("double"), F.nullif("n_distinct", F.lit(0)).alias("n_distinct"), "non_integer",
                       is_class.alias("is_classification"))


def reindex_labels(*parts: DataFrame, label: str = "label") -> list[DataFrame]:
    """Add ``label_index``: the 0-based rank of the label among all distinct labels, ascending.

    The distinct labels of all parts are ranked once by a sort over many tasks.
    """
    labels = parts[0].select(label)
    for p in parts[1:]:
        labels = labels.unionByName(p.select(label))
    distinct = labels.where(F.col(label).isNotNull()).distinct()
    ranks = global_positions(distinct, [F.col(label)], out="_rank").select(label, F.col("_rank").cast("int").alias("label_index"))
    return [p.join(ranks, label, "left") for p in parts]


def mark_categorical(df: DataFrame, features: str, arities: dict[int, int], n_features: int,
                     label: str = "label", n_classes: int | None = None,
                     out: str = "features_vec") -> DataFrame:
    """Vector column ``out`` whose metadata tags nominal positions with their arities.

    Tree learners read the metadata: positions in ``arities`` are split as
    categories, the others as numbers. The label is tagged nominal with
    ``n_classes`` values when given.
    """
    attrs = []
    for i in range(n_features):
        if i in arities:
            attrs.append({"idx": i, "name": f"f{i}", "type": "nominal", "num_vals": int(arities[i])})
        else:
            attrs.append({"idx": i, "name": f"f{i}", "type": "numeric"})
    nominal = [a for a in attrs if a["type"] == "nominal"]
    numeric = [{"idx": a["idx"], "name": a["name"]} for a in attrs if a["type"] == "numeric"]
    meta_attrs = {}
    if numeric:
        meta_attrs["numeric"] = numeric
    if nominal:
        meta_attrs["nominal"] = [{"idx": a["idx"], "name": a["name"], "num_vals": a["num_vals"]}
                                 for a in nominal]
    meta = {"ml_attr": {"attrs": meta_attrs, "num_attrs": n_features}}
    out_df = df.withColumn(out, array_to_vector(F.col(features)).alias(out, metadata=meta))
    if n_classes is not None:
        lmeta = {"ml_attr": {"type": "nominal", "num_vals": int(n_classes), "name": label}}
        out_df = out_df.withColumn(label, F.col(label).alias(label, metadata=lmeta))
    return out_df


def collection_stats(df: DataFrame, items: str) -> DataFrame:
    """Baskets: count, mean size with repeats, mean distinct size, distinct items overall."""
    rows = df.where(F.col(items).isNotNull())
    stats = rows.agg(F.count(F.lit(1)).alias("n_baskets"),
                     F.avg(F.size(items)).alias("mean_size"),
                     F.avg(F.size(F.array_distinct(items))).alias("mean_distinct"))
    n_items = rows.select(F.explode(items).alias("item")).agg(F.count_distinct("item"))
    return stats.withColumn("n_items", n_items.scalar())


def sequence_stats(df: DataFrame, itemsets: str) -> DataFrame:
    """Sequences: count, mean itemsets per sequence, mean itemset size, distinct items overall."""
    seqs = df.agg(F.count(F.lit(1)).alias("n_sequences"),
                  F.avg(F.coalesce(F.size(itemsets), F.lit(0))).alias("mean_itemsets"))
    sets = df.select(F.explode(itemsets).alias("s"))
    set_sizes = sets.agg(F.avg(F.coalesce(F.size("s"), F.lit(0))))
    n_items = sets.select(F.explode("s").alias("item")).agg(F.count_distinct("item"))
    return (seqs.withColumn("mean_itemset_size", set_sizes.scalar())
            .withColumn("n_items", n_items.scalar()))


def prune_train_pairs(train: DataFrame, test: DataFrame, keys: list[str]) -> DataFrame:
    """Training rows whose key pair occurs in no test row."""
    return train.join(test.select(*keys).distinct(), keys, "left_anti")


def prune_cold_start(test: DataFrame, train: DataFrame, user: str, item: str) -> DataFrame:
    """Test rows whose user and whose item each occur somewhere in ``train``."""
    users = train.select(user).distinct()
    items = train.select(item).distinct()
    return test.join(users, user, "left_semi").join(items, item, "left_semi")


def rating_rmse(predictions: DataFrame, truth: DataFrame, keys: list[str], prediction: str,
                rating: str, implicit: bool = False) -> DataFrame:
    """Root mean squared error of predictions joined to true ratings on ``keys``.

    With ``implicit`` both sides are clamped to [0, 1] first.
    """
    j = predictions.select(*keys, F.col(prediction).alias("_p")).join(
        truth.select(*keys, F.col(rating).alias("_r")), keys)
    p, r = F.col("_p"), F.col("_r")
    if implicit:
        p = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
        r = F.least(F.greatest(r, F.lit(0.0)), F.lit(1.0))
    return j.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(p - r, 2))).alias("rmse"))


def read_libsvm(spark, train_path: str, test_path: str | None = None,
                test_fraction: float = 0.2, seed: int = 42,
                num_features: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Training and test sets from LibSVM text.

    The test file is read with the training set's width. Without a test file the
    training file is split by :func:`train_test_split` on the hash of each row, so the
    split doesn't depend on how Spark cuts the files, and repeated rows stay together.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    train = reader.load(train_path)
    width = num_features or train.select(F.col("features")).first()[0].size
    if test_path is not None:
        test = spark.read.format("libsvm").option("numFeatures", width).load(test_path)
        return train, test
    split = train_test_split(train.withColumn("_rid", F.xxhash64("label", "features")), "_rid", test_fraction, seed)
    return (split.where("split = 'train'").drop("split", "_rid"),
            split.where("split = 'test'").drop("split", "_rid"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
