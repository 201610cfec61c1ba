"""Running scans over ordered lines, computed in two levels so that no task sorts a whole log.

Lines are ordered by an integer position within a group (a file, or a run and
worker). Positions are cut into blocks of ``block`` consecutive values; a scan runs
within each block, and a small table with one row per block carries each block's
total into the later blocks. Any group, however large, is thus sorted at most
``block`` rows at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def count_before(df: DataFrame, keys: list[str], order: str, flag: Column, out: str,
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: rows of the same group with ``flag`` true strictly before this row.

    A whole number as ``flag`` is added up instead.
    """
    blk = F.floor(F.col(order) / block)
    tagged = df.withColumn("_blk", blk).withColumn("_f", F.coalesce(flag.cast("long"), F.lit(0)))
    w_in = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum("_f").over(w_in), F.lit(0)))
    blocks = tagged.groupBy(*keys, "_blk").agg(F.sum("_f").alias("_n"))
    w_b = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_blk", F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_off"))
    return (local.join(blocks, [*keys, "_blk"])
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_blk", "_f", "_local", "_off"))


def carry_last(df: DataFrame, keys: list[str], order: str, value: str, out: str,
               block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before this row in its group."""
    tagged = df.withColumn("_blk", F.floor(F.col(order) / block))
    w_in = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local", F.last(value, ignorenulls=True).over(w_in))
    blocks = (tagged.groupBy(*keys, "_blk")
              .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_last")))
    w_b = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*keys, "_blk", F.last("_last", ignorenulls=True).over(w_b).alias("_carry"))
    return (local.join(carry, [*keys, "_blk"], "left")
            .withColumn(out, F.coalesce("_local", "_carry"))
            .drop("_blk", "_local", "_carry"))


def running_max(df: DataFrame, keys: list[str], order: str, value: str, out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the largest ``value`` at or before this row in its group."""
    tagged = df.withColumn("_blk", F.floor(F.col(order) / block))
    w_in = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_b = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = tagged.groupBy(*keys, "_blk").agg(F.max(value).alias("_most")).select(*keys, "_blk", F.max("_most").over(w_b).alias("_carry"))
    return (tagged.withColumn("_local", F.max(value).over(w_in)).join(blocks, [*keys, "_blk"])
            .withColumn(out, F.greatest("_local", "_carry")).drop("_blk", "_local", "_carry"))


def global_positions(df: DataFrame, order: list, partitions: int | None = None,
                     out: str = "pos", path: str | None = None) -> DataFrame:
    """Add ``out``: each row's 0-based position in a total order by ``order``.

    Rows are range-partitioned on ``order`` plus a unique row id (so a hot value
    is cut into several ranges), sorted within each range and written as Parquet
    to ``path`` (by default a new folder under the shared checkpoint folder):
    one file per range, in range order, each holding one contiguous key range.
    A position is the number of rows in earlier ranges, from a table with one
    row per range, plus the rank within the range; both come from ids stored
    with the rows, so they stay consistent however often the result is read.
    """
    from kiln.session import scratch_path

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = path or scratch_path(spark, "ranges")
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    (tagged.repartitionByRange(n, *order, F.col("_tie")).sortWithinPartitions(*order, "_tie")
     .withColumn("_range", F.spark_partition_id())
     .withColumn("_rid", F.monotonically_increasing_id())
     .write.mode("errorifexists").parquet(path))
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(out, F.col("_off") + F.col("_rid") - F.col("_first"))
            .drop("_tie", "_range", "_rid", "_first", "_off"))


def rank_in_group(df: DataFrame, keys: list[str], value: str, out: str = "rank",
                  count: str = "group_count") -> DataFrame:
    """Add ``out``, the 0-based rank of ``value`` within its group, and ``count``, the group's size.

    Built on :func:`global_positions` over (keys, value): a group's rows are
    consecutive in that order, so a rank is the position minus the group's
    first position, taken from a table with one row per group.
    """
    pos = global_positions(df, [*[F.col(k) for k in keys], F.col(value)], out="_gpos")
    starts = pos.groupBy(*keys).agg(F.min("_gpos").alias("_start"), F.count(F.lit(1)).alias(count))
    return (pos.join(starts, keys)
            .withColumn(out, F.col("_gpos") - F.col("_start"))
            .drop("_gpos", "_start"))
