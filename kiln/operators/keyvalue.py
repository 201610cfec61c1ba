"""Key-value operators: per-key sums, counts, total sorts, lookups and profiles.

Pairs are ``(key, value)`` DataFrames. Values are text unless stated; a value
counts in a sum only when it is one or more ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.text import read_unsigned
from kiln.operators.ordered import global_positions

# Rows gathered into one list at most; bounds memory of the gather step.
GATHER_CHUNK_ROWS = 4096
# Largest lookup set sent whole to every executor.
MAX_BROADCAST_KEYS = 1_000_000


def sum_by_key(kv: DataFrame, key: Column | str = "key") -> DataFrame:
    """Per key, the 64-bit sum of values that read as unsigned integers (null if none)."""
    key = F.col(key) if isinstance(key, str) else key
    return kv.groupBy(key.alias("key")).agg(F.sum(read_unsigned("value")).alias("total"))


def sum_by_key_int(kv: DataFrame) -> DataFrame:
    """Per integer key, the sum of integer values; rows whose key does not read are skipped."""
    k = read_unsigned("key")
    return (kv.where(k.isNotNull())
            .groupBy(k.alias("key")).agg(F.sum(read_unsigned("value")).alias("total")))


def group_then_sum(kv: DataFrame, chunk_rows: int = GATHER_CHUNK_ROWS) -> DataFrame:
    """Gather each key's values into lists, then sum the lists; equals :func:`sum_by_key`.

    Lists are formed per key within chunks of at most ``chunk_rows`` consecutive
    rows of one input partition, so a hot key yields many short lists instead of
    one list holding all its rows. The list sums are then added per key.
    """
    chunk = F.floor(F.monotonically_increasing_id() / chunk_rows)
    lists = (kv.select("key", chunk.alias("chunk"), read_unsigned("value").alias("v"))
             .groupBy("key", "chunk")
             .agg(F.collect_list("v").alias("vals"), F.count(F.lit(1)).alias("n")))
    summed = lists.select(
        "key", "n",
        F.when(F.size("vals") > 0,
               F.aggregate("vals", F.lit(0).cast("bigint"), lambda acc, x: acc + x)).alias("s"))
    return summed.groupBy("key").agg(F.sum("n").alias("n_values"), F.sum("s").alias("total"))


def sort_by_key(kv: DataFrame, order: Column, partitions: int | None = None,
                path: str | None = None) -> DataFrame:
    """Total order of all rows by ``order`` with a gapless 0-based ``pos``.

    Rows are range-partitioned on the key with a row-id tie-break, so a hot key
    is cut into several ranges (rows with equal keys may take any order), and
    written as one sorted Parquet file per range, in order, to ``path`` (by
    default under the shared checkpoint folder); see
    :func:`kiln.operators.ordered.global_positions`.
    """
    out = global_positions(kv, [order], partitions, path=path)
    return out.select("pos", *kv.columns)


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_odd(kv: DataFrame, column: str) -> DataFrame:
    """One row: rows whose ``column`` reads as an unsigned integer and is odd."""
    v = read_unsigned(column)
    return kv.where((v % 2) == 1).agg(F.count(F.lit(1)).alias("n"))


def broadcast_lookup(kv: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``kv`` whose key is in ``keys``, by exact text.

    The key set is counted first: up to ``max_broadcast`` keys it is sent to every
    executor and ``kv`` is filtered where it lies, with no shuffle of ``kv``;
    beyond that the semi-join shuffles both sides by key.
    """
    keys = keys.select("key").distinct()
    n_keys = keys.count()
    side = F.broadcast(keys) if n_keys <= max_broadcast else keys
    return kv.join(side, "key", "left_semi")


def kv_profile(kv: DataFrame) -> DataFrame:
    """Domain sizes of keys, values and pairs, and length bounds of keys and values."""
    return kv.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("key").alias("n_keys"),
        F.count_distinct("value").alias("n_values"),
        F.count_distinct("key", "value").alias("n_pairs"),
        F.min(F.length("key")).alias("min_key_len"),
        F.max(F.length("key")).alias("max_key_len"),
        F.min(F.length("value")).alias("min_value_len"),
        F.max(F.length("value")).alias("max_value_len"))


def kv_text_store(kv: DataFrame, path: str) -> DataFrame:
    """Write ``key<TAB>value`` lines, deflate-compressed, unless ``path`` exists; read them back.

    Null values are written as empty text, so null and empty values both come
    back as null. The value is everything after the first tab.
    """
    spark = kv.sparkSession
    line = F.concat_ws("\t", F.col("key"), F.coalesce(F.col("value"), F.lit("")))
    kv.select(line.alias("value")).write.mode("ignore").option("compression", "deflate").text(path)
    text = spark.read.text(path)
    tab = F.instr("value", "\t")
    value = F.expr("substring(value, instr(value, '\t') + 1)")
    return text.select(F.when(tab > 0, F.expr("substring(value, 1, instr(value, '\t') - 1)"))
                       .otherwise(F.col("value")).alias("key"),
                       F.when((tab > 0) & (value != ""), value).alias("value"))
