"""Key-value jobs over table ``kv_pairs (key string, value string)`` and id encodings over ``ratings``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.text import hash_number, pad_number, read_unsigned
from kiln.operators import keyvalue as ops
from kiln.session import checkpoint_root
from kiln.sources.tables import read_table


def kv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_pairs").select("key", "value")


def kv_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each text key's numeric values."""
    return ops.sum_by_key(kv_pairs(spark, data_dir))


def kv_sum_by_key_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of values per integer key ('007' and '7' are one key)."""
    return ops.sum_by_key_int(kv_pairs(spark, data_dir))


def kv_group_then_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gather each key's values, then sum them; agrees with kv_sum_by_key."""
    return ops.group_then_sum(kv_pairs(spark, data_dir))


def kv_sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs in ascending key-text order with gapless positions."""
    return ops.sort_by_key(kv_pairs(spark, data_dir), F.col("key").asc_nulls_last())


def kv_sort_by_key_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs read as integers, in ascending key order, null keys last."""
    ints = kv_pairs(spark, data_dir).select(read_unsigned("key").alias("key"),
                                            read_unsigned("value").alias("value"))
    return ops.sort_by_key(ints, F.col("key").asc_nulls_last())


def kv_sort_by_key_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs ordered by a 10-digit hash code of the key, which spreads clustered keys evenly."""
    hashed = kv_pairs(spark, data_dir).withColumn("hashed", F.substring(F.md5("key"), 1, 10))
    return ops.sort_by_key(hashed, F.col("hashed")).select("pos", "hashed", "key", "value")


def kv_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pairs."""
    return ops.count_rows(kv_pairs(spark, data_dir))


def kv_count_odd_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pairs whose key is an odd integer."""
    return ops.count_odd(kv_pairs(spark, data_dir), "key")


def kv_count_odd_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pairs whose value is an odd integer."""
    return ops.count_odd(kv_pairs(spark, data_dir), "value")


def kv_broadcast_lookup(spark: SparkSession, data_dir: str, multiple: int = 50) -> DataFrame:
    """Pairs whose key is in the set of keys that are multiples of ``multiple``."""
    kv = kv_pairs(spark, data_dir)
    keys = kv.where(read_unsigned("key") % multiple == 0).select("key")
    return ops.broadcast_lookup(kv, keys)


def kv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys, values and pairs, and key and value length bounds."""
    return ops.kv_profile(kv_pairs(spark, data_dir))


def kv_text_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the pairs as deflated tab-separated text once, then read the text back.

    Without ``path`` the store lives in the shared checkpoint folder under a name
    derived from ``data_dir``, so a second run finds it and writes nothing.
    """
    if path is None:
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
        path = f"{checkpoint_root(spark)}/kv_text_store/{digest}"
    return ops.kv_text_store(kv_pairs(spark, data_dir), path)


def user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select("user_id").distinct()


def pad_number_job(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Each distinct user id as zero-padded text of ``width`` characters."""
    return user_ids(spark, data_dir).select("user_id", pad_number("user_id", width).alias("padded"))


def hash_number_job(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Each distinct user id as a ``length``-character hex hash code."""
    return user_ids(spark, data_dir).select("user_id", hash_number("user_id", length).alias("hashed"))


_COUNTED = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"

KV_SUM_BY_KEY_SQL = f"SELECT key, sum({_COUNTED.format(c='value')}) AS total FROM kv_pairs GROUP BY key"

KV_SUM_BY_KEY_INT_SQL = f"""
SELECT {_COUNTED.format(c='key')} AS key, sum({_COUNTED.format(c='value')}) AS total
FROM kv_pairs WHERE {_COUNTED.format(c='key')} IS NOT NULL GROUP BY 1
"""

KV_GROUP_THEN_SUM_SQL = f"""
SELECT key, count(*) AS n_values, sum({_COUNTED.format(c='value')}) AS total
FROM kv_pairs GROUP BY key
"""

KV_COUNT_SQL = "SELECT count(*) AS n FROM kv_pairs"
KV_COUNT_ODD_KEYS_SQL = f"SELECT count(*) AS n FROM kv_pairs WHERE {_COUNTED.format(c='key')} % 2 = 1"
KV_COUNT_ODD_VALUES_SQL = f"SELECT count(*) AS n FROM kv_pairs WHERE {_COUNTED.format(c='value')} % 2 = 1"

KV_BROADCAST_LOOKUP_SQL = f"""
SELECT key, value FROM kv_pairs
WHERE key IN (SELECT key FROM kv_pairs WHERE {_COUNTED.format(c='key')} % 50 = 0)
"""

KV_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT key) AS n_keys, count(DISTINCT value) AS n_values,
       count(DISTINCT (key, value)) FILTER (WHERE value IS NOT NULL) AS n_pairs,
       min(length(key))::INT, max(length(key))::INT,
       min(length(value))::INT, max(length(value))::INT
FROM kv_pairs
"""

KV_TEXT_STORE_SQL = "SELECT key, nullif(value, '') AS value FROM kv_pairs"

PAD_NUMBER_SQL = "SELECT DISTINCT user_id, printf('%010d', user_id) AS padded FROM ratings"
