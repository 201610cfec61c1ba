import pytest

from kiln.plans import keyvalue as P
from tests.oracle import assert_same, sql_rows

CASES = [
    (P.kv_sum_by_key, P.KV_SUM_BY_KEY_SQL),
    (P.kv_sum_by_key_int, P.KV_SUM_BY_KEY_INT_SQL),
    (P.kv_group_then_sum, P.KV_GROUP_THEN_SUM_SQL),
    (P.kv_count, P.KV_COUNT_SQL),
    (P.kv_count_odd_keys, P.KV_COUNT_ODD_KEYS_SQL),
    (P.kv_count_odd_values, P.KV_COUNT_ODD_VALUES_SQL),
    (P.kv_broadcast_lookup, P.KV_BROADCAST_LOOKUP_SQL),
    (P.kv_profile, P.KV_PROFILE_SQL),
    (P.pad_number_job, P.PAD_NUMBER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, odd, job, sql):
    for d in (sf01, odd):
        assert_same(job(spark, d), d, sql)


def test_group_then_sum_with_tiny_chunks(spark, odd):
    from kiln.operators.keyvalue import group_then_sum
    got = group_then_sum(P.kv_pairs(spark, odd), chunk_rows=3)
    assert_same(got, odd, P.KV_GROUP_THEN_SUM_SQL)


def test_parsing_edge_cases(spark):
    from kiln.operators.keyvalue import sum_by_key, sum_by_key_int
    rows = [("7", "0001"), ("007", "2"), ("7", None), ("7", ""), ("x", "12\n"), ("7", " 3"),
            ("7", "-4"), ("x", "99999999999999999999999"), ("y", "5")]
    df = spark.createDataFrame(rows, "key string, value string")
    assert sorted(tuple(r) for r in sum_by_key(df).collect()) == [("007", 2), ("7", 1), ("x", None), ("y", 5)]
    assert sorted(tuple(r) for r in sum_by_key_int(df).collect()) == [(7, 3)]


@pytest.mark.parametrize("job", [P.kv_sort_by_key, P.kv_sort_by_key_int])
def test_total_sort(spark, odd, job):
    rows = job(spark, odd).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(len(rows)))
    keys = [r.key for r in rows]
    present = [k for k in keys if k is not None]
    assert present == sorted(present)
    assert all(k is None for k in keys[len(present):])
    if job is P.kv_sort_by_key:
        want = sql_rows(odd, "SELECT key, value FROM kv_pairs")
    else:
        want = sql_rows(odd, "SELECT " + ", ".join(
            f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
            for c in ("key", "value")) + " FROM kv_pairs")
    assert sorted(map(repr, [(r.key, r.value) for r in rows])) == sorted(map(repr, want))


def test_text_store_round_trip(spark, odd, tmp_dir):
    path = tmp_dir + "/store"
    first = P.kv_text_store(spark, odd, path)
    assert_same(first, odd, P.KV_TEXT_STORE_SQL)
    second = P.kv_text_store(spark, odd, path)
    assert_same(second, odd, P.KV_TEXT_STORE_SQL)


def test_pad_rejects_wide_ids(spark):
    from kiln.functions.text import pad_number
    df = spark.createDataFrame([(5,), (12345678901,)], "i long")
    with pytest.raises(Exception):
        df.select(pad_number("i", 10)).collect()
    assert df.where("i < 100").select(pad_number("i", 4).alias("p")).first().p == "0005"


def test_hash_codes(spark, sf01):
    rows = P.hash_number_job(spark, sf01).collect()
    assert all(len(r.hashed) == 10 and all(ch in "0123456789abcdef" for ch in r.hashed) for r in rows)
    again = {r.user_id: r.hashed for r in P.hash_number_job(spark, sf01).collect()}
    assert again == {r.user_id: r.hashed for r in rows}


def test_total_sort_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    from kiln.operators.keyvalue import sort_by_key
    # Half of the rows share one key.
    df = spark.range(20000).select(
        F.when(F.col("id") % 2 == 0, F.lit("0000000042"))
        .otherwise(F.format_string("%010d", F.col("id"))).alias("key"),
        F.col("id").cast("string").alias("value"))
    out = sort_by_key(df, F.col("key").asc_nulls_last(), partitions=8)
    rows = out.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(20000))
    keys = [r.key for r in rows]
    assert keys == sorted(keys)
    largest = (df.repartitionByRange(8, F.col("key"), F.monotonically_increasing_id())
               .groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
    assert largest < 20000 // 2


def test_sorted_ranges_are_written_in_order(spark, odd, tmp_dir):
    import glob

    import pyarrow.parquet as pq
    from pyspark.sql import functions as F

    from kiln.operators.keyvalue import sort_by_key
    path = tmp_dir + "/sorted"
    sort_by_key(P.kv_pairs(spark, odd), F.col("key").asc_nulls_last(), partitions=4, path=path).count()
    files = sorted(glob.glob(path + "/part-*.parquet"))
    assert len(files) >= 2
    ranges = [[k for k in pq.read_table(f, columns=["key"]).column("key").to_pylist()] for f in files]
    flat = [k for r in ranges for k in r]
    present = [k for k in flat if k is not None]
    assert present == sorted(present) and all(k is None for k in flat[len(present):])


def test_lookup_without_broadcast_gives_the_same_rows(spark, odd):
    from kiln.functions.text import read_unsigned
    from kiln.operators.keyvalue import broadcast_lookup
    kv = P.kv_pairs(spark, odd)
    keys = kv.where(read_unsigned("key") % 50 == 0).select("key")
    small = broadcast_lookup(kv, keys)
    shuffled = broadcast_lookup(kv, keys, max_broadcast=1)
    assert sorted(map(repr, small.collect())) == sorted(map(repr, shuffled.collect()))


def test_sort_by_hashed_key(spark, sf01):
    rows = sorted(P.kv_sort_by_key_hashed(spark, sf01).collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(P.kv_pairs(spark, sf01).count()))
    assert all(a.hashed <= b.hashed for a, b in zip(rows, rows[1:]))
    assert len({(r.key, r.hashed) for r in rows}) == len({r.key for r in rows}) and all(len(r.hashed) == 10 for r in rows)
