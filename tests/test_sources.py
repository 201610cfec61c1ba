import os

import pytest
from pyspark.sql import functions as F

from kiln.plans import logs, mlprep
from kiln.plans.weblog import rankings, uservisits
from kiln.sources.tables import (RANKINGS_SCHEMA, USERVISITS_SCHEMA, import_text_parts, materialize,
                                 read_delimited_table, read_text_lines)
from tests.oracle import assert_same


def test_delimited_round_trip(spark, odd, tmp_dir):
    for name, reader, schema in (("rankings", rankings, RANKINGS_SCHEMA),
                                 ("uservisits", uservisits, USERVISITS_SCHEMA)):
        src = reader(spark, odd).where(~F.concat_ws("", *schema.fieldNames()).contains(","))
        path = os.path.join(tmp_dir, name)
        (src.write.option("quote", "").option("escape", "").option("nullValue", r"\N").option("emptyValue", "")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
        back = read_delimited_table(spark, path, schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, src.collect()))


def test_materialize_keeps_rows(spark, sf01):
    df = materialize(rankings(spark, sf01), "DISK_ONLY")
    assert df.count() == rankings(spark, sf01).count()
    assert df.storageLevel.useDisk
    df.unpersist()


def test_import_numbered_parts(spark, tmp_dir):
    for i, lines in enumerate([["a", "b"], ["c"], ["d", "e", "f"]]):
        with open(os.path.join(tmp_dir, f"part-{i:05d}"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    two = import_text_parts(spark, tmp_dir, 2).collect()
    assert sorted(r.line for r in two) == ["a", "b", "c"]
    assert sorted((os.path.basename(r.file), r.line_no) for r in import_text_parts(spark, tmp_dir).collect()) == [
        ("part-00000", 0), ("part-00000", 1), ("part-00001", 0),
        ("part-00002", 0), ("part-00002", 1), ("part-00002", 2)]


def test_session_time_zone_does_not_matter(spark, sf01):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(logs.task_intervals(spark, sf01), sf01, logs.TASK_INTERVALS_SQL)
        assert_same(mlprep.prune_cold_start(spark, sf01), sf01, mlprep.PRUNE_COLD_START_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_libsvm_single_file_is_split(spark, sf01, tmp_dir):
    from pyspark.ml.functions import array_to_vector

    from kiln.operators.prepare import read_libsvm
    pts = mlprep.points(spark, sf01).where("label IS NOT NULL")
    path = os.path.join(tmp_dir, "all")
    pts.select("label", array_to_vector("features").alias("features")).write.format("libsvm").save(path)
    train, test = read_libsvm(spark, path, test_fraction=0.25, seed=3)
    n_train, n_test = train.count(), test.count()
    assert n_train + n_test == pts.count() and n_test > 0 and n_train > n_test
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:  # the same rows, however the files are cut
        again = read_libsvm(spark, path, test_fraction=0.25, seed=3)[1]
        assert sorted(map(repr, again.collect())) == sorted(map(repr, test.collect())) and len(again.take(1)) == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_only_line_feeds_end_a_line(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "part"), "wb") as fh:
        fh.write(b"a\rb\nc\r\n\nd")
    found = read_text_lines(spark, tmp_dir, relative_to=tmp_dir).collect()
    assert sorted((r.file, r.line_no, r.line) for r in found) == [("part", 0, "a\rb"), ("part", 1, "c\r"), ("part", 2, ""), ("part", 3, "d")]


def test_store_table_beside_a_left_over_folder(spark):
    from kiln.sources.tables import store_table
    spark.sql("DROP TABLE IF EXISTS left_over")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").split(":", 1)[-1]
    # A folder at the table's default location, as an earlier session leaves it.
    spark.range(3).write.parquet(os.path.join(warehouse, "left_over"))
    stored = store_table(spark.range(5).withColumnRenamed("id", "n"), "left_over")
    assert sorted(r.n for r in stored.collect()) == [0, 1, 2, 3, 4]
    again = store_table(spark.range(2).withColumnRenamed("id", "n"), "left_over")
    assert sorted(r.n for r in again.collect()) == [0, 1]


def test_declare_table_beside_a_left_over_folder(spark):
    from pyspark.sql import types as T

    from kiln.sources.tables import declare_table, insert_into
    spark.sql("DROP TABLE IF EXISTS left_declared")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").split(":", 1)[-1]
    os.makedirs(os.path.join(warehouse, "left_declared"))
    declare_table(spark, "left_declared", T.StructType([T.StructField("n", T.LongType())]))
    assert insert_into(spark.range(3).withColumnRenamed("id", "n"), "left_declared").count() == 3


def test_declare_table_leaves_left_over_rows_of_another_shape(spark):
    from pyspark.sql import types as T

    from kiln.sources.tables import declare_table
    spark.sql("DROP TABLE IF EXISTS left_shape")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").split(":", 1)[-1]
    spark.createDataFrame([("a", 1.0, 2.0)], "x string, y double, z double") \
        .write.parquet(os.path.join(warehouse, "left_shape"))
    declare_table(spark, "left_shape", T.StructType([T.StructField("pageURL", T.StringType()),
                                                      T.StructField("pageRank", T.IntegerType())]))
    assert spark.table("left_shape").count() == 0
    assert spark.read.parquet(os.path.join(warehouse, "left_shape")).count() == 1


def test_remove_scratch_leaves_other_folders(spark, tmp_dir):
    from kiln.session import remove_scratch, scratch_path
    own, other = scratch_path(spark, "test"), os.path.join(tmp_dir, "other")
    for path in (own, other):
        spark.range(3).write.parquet(path)
    remove_scratch(spark)
    assert not os.path.exists(own.split(":", 1)[-1]) and spark.read.parquet(other).count() == 3


def test_parallel_appends_keep_every_row(spark):
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import types as T

    from kiln.sources.tables import declare_table, insert_into, remove_replaced, store_table
    spark.sql("DROP TABLE IF EXISTS appended")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType())])
    declare_table(spark, "appended", schema)

    def append(i):
        return insert_into(spark.range(100).selectExpr("id AS other", f"{i} AS name"), "appended").count()
    with ThreadPoolExecutor(6) as pool:
        sizes = sorted(pool.map(append, range(6)))
    assert sizes == [100, 200, 300, 400, 500, 600]  # each sees the table as its own append left it
    assert spark.sql("SELECT count(*), count(DISTINCT s), sum(n) FROM appended").first()[:] == (600, 6, 6 * 4950)
    with pytest.raises(ValueError):
        insert_into(spark.range(3), "appended")
    first = store_table(spark.range(3), "replaced").inputFiles()[0].split(":", 1)[-1].replace("//", "/")
    store_table(spark.range(4), "replaced")
    remove_replaced(spark)
    assert not os.path.exists(first) and spark.table("replaced").count() == 4 and spark.table("appended").count() == 600


def test_cached_tables_serve_queries_and_are_released(spark):
    from kiln.sources.tables import CachedTables
    with CachedTables(spark) as cached:
        cached.store(spark.range(5), "kept")
        kept = cached.store(spark.range(7), "kept")
        assert kept.count() == 7 and spark.sql("SELECT * FROM kept").count() == 7
        assert "InMemoryRelation" in spark.table("kept")._jdf.queryExecution().executedPlan().toString()
    assert not spark.catalog.tableExists("kept")
