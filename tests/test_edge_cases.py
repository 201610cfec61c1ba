"""Small literal inputs for the decisions the jobs make on unusual data."""

import datetime

from pyspark.sql import functions as F

from kiln.operators import keyvalue, logs, weblog
from kiln.streaming import keyed


def test_sums_are_64_bit(spark):
    df = spark.createDataFrame([("k", "3000000000")] * 4, "key string, value string")
    assert keyvalue.sum_by_key(df).first().total == 12_000_000_000


def test_parity_reads_the_named_column(spark):
    df = spark.createDataFrame([("1", "2"), ("3", "5"), ("x", "7"), ("4", None)], "key string, value string")
    assert keyvalue.count_odd(df, "key").first().n == 2
    assert keyvalue.count_odd(df, "value").first().n == 2


def test_closed_range_reads_dates(spark):
    rows = [("a", "u", "1980-01-01", 1.0), ("b", "u", "1980-04-01", 2.0), ("c", "u", "1980-4-1", 3.0),
            ("d", "u", None, 4.0), ("e", "u", "1980-04-02", 5.0)]
    uv = spark.createDataFrame(rows, "sourceIP string, destURL string, visitDate string, adRevenue double")
    open_ = {r.sourceIP for r in weblog.visits_in_range(uv, "1980-01-01", "1980-04-01").collect()}
    closed = {r.sourceIP for r in weblog.visits_in_range(uv, "1980-01-01", "1980-04-01", True).collect()}
    assert open_ == set() and closed == {"a", "b"}


def test_top_revenue_ties_and_nulls(spark):
    per = spark.createDataFrame([("b", 5.0, 1.0), ("a", 5.0, 2.0), ("c", None, 3.0)],
                                "sourceIP string, totalRevenue double, pageRank double")
    assert weblog.top_by_revenue(per).first().sourceIP == "a"


def test_disk_samples_average_last_lines(spark):
    # Made-up disk monitor lines for the test.
    lines = ["Device: r/s util", "xvdb 1 10.0", "xvdb 1 20.0", "xvdc 1 40.0", "", "   ",
             "Device: r/s util", "xvdc 1 8.0", ""]
    df = spark.createDataFrame([("r", "w", "disk", i, ln) for i, ln in enumerate(lines)],
                               "run string, worker string, kind string, line_no long, line string")
    got = [(r.sample_no, r.util) for r in logs.disk_utilization(df).orderBy("sample_no").collect()]
    assert got == [(0, 30.0), (1, 4.0)]


def test_network_blank_lines_close_empty_samples(spark):
    # Made-up JVM and network monitor lines for the test.
    jvm = ["12 org.apache.spark.executor.CoarseGrainedExecutorBackend 100m 1g a b 5% 1%", ""]
    net = ["Refreshing:", "java/12/0 1.5 2.5", "x:50010-y 3 4", "", "", "java/99/0 7 7", "", "tail 1 1"]
    rows = [("r", "w", "jvm", i, ln) for i, ln in enumerate(jvm)] + \
           [("r", "w", "net", i, ln) for i, ln in enumerate(net)]
    df = spark.createDataFrame(rows, "run string, worker string, kind string, line_no long, line string")
    got = [tuple(r)[2:] for r in logs.network_traffic(df, logs.role_pids(df)).orderBy("sample_no").collect()]
    assert got == [(0, 1.5, 2.5, 3.0, 4.0), (1, 0.0, 0.0, 0.0, 0.0), (2, 0.0, 0.0, 0.0, 0.0)]


def _window_rows_counted(spark, root, watermark):
    from kiln.streaming.replay import batch_folder_sink, latest_per_key, read_changes, run_to_end
    schema = "seq long, ts timestamp, key string, value string"
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(root + "/in"))
    agg = keyed.sum_by_key_window(stream, "5 hours", "1 hour", watermark=watermark)
    q = (agg.writeStream.outputMode("update").foreachBatch(batch_folder_sink(root + "/out"))
         .option("checkpointLocation", root + "/ck").trigger(availableNow=True).start())
    run_to_end(q)
    return latest_per_key(read_changes(spark, root + "/out"), ["window_start", "key"]).agg(F.sum("n_rows")).first()[0]


def test_watermark_drops_late_rows_only_when_asked(spark, tmp_dir):
    import os
    import time
    base = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    files = [[(i, base + datetime.timedelta(hours=h), "k", "1") for i, h in enumerate([0, 1, 2, 9])],
             [(5, base + datetime.timedelta(hours=9), "k", "1")],
             [(6, base, "k", "1")]]
    schema = "seq long, ts timestamp, key string, value string"
    for mark, root in ((None, os.path.join(tmp_dir, "exact")), ("1 hour", os.path.join(tmp_dir, "marked"))):
        for name, rows in zip("abc", files):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/in/{name}")
            time.sleep(1.1)
        counted = _window_rows_counted(spark, root, mark)
        # Every row lies in five windows. Spark drops a row against the previous
        # batch's watermark, so the row of the third file, nine hours late, is lost.
        assert counted == (30 if mark is None else 25)
