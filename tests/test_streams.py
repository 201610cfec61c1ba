import datetime
import glob
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kiln.plans import streams as P
from kiln.streaming.keyed import follow_keys, running_peak, union_streams
from kiln.streaming.replay import Replay, batch_folder_sink, read_changes, run_to_end
from tests.oracle import assert_same, bag, sql_rows

CASES = [
    (P.stream_state_by_key, P.STREAM_STATE_BY_KEY_SQL),
    (P.stream_sum_by_key_window, P.STREAM_SUM_BY_KEY_WINDOW_SQL),
    (P.stream_concat_by_key_window, P.STREAM_CONCAT_BY_KEY_WINDOW_SQL),
    (P.stream_group_by_key_window, P.STREAM_GROUP_BY_KEY_WINDOW_SQL),
    (P.file_stream_word_count, P.FILE_STREAM_WORD_COUNT_SQL),
    (P.recoverable_word_count, P.RECOVERABLE_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_batch_counts_add_up(spark, odd):
    rows = P.stream_batch_counts(spark, odd).collect()
    assert len(rows) > 1
    assert sum(r.n for r in rows) == sql_rows(odd, "SELECT count(*) FROM kv_stream")[0][0]


def test_batch_word_counts_add_up(spark, odd):
    got = P.file_stream_batch_word_count(spark, odd)
    assert got.select("batch_id").distinct().count() > 1
    totals = {r.word: r.n for r in got.groupBy("word").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    want = {w: n for w, n in sql_rows(odd, P.FILE_STREAM_WORD_COUNT_SQL)}
    assert totals == want


@pytest.mark.parametrize("job", [P.file_stream_batch_word_count, P.file_stream_word_count, P.recoverable_word_count])
def test_many_small_files_arrive_packed(spark, tmp_dir, monkeypatch, job):
    rows = spark.range(1200).select(
        F.format_string("drop/f%04d", F.floor(F.col("id") / 3)).alias("file_name"), F.timestamp_seconds(F.floor(F.col("id") / 3)).alias("arrived"),
        (F.col("id") % 3).cast("int").alias("line_no"), F.format_string("w%d  all", F.col("id") % 5).alias("line"))
    rows.write.parquet(f"{tmp_dir}/word_files.parquet")
    monkeypatch.setattr(P, "scratch_path", lambda spark, purpose: f"{tmp_dir}/kept")
    got = job(spark, tmp_dir).groupBy("word").agg(F.sum("n")).collect()
    assert {tuple(r) for r in got} == {("all", 1200), *((f"w{i}", 240) for i in range(5))}
    assert len(glob.glob(f"{tmp_dir}/kept/input/**/*.txt", recursive=True)) <= 80  # of 400 that arrived


@pytest.mark.parametrize("job", [P.file_stream_word_count, P.recoverable_word_count])
def test_few_words_take_few_parts_of_state(spark, tmp_dir, monkeypatch, job):
    spark.range(40).select(F.format_string("f%02d", "id").alias("file_name"), F.timestamp_seconds("id").alias("arrived"),
                           F.lit(0).alias("line_no"), F.format_string("w%d all", F.col("id") % 5).alias("line")) \
        .write.parquet(f"{tmp_dir}/word_files.parquet")
    for share, parts in ((1000, 1), (60, 5)):  # the lines have 240 characters
        monkeypatch.setattr(P, "TEXT_PER_STATE", share)
        monkeypatch.setattr(P, "scratch_path", lambda spark, purpose: f"{tmp_dir}/kept{share}")
        usual = spark.conf.get("spark.sql.shuffle.partitions")
        assert {(r.word, r.n) for r in job(spark, tmp_dir).collect()} == {("all", 40), *((f"w{i}", 8) for i in range(5))}
        assert len(glob.glob(f"{tmp_dir}/kept{share}/checkpoint/state/0/[0-9]*")) == parts
        assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_gen_kv_stream(spark, sf001):
    rows = P.gen_kv_stream(spark, sf001, duration=5, seconds_per_batch=2).collect()
    r = sql_rows(sf001, "SELECT count(*) FROM kv_stream")[0][0]
    rate = -(-r // 10)
    assert len(rows) == 2 * rate * 5
    assert {(x.stream_index, x.seq) for x in rows} == {(s, q) for s in range(2) for q in range(rate * 5)}
    assert all(1 <= int(x.key) <= 1000 and 1 <= int(x.value) <= 100 for x in rows)
    base = min(x.ts for x in rows)
    assert all((x.ts - base).total_seconds() == x.seq // rate for x in rows)


@pytest.mark.parametrize("tasks", [2, 8, 16])
def test_batches_follow_the_order(spark, tmp_dir, tasks):
    rows = spark.range(4000, numPartitions=tasks).select("id", (F.col("id") % 3).alias("source"))
    replay = Replay(rows, "source", "id", 4, tmp_dir + "/input")
    stream = union_streams(replay.streams())
    replay.run(lambda: stream.writeStream.foreachBatch(batch_folder_sink(tmp_dir + "/out"))
               .option("checkpointLocation", tmp_dir + "/checkpoint").trigger(availableNow=True).start())
    found = read_changes(spark, tmp_dir + "/out").groupBy("batch_id").agg(F.min("id"), F.max("id"), F.count("*")).orderBy("batch_id").collect()
    assert len(found) == 4 and sum(r[3] for r in found) == 4000
    assert all(a[2] < b[1] for a, b in zip(found, found[1:]))


def test_rows_behind_the_watermark(spark, odd):
    rows = sql_rows(odd, "SELECT seq, ts::TIMESTAMP, key FROM kv_stream ORDER BY seq, ts")
    hour = datetime.timedelta(hours=1)
    may_drop, latest, at, behind = Counter(), None, None, None
    for seq, ts, key in rows:
        if seq != at:  # rows of equal seq don't make each other late
            at, behind = seq, latest
        first = ts.replace(minute=0, second=0, microsecond=0) - 4 * hour
        for start in (first + i * hour for i in range(5)):
            may_drop[start, key] += behind is not None and behind >= start + 6 * hour
        latest = max(latest or ts, ts)
    exact = {(r[0], r[2]): (r[3], r[4]) for r in bag(sql_rows(odd, P.STREAM_SUM_BY_KEY_WINDOW_SQL))}
    got = P.stream_sum_by_key_window_watermarked(spark, odd).collect()
    assert {(r.window_start, r.key) for r in got} == set(exact) and len(got) == len(exact)
    for r in got:
        total, n_rows = exact[r.window_start, r.key]
        assert r.n_rows + r.n_late == n_rows and r.n_late <= may_drop[r.window_start, r.key]
        assert r.n_late or r.total == total
    assert sum(r.n_late for r in got) > 0


def test_key_peaks_row_by_row(spark, odd):
    rows = sql_rows(odd, "SELECT seq, ts::TIMESTAMP, key, value FROM kv_stream ORDER BY seq")
    want, state, clock = [], {}, datetime.datetime.min
    for seq, ts, key, value in rows:
        clock = max(clock, ts)
        if key not in state or clock - state[key][0] > datetime.timedelta(hours=1):
            state[key] = [clock, [key, seq, seq, 0, None, 0]]
            want.append(state[key][1])
        state[key][0], found = clock, state[key][1]
        found[2], found[3] = seq, found[3] + 1
        if value is not None and re.fullmatch("-?[0-9]+", value) and (found[4] is None or int(value) > found[4]):
            found[4], found[5] = int(value), found[5] + 1
    got = P.stream_key_peaks(spark, odd).select("key", "first_seq", "last_seq", "n_rows", "peak", "n_rises").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert len(want) > len(state)


def test_keys_of_a_bucket_keep_their_own_states(spark, tmp_dir):
    rows = [(key, 10 * minute + i, datetime.datetime(2026, 3, 1, 8 + minute // 60, minute % 60), number)
            for minute, numbers in ((0, (5, 1, None)), (30, (4, 3, 2)), (119, (9, 8, None)))
            for i, (key, number) in enumerate(zip(("a", "b", None), numbers)) if (key, minute) != ("b", 30)]
    clocked = spark.createDataFrame(rows, "key string, seq long, clock timestamp, number long")
    clocked.write.parquet(tmp_dir + "/input")
    stream = spark.readStream.schema(clocked.schema).parquet(tmp_dir + "/input")
    peaks = follow_keys(stream, running_peak, "first_seq long, last_seq long, n_rows long, peak long, n_rises long",
                        datetime.timedelta(hours=1), buckets=1)
    run_to_end(peaks.writeStream.outputMode("update").foreachBatch(batch_folder_sink(tmp_dir + "/out"))
               .option("checkpointLocation", tmp_dir + "/checkpoint").trigger(availableNow=True).start())
    got = read_changes(spark, tmp_dir + "/out").drop("batch_id").collect()
    assert {tuple(r) for r in got} == {("a", 0, 300, 2, 5, 1), ("a", 1190, 1190, 1, 9, 1), ("b", 1, 1, 1, 1, 1), ("b", 1191, 1191, 1, 8, 1),
                                       (None, 2, 302, 2, 2, 1), (None, 1192, 1192, 1, None, 0)}


def test_empty_stream(spark, odd, tmp_dir):
    spark.read.parquet(f"{odd}/kv_stream.parquet").limit(0).write.parquet(f"{tmp_dir}/kv_stream.parquet")
    for job in (P.stream_state_by_key, P.stream_sum_by_key_window, P.stream_sum_by_key_window_watermarked, P.stream_key_peaks):
        assert job(spark, tmp_dir).collect() == []


def test_no_files_arrive(spark, odd, tmp_dir):
    spark.read.parquet(f"{odd}/word_files.parquet").limit(0).write.parquet(f"{tmp_dir}/word_files.parquet")
    for job in (P.file_stream_word_count, P.file_stream_batch_word_count, P.recoverable_word_count):
        assert job(spark, tmp_dir).collect() == []
