"""Streaming jobs: the keyed stream and the arriving word files, replayed from their tables.

Each job writes its input table as a sequence of files under the shared
checkpoint folder, runs a checkpointed Structured Streaming query over them
until all files are processed (``availableNow``), and returns the final result
read from its replay-safe sink.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kiln.functions.random import uniform
from kiln.functions.text import read_signed
from kiln.operators.ordered import global_positions
from kiln.session import scratch_path
from kiln.sources.tables import read_table
from kiln.streaming import keyed, words
from kiln.streaming.replay import (Replay, batch_folder_sink, latest_per_key, partitions_for, read_changes, run_to_end,
                                   start_with_state)

# Ranges in which the keyed stream arrives, and rounds in which the word files do.
CHUNKS = 6
WORD_FILE_GROUPS = 8
# Lines whose files one task sorts by arrival, and characters of text whose words share a partition of state.
LINES_PER_SORT, TEXT_PER_STATE = 500_000, 4_000_000
WINDOW, SLIDE, DELAY = "5 hours", "1 hour", "1 hour"


def _kv_replay(spark: SparkSession, data_dir: str, root: str) -> Replay:
    table = read_table(spark, data_dir, "kv_stream").select("seq", "ts", "stream_id", "key", "value")
    return Replay(table, "stream_id", "seq", CHUNKS, root + "/input")


def _update_query(agg: DataFrame, root: str) -> Callable[[], StreamingQuery]:
    """Starts ``agg`` in update mode into the batch-folder sink ``<root>/changes``."""
    return lambda: (agg.writeStream.outputMode("update").foreachBatch(batch_folder_sink(root + "/changes"))
                    .option("checkpointLocation", root + "/checkpoint").trigger(availableNow=True).start())


def stream_state_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total and row count per key over the union of the keyed sources."""
    root = scratch_path(spark, "stream_state_by_key")
    replay = _kv_replay(spark, data_dir, root)
    replay.run(_update_query(keyed.state_by_key(keyed.union_streams(replay.streams())), root))
    return latest_per_key(read_changes(spark, root + "/changes"), ["key"])


def _windowed_job(spark, data_dir, name: str, op) -> DataFrame:
    root = scratch_path(spark, name)
    replay = _kv_replay(spark, data_dir, root)
    replay.run(_update_query(op(keyed.union_streams(replay.streams()), WINDOW, SLIDE), root))
    return latest_per_key(read_changes(spark, root + "/changes"), ["window_start", "key"])


def stream_sum_by_key_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-hour windows sliding by an hour: per key, sum of integer values and row count."""
    return _windowed_job(spark, data_dir, "stream_sum_by_key_window", keyed.sum_by_key_window) \
        .select("window_start", "window_end", "key", "total", "n_rows")


def stream_sum_by_key_window_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sums of five-hour windows with state kept for an hour behind the latest event.

    n_rows and total cover the rows that counted, n_late the rows that came too late. Those are
    kept as a table, one row for each window that missed them.
    """
    root = scratch_path(spark, "stream_sum_by_key_window_watermarked")
    replay = _kv_replay(spark, data_dir, root)
    sort_out = keyed.late_row_sink(root, WINDOW, SLIDE, DELAY)
    arriving = keyed.union_streams(replay.streams())
    schema = arriving.withColumn("watermark", F.col("ts")).schema
    spark.createDataFrame([], schema).write.parquet(f"{root}/arrived/batch_id=-1")
    arrived = spark.readStream.schema(schema).option("basePath", root + "/arrived").parquet(root + "/arrived")
    replay.run(lambda: arriving.writeStream.foreachBatch(sort_out).option("checkpointLocation", root + "/arriving")
               .trigger(availableNow=True).start(),
               _update_query(keyed.sum_by_open_window(arrived, WINDOW, SLIDE, DELAY), root))
    counted = latest_per_key(read_changes(spark, root + "/changes"), ["window_start", "window_end", "key"])
    late = read_changes(spark, root + "/late").groupBy("window_start", "window_end", "key").agg(F.count("*").alias("n_late"))
    zero = F.lit(0).cast("long")
    return counted.join(late, ["window_start", "window_end", "key"], "full").select(
        "window_start", "window_end", "key", *[F.coalesce(c, zero).alias(c) for c in ("total", "n_rows", "n_late")])


def stream_key_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum of every key, kept until the key was idle for an hour.

    Every range of the stream stops the queries, and the next one resumes them from their checkpoints.
    """
    root = scratch_path(spark, "stream_key_peaks")
    replay = _kv_replay(spark, data_dir, root)
    arriving = keyed.union_streams(replay.streams())
    schema = arriving.withColumn("clock", F.col("ts")).schema
    spark.createDataFrame([], schema).write.parquet(f"{root}/clocked/batch_id=-1")
    clocked = spark.readStream.schema(schema).option("basePath", root + "/clocked").parquet(root + "/clocked")
    peaks = keyed.follow_keys(clocked.select("key", "seq", "clock", read_signed("value").alias("number")), keyed.running_peak,
                              "first_seq long, last_seq long, n_rows long, peak long, n_rises long", datetime.timedelta(hours=1))
    replay.run(lambda: arriving.writeStream.foreachBatch(keyed.clock_sink(root)).option("checkpointLocation", root + "/arriving")
               .trigger(availableNow=True).start(), _update_query(peaks, root))
    return latest_per_key(read_changes(spark, root + "/changes"), ["key", "first_seq"])


def stream_concat_by_key_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-hour windows sliding by an hour: per key, values concatenated in event order."""
    return _windowed_job(spark, data_dir, "stream_concat_by_key_window", keyed.concat_by_key_window) \
        .select("window_start", "window_end", "key", "joined")


def stream_group_by_key_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-hour windows sliding by an hour: per key, all values in event order."""
    return _windowed_job(spark, data_dir, "stream_group_by_key_window", keyed.group_by_key_window) \
        .select("window_start", "window_end", "key", "vals", "n_rows")


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in each micro-batch of the unioned keyed sources."""
    root = scratch_path(spark, "stream_batch_counts")
    sink = root + "/counts"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.agg(F.count(F.lit(1)).alias("n")).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "n")
         .write.mode("overwrite").parquet(f"{sink}/batch={batch_id}"))

    replay = _kv_replay(spark, data_dir, root)
    rows = keyed.union_streams(replay.streams())
    replay.run(lambda: rows.writeStream.foreachBatch(count_batch).option("checkpointLocation", root + "/checkpoint")
               .trigger(availableNow=True).start())
    return spark.read.parquet(f"{sink}/batch=*").select("batch_id", "n")


def _arrival_ranks(rows: DataFrame) -> DataFrame:
    """Each file's 0-based rank ``_rank`` in arrival order (arrived, then name), by a balanced sort."""
    arrival = rows.groupBy("file_name").agg(F.min("arrived").alias("arrived"))
    return global_positions(arrival, [F.col("arrived"), F.col("file_name")], out="_rank",
                            partitions=partitions_for(rows.sparkSession, rows.count(), LINES_PER_SORT))


def _replay_word_files(spark: SparkSession, data_dir: str, folder: str, start: Callable[[], StreamingQuery]) -> None:
    """Let the files of word_files arrive in ``folder``, and run a query over each round of them.

    A round holds an equal share of the files by arrival (arrived, then name). Their lines come in
    that order, packed into as few text files as their size asks for, so that the number of small
    files costs nothing. The query must keep a checkpoint, from which each start goes on.
    """
    rows = read_table(spark, data_dir, "word_files")
    ranked = _arrival_ranks(rows)
    n_files = ranked.count()
    per_round = max(1, -(-n_files // WORD_FILE_GROUPS))
    arriving = rows.join(ranked.select("file_name", "_rank"), "file_name")
    for first in range(0, max(n_files, 1), per_round):
        (arriving.where(F.col("_rank").between(first, first + per_round - 1))
         .repartitionByRange("_rank", "line_no").sortWithinPartitions("_rank", "line_no")
         .select("line").write.mode("append").text(folder))
        run_to_end(start())


def _count_arriving_words(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Each word's final count, from a running count that stops after every round and resumes from its checkpoint."""
    inbox = root + "/input"
    size = read_table(spark, data_dir, "word_files").agg(F.sum(F.length("line"))).first()[0] or 0
    parts = partitions_for(spark, size, TEXT_PER_STATE)

    def start() -> StreamingQuery:
        counts = words.running_word_count(words.text_file_stream(spark, inbox, None))
        return start_with_state(spark, parts, _update_query(counts, root))

    _replay_word_files(spark, data_dir, inbox, start)
    return latest_per_key(read_changes(spark, root + "/changes"), ["word"]).select("word", "n")


def file_stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over the word files as they arrive."""
    return _count_arriving_words(spark, data_dir, scratch_path(spark, "file_stream_word_count"))


def file_stream_batch_word_count(spark: SparkSession, data_dir: str, per_partition: bool = False) -> DataFrame:
    """Word counts of each micro-batch of newly arrived files, with no state between batches."""
    root = scratch_path(spark, "file_stream_batch_word_count")
    inbox, sink = root + "/input", root + "/counts"

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        words.batch_word_count(batch, batch_id, per_partition).write.mode("overwrite") \
            .parquet(f"{sink}/batch={batch_id}")

    _replay_word_files(spark, data_dir, inbox, lambda: (
        words.text_file_stream(spark, inbox, None).writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", root + "/checkpoint").trigger(availableNow=True).start()))
    return spark.read.parquet(f"{sink}/batch=*").select("batch_id", "partition", "word", "n")


def recoverable_word_count(spark: SparkSession, data_dir: str, max_files: int = 40) -> DataFrame:
    """Running word counts that are stopped after each part of the files and resumed from the checkpoint.

    A resumed run reuses the checkpoint, so files already counted are not read
    again, and its sink replaces any batch a failed attempt left behind.
    """
    latest = _count_arriving_words(spark, data_dir, scratch_path(spark, "recoverable_word_count"))
    return latest.select("word", "n", words.is_triangular(F.col("n"), max_files).alias("is_expected"))


def gen_kv_stream(spark: SparkSession, data_dir: str, streams: int = 2, duration: int = 60,
                  unique_keys: int = 1000, unique_values: int = 100, seed: int = 5,
                  start: str = "2026-03-01 00:00:00", seconds_per_batch: int = 10) -> DataFrame:
    """Seeded keyed sources emitting ``rate`` records per event-time second for ``duration`` seconds.

    ``rate`` is sized from the kv_stream table and ``start`` is a UTC time.
    Each source is a rate source whose micro-batches carry ``seconds_per_batch``
    seconds of records; a record's event time is ``start + floor(seq / rate)``
    seconds and its key and value are drawn from ``(seed, source, seq)``, so the
    output does not depend on batching. The run stops once every source has
    emitted its ``rate · duration`` records.
    """
    r = read_table(spark, data_dir, "kv_stream").count()
    rate = -(-r // (streams * duration))
    total = rate * duration
    start_ts = datetime.datetime.fromisoformat(start).replace(tzinfo=datetime.timezone.utc)
    batches = -(-duration // seconds_per_batch)
    root = scratch_path(spark, "gen_kv_stream")
    sources = []
    for s in range(streams):
        src = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rate * seconds_per_batch)
               .option("advanceMillisPerBatch", 1000 * seconds_per_batch).load())
        rid = F.lit(s).cast("bigint") * F.lit(1 << 40) + F.col("value")
        sources.append(src.select(
            F.lit(s).cast("int").alias("stream_index"), F.col("value").alias("seq"),
            (F.lit(start_ts) + F.make_dt_interval(secs=F.floor(F.col("value") / rate))).alias("ts"),
            (F.floor(uniform(seed, rid, 0) * unique_keys) + 1).cast("bigint").cast("string").alias("key"),
            (F.floor(uniform(seed, rid, 1) * unique_values) + 1).cast("bigint").cast("string").alias("value")))
    sink = root + "/records"
    q = (keyed.union_streams(sources).writeStream.foreachBatch(batch_folder_sink(sink))
         .option("checkpointLocation", root + "/checkpoint").trigger(processingTime="0 seconds").start())
    try:
        while not (q.lastProgress and q.lastProgress["batchId"] >= batches - 1):
            q.awaitTermination(0.5)  # raises the query's error if it failed
    finally:
        q.stop()
    out = read_changes(spark, sink).drop("batch_id")
    return out.where(F.col("seq") < total)


_SIGNED = "CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END"

STREAM_STATE_BY_KEY_SQL = f"""
SELECT key, coalesce(sum({_SIGNED}), 0) AS total, count(*) AS n_rows FROM kv_stream GROUP BY key
"""

_WINDOWS = """
(SELECT *, date_trunc('hour', ts) - to_hours(k) AS ws FROM kv_stream, range(0, 5) t(k))
"""

STREAM_SUM_BY_KEY_WINDOW_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 5 HOUR AS window_end, key,
       coalesce(sum({_SIGNED}), 0) AS total, count(*) AS n_rows
FROM {_WINDOWS} GROUP BY ws, key
"""

STREAM_CONCAT_BY_KEY_WINDOW_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 5 HOUR AS window_end, key,
       string_agg(value, '' ORDER BY ts, seq) AS joined
FROM {_WINDOWS} WHERE value IS NOT NULL GROUP BY ws, key
"""

STREAM_GROUP_BY_KEY_WINDOW_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 5 HOUR AS window_end, key,
       list(value ORDER BY ts, seq) AS vals, count(*) AS n_rows
FROM {_WINDOWS} GROUP BY ws, key
"""

FILE_STREAM_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM word_files)
WHERE word <> '' GROUP BY word
"""

RECOVERABLE_WORD_COUNT_SQL = f"""
SELECT word, n, EXISTS (SELECT 1 FROM range(1, 41) t(k) WHERE k * (k + 1) / 2 = n) AS is_expected
FROM ({FILE_STREAM_WORD_COUNT_SQL})
"""
