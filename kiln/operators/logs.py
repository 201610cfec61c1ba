"""Monitoring-log analytics: task intervals, concurrency, disk, JVM and network samples.

Logs are rows ``(run, worker, kind, line_no, line)``, one per line, with ``line_no``
counting from 0 within a run, worker and kind. Every step is a Spark job over the
logs of any number of runs and workers; series are keyed by ``(run, worker)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.text import drop_last_char, read_number, token_at, ws_tokens
from kiln.operators.ordered import count_before, rank_in_group

SERIES_KEYS = ["run", "worker"]
# Logs made of samples that end with a blank line.
SAMPLED_KINDS = ["disk", "jvm", "net"]
METRIC_COLUMNS = ["util", "exe_mem", "exe_cpu", "exe_gc", "dn_mem", "dn_cpu", "dn_gc",
                  "exe_sent", "exe_recv", "dn_sent", "dn_recv", "running"]
QUANTILES = [0.25, 0.50, 0.75, 0.90, 0.95, 0.99]


def _blank(line: Column) -> Column:
    return line.rlike(r"\A\s*\z")


def utc_seconds(day: Column, clock: Column) -> Column:
    """Epoch seconds of a 'yyyy-MM-dd' day and 'HH:mm:ss' clock time read as UTC, else null.

    The zone is part of the text that is cast, so the session time zone does
    not matter.
    """
    ok = day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & clock.rlike(r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    ts = F.concat(day, F.lit("T"), clock, F.lit("Z")).try_cast("timestamp")
    return F.when(ok, F.unix_seconds(ts))


def _kind(logs: DataFrame, kind: str) -> DataFrame:
    return logs.where(F.col("kind") == kind).select("run", "worker", "line_no", "line")


def task_intervals(logs: DataFrame) -> DataFrame:
    """Task start and finish seconds of :func:`finished_tasks`."""
    return finished_tasks(logs).drop("ms")


def finished_tasks(logs: DataFrame) -> DataFrame:
    """Start and finish seconds and running time ``ms`` of tasks, from the scheduler's 'Finished task' lines.

    Times are relative to the run's origin, its earliest task start, found by a
    per-run aggregate joined back (one row per run).
    """
    t = F.split(F.col("line"), " ", -1)
    lines = _kind(logs, "spark").where(F.col("line").contains("Finished task"))
    stamp = utc_seconds(token_at(t, 0), token_at(t, 1))
    parsed = lines.select(
        "run", "line_no",
        stamp.alias("_t"),
        read_number(token_at(t, 8)).try_cast("bigint").alias("task_id"),
        read_number(token_at(t, 11)).try_cast("bigint").alias("stage_id"),
        read_number(token_at(t, 15)).alias("_ms"),
        token_at(t, 18).alias("worker"))
    parsed = parsed.where(F.col("_t").isNotNull() & F.col("task_id").isNotNull()
                          & F.col("stage_id").isNotNull() & F.col("_ms").isNotNull()
                          & F.col("worker").isNotNull())
    parsed = parsed.withColumn("_start", F.col("_t") - F.floor(F.col("_ms") / 1000).cast("bigint"))
    origin = parsed.groupBy("run").agg(F.min("_start").alias("_origin"))
    return (parsed.join(origin, "run")
            .select("run", "line_no", "worker", "task_id", "stage_id",
                    (F.col("_start") - F.col("_origin")).alias("start"),
                    (F.col("_t") - F.col("_origin")).alias("finish"), F.col("_ms").alias("ms")))


def stragglers(tasks: DataFrame, times_median: float = 1.5) -> DataFrame:
    """Add ``straggler``: whether a task ran longer than ``times_median`` medians of its run and stage.

    The median is the value at position floor(count / 2) in ascending order.
    """
    ranked = rank_in_group(tasks, ["run", "stage_id"], "ms", "_pos", "_count")
    medians = ranked.where(F.col("_pos") == F.floor(F.col("_count") / 2)).select("run", "stage_id", F.col("ms").alias("_median"))
    return (ranked.join(medians, ["run", "stage_id"])
            .withColumn("straggler", F.col("ms") > times_median * F.col("_median")).drop("_pos", "_count", "_median"))


def straggler_report(tasks: DataFrame, series: DataFrame) -> DataFrame:
    """Tasks and stragglers of every worker, and its disk, processor and garbage collection while one runs and otherwise.

    Takes the tasks of :func:`stragglers` and the samples of :func:`align_metrics`, one a second.
    """
    counts = tasks.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n_tasks"), F.count_if("straggler").alias("n_stragglers"))
    slow = task_concurrency(tasks.where("straggler")).where("running > 0").select(*SERIES_KEYS, F.col("t").alias("sample_no"), F.lit(True).alias("_slow"))
    seconds = slow.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("slow_seconds"))
    is_slow = F.col("_slow").isNotNull()
    means = [F.avg(F.when(when, F.col(metric))).alias(f"{name}_{metric.removeprefix('exe_')}")
             for metric in ("util", "exe_cpu", "exe_gc") for name, when in (("slow", is_slow), ("other", ~is_slow))]
    metrics = series.join(slow, [*SERIES_KEYS, "sample_no"], "left").groupBy(*SERIES_KEYS).agg(*means)
    return (counts.join(seconds, SERIES_KEYS, "left").join(metrics, SERIES_KEYS, "left")
            .withColumn("slow_seconds", F.coalesce("slow_seconds", F.lit(0)))
            .select(*SERIES_KEYS, "n_tasks", "n_stragglers", "slow_seconds",
                    "slow_util", "other_util", "slow_cpu", "other_cpu", "slow_gc", "other_gc"))


def task_concurrency(intervals: DataFrame) -> DataFrame:
    """Tasks running on each worker in every second t from 0 to its last finish.

    Each task adds +1 at its start and -1 at its finish; per-second sums of these are
    aggregated map-side and summed cumulatively, and each sum lasts until the next change.
    A worker's series is as long as its run lasts in seconds, not as its task count.
    """
    def event(t: Column, d: int) -> Column:
        return F.struct(t.cast("bigint").alias("t"), F.lit(d).alias("d"))

    start, finish = F.col("start"), F.col("finish")
    events = F.when(start < finish, F.array(event(F.lit(0), 0), event(start, 1), event(finish, -1))) \
        .otherwise(F.array(event(F.lit(0), 0), event(finish, 0)))
    changes = intervals.select(*SERIES_KEYS, F.inline(events)).groupBy(*SERIES_KEYS, "t").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*SERIES_KEYS).orderBy("t")
    lasting = changes.select(*SERIES_KEYS, "t", F.coalesce(F.lead("t").over(w) - 1, "t").alias("_until"),
                             F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running"))
    return lasting.select(*SERIES_KEYS, F.explode(F.sequence("t", "_until")).alias("t"), "running")


def number_lines(logs: DataFrame) -> DataFrame:
    """Sampled lines of every kind with ``raw``, the number of blank lines before each in its log.

    Store the result to derive several series from it; each of them then skips this step.
    """
    sampled = logs.where(F.col("kind").isin(*SAMPLED_KINDS))
    return count_before(sampled, [*SERIES_KEYS, "kind"], "line_no", _blank(F.col("line")), "raw")


def _samples(logs: DataFrame, kind: str) -> DataFrame:
    lines = logs.where(F.col("kind") == kind)
    return (lines if "raw" in logs.columns else number_lines(lines)).drop("kind")


def _number_samples(per_raw: DataFrame) -> DataFrame:
    """Renumber kept samples 0, 1, … in order within each series (a two-level running count)."""
    return count_before(per_raw, SERIES_KEYS, "raw", F.lit(True), "sample_no")


def disk_utilization(logs: DataFrame, devices: tuple[str, str] = ("xvdb", "xvdc")) -> DataFrame:
    """Mean utilization of two devices in each non-empty sample of the disk logs.

    A device's value is the last token of the sample's last line starting with
    its name; a device missing from a sample counts 0.
    """
    lines = _samples(logs, "disk").where(~_blank(F.col("line")))
    util = read_number(F.try_element_at(ws_tokens("line"), F.lit(-1)))
    aggs = [F.max_by(util, F.when(F.col("line").startswith(d), F.col("line_no"))).alias(d)
            for d in devices]
    per = lines.groupBy(*SERIES_KEYS, "raw").agg(
        *aggs, *[F.max(F.col("line").startswith(d).cast("int")).alias(f"_has_{d}") for d in devices])
    vals = [F.when(F.col(f"_has_{d}") == 1, F.col(d)).otherwise(F.lit(0.0)) for d in devices]
    return (_number_samples(per)
            .select(*SERIES_KEYS, "sample_no", ((vals[0] + vals[1]) / 2).alias("util")))


def _role(line: Column) -> Column:
    return (F.when(line.contains("ExecutorBackend"), "exe")
            .when(line.contains("tanode.DataNode"), "dn"))


def jvm_metrics(logs: DataFrame) -> DataFrame:
    """Memory, CPU and GC of the executor and datanode in each sample of the JVM logs.

    In each sample the last line of each role wins; samples with neither role are
    dropped before numbering.
    """
    lines = _samples(logs, "jvm").withColumn("role", _role(F.col("line"))) \
        .where(F.col("role").isNotNull())
    t = ws_tokens("line")
    fields = F.struct(token_at(t, 0).alias("pid"),
                      read_number(drop_last_char(token_at(t, 2))).alias("mem"),
                      read_number(drop_last_char(token_at(t, 6))).alias("cpu"),
                      read_number(drop_last_char(token_at(t, 7))).alias("gc"))
    per = lines.groupBy(*SERIES_KEYS, "raw").agg(
        F.max_by(fields, F.when(F.col("role") == "exe", F.col("line_no"))).alias("exe"),
        F.max_by(fields, F.when(F.col("role") == "dn", F.col("line_no"))).alias("dn"))
    return _number_samples(per).select(
        *SERIES_KEYS, "sample_no",
        F.col("exe.pid").alias("exe_pid"), F.col("exe.mem").alias("exe_mem"),
        F.col("exe.cpu").alias("exe_cpu"), F.col("exe.gc").alias("exe_gc"),
        F.col("dn.pid").alias("dn_pid"), F.col("dn.mem").alias("dn_mem"),
        F.col("dn.cpu").alias("dn_cpu"), F.col("dn.gc").alias("dn_gc"))


def role_pids(logs: DataFrame) -> DataFrame:
    """The executor and datanode pids of each series: those of its last line of each role."""
    lines = _kind(logs, "jvm").withColumn("role", _role(F.col("line")))
    pid = token_at(ws_tokens("line"), 0)
    return lines.groupBy(*SERIES_KEYS).agg(
        F.max_by(pid, F.when(F.col("role") == "exe", F.col("line_no"))).alias("exe_pid"),
        F.max_by(pid, F.when(F.col("role") == "dn", F.col("line_no"))).alias("dn_pid"))


def network_traffic(logs: DataFrame, pids: DataFrame) -> DataFrame:
    """Bytes sent and received per role in each sample of the network logs.

    Every blank line closes one sample, empty or not. A line is the executor's
    when the pid piece of its first token is the executor pid, else the
    datanode's when it is the datanode pid or the line holds ':50010'.
    """
    lines = _samples(logs, "net")
    closers = lines.where(_blank(F.col("line"))).select(*SERIES_KEYS, "raw")
    t = ws_tokens("line")
    pid_piece = F.try_element_at(F.split(token_at(t, 0), "/", -1), F.lit(2))
    data = lines.where(~_blank(F.col("line"))).join(pids, SERIES_KEYS, "left")
    role = (F.when(pid_piece == F.col("exe_pid"), "exe")
            .when((pid_piece == F.col("dn_pid")) | F.col("line").contains(":50010"), "dn"))
    data = data.select(*SERIES_KEYS, "raw", role.alias("role"),
                       read_number(F.try_element_at(t, F.lit(-2))).alias("sent"),
                       read_number(F.try_element_at(t, F.lit(-1))).alias("recv"))
    sums = data.groupBy(*SERIES_KEYS, "raw").agg(
        *[F.sum(F.when(F.col("role") == r, F.col(c))).alias(f"{r}_{c}")
          for r in ("exe", "dn") for c in ("sent", "recv")])
    out = closers.join(sums, [*SERIES_KEYS, "raw"], "left")
    return out.select(*SERIES_KEYS, F.col("raw").cast("bigint").alias("sample_no"),
                      *[F.coalesce(F.col(f"{r}_{c}"), F.lit(0.0)).alias(f"{r}_{c}")
                        for r in ("exe", "dn") for c in ("sent", "recv")])


def align_metrics(disk: DataFrame, jvm: DataFrame, net: DataFrame, concurrency: DataFrame) -> DataFrame:
    """Line up the four series by position into the twelve-metric series.

    Positions run while both a JVM and a network sample exist; disk utilization
    and running tasks are added where they have an entry.
    """
    base = jvm.join(net, [*SERIES_KEYS, "sample_no"], "inner")
    running = concurrency.select(*SERIES_KEYS, F.col("t").alias("sample_no"), "running")
    out = base.join(disk, [*SERIES_KEYS, "sample_no"], "left").join(
        running, [*SERIES_KEYS, "sample_no"], "left")
    return out.select(*SERIES_KEYS, "sample_no", *METRIC_COLUMNS)


def write_worker_csv(series: DataFrame, path: str) -> None:
    """One headerless CSV per run and worker, the twelve metrics in sample order.

    Each series is moved to one task and sorted there, so its folder gets one
    file whose rows follow sample_no.
    """
    (series.repartition(*SERIES_KEYS)
     .sortWithinPartitions(*SERIES_KEYS, "sample_no")
     .select(*SERIES_KEYS, *METRIC_COLUMNS)
     .write.mode("overwrite").option("header", "false").partitionBy(*SERIES_KEYS).csv(path))


def time_lines(logs: DataFrame) -> DataFrame:
    """Seconds from the query client's 'Time' lines, per run, with their line_no."""
    lines = _kind(logs, "query").where(
        F.col("line").contains("Time") & ~F.col("line").contains("INFO")
        & ~F.col("line").contains("MapReduce") & (F.instr("line", ": ") > 0))
    after = F.expr("substring(line, instr(line, ': ') + 2)")
    secs = read_number(F.substring_index(after, " ", 1))
    return lines.select("run", "line_no", secs.alias("seconds")).where(F.col("seconds").isNotNull())


def query_of_run(run: Column) -> Column:
    """The benchmark query of a run name: after its first character, up to its first '-'."""
    return F.substring_index(F.expr("substring(run, 2)"), "-", 1)


def query_times(logs: DataFrame) -> DataFrame:
    """The measured seconds of each run: its last time, or for query 4 the sum of the
    second and fourth of its last four times.

    Spark keeps the last four lines of each run before it shuffles them.
    """
    times = time_lines(logs).withColumn("query", query_of_run(F.col("run")))
    newest = Window.partitionBy("run").orderBy(F.desc("line_no"))
    ranked = times.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= 4)
    per = ranked.groupBy("run", "query").agg(
        F.max(F.when(F.col("_r") == 1, F.col("seconds"))).alias("_last"),
        F.max(F.when(F.col("_r") == 3, F.col("seconds"))).alias("_third_last"),
        F.count(F.lit(1)).alias("_n"))
    secs = F.when(F.col("query") == "4",
                  F.when(F.col("_n") >= 4, F.col("_third_last") + F.col("_last"))) \
        .otherwise(F.col("_last"))
    return per.select("run", "query", secs.alias("seconds")).where(F.col("seconds").isNotNull())


def latency_summary(samples: DataFrame, group: str, value: str, order: str | None = None,
                    skip: int = 0) -> DataFrame:
    """Count, mean, population deviation, extremes and quantiles per group.

    The first ``skip`` samples of each group in ``order`` are dropped as warm-ups.
    Quantile p is the kept sample at 0-based position min(floor(p·count), count-1)
    in ascending order, without interpolation. Ranks come from a balanced range
    sort over all groups (:func:`kiln.operators.ordered.rank_in_group`), so no
    group is ever sorted inside one task.
    """
    df = samples
    if skip:
        df = count_before(df, [group], order, F.lit(True), "_i").where(F.col("_i") >= skip).drop("_i")
    ranked = rank_in_group(df.select(group, value), [group], value, "_pos", "_count")
    picks = [F.max(F.when(F.col("_pos") == F.least(F.floor(F.col("_count") * q), F.col("_count") - 1),
                          F.col(value))).alias(f"p{int(round(q * 100))}") for q in QUANTILES]
    return ranked.groupBy(group).agg(
        F.count(F.lit(1)).alias("count"), F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("stddev"), F.min(value).alias("min"), F.max(value).alias("max"),
        *picks)
