"""Monitoring jobs over table ``monitor_logs (run, worker, kind, line_no, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import logs as ops
from kiln.session import checkpoint_root, scratch_path
from kiln.sources.tables import read_table


def monitor_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_logs").select("run", "worker", "kind", "line_no", "line")


def task_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and finish second of every finished task, relative to its run's origin."""
    return ops.task_intervals(monitor_logs(spark, data_dir))


def task_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks running on each worker in every second of each run."""
    return ops.task_concurrency(ops.task_intervals(monitor_logs(spark, data_dir)))


def disk_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean utilization of the two data disks per sample."""
    return ops.disk_utilization(monitor_logs(spark, data_dir))


def jvm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executor and datanode memory, CPU and GC per sample."""
    return ops.jvm_metrics(monitor_logs(spark, data_dir))


def network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executor and datanode bytes sent and received per sample."""
    logs = monitor_logs(spark, data_dir)
    return ops.network_traffic(logs, ops.role_pids(logs))


def _metric_series(spark: SparkSession, logs: DataFrame) -> DataFrame:
    """The twelve-metric series of every run and worker; the sampled logs are put in order once."""
    path = scratch_path(spark, "samples")
    ops.number_lines(logs).write.partitionBy("kind").parquet(path)
    lines = spark.read.parquet(path)
    return ops.align_metrics(ops.disk_utilization(lines), ops.jvm_metrics(lines),
                             ops.network_traffic(lines, ops.role_pids(lines)),
                             ops.task_concurrency(ops.task_intervals(logs)))


def worker_metric_series(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The twelve-metric series of every run and worker, also written as one CSV per series.

    The series is computed once into the shared checkpoint folder; the CSV files
    and the returned rows both read it. Without ``out_path`` the CSV files go to
    a new folder under the shared checkpoint folder.
    """
    series = _metric_series(spark, monitor_logs(spark, data_dir))
    path = out_path or scratch_path(spark, "worker_metric_series")
    checkpoint_root(spark)
    series = series.checkpoint(eager=True)
    ops.write_worker_csv(series, path)
    return series


def query_resource_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each benchmark query costs over all its timed runs: seconds, tasks, disk, CPU, memory, network."""
    logs = monitor_logs(spark, data_dir)
    tasks = ops.task_intervals(logs).groupBy("run").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.sum(F.col("finish") - F.col("start")).alias("task_seconds"))
    means = {"disk_util": "util", "exe_cpu": "exe_cpu", "exe_gc": "exe_gc", "exe_mem": "exe_mem"}
    traffic = [F.coalesce(F.sum(c), F.lit(0.0)) for c in ("exe_sent", "exe_recv", "dn_sent", "dn_recv")]
    samples = _metric_series(spark, logs).groupBy("run").agg(
        *[F.sum(c).alias(f"_sum_{m}") for m, c in means.items()],
        *[F.count(c).alias(f"_n_{m}") for m, c in means.items()],
        (traffic[0] + traffic[1] + traffic[2] + traffic[3]).alias("network"))
    runs = ops.query_times(logs).join(tasks, "run", "left").join(samples, "run", "left")
    return runs.groupBy("query").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("seconds").alias("seconds"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_tasks", "task_seconds")],
        *[F.try_divide(F.sum(f"_sum_{m}"), F.sum(f"_n_{m}")).alias(m) for m in means],
        F.coalesce(F.sum("network"), F.lit(0.0)).alias("network"))


def straggler_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which workers hold up each run, and how busy they are while their tasks straggle."""
    logs = monitor_logs(spark, data_dir)
    path = scratch_path(spark, "stragglers")
    ops.stragglers(ops.finished_tasks(logs)).write.parquet(path)
    return ops.straggler_report(spark.read.parquet(path), _metric_series(spark, logs))


def query_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured seconds of each benchmark run."""
    return ops.query_times(monitor_logs(spark, data_dir))


def latency_summary(spark: SparkSession, data_dir: str, skip: int = 2) -> DataFrame:
    """Per run, statistics of its statement times after ``skip`` warm-ups."""
    times = ops.time_lines(monitor_logs(spark, data_dir))
    return ops.latency_summary(times, "run", "seconds", order="line_no", skip=skip)


def query_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per benchmark query, statistics of its measured seconds over all runs."""
    return ops.latency_summary(ops.query_times(monitor_logs(spark, data_dir)), "query", "seconds")


# DuckDB statements of the same jobs; line positions in lists count from 1 here.

_TOKENS = "list_filter(regexp_split_to_array(line, '\\s+'), lambda x: x <> '')"

TASK_INTERVALS_SQL = """
WITH l AS (SELECT run, line_no, string_split(line, ' ') AS t FROM monitor_logs
           WHERE kind = 'spark' AND contains(line, 'Finished task')),
p AS (SELECT run, line_no,
             epoch(try_strptime(t[1] || ' ' || t[2], '%Y-%m-%d %H:%M:%S'))::BIGINT AS ts,
             TRY_CAST(trunc(TRY_CAST(t[9] AS DOUBLE)) AS BIGINT) AS task_id,
             TRY_CAST(trunc(TRY_CAST(t[12] AS DOUBLE)) AS BIGINT) AS stage_id,
             TRY_CAST(t[16] AS DOUBLE) AS ms, t[19] AS worker FROM l),
q AS (SELECT *, ts - floor(ms / 1000)::BIGINT AS s FROM p
      WHERE ts IS NOT NULL AND task_id IS NOT NULL AND stage_id IS NOT NULL
        AND ms IS NOT NULL AND worker IS NOT NULL)
SELECT run, line_no, worker, task_id, stage_id, s - min(s) OVER (PARTITION BY run) AS start,
       ts - min(s) OVER (PARTITION BY run) AS finish FROM q
"""

FINISHED_TASKS_SQL = f"{TASK_INTERVALS_SQL.rstrip().removesuffix(' FROM q')}, ms FROM q"

TASK_CONCURRENCY_SQL = f"""
WITH iv AS ({TASK_INTERVALS_SQL}),
g AS (SELECT run, worker, unnest(range(0, max(finish) + 1)) AS t FROM iv GROUP BY run, worker)
SELECT g.run, g.worker, g.t,
       (SELECT count(*) FROM iv WHERE iv.run = g.run AND iv.worker = g.worker
          AND iv.start <= g.t AND g.t < iv.finish) AS running
FROM g
"""

_SAMPLED = """
SELECT run, worker, line_no, line, regexp_full_match(line, '\\s*') AS blank,
       coalesce(sum(regexp_full_match(line, '\\s*')::INT) OVER (PARTITION BY run, worker ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS raw
FROM monitor_logs WHERE kind = '{kind}'
"""

DISK_UTILIZATION_SQL = f"""
WITH d AS (SELECT *, TRY_CAST(list_last({_TOKENS}) AS DOUBLE) AS v
           FROM ({_SAMPLED.format(kind='disk')}) WHERE NOT blank),
s AS (SELECT run, worker, raw,
             arg_max_null(v, line_no) FILTER (WHERE starts_with(line, 'xvdb')) AS b,
             bool_or(starts_with(line, 'xvdb')) AS hb,
             arg_max_null(v, line_no) FILTER (WHERE starts_with(line, 'xvdc')) AS c,
             bool_or(starts_with(line, 'xvdc')) AS hc
      FROM d GROUP BY run, worker, raw)
SELECT run, worker, row_number() OVER (PARTITION BY run, worker ORDER BY raw) - 1 AS sample_no,
       (CASE WHEN hb THEN b ELSE 0 END + CASE WHEN hc THEN c ELSE 0 END) / 2 AS util
FROM s
"""

_JVM_LINES = f"""
SELECT *, CASE WHEN contains(line, 'ExecutorBackend') THEN 'exe'
               WHEN contains(line, 'tanode.DataNode') THEN 'dn' END AS role,
       {_TOKENS} AS tk
FROM ({_SAMPLED.format(kind='jvm')})
"""

_JVM_FIELDS = ("{'pid': tk[1], 'mem': TRY_CAST(tk[3][1:-2] AS DOUBLE), "
               "'cpu': TRY_CAST(tk[7][1:-2] AS DOUBLE), 'gc': TRY_CAST(tk[8][1:-2] AS DOUBLE)}")

JVM_METRICS_SQL = f"""
WITH j AS ({_JVM_LINES}),
s AS (SELECT run, worker, raw,
             arg_max_null({_JVM_FIELDS}, line_no) FILTER (WHERE role = 'exe') AS e,
             arg_max_null({_JVM_FIELDS}, line_no) FILTER (WHERE role = 'dn') AS d
      FROM j WHERE role IS NOT NULL GROUP BY run, worker, raw)
SELECT run, worker, row_number() OVER (PARTITION BY run, worker ORDER BY raw) - 1 AS sample_no,
       e.pid AS exe_pid, e.mem AS exe_mem, e.cpu AS exe_cpu, e.gc AS exe_gc,
       d.pid AS dn_pid, d.mem AS dn_mem, d.cpu AS dn_cpu, d.gc AS dn_gc
FROM s
"""

NETWORK_TRAFFIC_SQL = f"""
WITH pids AS (SELECT run, worker,
                     arg_max_null(tk[1], line_no) FILTER (WHERE role = 'exe') AS exe_pid,
                     arg_max_null(tk[1], line_no) FILTER (WHERE role = 'dn') AS dn_pid
              FROM ({_JVM_LINES}) GROUP BY run, worker),
n AS (SELECT *, {_TOKENS} AS tk FROM ({_SAMPLED.format(kind='net')})),
closers AS (SELECT run, worker, raw FROM n WHERE blank),
lines AS (SELECT n.run, n.worker, n.raw,
                 CASE WHEN string_split(tk[1], '/')[2] = p.exe_pid THEN 'exe'
                      WHEN string_split(tk[1], '/')[2] = p.dn_pid OR contains(line, ':50010') THEN 'dn'
                 END AS role,
                 TRY_CAST(tk[-2] AS DOUBLE) AS sent, TRY_CAST(tk[-1] AS DOUBLE) AS recv
          FROM n LEFT JOIN pids p ON n.run = p.run AND n.worker = p.worker WHERE NOT n.blank),
s AS (SELECT run, worker, raw,
             sum(sent) FILTER (WHERE role = 'exe') AS exe_sent,
             sum(recv) FILTER (WHERE role = 'exe') AS exe_recv,
             sum(sent) FILTER (WHERE role = 'dn') AS dn_sent,
             sum(recv) FILTER (WHERE role = 'dn') AS dn_recv
      FROM lines GROUP BY run, worker, raw)
SELECT c.run, c.worker, c.raw AS sample_no,
       coalesce(s.exe_sent, 0) AS exe_sent, coalesce(s.exe_recv, 0) AS exe_recv,
       coalesce(s.dn_sent, 0) AS dn_sent, coalesce(s.dn_recv, 0) AS dn_recv
FROM closers c LEFT JOIN s ON c.run = s.run AND c.worker = s.worker AND c.raw = s.raw
"""

WORKER_METRIC_SERIES_SQL = f"""
WITH disk AS ({DISK_UTILIZATION_SQL}), jvm AS ({JVM_METRICS_SQL}), net AS ({NETWORK_TRAFFIC_SQL}),
conc AS ({TASK_CONCURRENCY_SQL})
SELECT j.run, j.worker, j.sample_no, d.util, j.exe_mem, j.exe_cpu, j.exe_gc, j.dn_mem, j.dn_cpu,
       j.dn_gc, n.exe_sent, n.exe_recv, n.dn_sent, n.dn_recv, c.running
FROM jvm j JOIN net n ON j.run = n.run AND j.worker = n.worker AND j.sample_no = n.sample_no
LEFT JOIN disk d ON j.run = d.run AND j.worker = d.worker AND j.sample_no = d.sample_no
LEFT JOIN conc c ON j.run = c.run AND j.worker = c.worker AND j.sample_no = c.t
"""

_TIME_LINES = """
SELECT run, line_no,
       TRY_CAST(split_part(substr(line, instr(line, ': ') + 2), ' ', 1) AS DOUBLE) AS seconds
FROM monitor_logs
WHERE kind = 'query' AND contains(line, 'Time') AND NOT contains(line, 'INFO')
  AND NOT contains(line, 'MapReduce') AND instr(line, ': ') > 0
"""

QUERY_TIMES_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY run ORDER BY line_no DESC) AS r
           FROM ({_TIME_LINES}) WHERE seconds IS NOT NULL),
p AS (SELECT run, split_part(substr(run, 2), '-', 1) AS query,
             max(seconds) FILTER (WHERE r = 1) AS last, max(seconds) FILTER (WHERE r = 3) AS third,
             count(*) FILTER (WHERE r <= 4) AS n
      FROM t GROUP BY run)
SELECT run, query, CASE WHEN query = '4' THEN CASE WHEN n >= 4 THEN third + last END ELSE last END AS seconds
FROM p WHERE (CASE WHEN query = '4' THEN CASE WHEN n >= 4 THEN third + last END ELSE last END) IS NOT NULL
"""

_SUMMARY = """
WITH k AS (SELECT {g} AS g, seconds, row_number() OVER (PARTITION BY {g} ORDER BY seconds) - 1 AS pos,
                  count(*) OVER (PARTITION BY {g}) AS cnt FROM ({src}))
SELECT g AS {g}, count(*) AS count, avg(seconds) AS mean, stddev_pop(seconds) AS stddev,
       min(seconds) AS min, max(seconds) AS max,
       max(seconds) FILTER (WHERE pos = least(floor(cnt * 0.25), cnt - 1)) AS p25,
       max(seconds) FILTER (WHERE pos = least(floor(cnt * 0.50), cnt - 1)) AS p50,
       max(seconds) FILTER (WHERE pos = least(floor(cnt * 0.75), cnt - 1)) AS p75,
       max(seconds) FILTER (WHERE pos = least(floor(cnt * 0.90), cnt - 1)) AS p90,
       max(seconds) FILTER (WHERE pos = least(floor(cnt * 0.95), cnt - 1)) AS p95,
       max(seconds) FILTER (WHERE pos = least(floor(cnt * 0.99), cnt - 1)) AS p99
FROM k GROUP BY g
"""

LATENCY_SUMMARY_SQL = _SUMMARY.format(g="run", src=f"""
SELECT run, seconds FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY line_no) AS i
                          FROM ({_TIME_LINES}) WHERE seconds IS NOT NULL) WHERE i > 2""")

QUERY_TIME_SUMMARY_SQL = _SUMMARY.format(g="query", src=QUERY_TIMES_SQL)

QUERY_RESOURCE_REPORT_SQL = f"""
WITH t AS (SELECT run, count(*) AS n, sum(finish - start) AS s FROM ({TASK_INTERVALS_SQL}) GROUP BY run),
m AS (SELECT q.query, w.* FROM ({WORKER_METRIC_SERIES_SQL}) w JOIN ({QUERY_TIMES_SQL}) q USING (run)),
g AS (SELECT query, avg(util) AS disk_util, avg(exe_cpu) AS exe_cpu, avg(exe_gc) AS exe_gc, avg(exe_mem) AS exe_mem,
             coalesce(sum(exe_sent), 0) + coalesce(sum(exe_recv), 0) + coalesce(sum(dn_sent), 0)
             + coalesce(sum(dn_recv), 0) AS network FROM m GROUP BY query),
r AS (SELECT q.query, count(*) AS n_runs, avg(q.seconds) AS seconds, coalesce(sum(t.n), 0)::BIGINT AS n_tasks,
             coalesce(sum(t.s), 0)::BIGINT AS task_seconds
      FROM ({QUERY_TIMES_SQL}) q LEFT JOIN t USING (run) GROUP BY q.query)
SELECT r.*, disk_util, exe_cpu, exe_gc, exe_mem, coalesce(network, 0)::DOUBLE AS network
FROM r LEFT JOIN g USING (query)
"""

STRAGGLER_REPORT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run, stage_id ORDER BY ms) - 1 AS pos,
                  count(*) OVER (PARTITION BY run, stage_id) AS cnt FROM ({FINISHED_TASKS_SQL})),
t AS (SELECT *, ms > 1.5 * max(ms) FILTER (WHERE pos = cnt // 2) OVER (PARTITION BY run, stage_id) AS late FROM r),
s AS (SELECT DISTINCT run, worker, unnest(range(start, finish)) AS sample_no FROM t WHERE late),
m AS (SELECT w.*, s.sample_no IS NOT NULL AS slow FROM ({WORKER_METRIC_SERIES_SQL}) w LEFT JOIN s USING (run, worker, sample_no)),
g AS (SELECT run, worker, avg(util) FILTER (WHERE slow) AS slow_util, avg(util) FILTER (WHERE NOT slow) AS other_util,
             avg(exe_cpu) FILTER (WHERE slow) AS slow_cpu, avg(exe_cpu) FILTER (WHERE NOT slow) AS other_cpu,
             avg(exe_gc) FILTER (WHERE slow) AS slow_gc, avg(exe_gc) FILTER (WHERE NOT slow) AS other_gc
      FROM m GROUP BY run, worker)
SELECT n.*, (SELECT count(*) FROM s WHERE s.run = n.run AND s.worker = n.worker) AS slow_seconds,
       slow_util, other_util, slow_cpu, other_cpu, slow_gc, other_gc
FROM (SELECT run, worker, count(*) AS n_tasks, count(*) FILTER (WHERE late) AS n_stragglers FROM t GROUP BY run, worker) n
LEFT JOIN g USING (run, worker)
"""
