import glob
import os

import pytest

from kiln.plans import logs as P
from tests.oracle import assert_same, sql_rows

CASES = [
    (P.task_intervals, P.TASK_INTERVALS_SQL),
    (P.task_concurrency, P.TASK_CONCURRENCY_SQL),
    (P.disk_utilization, P.DISK_UTILIZATION_SQL),
    (P.jvm_metrics, P.JVM_METRICS_SQL),
    (P.network_traffic, P.NETWORK_TRAFFIC_SQL),
    (P.query_times, P.QUERY_TIMES_SQL),
    (P.latency_summary, P.LATENCY_SUMMARY_SQL),
    (P.query_time_summary, P.QUERY_TIME_SUMMARY_SQL),
    (P.straggler_report, P.STRAGGLER_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf01, odd, job, sql):
    for d in (sf01, odd):
        got = job(spark, d)
        assert got.count() > 0
        assert_same(got, d, sql)


def test_worker_metric_series_and_csv(spark, odd, tmp_dir):
    out = os.path.join(tmp_dir, "series")
    got = P.worker_metric_series(spark, odd, out)
    assert_same(got, odd, P.WORKER_METRIC_SERIES_SQL)
    rows = sql_rows(odd, P.WORKER_METRIC_SERIES_SQL)
    run, worker = rows[0][0], rows[0][1]
    files = glob.glob(os.path.join(out, f"run={run}", f"worker={worker}", "*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = [ln.rstrip("\n").split(",") for ln in fh if ln.strip()]
    want = sorted((r for r in rows if r[0] == run and r[1] == worker), key=lambda r: r[2])
    assert len(lines) == len(want)
    assert all(len(ln) == 12 for ln in lines)
    for ln, w in zip(lines, want):
        assert (float(ln[1]) if ln[1] else None) == w[4]


def test_concurrency_worked_case(spark):
    # Made-up task intervals for the test.
    from kiln.operators.logs import task_concurrency
    iv = spark.createDataFrame([("r", "w", 0, 3), ("r", "w", 1, 2), ("r", "w", 2, 2)],
                               "run string, worker string, start long, finish long")
    got = [r.running for r in task_concurrency(iv).orderBy("t").collect()]
    assert got == [1, 2, 1, 0]


def test_quantiles_pick_without_interpolation(spark):
    from kiln.operators.logs import latency_summary
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)], "g string, seconds double")
    r = latency_summary(df, "g", "seconds").first()
    assert (r.p50, r.p25, r.p99, r["count"], r.min, r.max) == (3.0, 2.0, 4.0, 4, 1.0, 4.0)


def test_query_resource_report(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(P.query_resource_report(spark, d), d, P.QUERY_RESOURCE_REPORT_SQL)
