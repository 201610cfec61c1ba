"""The physical plans keep filters and projections at the scan and aggregate before shuffling."""

import contextlib
import io

from kiln.operators import weblog
from kiln.plans import keyvalue
from kiln.plans import weblog as P


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def _exchange_inputs(plan: str) -> list[str]:
    """The Input lists of the Exchange nodes of a formatted plan."""
    inputs = []
    for section in plan.split("\n\n("):
        head, _, body = section.partition("\n")
        if head.split(")", 1)[-1].strip().startswith("Exchange"):
            inputs += [ln for ln in body.splitlines() if ln.startswith("Input")]
    return inputs


def test_query3_pushes_dates_and_prunes_columns(spark, sf01):
    top = weblog.top_revenue_source(P.rankings(spark, sf01), P.uservisits(spark, sf01),
                                    "1980-01-01", "2010-01-01")
    plan = _plan(top)
    assert "GreaterThan(visitDate,1980-01-01)" in plan and "LessThan(visitDate,2010-01-01)" in plan
    assert "ReadSchema: struct<sourceIP:string,destURL:string,visitDate:string,adRevenue:double>" in plan
    assert "ReadSchema: struct<pageURL:string,pageRank:int>" in plan
    assert "TakeOrderedAndProject" in plan
    simple = _plan(top, "simple")
    assert "partial_sum" in simple.split("Exchange hashpartitioning(sourceIP")[1]


def test_query1_pushes_the_rank_filter(spark, sf01):
    plan = _plan(weblog.scan_filter(P.rankings(spark, sf01), 1000))
    assert "GreaterThan(pageRank,1000)" in plan
    assert "ReadSchema: struct<pageURL:string,pageRank:int>" in plan


def test_sums_combine_before_the_shuffle(spark, sf01):
    plan = _plan(keyvalue.kv_sum_by_key(spark, sf01), "simple")
    assert "partial_sum" in plan.split("Exchange hashpartitioning(key")[1]


def test_link_count_shuffles_no_line_text(spark, sf01):
    inputs = _exchange_inputs(_plan(weblog.extract_url_counts(P.crawl(spark, sf01))))
    assert inputs
    assert all("line#" not in ln for ln in inputs)


def test_lookup_broadcasts_only_a_small_checked_key_set(spark, sf01):
    from kiln.functions.text import read_unsigned
    from kiln.operators.keyvalue import broadcast_lookup
    kv = keyvalue.kv_pairs(spark, sf01)
    keys = kv.where(read_unsigned("key") % 50 == 0).select("key")
    small = _plan(broadcast_lookup(kv, keys), "simple")
    assert "BroadcastHashJoin" in small and "LeftSemi" in small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = _plan(broadcast_lookup(kv, keys, max_broadcast=1), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in large and "LeftSemi" in large
