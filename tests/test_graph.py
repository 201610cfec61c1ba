import random

import numpy as np
import pytest

from kiln.operators.graph import page_rank
from kiln.plans import weblog
from tests.oracle import sql_rows


def exact_ranks(pairs):
    """Solve the equations of all scores at once."""
    pages = sorted({p for pair in pairs for p in pair} - {"NONE"})
    at = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    flow = np.zeros((n, n))
    for source, dest in set(pairs):
        if source not in ("NONE", dest):
            flow[at[dest], at[source]] = 1
    n_in, out = flow.sum(1), flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    return {p: (int(n_in[i]), scores[i]) for p, i in at.items()}


def assert_ranks(rows, pairs):
    want = exact_ranks(pairs)
    assert len(rows) == len(want) and {r.page for r in rows} == set(want)
    for r in rows:
        assert r.n_in == want[r.page][0] and r.score == pytest.approx(want[r.page][1], rel=1e-4)
    assert sum(r.score for r in rows) == pytest.approx(1)


def test_scores_solve_the_equations(spark):
    rng = random.Random(7)
    pairs = {(f"p{int(rng.paretovariate(0.5)) % 60}", f"p{int(rng.paretovariate(0.3)) % 200}") for _ in range(900)}
    pairs |= {("ring1", "ring2"), ("ring2", "ring1"), ("NONE", "orphan"), ("alone", "alone"), ("x", "X")}
    graph = spark.createDataFrame(sorted(pairs), "sourcePage string, destPage string")
    assert_ranks(page_rank(graph).collect(), pairs)


def test_crawl_and_graphs_without_links(spark, odd):
    pairs = sql_rows(odd, f"SELECT sourcePage, destPage FROM ({weblog.URL_LINK_COUNTS_SQL})")
    assert_ranks(weblog.crawl_page_rank(spark, odd).collect(), pairs)
    loops = spark.createDataFrame([("a", "a"), ("NONE", "b")], "sourcePage string, destPage string")
    assert {tuple(r) for r in page_rank(loops).collect()} == {("a", 0, 0.5), ("b", 0, 0.5)}
    assert page_rank(loops.limit(0)).collect() == []
