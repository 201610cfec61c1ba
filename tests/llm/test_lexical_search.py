import math
import random
import re
from collections import Counter

from kiln.llm.lexical_search import search


def brute_search(docs, items, k):
    """Score every document for every item."""
    def terms(text):
        lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)
    own = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, total = sum(bool(c) for _, c in own), sum(sum(c.values()) for _, c in own)
    holding = Counter(t for _, c in own for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in own:
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_finds_what_brute_force_finds(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "the", "42"]
    odds = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return " ".join(rng.choices(words, odds, k=n)).replace("w1 ", "W1, ")
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(700)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, " ,- ")]
    rng.shuffle(docs)
    items = [(i, text(rng.choice([1, 4, 20]))) for i in range(30)] + [(100, None), (101, "nowhere"), (102, "the the É")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    for k, block in ((5, 10**6), (50, 300)):
        got = search(table, asked, k, block_chars=block).select("item_id", "rank", "doc_id", "score")
        assert sorted(map(tuple, got.collect())) == brute_search(docs, items, k)


def test_repeated_rows_other_names_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "red fox", 1), ("b", "red fox", 1), ("a", "red fox", 1), ("c", "hen", 1), ("d", "hen", 1),
                                  ("e", "owl", 1), (None, "red fox", 1)], "id string, body string, score int")
    items = spark.createDataFrame([("q", "Fox"), ("q", "red"), (None, "hen")], "query string, text string")
    got = search(docs, items, key="id", text="body", item_key="query").collect()
    assert [(r.rank, r.id) for r in sorted(got, key=lambda r: r.rank) if r["query"]] == [(1, "a"), (2, "b"), (3, "b"), (4, None)]
    assert sorted(r.id for r in got if r["query"] is None) == ["c", "d"]
    for d, i in ((docs.limit(0), items), (docs, items.limit(0))):
        assert search(d, i, key="id", text="body", item_key="query").collect() == []
