import random
import re
from hashlib import sha256

from kiln.llm import decontaminate as dc


def brute(text, items):
    def words(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    own, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        size = min(10, len(w))
        for i in range(len(w) - size + 1) if w else ():
            for s in range(len(own) - size + 1):
                if own[s:s + size] == w[i:i + size]:
                    hit |= set(range(s, s + size))
                    found |= {str(item)} - {"None"}
    return len(own), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_against_brute_force(spark):
    rng = random.Random(6)
    vocabulary = ["a", "b", "Cé", "d1", "über", "the", "of"]
    def some(n):
        return rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=n))
    items = [(i, some(rng.choice([0, 1, 2, 5, 10, 14, 30]) if i > 5 else 20)) for i in range(14)]
    items = [x for x in items if len(dc.words(x[1])) != 1] + [(2, items[2][1]), (None, some(12)), (99, None)]
    docs = [(i, some(rng.randrange(0, 30)) + " " + items[rng.randrange(len(items))][1].__str__() + " x " + some(8), "clash")
            for i in range(60)] + [(100, None, "x"), (101, "", "x"), (101, "", "x"), (102, "word " * 50_000, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (200_000, 20):
        found = dc.Benchmark(table, bench, block_words=block_words)
        got = sorted(tuple(r) for r in found.judge(table).collect())
        assert got == sorted((i, *brute(t, items)) for i, t, _ in docs)
        clean = sorted(r.doc_id for r in found.clean(table).collect())
        assert clean == sorted(g[0] for g in got if not g[5])
    assert dc.Benchmark(table, bench.limit(0)).judge(table).where("contaminated").count() == 0
    assert dc.Benchmark(table.limit(0), bench).judge(table.limit(0)).count() == 0


def test_missing_key_with_several_blocks(spark):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(8)]
    docs = spark.createDataFrame([(None, f"some words {text} and more") for _, text in items], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = dc.Benchmark(docs, bench, block_words=20).judge(docs).collect()
    assert len(got) == 8 and all(r.n_hit == 12 and r.n_items == 1 and r.contaminated for r in got)
