import random
from collections import defaultdict

import xxhash

from kiln.llm import simhash as sh
from kiln.llm.components import connected_components


def brute_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                ra, rb = root(a), root(b)
                parent[max(ra, rb)] = min(ra, rb)
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_find_all_pairs_in_sparse_and_crowded_buckets(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(60)]
    prints = set(base)
    for b in base:
        for _ in range(4):
            prints.add(b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints |= {base[0] ^ (rng.getrandbits(7) << 20) for _ in range(80)}
    nodes = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(n, sh._signed(p)) for n, p in nodes.items()], "node long, print long")
    for max_bits in (0, 1, 2):
        want = brute_components(nodes, lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= max_bits)
        for bucket in (5, 1000):
            found = connected_components(sh.links(table, max_bits, bucket))
            got = {n: n for n in nodes} | {r.node: r.component for r in found.collect()}
            assert got == want


def test_fingerprint_by_counting_bits():
    for text in ("One two  THREE\tfour two three four", "a b", "É x y z   w", "w " * 70_000):
        words = "".join(c.lower() if c < "\x80" else c for c in text).replace("\t", " ").split(" ")
        words = [w for w in words if w]
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        ones = defaultdict(int)
        for g in grams:
            for bit in range(64):
                ones[bit] += xxhash.xxh64_intdigest(g.encode(), 42) >> bit & 1
        assert sh.fingerprint(text) == sh._signed(sum(1 << b for b in range(64) if 2 * ones[b] > len(grams)))


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(9, text, "x"), (4, text.upper(), "x"), (5, None, "x"), (6, "", "x"), (7, " \n", "x"), (8, "other words", "x"),
            (8, "other words", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id, r.component_id) for r in sh.near_duplicates(docs).collect())
    assert got == [(4, 4), (5, 5), (6, 5), (7, 5), (8, 8), (8, 8), (9, 4)]
    assert sh.near_duplicates(docs.limit(0)).count() == 0
