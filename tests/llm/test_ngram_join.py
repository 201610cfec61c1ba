import random

from kiln.llm.ngram_join import prefix_tree, similar_texts, tree_links


def shingles(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components(sets):
    """Compare every pair."""
    parent = {key: key for key in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, sa in sets.items():
        for b, sb in sets.items():
            if a < b and sa and sb and 100 * len(sa & sb) >= 90 * len(sa | sb):
                ra, rb = root(a), root(b)
                parent[max(ra, rb)] = min(ra, rb)
    return {key: root(key) for key in sets}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + rng.choice([0, 1, 1])] = [f"new{rng.randrange(40)}"] * rng.choice([0, 1, 1])
    return " ".join(words)


def near_copies(rng):
    texts = []
    for length in (3, 12, 25, 60, 90, 150, 400):
        base = [f"w{rng.randrange(3000)}" for _ in range(length)]
        texts += [edited(rng, base, rng.randrange(5)) for _ in range(50)]
    shared = [f"s{i}" for i in range(30)]
    texts += [" ".join(shared + [f"u{rng.randrange(99)}" for _ in range(rng.randrange(6))]) for _ in range(40)]
    return texts + ["a b", "A b", "a", "b a", "é x", None, "", " \n", texts[0], texts[80]]


def test_groups_are_those_of_all_pairs(spark):
    for seed in (1, 2):
        texts = near_copies(random.Random(seed))
        random.Random(seed).shuffle(texts)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        sets = {i: shingles(t) for i, t in enumerate(texts)}
        want = {(i, len(sets[i]), c) for i, c in components(sets).items()}
        for block in (300, 200_000):  # groups in many trees, and in one
            assert {tuple(r) for r in similar_texts(docs, block=block).collect()} == want


def test_tree_prunes_nothing_that_is_linked():
    rng = random.Random(4)
    for _ in range(300):
        sets = []
        for i in range(30):
            own = sorted(set(range(40)) - set(rng.sample(range(40), rng.randrange(5))))
            sets.append((tuple(own), len(own) + rng.randrange(3), i, i))
        linked = {(a, b) for t, n, a, _ in sets for u, m, b, _ in sets if a < b and 19 * len(set(t) & set(u)) >= 9 * (n + m)}
        links = tree_links(prefix_tree(sets), sets)
        assert {(min(e), max(e)) for e in links} <= linked and len(links) < 30
        known = components({i: set() for i in range(30)})
        for a, b in links:
            known = {i: known[a] if c == known[b] else c for i, c in known.items()}
        assert all(known[a] == known[b] for a, b in linked)


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [("c", text, 1), ("c", text, 1), ("b", text + " more", 1), (None, text, 1), (None, None, 1), ("a", "x y z", 1)]
    docs = spark.createDataFrame(rows, "id string, body string, component_id int")
    got = [tuple(r) for r in similar_texts(docs, "id", "body").collect()]
    assert sorted(got, key=str) == sorted([("c", 48, "b"), ("c", 48, "b"), ("b", 49, "b"), (None, 48, "b"), (None, 0, None),
                                           ("a", 1, "a")], key=str)
    assert similar_texts(docs.limit(0), "id", "body").count() == 0
