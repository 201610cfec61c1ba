import random
from collections import Counter
from hashlib import sha256

from kiln.llm import suffix_dedup as sd


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        left = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), spans, sha256(left).hexdigest()


def test_against_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    def some(n, letters="abcdefg hé"):
        return "".join(rng.choices(letters, k=n))
    shared = [some(n) for n in (150, 199, 201, 260, 700, 1500)]
    texts = [some(rng.randrange(400)) + rng.choice(shared) + some(rng.randrange(300)) + rng.choice(shared) for _ in range(60)]
    texts += ["a" * 700, "ab" * 300, "a" * 199, None, "", texts[0], texts[0], some(230, "ab") * 3, "é" * 150, "xé" + "é" * 120]
    near = some(1200)
    texts += [near[:i * 40] + "#" + near[i * 40 + 1:] for i in range(25)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_spans string")
    want = sorted((r[0], *w) for r, w in zip(rows, brute([r[1] for r in rows])))
    for crowd in (100_000, 3):
        got = sd.remove_repeats(table, crowd=crowd).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        assert sorted(tuple(r) for r in got.collect()) == want
    assert sd.remove_repeats(table.limit(0)).count() == 0


def test_pieces_do_not_change_the_result(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(9)
    data, starts = rng.integers(97, 100, size=3000).astype(np.uint8), np.array([0, 0, 150, 900, 1100, 3000])
    covered = []
    for piece in (1 << 18, 70):
        monkeypatch.setattr(sd, "_PIECE", piece)
        found = set()
        for text, start, run, place, anchor, _ in sd.find_anchors(data, starts):
            for t, s, r, p, a in zip(text, start, run, place, anchor):
                found |= {(int(t), int(s + i), int(s + p), int(a)) for i in range(r + 1)}
        covered.append(found)
    assert covered[0] == covered[1]
    assert {(t, s) for t, s, _, _ in covered[0]} == {(t, s) for t in range(5) for s in range(starts[t + 1] - starts[t] - 199)}
