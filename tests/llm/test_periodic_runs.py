import random
from hashlib import sha256

from kiln.llm.periodic_runs import collapse, find_runs, periodic_runs, run_digests


def brute_runs(words):
    """Try every period at every place."""
    n, runs = len(words), {}
    for period in range(1, n):
        i = period
        while i < n:
            first = i
            while i < n and words[i] == words[i - period]:
                i += 1
            if i - first + period >= max(12, 2 * period):
                runs.setdefault((first - period, i - first + period), period)
            i += 1
    return sorted(((s, length, p) for (s, length), p in runs.items()), key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    words, size = [], rng.randrange(150)
    alphabet = "abcdefghijklmnopqrstuvwxyz"[:rng.choice([1, 2, 3, 26])]
    while len(words) < size:
        if not words or rng.random() < 0.4:
            words += rng.choices(alphabet, k=rng.randrange(1, 12))
        else:
            period = rng.randrange(1, len(words) + 1)
            for _ in range(rng.randrange(1, 4 * period + 1)):
                words.append(words[-period])
    return words


def test_runs_are_those_of_brute_force():
    rng = random.Random(5)
    for _ in range(2000):
        words = periodic_words(rng)
        runs = brute_runs(words)
        assert find_runs(words) == runs
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        assert collapse(words, runs) == [w for i, w in enumerate(words) if i not in dropped]


def test_long_texts_of_one_word_or_line():
    assert find_runs(["x"] * 50_000) == [(0, 50_000, 1)]
    assert find_runs(["start"] + [f"w{i}" for i in range(40)] * 500) == [(1, 20_000, 40)]


def test_rows_and_digests(spark):
    rows = [(1, "a b\tc " * 5 + "end", 7), (1, "a b\tc " * 5 + "end", 7), (2, None, 7), (3, " \n ", 7), (4, "é " * 12 + "y " * 12, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(0, 15, 3)] and found[1].collapsed_text == "a b c end"
    assert found[2].runs == [] and found[2].collapsed_text == "" and found[2].text is None
    assert found[4].collapsed_text == "é y"
    digests = sorted(run_digests(periodic_runs(docs)).collect(), key=lambda r: r.doc_id)
    assert len(digests) == 5 and digests[0] == digests[1]
    assert tuple(digests[0])[:6] == (1, 1, 0, 15, 3, 5000)
    assert digests[0].runs_sha256 == sha256(b"0,15,3\n").hexdigest()
    assert digests[0].collapsed_sha256 == sha256(b"a b c end").hexdigest()
    empty = sha256(b"").hexdigest()
    assert tuple(digests[2]) == (2, 0, None, None, None, None, empty, empty)
    assert tuple(digests[4])[:6] == (4, 2, 0, 12, 1, 12000)  # of equally long runs the first
    assert periodic_runs(docs.limit(0)).count() == 0
