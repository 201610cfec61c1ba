import random
from collections import Counter

import numpy as np
import pytest
import pyarrow as pa
from kiln.llm import mixing, ngrams, quality

SYLLABLES = {"en": ["the", "ing", "on", "er", "sh"], "de": ["ung", "sch", "ein", "keit", "zu"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(n))


def test_ngrams_match_a_plain_count(monkeypatch):
    texts = ["", None, "abc", "héllo wörld  x", "a b", " lead", "z" * 50, "tail ", "x"]
    column = pa.array(["skipped", *texts])[1:]
    for piece in (7, 1 << 20):
        monkeypatch.setattr(ngrams, "PIECE", piece)
        grams = [[t.encode()[i:i + 4] for i in range(len(t.encode()) - 3)] for t in (t or "" for t in texts)]
        bucket = {g: int(ngrams.buckets(np.frombuffer(g, np.uint8), 4, 12)[0]) for gs in grams for g in gs}
        weights = np.random.default_rng(0).random((1 << 12, 2))
        want = [sum((weights[bucket[g]] for g in gs), np.zeros(2)) for gs in grams]
        assert np.allclose(ngrams.sums(column, weights, 4, 12), want)
        chosen = np.array([i % 2 == 0 for i in range(len(texts))])
        count = Counter(bucket[g] for i, gs in enumerate(grams) if chosen[i] for g in gs)
        assert dict(enumerate(ngrams.counts(column, chosen, 4, 12))) == {i: count[i] for i in range(1 << 12)}
        assert list(ngrams.word_counts(column)) == [len((t or "").split()) for t in texts]


def test_quality_keeps_good_documents(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, "en" if i % 3 else "de", rng.randrange(5, 300)), "en" if i % 3 else "de", "x") for i in range(400)]
    rows += [(i, prose(rng, "en", 60).upper().replace(" ", "!! "), "en", "x") for i in range(400, 460)]
    odd = [(500, None, None, "x"), (501, "", "en", "x"), (502, "ab", None, "x"), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, kept string")
    good = spark.createDataFrame([(i,) for i in range(0, 400, 2)], "doc_id long")
    found = quality.QualityFilter(docs, good)
    kept = Counter(r.doc_id for r in found.judge(docs).collect() if r.kept)
    assert sum(i < 400 for i in kept) >= 396 and not any(400 <= i < 460 for i in kept)
    assert sum(kept.values()) == found.k and Counter(r.doc_id for r in found.keep(docs).collect()) == kept
    assert quality.QualityFilter(docs.limit(0), good).judge(docs.limit(0)).count() == 0
    assert quality.QualityFilter(docs, good.limit(0)).judge(docs).where("kept").count() == len(rows) + 4


def test_quality_rejects_texts_with_words_of_bad_ones(spark):
    """Every fifth text holds a few insults, made up for the test; half of the texts are labelled."""
    rng = random.Random(6)
    rows = []
    for i in range(1000):
        words = prose(rng, "en", 150).split()
        for at in rng.sample(range(150), 6 if i % 5 == 0 else 0):
            words[at] = rng.choice(["grumblewit", "mudbrained", "snotfaced"])
        rows.append((i, " ".join(words), "en"))
    docs = spark.createDataFrame([*rows, (2000, None, None)], "doc_id long, text string, lang string")
    good = spark.createDataFrame([(i,) for i in range(500) if i % 5], "doc_id long")
    bad = spark.createDataFrame([(i,) for i in range(0, 500, 5)] + [(None,), (0,)], "doc_id long")
    kept = {r.doc_id for r in quality.QualityFilter(docs, good, bad).keep(docs).collect()}
    assert sum(i in kept for i in range(500, 1000) if i % 5) >= 398 and 2000 in kept
    assert sum(i in kept for i in range(500, 1000, 5)) <= 2
    nobody = quality.QualityFilter(docs, good, bad.limit(0)).judge(docs)
    assert nobody.count() == 1001


def test_bad_evidence_ignores_shared_passages():
    good, bad = np.array([0, 200, 0, 1000]), np.array([50, 60, 3, 100])
    found = quality.bad_evidence(good, bad, 10_000, 1000)
    assert found[0] == np.log(51) and not found[1:].any()
    assert not quality.bad_evidence(good, bad, 0, 1000).any()


def test_kth_largest(spark):
    values = [random.Random(4).gauss(0, 1000) for _ in range(300)] + [5.0] * 50
    table = spark.createDataFrame([(v,) for v in values], "value double")
    for k in (1, 170, 350):
        cut = quality.kth_largest(table, k)
        assert 0 <= sorted(values, reverse=True)[k - 1] - cut < 1e-5


def test_mixture_reaches_targets(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, "en" if i % 4 else "de", rng.randrange(50, 300)), "en" if i % 4 else "de") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "en"), rows[0]], "doc_id long, text string, rate string")
    labelled = spark.createDataFrame([(i, d) for i, _, d in rows if i < 100], "doc_id long, domain string")
    mix = mixing.Mixture(docs, labelled, {"en": 0.3, "de": 0.7})
    out = {r.doc_id: r for r in mix.rates(docs).collect()}
    total = sum(r.tokens for r in mix.rates(docs).collect())
    assert all(r.rate >= 0 for r in out.values()) and out[900].rate == out[901].rate == 1
    assert np.allclose(mix.totals / total, [0.3, 0.7], atol=2e-3)
    german = sum(out[i].tokens * out[i].rate for i, _, d in rows if d == "de")
    assert abs(german / total - 0.7) < 0.05
    assert mixing.Mixture(docs.limit(0), labelled, {"en": 1.0}).rates(docs.limit(0)).count() == 0


def test_mixture_reaches_targets_despite_a_very_long_text(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, "en" if i % 4 else "de", rng.randrange(50, 300)), "en" if i % 4 else "de") for i in range(200)]
    rows.append((200, prose(rng, "en", 300_000), "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mix = mixing.Mixture(docs, docs.select("doc_id", "domain").where("doc_id < 200"), {"en": 0.4, "de": 0.6})
    out = mix.rates(docs).collect()
    assert np.allclose(mix.totals / sum(r.tokens for r in out), [0.4, 0.6], atol=1e-3)


def test_mixture_comes_as_near_as_it_can(spark):
    """One text can only be scaled, so the nearest totals are the targets' projection on its shares."""
    docs = spark.createDataFrame([(0, prose(random.Random(9), "en", 500))], "doc_id long, text string")
    labelled = spark.createDataFrame([(0, "en")], "doc_id long, domain string")
    mix = mixing.Mixture(docs, labelled, {"en": 0.2, "de": 0.8})
    wanted = np.array([100, 400])
    assert abs(mix.totals @ (mix.totals - wanted)) < 1e-2 * (wanted @ wanted)


def test_rates_are_those_of_single_steps(spark):
    """Take the fitted steps one by one with NumPy, and add up what each document gives."""
    rng = random.Random(11)
    rows = [(i, prose(rng, "en" if i % 3 else "de", int(50 * rng.paretovariate(1.2)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([(i, "en" if i % 3 else "de") for i in range(120)], "doc_id long, domain string")
    mix = mixing.Mixture(docs, labelled, {"en": 0.2, "de": 0.8})
    rates = {r.doc_id: r.rate for r in mix.rates(docs).collect()}
    totals = np.zeros(2)
    for doc_id, tokens, share in docs.select("doc_id", mixing.memberships(docs.text, mix.model).alias("m")).select("doc_id", "m.*").collect():
        own, rate = tokens * np.array(share), 1.0
        for step in mix.steps:
            rate = max(0.0, rate - own @ step)
        assert rates[doc_id] == pytest.approx(rate, abs=1e-9)
        totals += rate * own
    assert np.allclose(totals, mix.totals) and np.allclose(totals / sum(len(t.split()) for _, t in rows), [0.2, 0.8], atol=1e-3)
    assert len(mix.steps) <= 10
