import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_dir):
    rng = random.Random(10)
    syllables = "the ing on er sh at ble nd ea ou re st en".split()

    def prose(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 5))) for _ in range(n))

    clean = {i: prose(rng.randrange(60, 200)) for i in range(150)}
    passage, exam = prose(70), prose(30)
    texts = clean | {i: prose(80).upper().replace(" ", "!! ") for i in range(200, 215)}  # shouting
    texts |= {300: clean[3], 301: clean[4] + " x", 310: prose(100) + " " + exam}
    texts |= {i: prose(90) + "\n" + passage + "\n" + prose(90) for i in (320, 321)}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()] + [(400, None, None, None, None), (401, "", "en", "web", 0)]
    # A row that occurs twice, and an id shared by a copy and a text of its own.
    alone = prose(120)
    rows += [(5, clean[5], "en", "web", len(clean[5])), (330, clean[6], "en", "web", len(clean[6])), (330, alone, "en", "web", len(alone))]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema).selectExpr("*", "'mine' AS tokens", "lang AS n_bytes", "'own' AS kept_text")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 150, 2)] + [(i, 0, 0) for i in range(200, 215, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")

    out = corpus_pipeline.run(spark, tmp_dir)
    found = out.collect()
    got = {r.doc_id: r for r in found}
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_bytes", "kept_text", "tokens", "rate"]
    assert {(r.n_bytes, r.kept_text) for r in found} == {("en", "own"), (None, "own")}
    assert set(clean) <= set(got) and not set(range(200, 215)) & set(got)
    assert 300 not in got and 310 not in got
    assert all(passage not in got[i].text and got[i].n_chars == len(got[i].text) for i in (320, 321))
    assert all(got[i].text == clean[i] for i in clean if i != 4)
    assert got[400].text is None and got[400].rate == 1
    assert [r.text for r in found if r.doc_id == 5] == [clean[5]]
    assert [r.text for r in found if r.doc_id == 330] == [alone]


def test_empty_table(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
