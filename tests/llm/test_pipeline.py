"""The corpus pipeline on a small table made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("aeiounrst", k=rng.randint(1, 6))) for _ in range(n))
    passage = prose(60)
    texts = [prose(120) for _ in range(20)]
    texts += [texts[0], texts[1] + " end", prose(50) + " " + passage, prose(50) + " " + passage, "123 456", None, ""]
    rows = [(i, t, None if i == 3 else "xx", "web", len(t or ""), "more") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, extra string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    documents = df
    kept = []
    for _, apply in corpus_pipeline.STAGES[:-1]:
        documents = apply(spark, documents, str(tmp_path))
        assert documents.columns == df.columns
        kept.append({r.doc_id: r.text for r in documents.select("doc_id", "text").collect()})
    assert set(kept[0]) == set(range(24))
    assert set(kept[1]) == set(range(20)) | {22, 23}
    assert passage in kept[2][22] and passage not in kept[2][23] and kept[2][5] == texts[5]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept[2])


def test_documents_with_null_and_repeated_ids_stay(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("aeiounrst", k=rng.randint(1, 6))) for _ in range(120))
    texts = [prose() for _ in range(8)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[4]), (6, texts[4]), (None, texts[5]), (9, texts[5])]
    df = spark.createDataFrame([(i, t, "xx", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents = corpus_pipeline.drop_near_duplicates(spark, df, str(tmp_path))
    want = sorted([(0, texts[0]), (0, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[4]), (9, texts[5])])
    assert sorted((r.doc_id or 0, r.text) for r in documents.collect()) == want
    documents = corpus_pipeline.remove_repeated_passages(spark, documents, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in documents.collect()) == want
