"""What each stage of the corpus pipeline keeps. Texts, copies and credentials are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_copies_and_mask_secrets_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(4)
    names = ["river", "stone", "window", "garden", "letter", "music", "winter", "bridge", "market", "candle", "forest", "silver"]
    texts = {i: " ".join(rng.choice(names) for _ in range(120)) for i in range(1, 31)}
    texts[40] = texts[1].upper()
    texts[41] = texts[2] + " and one more line"
    texts[42] = "Mail from the bank. password: Xk29fjw0Qpl3zz81 is all it says about the account."
    texts |= {43: None, 44: "", 45: "12 + 30 = 42"}
    rows = [(i, t, None if i in (3, 43) else "en", "web", None if t is None else len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    kept, expected = {}, set(texts)
    gone = {"language": {43, 44, 45}, "exact duplicates": {1}, "near duplicates": {41}, "secrets": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path, columns = str(tmp_path / name.replace(" ", "-")), docs.columns
        stage(spark, docs, "").write.parquet(path)
        docs = spark.read.parquet(path)
        kept, expected = {r.doc_id: r for r in docs.collect()}, expected - gone[name]
        assert docs.columns == columns and set(kept) == expected, name
    assert "Xk29fjw0Qpl3zz81" not in kept[42].text and kept[42].n_chars == len(kept[42].text)
    assert all(kept[i].text == texts[i] for i in expected - {42})
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == expected
    assert all(sum(p.length for p in pieces if p.doc_id == i) == next(p.doc_tokens for p in pieces if p.doc_id == i) for i in expected)
