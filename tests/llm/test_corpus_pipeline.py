"""Stages of the pipeline on small documents made up here."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_copy_of_a_repeated_text_stays_whole(spark):
    text = "First line of a text.\n\nSecond line of it."
    rows = [(k, text) for k in range(20)] + [(k, f"Second line of it.\nOnly in {k}.") for k in range(20, 23)] + [(30, "")]
    docs = spark.createDataFrame([(*row, len(row[1])) for row in rows], "doc_id long, text string, n_chars long")
    cleaned = corpus_pipeline.line_dedup(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in cleaned} == {0: text, **{k: f"Only in {k}." for k in range(20, 23)}, 30: ""}
    assert all(r.n_chars == len(r.text) for r in cleaned)


def made_up_text(seed: int, vocabulary: list[str], n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


def test_stages_on_null_empty_repeated_and_similar_texts(spark):
    text = made_up_text(1, [f"word{k}" for k in range(300)])
    rows = [(1, text), (2, f"{text} end"), (3, "write to user3@mail.example.com soon"), (4, None), (5, ""), (5, ""), (6, text)]
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5] and kept.columns == docs.columns
    masked = corpus_pipeline.personal_data(spark, kept, "")
    found = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    assert found == {1: (text, len(text)), 3: ("write to [EMAIL] soon", 21), 4: (None, None), 5: ("", 0)} and masked.columns == docs.columns
    pieces = corpus_pipeline.packed_sequences(spark, masked, "").collect()
    assert sorted(r.doc_id for r in pieces) == [1, 3, 4, 5] and len({r.sequence_id for r in pieces}) == 1
    assert sum(r.length for r in pieces) == max(r.offset + r.length for r in pieces)
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_duplicates, corpus_pipeline.personal_data, corpus_pipeline.packed_sequences):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_all_stages_keep_good_texts_and_drop_bad_ones(spark, tmp_path):
    good, bad = ([f"{kind}{k}" for k in range(300)] for kind in ("garden", "junk"))
    rows = [(k, made_up_text(k, bad if k % 3 == 0 else good)) for k in range(150)] + [(900, "too short"), (901, None)]
    docs = spark.createDataFrame([(*row, "en", "made up", len(row[1] or "")) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k % 3 != 0), 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {k for k in range(150) if k % 3}
