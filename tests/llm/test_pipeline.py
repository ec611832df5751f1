"""Stages from raw documents to token ids, on small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import DOCS, made_up_text
from tillroll import session


def ids(df) -> list:
    return sorted((r["doc_id"] for r in df.collect()), key=lambda x: (x is None, x or 0))


def documents(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, "a", len(t or "")) for i, t in rows], DOCS)


def test_texts_without_letters_go(spark):
    rows = [(1, "some words"), (2, None), (3, ""), (4, "12 %"), (5, "some words")]
    for lang in ("en", None):  # with and without labels to learn from
        docs = documents(spark, rows, lang)
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert kept.columns == docs.columns
        assert ids(kept) == [1, 5]


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "x"), (2, "x"), (2, "x"), (2, "y"), (3, None), (4, ""), (None, "z"), (None, "z"), (5, "w")]
    docs = documents(spark, rows)
    kept = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "", r["doc_id"]) for r in kept.where("doc_id IS NOT NULL").collect()) == [
        ("", 4), ("w", 5), ("x", 2), ("y", 2)
    ]
    assert kept.where("doc_id IS NULL").count() == 1
    assert ids(corpus_pipeline.drop_exact_duplicates(spark, docs.where("doc_id = 5 OR text = 'y'"), "")) == [2, 5]


def test_one_document_of_similar_texts_stays(spark):
    long, other = made_up_text(1, 100), made_up_text(2, 100)
    rows = [(1, long), (2, long + " end"), (2, other), (3, other + " end"), (None, long + " last"), (7, None), (8, "few words")]
    docs = documents(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    starts = [(r["text"] or "")[:20] for r in kept.collect()]
    assert sorted(starts) == sorted([long[:20], other[:20], "", "few words"])
    alone = docs.where("doc_id IN (1, 3, 8)")
    assert ids(corpus_pipeline.drop_near_duplicates(spark, alone, "")) == [1, 3, 8]


def test_similar_texts_leave_only_the_decisions_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: str(tmp_path))
    text = made_up_text(3, 100)
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [(1, text), (2, text + " end"), (3, "few words")]), "")
    left = {path.parent.name for path in tmp_path.glob("tillroll/*/*")}
    assert left == {"shared_ids", "dropped_documents"}
    assert ids(kept) == [1, 3]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], DOCS), "").count() == 0


def test_all_stages_together(spark, tmp_path):
    texts = [made_up_text(i, 60) for i in range(30)]
    rows = [(i, t) for i, t in enumerate([*texts, *texts[:5], *(t + " end" for t in texts[5:9]), None, "", "1 2 3"])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    # One source alone has its whole weight already, so each document stays about once.
    assert {"doc_id", "text", "piece_ids", "decoded_text"} <= set(found.columns)
    assert found.where(F.col("decoded_text") != F.col("text")).count() == 0
    kept = {r["text"][:40] for r in found.collect()}
    assert kept <= {t[:40] for t in texts}
