"""The backoff automaton against a plain interpolated model."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm.ngram_model import Bundle, score_texts

ROWS = "doc_id long, text string, trained string, bundle int, level int"


def plain_scores(texts: dict[int, str | None], trained: set[int], order: int, prior: float):
    tokens = {i: [*(t or "").lower().encode().split(), None] for i, t in texts.items()}
    counts = Counter(
        tuple(tokens[i][k - n + 1 : k + 1]) for i in trained for k in range(len(tokens[i])) for n in range(1, order + 1) if k >= n - 1
    )
    total = sum(c for g, c in counts.items() if len(g) == 1)
    vocabulary = sum(len(g) == 1 for g in counts)

    def probability(context: tuple, word) -> float:
        if not context:
            return (counts[(word,)] + 1) / (total + vocabulary + 1)
        lower = probability(context[1:], word)
        seen = counts[context]
        return (counts[(*context, word)] + prior * lower) / (seen + prior) if seen else lower

    for i, words in tokens.items():
        base = sum(math.log10(probability((), w)) for w in words)
        score = sum(math.log10(probability(tuple(words[max(0, k - order + 1) : k]), w)) for k, w in enumerate(words))
        yield i, (len(words), sum(counts[(w,)] > 0 for w in words), total, base, score)


@pytest.mark.parametrize(("order", "size"), [(1, 10**6), (3, 900), (4, 400), (3, 100)])
def test_scores_match_a_plain_model_over_any_number_of_bundles(spark, monkeypatch, order, size):
    monkeypatch.setattr("tillroll.llm.ngram_model.BUNDLE_BYTES", size)  # many bundles, of one partition each
    draw = random.Random(order * size)
    texts = {i: " ".join(draw.choices(["a", "B", "b", "the", "é", "x\ty", str(i)], k=draw.randint(0, 40))) for i in range(80)}
    texts |= {100: None, 101: "", 102: " \n ", 103: "a b the " * 300, 104: "same text", 105: "same text", 106: "never seen\x00"}
    trained = {i for i in texts if i % 7 != 2 and i != 106}
    frame = spark.createDataFrame([(i, t, "clash", 1, 1) for i, t in texts.items()], ROWS).repartition(13, "doc_id")
    found = {r["doc_id"]: tuple(r)[2:] for r in score_texts(frame, F.col("doc_id").isin(*trained), order, 2.0).collect()}
    expected = dict(plain_scores(texts, trained, order, 2.0))
    assert found.keys() == expected.keys()
    for i in expected:
        assert found[i] == pytest.approx(expected[i]), texts[i]


def test_lookups_do_not_depend_on_the_order_of_texts(monkeypatch):
    monkeypatch.setattr("tillroll.llm.ngram_model._GRAM_BITS", 8)  # so that many n-grams share a key
    draw = random.Random(1)
    texts = [" ".join(draw.choices("abcdefghij", k=30)) for _ in range(50)]
    bundles = [Bundle(pa.table({"text": t, "trained": [True] * len(t)}), 0) for t in (texts, texts[::-1])]
    for _ in range(3):
        first, second = (b.grams() for b in bundles)
        assert np.array_equal(first.keys, second.keys)
        answers = np.random.default_rng(2).integers(0, 9, len(first.keys))
        for bundle, grams in zip(bundles, (first, second), strict=True):
            bundle.learn(grams, answers)


def test_no_rows_and_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b", "", 0, 0)], ROWS)
    assert score_texts(frame.where("false"), F.lit(True)).collect() == []
    (row,) = score_texts(frame, F.lit(None).cast("boolean")).collect()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (3, 0, 0, 0.0, 0.0)
