"""Corpus operators on small rows made up for the tests, odd ones included,
against straightforward Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tillroll.llm.exact_duplicates import CountingQuotientFilter, exact_duplicates, repeated_fingerprints
from tillroll.llm.language import fit_language_model, predict_language
from tillroll.llm.mixing import mix_sources, poisson_steps
from tillroll.llm.near_duplicates import BLOCK, _in_blocks, near_duplicates, overlap, shingle_sets, sketch
from tillroll.llm.near_vectors import near_duplicate_vectors
from tillroll.llm.ngram_model import score_texts
from tillroll.llm.personal_data import find_personal_data
from tillroll.llm.pieces import encode_and_decode
from tillroll.llm.quoted_chat import link_quotes
from tillroll.llm.token_counts import WindowCounter, count_tokens
from tillroll.llm.words import word_hashes
from tillroll.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def made_up_text(seed: int, words: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeghilnorstu", k=draw.randint(2, 8))) for _ in range(words))


#: Made-up texts: null, empty, white space, markers, control and wide characters, repeats.
ODD_TEXTS = [None, "", " ", "  a  b ", "x", "▁a▁ b", "a\x00b\x85c", "é漢　字𝔘 <s></s>", "A\tb\nC", "a" * 3000, "same text", "same text"]


def frame(spark, texts, **more):
    rows = [(i, t, more.get("lang"), more.get("source"), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def results(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_words_are_split_and_lowered_like_bytes():
    texts = ["The cat  THE\tcat\x85 É é", None, "", "cat", "\x0b\x0c"]
    hashes, offsets = word_hashes(pa.array(texts))
    names = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        assert offsets[i + 1] - offsets[i] == len(words)
        for word, value in zip(words, hashes[offsets[i] : offsets[i + 1]], strict=True):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


@pytest.mark.parametrize("bits, values, rows", [(8, 256, 400), (12, 50, 3000), (20, 1 << 20, 5000), (40, 1 << 40, 2000), (3, 8, 5000), (9, 1, 1)])
def test_quotient_filters_merge_without_loss(bits, values, rows):
    draw = np.random.default_rng(3)
    parts = [(draw.integers(0, values, rows // k) // k).astype(np.uint64) for k in (1, 1, 2, 3) if rows // k]
    filters = [CountingQuotientFilter.build(p, bits) for p in parts]
    for one, part in zip(filters, parts, strict=True):
        assert dict(zip(*(x.tolist() for x in one.entries()), strict=True)) == Counter(part.tolist())
    merged = CountingQuotientFilter.merge([CountingQuotientFilter.from_bytes(bits, *f.to_bytes()) for f in filters])
    found, counts = merged.entries()
    assert found.tolist() == sorted(found.tolist())
    assert dict(zip(found.tolist(), counts.tolist(), strict=True)) == Counter(np.concatenate(parts).tolist())


def test_quotient_filters_are_smaller_than_fingerprints():
    for size in (60_000, 90_000, 117_000, 118_000):  # from full tables to half empty ones
        values = np.random.default_rng(4).integers(0, 1 << 34, size).astype(np.uint64)
        assert sum(map(len, CountingQuotientFilter.build(values, 34).to_bytes()[1:])) < values.nbytes


def test_repeated_fingerprints_over_many_ranges(spark):
    values = np.random.default_rng(5).integers(0, 1 << 13, 6000).tolist()
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = sorted(r[0] for r in repeated_fingerprints(df, 13, range_size=500).collect())
    assert found == sorted(v for v, n in Counter(values).items() if n > 1)


def test_exact_duplicates(spark):
    found = results(exact_duplicates(frame(spark, ODD_TEXTS)), "keep_id", "group_size", "kept", "text_sha256")
    texts = [t or "" for t in ODD_TEXTS]
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if other == text]
        assert found[i] == (max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())


def test_pieces_match_the_library(spark, model, model_path):
    texts = [*ODD_TEXTS, *(made_up_text(i) for i in range(20))]
    found = results(encode_and_decode(frame(spark, texts), model_path), "piece_ids", "decoded_text")
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert found[i] == (ids + [model.eos_id()], model.decode(ids))


def test_token_counts_match_the_library(spark, model, model_path):
    found = results(count_tokens(frame(spark, ODD_TEXTS), model_path, limit=5), "n_bytes", "n_tokens", "over_limit")
    for i, text in enumerate(ODD_TEXTS):
        n = len(model.encode(text or ""))
        assert found[i] == (len((text or "").encode()), n, n > 5)


def test_long_texts_that_begin_with_a_lone_marker(model, model_path):
    with open(model_path, "rb") as file:
        counter = WindowCounter(file.read())
    texts = [first + made_up_text(3, 4000) for first in ("\n", "\t", "7", "漢", "👍", " ", "  ", "▁", "a", "é", "\x00", "")]
    assert min(map(len, texts)) > counter.window
    assert [int(n) for n in counter.counts(texts)] == [len(model.encode(t)) for t in texts]


@pytest.mark.parametrize("window", [12, 40, 300])
def test_windows_splice_to_the_whole_text(model, model_path, window):
    with open(model_path, "rb") as file:
        counter = WindowCounter(file.read(), window=window, overlap=4)
    texts = [made_up_text(i, 60) for i in range(8)]
    texts += ["é漢字 " * 50, "x" * 500, " " * 200, "a  b   c" * 40, "no-space-" * 30 + " end", "\n".join(texts)]
    draw = random.Random(window)
    texts += ["".join(draw.choices("ab é漢\n1 ", k=draw.randint(1, 400))) for _ in range(200)]
    assert [int(n) for n in counter.counts(texts)] == [len(model.encode(t)) for t in texts]


def test_scores_match_a_plain_model(spark):
    texts = [None, "", "a b a c", "A b", "b a", "a b zzz"]
    trained = [0, 1, 2, 3]
    found = results(
        score_texts(frame(spark, texts), F.col("doc_id").isin(trained), order=2, prior=5.0),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )
    tokens = [(t or "").lower().split() + ["</end>"] for t in texts]
    one = Counter(w for i in trained for w in tokens[i])
    two = Counter(p for i in trained for p in zip(tokens[i], tokens[i][1:], strict=False))
    total = sum(one.values())
    for i, words in enumerate(tokens):
        base = [(one[w] + 1) / (total + len(one) + 1) for w in words]
        full = [
            base[k] if k == 0 or not one[words[k - 1]] else (two[words[k - 1], w] + 5 * base[k]) / (one[words[k - 1]] + 5)
            for k, w in enumerate(words)
        ]
        expected = (len(words), sum(w in one for w in words), total, sum(map(math.log10, base)), sum(map(math.log10, full)))
        assert found[i] == pytest.approx(expected)


def near_copies() -> list[str | None]:
    texts = [None, "", "one two", "One  TWO", "one two three"]
    for seed in range(12):
        words = made_up_text(seed, 120).split()
        for edits in (0, 0, 1, 2, 4, 9):
            copy, draw = list(words), random.Random(seed * 10 + edits)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    common = made_up_text(99, 30)
    return texts + [f"{common} {made_up_text(200 + i, 40)}" for i in range(40)]


def test_near_duplicates_match_all_pairs(spark):
    texts = near_copies()
    sets = shingle_sets(pa.array(texts))
    root = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if overlap(x, sets[j], 75):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = results(near_duplicates(frame(spark, texts)), "n_shingles", "component_id", "kept")
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_sketches_agree_as_often_as_sets_overlap():
    draw = np.random.default_rng(5)
    for size in (1, 30, 3000):
        a = draw.integers(0, 2**63, 8 * size, dtype=np.uint64)
        one, two = sketch([a[: 7 * size], a[size:]])  # 6 of 8 elements are shared
        assert abs((one == two).mean() - 0.75) < 0.15


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(30, 8))
    rows = [(base[i % 30] + draw.normal(size=8) * 0.15).astype(np.float32).tolist() for i in range(150)]
    rows += [rows[0], rows[0], [2 * x for x in rows[1]]]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    root = np.arange(len(rows))
    for _ in range(len(rows)):
        root = np.minimum(root, np.where(linked, root[None, :], len(rows)).min(axis=1))
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>")
    found = {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(df).collect()}
    expected = {i: (int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(rows))}
    assert found == expected | {len(rows) + i: (0, len(rows) + i, True) for i in range(len(odd))}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_language_of_held_out_texts(spark):
    # Made-up languages: each has words of its own letters.
    letters = {"en": "abcde", "de": "abcfg", "fr": "hijkl", "es": "hijmn"}
    rows = []
    for i in range(400):
        lang = list(letters)[i % 4]
        draw = random.Random(i)
        rows.append((i, " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(30)), lang, None, 0))
    df = spark.createDataFrame(rows, DOCS)
    model = fit_language_model(df.where("doc_id < 300"))
    found = results(predict_language(df.where("doc_id >= 300"), model), "lang_pred", "score")
    assert sum(found[i][0] == rows[i][2] for i in found) >= 95
    assert all(0 <= score <= 1 for _, score in found.values())
    odd = results(predict_language(frame(spark, [None, "", "12 34!"]), model), "lang_pred", "score")
    assert set(odd.values()) == {("und", 0.0)}


def test_mix_reaches_target_shares(spark):
    rows = [(i, f"{i:020d}", "en", "big" if i % 10 else ("small" if i % 20 else None), 20) for i in range(20000)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), {"big": 0.5, "absent": 0.3}, rest=0.5)
    shares = dict(mixed.groupBy("source").count().collect())
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert shares["big"] == pytest.approx(10000, rel=0.05)
    assert shares["small"] == pytest.approx(5000, rel=0.1) and shares[None] == pytest.approx(5000, rel=0.1)


def test_poisson_probabilities_are_whole():
    for rate in (0.0, 0.3, 7.0, 5000.0):
        first, steps = poisson_steps(rate)
        assert steps[-1] == pytest.approx(1.0, abs=1e-9)
        mean = sum((first + k) * (b - a) for k, (a, b) in enumerate(zip([0.0, *steps], steps, strict=False)))
        assert mean == pytest.approx(rate, abs=1e-6)


def test_personal_data_formats_and_contexts(spark):
    # All identifiers are made up.
    numbers = [f"+1 (555) 010-{i:04d}" for i in range(20)]
    texts = [f"note hotline: {n} thanks" for n in numbers]
    texts += ["note hotline: 0555/0109 thanks", "see 4111 1111 1111 1111, 10.0.0.255 or 10.0.0.256", "é𝔘 a.b@c.example_d@e.example", None]
    texts += ["1" * 5000, "a" * 5000 + "@", "1 " * 3000]
    found = results(find_personal_data(frame(spark, texts)), "format_spans", "context_spans")
    plain = [[(s["kind"], s["value"]) for s in found[i][0]] for i in range(len(texts))]
    assert plain[:20] == [[("phone", n)] for n in numbers]
    assert plain[21] == [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert plain[22] == [("email", "a.b@c.example"), ("email", "_d@e.example")]
    assert plain[23:] == [[], [], [], []]
    assert [(s["start"], s["end"]) for s in found[22][0]] == [m.span() for m in re.finditer(r"[\w.]+?@\w\.example", texts[22])]
    assert [(s["kind"], s["value"]) for s in found[20][1]] == [("phone", "0555/0109")]
    assert all(not found[i][1] for i in range(len(texts)) if i != 20)


def test_quotes_lead_back_to_their_messages(spark):
    # Made-up chat turns.
    rows = [
        ("m1", "user", "How do I\nsort a list?"),
        ("m2", "assistant", "> How do I\n> sort  a LIST?\n\nUse sorted."),
        ("m3", "user", ">> How do I\n>> sort a list?\n> Use sorted.\nThanks!"),
        ("m4", "user", "> never written\nWhat?"),
        ("m5", "user", None),
        ("m6", None, "> Use sorted."),
        (None, "user", "> Thanks!\nlost"),
    ]
    found = {r["message_id"]: r for r in link_quotes(spark.createDataFrame(rows, "message_id string, role string, text string")).collect()}
    turns = {k: [(t["message_id"], t["role"], t["text"]) for t in r["turns"]] for k, r in found.items()}
    assert turns == {
        "m3": [("m1", "user", "How do I\nsort a list?"), ("m2", "assistant", "Use sorted."), ("m3", "user", "Thanks!")],
        "m4": [(None, None, "never written"), ("m4", "user", "What?")],
    }
    assert (found["m3"]["n_unmatched"], found["m4"]["n_unmatched"]) == (0, 1)


def test_repeated_texts_leave_contexts_trusted(spark):
    # All identifiers are made up.
    texts = [f"note hotline: +1 (555) 010-{i:04d} thanks" for i in range(20)] + ["note hotline: 0555/0109 thanks"]
    found = results(find_personal_data(frame(spark, texts * 3)), "context_spans")
    assert {i: [(s["kind"], s["value"]) for s in spans] for i, (spans,) in found.items() if spans} == {
        i: [("phone", "0555/0109")] for i in (20, 41, 62)
    }


def test_unknown_identifiers_run_over_spaces(spark):
    # All identifiers are made up.
    texts = [f"note hotline: +1 (555) 010-{i:04d} thanks" for i in range(20)]
    texts += ["hotline: 0555 0109 22 thanks", "hotline: 030 1234567.", "hotline: AB-5550 10.0.0.1", "hotline: 5550109 3rd floor"]
    found = results(find_personal_data(frame(spark, texts)), "context_spans")
    values = [[s["value"] for s in found[i][0]] for i in range(20, 24)]
    assert values == [["0555 0109 22"], ["030 1234567"], ["AB-5550"], ["5550109"]]


def test_words_on_both_sides_give_identifiers_away(spark):
    # All identifiers are made up.
    numbers = [f"+1 (555) 010-{i:04d}" for i in range(20)]
    texts = [f"call {n} today" for n in numbers] + [f"{n} (mobile)" for n in numbers]
    texts += ["call me", "no today"] * 20  # neither word alone is trusted
    texts += ["call 0555/0109 today", "call 0555/0110 then", "0555/0111 (mobile)", "call 030 1234567 today"]
    found = results(find_personal_data(frame(spark, texts)), "context_spans")
    assert {i: [s["value"] for s in spans] for i, (spans,) in found.items() if spans} == {
        80: ["0555/0109"], 82: ["0555/0111"], 83: ["030 1234567"]
    }


def test_texts_with_very_many_identifiers(spark):
    # All identifiers are made up.
    count = 10_000
    text = " ".join(f"u{i}@a.example id{i:06d}" for i in range(count))
    row = find_personal_data(frame(spark, [text])).select("format_spans.start", "format_spans.end").collect()[0]
    assert list(zip(row["start"], row["end"], strict=True)) == [m.span() for m in re.finditer(r"u\d+@a\.example", text)]


def linked(spark, rows):
    """Per last message: ids of the turns (their text if nobody wrote them)."""
    messages = spark.createDataFrame(rows, "message_id string, role string, text string")
    return {r["message_id"]: [t["message_id"] or t["text"] for t in r["turns"]] for r in link_quotes(messages).collect()}


def quoting(name, turns, depth):
    """Messages of a conversation in which each quotes up to ``depth`` turns before it."""
    quotes = [[">" * k + " " + turns[i - k] for k in range(min(i, depth), 0, -1)] for i in range(len(turns))]
    return [(f"{name}{i:02d}", "user", "\n".join([*quotes[i], turns[i]])) for i in range(len(turns))]


@pytest.mark.parametrize("depth", [1, 3])
def test_conversations_longer_than_their_quotes_are_whole(spark, depth):
    # Made-up chat turns.
    rows = quoting("a", [f"turn {i}" for i in range(12)], depth)
    assert linked(spark, rows) == {"a11": [r[0] for r in rows]}


def test_equal_texts_are_told_apart_by_what_they_answer(spark):
    # Made-up chat turns.
    ended = quoting("a", ["Hi", "Where is it?", "On the shelf.", "Thanks!"], 3)
    going_on = quoting("b", ["Hi", "When is it?", "At noon.", "Thanks!", "Bye"], 3)
    short = quoting("c", ["Hi"], 3)
    own = [("d", "user", "> Again\nAgain")]
    circle = [("e", "user", "> pong\nping"), ("f", "user", "> ping\npong")]
    assert linked(spark, ended + going_on + short + own + circle) == {
        "a03": [r[0] for r in ended],
        "b04": [r[0] for r in going_on],
        "c00": ["c00"],
        "d": ["Again", "d"],
        "f": ["pong", "e", "f"],
    }


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        near_duplicates,
        find_personal_data,
        lambda df: mix_sources(df, {"a": 1.0}),
        lambda df: score_texts(df, F.lit(True)),
        lambda df: predict_language(df, fit_language_model(df)),
    ],
)
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0


def test_large_bands_send_each_text_about_once(spark):
    band = spark.range(20_000).select(
        F.lit(1).alias("band"), F.col("id").alias("doc_id"), (F.col("id") == 7).alias("stray"),
        F.lit(20_000).alias("texts"), F.lit(1).alias("strays"),
    )
    assert 20_000 < _in_blocks(band).count() <= 20_000 + 20_000 / BLOCK + 1


def test_languages_share_a_bounded_sample(spark):
    # Made-up languages: each is one word.
    rows = [(i, f"word{i % 50:02d} " * 5, f"l{i % 50:02d}", None, 0) for i in range(1000)]
    df = spark.createDataFrame(rows, DOCS)
    model = fit_language_model(df, per_language=1000, most=500)
    assert 40 <= len(model.languages) <= 50
