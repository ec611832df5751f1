"""Byte-pair encoding against the tokenizers library and a plain merge loop."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.word_pairs import WordCodes, encode_words, merge_pairs


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def merged_plainly(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    symbols = list(symbols)
    while True:
        found = [(ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:], strict=False)) if p in ranks]
        if not found:
            return symbols
        at = min(found)[1]
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]


def test_merges_take_the_leftmost_pair_of_lowest_rank():
    draw = random.Random(5)
    for _ in range(400):
        pieces = ["a", "b", "c", "ab", "aa", "bc", "aab", "ca"]
        pairs = draw.sample([(x, y) for x in pieces for y in pieces], draw.randint(0, 30))
        names = sorted({*pieces, *(x + y for x, y in pairs)})
        number = {n: i for i, n in enumerate(names)}
        ranks = {number[x] << 32 | number[y]: rank for rank, (x, y) in enumerate(pairs)}
        word = draw.choices("abc", k=draw.randint(1, 40))
        found = merge_pairs([number[c] for c in word], ranks, [number[x + y] for x, y in pairs])
        assert [names[i] for i in found] == merged_plainly(word, {p: rank for rank, p in enumerate(pairs)})


#: Made-up texts: every kind of white space, contractions, digits, marks, special tokens and their parts.
ODD_TEXTS = [
    None, "", " \t\n", "Hello  WORLD's end", "it'll we've I'D 'S", "3.14159 ٣٤ Ⅷ ½", "é ́x É ΑΣ İ ǅ ß",
    "<|endoftext|>", "a<|startoftext|>b <|endoftext|><|endoftext|>!", "<|endof text|>", "<|ENDOFTEXT|>", "\x00\x1c\x1f\x85 　|",
    "漢字かな交じり文" * 30, "👩‍👩‍👧 🇯🇵 𝔘", "a" * 5000, "ab'sab't" * 300, "same", "same", "</w> a</w>",
]


def test_ids_and_decoded_text_match_the_library(spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    draw = random.Random(6)
    alphabet = "aAbe'stlvRE 01\t\n.,!<|>éÉ́ 漢ｱ👍"
    texts = [*ODD_TEXTS, *("".join(draw.choices(alphabet, k=draw.randint(1, 80))) for _ in range(500))]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, decoded_text string, token_ids int")
    found = {r["doc_id"]: r for r in encode_words(frame, tokenizer_path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["token_ids"], "<u4").tolist() == ids, text
        assert found[i]["decoded_text"] == library.decode(ids, skip_special_tokens=False)
    assert encode_words(frame.where("false"), tokenizer_path).collect() == []


def test_a_full_table_starts_anew_without_changing_ids(tokenizer_path, monkeypatch):
    monkeypatch.setattr("tillroll.llm.word_pairs._TABLE_ROWS", 3)
    with open(tokenizer_path, encoding="utf-8") as file:
        codes = WordCodes(file.read())
    text = b"one two three one two four five one"
    library = Tokenizer.from_file(tokenizer_path)
    assert np.frombuffer(codes.encode(text), "<u4").tolist() == library.encode(text.decode(), add_special_tokens=False).ids
    assert len(codes) <= 3
