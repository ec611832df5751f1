"""Byte-pair encoding of whole texts, and decoding.

A word starts as single characters.  Over and over, the adjacent pair with the
lowest rank is merged, the leftmost first.  The ranks of all adjacent pairs are
the leaves of a segment tree, whose root names the next merge.  A merge changes
three leaves, so a word of any length takes n log n steps.

Words never reach across white space, so a distinct stretch of text between
white space is encoded once and looked up wherever it comes again.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillroll.llm.words import row_slices, text_buffers

_TABLE_ROWS = 1_200_000  # distinct stretches and words held at once; a fuller table starts anew
_TABLE_BYTES = 16_000_000  # and their length, as a text without white space is one stretch
_SLICE_BYTES = 2_000_000  # text encoded between two results


def merge_pairs(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merges adjacent symbols until no pair has a rank.

    ``ranks`` has the rank of each pair, left * 2**32 + right, and ``merged``
    the symbol that each rank makes."""
    count = len(symbols)
    if count < 2:
        return symbols
    size = 1 << (count - 2).bit_length()
    never = len(merged) * count  # above any leaf
    before, after = list(range(-1, count - 1)), list(range(1, count + 1))
    # A leaf holds the rank of the pair that starts at a symbol, and then its position.
    tree = [never] * (2 * size)
    for at in range(count - 1):
        rank = ranks.get(symbols[at] << 32 | symbols[at + 1])
        if rank is not None:
            tree[size + at] = rank * count + at
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    gone = set()
    while tree[1] < never:
        rank, at = divmod(tree[1], count)
        symbols[at] = merged[rank]
        lost = after[at]
        gone.add(lost)
        following = after[at] = after[lost]
        if following < count:
            before[following] = at
        for place in (lost, at, before[at]):
            if place < 0 or place > count - 2:
                continue
            value = never
            if place != lost and after[place] < count:
                rank = ranks.get(symbols[place] << 32 | symbols[after[place]])
                if rank is not None:
                    value = rank * count + place
            node = place + size
            while node and tree[node] != value:
                tree[node] = value
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
    return [s for at, s in enumerate(symbols) if at not in gone]


class WordCodes(dict):
    """Ids of each distinct stretch of text, made when first asked for.

    Ids are packed as little-endian unsigned 32-bit integers.  ``definition`` is
    the JSON of a tokenizer whose words don't reach across white space."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model, added = settings["model"], settings["added_tokens"]
        self.tokenizer = Tokenizer.from_str(definition)
        if self.tokenizer.decoder is not None or model["type"] != "BPE" or model["continuing_subword_prefix"]:
            raise ValueError("this tokenizer isn't byte-pair encoding with word ends")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("this tokenizer's added tokens depend on the text around them")
        self.word_end = model["end_of_word_suffix"] or ""
        self.ids = ids = model["vocab"] | {t["content"]: t["id"] for t in added}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.names = {i: name for name, i in self.ids.items()}
        self.added = {t["content"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if added else lambda text: [text]
        # Letters, digits and signs of ASCII are only lower-cased before the pattern splits them.
        steps = [n["type"] for n in settings["normalizer"].get("normalizers", ())]
        split, *rest = settings["pre_tokenizer"].get("pretokenizers", [{}])
        if steps != ["NFC", "Replace", "Lowercase"] or split.get("behavior") != "Removed" or [r["type"] for r in rest] != ["ByteLevel"]:
            raise ValueError("this tokenizer normalizes or splits text in another way")
        self.ascii_words = regex.compile(split["pattern"]["Regex"]).findall
        self.words: dict[str, bytes] = {}
        self.size = 0

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            letters = [self.ids[letter] for letter in word[:-1]]
            ids = merge_pairs([*letters, self.ids[word[-1] + self.word_end]], self.ranks, self.merged)
            found = self.words[word] = struct.pack(f"<{len(ids)}I", *ids)
            self.size += len(word)
        return found

    def _stretch(self, text: str) -> Iterator[bytes]:
        for part in self.split_added(text):
            if part in self.added:
                yield struct.pack("<I", self.ids[part])
            elif part.isascii() and part.isprintable():
                yield from map(self._word, self.ascii_words(part.lower()))
            else:
                normal = self.tokenizer.normalizer.normalize_str(part)
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                    yield self._word(word)

    def __missing__(self, stretch: bytes) -> bytes:
        if len(self) + len(self.words) >= _TABLE_ROWS or self.size > _TABLE_BYTES:
            self.clear()
            self.words.clear()
            self.size = 0
        self[stretch] = packed = b"".join(self._stretch(stretch.decode()))
        self.size += len(stretch)
        return packed

    def encode(self, text: bytes) -> bytes:
        """Packed ids of a whole text in UTF-8."""
        return b"".join([self[stretch] for stretch in text.split()])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids, as this kind of tokenizer gives it: tokens with spaces between them."""
        return " ".join(map(self.names.__getitem__, memoryview(packed).cast("I")))


@lru_cache(maxsize=1)
def _codes(definition: str) -> WordCodes:
    """The table of a Python worker, which its tasks share."""
    return WordCodes(definition)


def encode_words(documents: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids`` (packed as little-endian unsigned 32-bit integers, as
    training shards hold them) and ``decoded_text``; all columns and rows stay.

    Null and empty texts give no ids and an empty string.  Columns of these two
    names are replaced.  Names of special tokens within a text become those
    tokens.  ``tokenizer_path`` is a JSON file, read on the driver."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    kept = documents.drop("token_ids", "decoded_text")
    place = kept.columns.index(text)
    names = [*kept.columns, "token_ids", "decoded_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _codes(definition)
        for batch in batches:
            offsets, data = text_buffers(batch.column(place))
            for first, last in row_slices(offsets, _SLICE_BYTES):
                rows = zip(offsets[first:last], offsets[first + 1 : last + 1], strict=True)
                packed = [codes.encode(data[a:b].tobytes()) for a, b in rows]
                decoded = pa.array(map(codes.decode, packed), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, pa.array(packed, pa.binary()), decoded], names)

    schema = T.StructType([*kept.schema.fields]).add("token_ids", "binary").add("decoded_text", "string")
    return kept.mapInArrow(run, schema)
