"""SentencePiece encoding and decoding through a table of distinct chunks.

A chunk is a word with the white-space markers before it.  When no piece of
the vocabulary holds a marker after another character, pieces never cross from
one chunk into the next.  Each distinct chunk is therefore segmented once, and
its ids are joined back wherever the chunk stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MARKER = "▁"
_CHUNKS = re.compile(" *[^ ]+| +")
_TABLE_ROWS = 250_000  # distinct chunks held at once; a fuller table starts anew
_TABLE_CHARS = 4_000_000  # and their characters, as a text without spaces is one chunk
_SLICE_CHARS = 1_000_000  # text encoded at once


def _extended(values: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``values`` with ``more`` after the first ``used``; the space doubles when it runs out."""
    if used + len(more) > len(values):
        values = np.concatenate([values[:used], np.zeros(used + 2 * len(more), dtype=values.dtype)])
    values[used : used + len(more)] = more
    return values


class ChunkTable:
    """Distinct chunks seen so far, with their ids and decoded text."""

    def __init__(self, model: bytes, decoding: bool = True):
        self.decoding = decoding
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        if any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces):
            raise ValueError("this vocabulary has pieces that cross white space")
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.chars = 0
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)
        self.decoded: list[str] = []

    def _add(self, chunks: list[str]) -> None:
        # The encoder puts one marker before any text, which stands for the
        # chunk's first space.  A lone space is therefore "", which it would skip.
        lone = [self.model.piece_to_id(MARKER)]
        ids = [x if c else lone for c, x in zip(chunks, self.model.encode(chunks, num_threads=1), strict=True)]
        self.chars += sum(map(len, chunks))
        self.rows.update(zip(chunks, range(len(self.rows), len(self.rows) + len(chunks)), strict=True))
        if self.decoding:  # most chunks decode to themselves and share one string
            self.decoded += [c if c == d else d for c, d in zip(chunks, self.model.decode(ids, num_threads=1), strict=True)]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter((i for x in ids for i in x), dtype=np.int32, count=int(lengths.sum()))
        used, size = len(self.rows) - len(chunks), int(self.starts[len(self.rows) - len(chunks)])
        self.starts = _extended(self.starts, used + 1, size + np.cumsum(lengths))
        self.ids = _extended(self.ids, size, flat)

    @staticmethod
    def chunks(text: str) -> list[str]:
        """Chunks without the one space that the encoder supplies itself."""
        text = text.replace(MARKER, " ")
        parts = text.split(" ")
        if "" not in parts or not text:
            return parts if text else []
        first, *rest = _CHUNKS.findall(text)
        return [first, *(c[1:] for c in rest)]

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Ids of all texts, the offsets of each text in them, and the texts' chunks."""
        if len(self.rows) > _TABLE_ROWS or self.chars > _TABLE_CHARS:
            self._clear()
        chunked = [self.chunks(t) for t in texts]
        new = {c for chunks in chunked for c in chunks} - self.rows.keys()
        if new:
            self._add(sorted(new))
        rows = np.fromiter((self.rows[c] for chunks in chunked for c in chunks), dtype=np.int64)
        lengths = self.starts[rows + 1] - self.starts[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[rows] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum([len(c) for c in chunked])]).astype(np.int64)], chunked

    def decode(self, chunks: list[str]) -> str:
        return " ".join([self.decoded[self.rows[c]] for c in chunks])


def text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts of a column in slices of bounded size, each with its first row."""
    texts, size, first = [], 0, 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if texts and size + len(text) > _SLICE_CHARS:
            yield first, texts
            texts, size, first = [], 0, i
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts


def encode_and_decode(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Adds ``piece_ids`` (ids of the whole text and an end id) and
    ``decoded_text`` (what those ids decode to); all columns stay.

    Null and empty texts give the end id alone and an empty string.  Columns
    of these two names are replaced.  ``model_path`` is read on the driver."""
    model = Path(model_path).read_bytes()
    kept = documents.drop("piece_ids", "decoded_text")
    place = kept.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        end = table.model.eos_id()
        for batch in batches:
            for first, texts in text_slices(batch.column(place)):
                ids, offsets, chunked = table.look_up(texts)
                ids = np.insert(ids, offsets[1:], end)
                offsets = offsets + np.arange(len(offsets))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                decoded = pa.array([table.decode(c) for c in chunked], pa.string())
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, decoded], names)

    names = [*kept.columns, "piece_ids", "decoded_text"]
    schema = T.StructType([*kept.schema.fields]).add("piece_ids", T.ArrayType(T.IntegerType())).add("decoded_text", "string")
    return kept.mapInArrow(run, schema)
