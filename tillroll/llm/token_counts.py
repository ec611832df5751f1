"""Exact token counts of texts of any length, from overlapping windows.

A long text is encoded window by window, each starting inside the one before.
A window starts in the middle of a word or sentence, so its first tokens may
be wrong.  The two encodings are spliced at a position of the overlap where
both have a token boundary and where no piece of the vocabulary can cross: a
space after another character.  Tokens on either side of it don't depend on
each other, so the spliced tokens are those of the whole text.  An overlap
without such a position is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import MARKER, ChunkTable, text_slices


class WindowCounter:
    """Counts a text's tokens while encoding at most a window at once."""

    def __init__(self, model: bytes, window: int = 16_384, overlap: int = 256):
        self.table, self.window, self.overlap = ChunkTable(model, decoding=False), window, overlap
        pieces = self.table.model
        # Bytes of text that each piece covers; a marker covers a space.
        self.covers = np.array(
            [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace(MARKER, " ").encode()) for i in range(len(pieces))]
        )

    def _ends(self, text: str, start: int) -> np.ndarray:
        """Byte positions in the whole text at which the tokens of ``text`` end."""
        ids, _, _ = self.table.look_up([text])
        return start - 1 + np.cumsum(self.covers[ids])  # the first marker stands for no byte

    def count_long(self, text: str) -> int:
        data = text.replace(MARKER, " ").encode()

        def cut(at: int) -> int:
            """The nearest start of a character at or before a position."""
            while at < len(data) and data[at] & 0xC0 == 0x80:
                at -= 1
            return min(at, len(data))

        # A first marker that stands alone ends at 0, so counting starts before it.
        total, done, low, overlap = 0, -1, 0, self.overlap
        high = cut(self.window)
        ends = self._ends(data[:high].decode(), 0)
        while high < len(data):
            start = max(cut(high - overlap), low)
            stop = cut(start + max(self.window, 2 * overlap))
            following = self._ends(data[start:stop].decode(), start)
            common = np.intersect1d(ends[ends < high], following)
            common = [int(p) for p in common if p > max(start, done) and data[p] == 0x20 and data[p - 1] != 0x20]
            if common:
                total += int(np.count_nonzero((ends > done) & (ends <= common[-1])))
                done, low, high, ends, overlap = common[-1], start, stop, following, self.overlap
            elif start > low:
                overlap *= 2
            else:  # the overlap is the whole window: go on with a longer one
                high = cut(high + self.window + overlap)
                ends = self._ends(data[low:high].decode(), low)
                overlap = self.overlap
        return total + int(np.count_nonzero(ends > done))

    def counts(self, texts: list[str]) -> np.ndarray:
        short = [t if len(t) <= self.window else "" for t in texts]
        _, offsets, _ = self.table.look_up(short)
        counts = np.diff(offsets)
        for i, text in enumerate(texts):
            if len(text) > self.window:
                counts[i] = self.count_long(text)
        return counts


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` per row.

    Null and empty texts have no bytes and no tokens.  Repeated rows are
    counted each.  ``model_path`` is a SentencePiece model, read on the driver."""
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WindowCounter(model)
        for batch in batches:
            for first, texts in text_slices(batch.column(2)):
                part = batch.slice(first, len(texts))
                counts = pa.array(counter.counts(texts), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
