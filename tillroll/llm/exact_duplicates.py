"""Exact duplicate texts, found with counting quotient filters.

Each partition packs short fingerprints of its texts into counting quotient
filters, one per range of fingerprints.  Filters of one range merge without
loss by walking their sorted remainders.  A fingerprint counted once belongs to
a unique text; only texts whose fingerprint is counted more often are compared
byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

#: Fingerprints that one merge holds, about, and the most that a filter is built from at once.
RANGE_SIZE = 1 << 22
#: Bits beyond those that number the texts: one unique text in 256 shares its fingerprint.
SPARE_BITS = 8

_OCCUPIED, _RUN_END, _COUNTER = 1, 2, 4


class CountingQuotientFilter:
    """Fingerprints of ``bits`` bits with their counts, in a table of slots.

    A fingerprint's upper bits, its quotient, name the slot where its run
    should begin; the slot stores only the other bits, the remainder.  Runs that
    are in each other's way shift to the right.  Each slot has three flags:
    a run belongs here (occupied), a run ends here, and this slot continues the
    counter of the remainder before it.  Counts of one need no counter."""

    def __init__(self, bits: int, quotient_bits: int, remainders: np.ndarray, flags: np.ndarray):
        self.bits, self.quotient_bits, self.remainders, self.flags = bits, quotient_bits, remainders, flags

    @classmethod
    def build(cls, fingerprints: np.ndarray, bits: int) -> CountingQuotientFilter:
        found, counts = np.unique(fingerprints, return_counts=True)
        return cls._place(found, counts.astype(np.uint64), bits)

    @classmethod
    def _place(cls, found: np.ndarray, counts: np.ndarray, bits: int) -> CountingQuotientFilter:
        """A filter of distinct fingerprints in rising order."""
        quotient_bits = min(bits - 1, max(1, int(np.ceil(np.log2(max(1, len(found)) / 0.9)))))
        width = np.uint64(bits - quotient_bits)
        sizes, rest = np.ones(len(found), dtype=np.int64), counts - np.uint64(1)
        while rest.any():
            sizes += rest > 0
            rest = rest >> width
        quotients = (found >> width).astype(np.int64)
        before = np.cumsum(sizes) - sizes
        heads = before + np.maximum.accumulate(quotients - before) if len(found) else before
        slots = max(1 << quotient_bits, int(heads[-1] + sizes[-1]) if len(found) else 0)

        remainders, flags = np.zeros(slots, dtype=np.uint64), np.zeros(slots, dtype=np.uint8)
        mask = (np.uint64(1) << width) - np.uint64(1)
        remainders[heads] = found & mask
        rest, at = counts - np.uint64(1), heads
        while (more := rest > 0).any():
            rest, at = rest[more], at[more] + 1
            remainders[at] = rest & mask
            flags[at] |= _COUNTER
            rest = rest >> width
        flags[quotients] |= _OCCUPIED
        last = np.flatnonzero(np.append(np.diff(quotients) != 0, True)[: len(found)])
        flags[(heads + sizes - 1)[last]] |= _RUN_END
        return cls(bits, quotient_bits, remainders, flags)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct fingerprints in rising order, and their counts."""
        width = np.uint64(self.bits - self.quotient_bits)
        quotients, ends = np.flatnonzero(self.flags & _OCCUPIED), np.flatnonzero(self.flags & _RUN_END)
        starts = np.maximum(quotients, np.append(0, ends[:-1] + 1)[: len(ends)])
        lengths = ends - starts + 1
        used = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        heads = (self.flags[used] & _COUNTER) == 0
        found = (np.repeat(quotients, lengths)[heads].astype(np.uint64) << width) | self.remainders[used[heads]]
        counts, which, at, shift = np.ones(len(found), dtype=np.uint64), np.arange(len(found)), used[heads], np.uint64(0)
        flags = np.append(self.flags, 0)
        while len(which := which[(more := (flags[at + 1] & _COUNTER) > 0)]):
            at = at[more] + 1
            counts[which] += self.remainders[at] << shift
            shift += width
        return found, counts

    @classmethod
    def merge(cls, filters: list[CountingQuotientFilter]) -> CountingQuotientFilter:
        """One filter with the sums of all counts; ``filters`` have the same bits."""
        entries = [f.entries() for f in filters]
        found, counts = (np.concatenate(x) for x in zip(*entries, strict=True))
        order = np.argsort(found, kind="stable")  # merges runs that are sorted already
        found, counts = found[order], counts[order]
        firsts = np.flatnonzero(np.append(True, np.diff(found) != 0)[: len(found)])
        return cls._place(found[firsts], np.add.reduceat(counts, firsts) if len(found) else counts, filters[0].bits)

    def to_bytes(self) -> tuple[int, bytes, bytes]:
        """The quotient's bits, and remainders and flags without unused bits."""
        size = (self.bits - self.quotient_bits + 7) // 8
        remainders = self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
        flags = np.unpackbits(self.flags[:, None], axis=1, count=3, bitorder="little")
        return self.quotient_bits, remainders.tobytes(), np.packbits(flags).tobytes()

    @classmethod
    def from_bytes(cls, bits: int, quotient_bits: int, remainders: bytes, flags: bytes) -> CountingQuotientFilter:
        size = (bits - quotient_bits + 7) // 8
        packed = np.frombuffer(remainders, np.uint8).reshape(-1, size)
        full = np.zeros((len(packed), 8), dtype=np.uint8)
        full[:, :size] = packed
        planes = np.unpackbits(np.frombuffer(flags, np.uint8), count=3 * len(packed)).reshape(-1, 3)
        return cls(bits, quotient_bits, full.view("<u8")[:, 0], np.packbits(planes, axis=1, bitorder="little")[:, 0])


def repeated_fingerprints(fingerprints: DataFrame, bits: int, range_size: int = RANGE_SIZE) -> DataFrame:
    """The values of a one-column frame of integers below 2**bits that occur more than once.

    The upper bits of a value are its range.  There are as many ranges as keep
    about ``range_size`` values in each."""
    range_bits = min(bits - 2, max(0, (fingerprints.count() // range_size).bit_length()))
    width = np.uint64(bits - range_bits)

    def pack(values: np.ndarray) -> pa.RecordBatch:
        values = np.sort(values)
        ranges = (values >> width).astype(np.int64)
        cuts = np.append(0, np.flatnonzero(np.diff(ranges)) + 1)
        within = np.split(values & ((np.uint64(1) << width) - np.uint64(1)), cuts[1:])
        rows = zip(*(CountingQuotientFilter.build(x, int(width)).to_bytes() for x in within), strict=True)
        columns = [pa.array(x, kind) for x, kind in zip(rows, (pa.int32(), pa.binary(), pa.binary()), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(ranges[cuts]), *columns], ["part", "quotient_bits", "remainders", "flags"])

    def partition_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.uint64))
            size += len(batch)
            if size >= range_size:
                yield pack(np.concatenate(held))
                held, size = [], 0
        if size:
            yield pack(np.concatenate(held))

    def repeated(key: tuple, filters: pa.Table) -> pa.Table:
        rows = zip(*(filters.column(c).to_pylist() for c in ("quotient_bits", "remainders", "flags")), strict=True)
        found, counts = CountingQuotientFilter.merge([CountingQuotientFilter.from_bytes(int(width), *r) for r in rows]).entries()
        return pa.table({"fingerprint": (found[counts > 1] | (np.uint64(key[0].as_py()) << width)).astype(np.int64)})

    filters = fingerprints.mapInArrow(partition_filters, "part long, quotient_bits int, remainders binary, flags binary")
    return filters.groupBy("part").applyInArrow(repeated, "fingerprint long")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Groups documents whose whole texts are identical.

    Adds to the input's ``doc_id``: ``keep_id`` (the largest doc_id with this
    text), ``group_size`` (rows with this text), ``kept`` and ``text_sha256``.
    Null text counts as empty text.  Rows without a doc_id are counted, and
    one is kept only if no row of its group has a doc_id.  Rows repeated under
    one doc_id share their decision.  An empty table gives an empty result."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = min(62, texts.count().bit_length() + SPARE_BITS)
    prints = texts.select("doc_id", "text", F.shiftrightunsigned(F.xxhash64("text"), 64 - bits).alias("fingerprint"))
    repeated = stored(repeated_fingerprints(prints.select("fingerprint"), bits), "repeated_fingerprints")
    groups = stored(
        prints.join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "duplicate_texts",
    )
    digests = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
