"""Scoring texts with a smoothed n-gram model, as a weighted backoff automaton.

The states are the sequences of up to ``order`` - 1 words seen in training.  A
state has an arc for each word seen after it, and one failure arc to the state
without its first word.  A text is read once from left to right.  From the
present state, failure arcs are followed until a state has an arc for the next
word; their weights and that of the arc are the word's log-probability, and the
arc leads to the next state.

The automaton never has to fit in one place.  Documents are gathered in bundles
of bounded size, and a bundle gets only the arcs that its texts can reach.  They
come level by level, first words, then pairs and so on.  An n-gram is looked up
only if other bundles have both of its parts too; otherwise no other bundle can
have it.  Lookups are summed in hash
ranges, of which there are as many as bundles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import ngram_hashes, row_slices, text_buffers, word_hashes

BUNDLE_BYTES = 12_000_000  # text that one task scores at once
_END = np.uint64(0x5BD1E9955BD1E995)  # stands for the end of a text
# Bits of a hash that are kept besides those that name its range.  Two words share
# them with a chance of 2**-48, two longer n-grams with 2**-36.
_WORD_BITS, _GRAM_BITS = 48, 36
_PARCEL_BYTES = 1_000_000  # text that is compressed and moved together
_SLICE = 1 << 17  # tokens whose arcs are held as Python numbers at once


def squeezed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(3).compress(data)


def opened(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return squeezed(counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes())


def unpacked(data: bytes, count: int) -> np.ndarray:
    data = opened(data)
    return np.frombuffer(data, f"u{len(data) // count}" if count else "u1").astype(np.int64)


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as differences, byte by byte, so that the bytes all of them lack compress to nothing."""
    return squeezed(np.diff(keys, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(opened(data), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel(), dtype=np.uint64)


class Grams(NamedTuple):
    """The distinct n-grams of one length in a bundle, in order of their hashes."""

    ends: np.ndarray  # tokens at which they end
    where: np.ndarray  # which n-gram ends there
    own: np.ndarray  # their counts in the bundle's training texts
    asked: np.ndarray  # whether they must be looked up
    keys: np.ndarray  # hashes of those, within their ranges
    ranges: np.ndarray  # and these hash ranges


class Bundle:
    """The tokens of a bundle's texts and, level by level, the training counts of their n-grams."""

    def __init__(self, texts: pa.Table, bits: int):
        words, offsets = word_hashes(texts["text"].combine_chunks())
        self.tokens = np.insert(words, offsets[1:], _END)
        self.offsets = offsets + np.arange(len(offsets))
        lengths = np.diff(self.offsets)
        self.place = np.arange(len(self.tokens)) - np.repeat(self.offsets[:-1], lengths)
        self.trained = np.repeat(texts["trained"].to_numpy(), lengths)
        self.bits = bits
        # Of each level, the training count of the n-gram that ends at a token; of the last, whether other bundles have it.
        self.totals: list[np.ndarray] = []
        self.shared = np.zeros(0, dtype=bool)

    def grams(self) -> Grams:
        """The n-grams of the next level."""
        order = len(self.totals) + 1
        ends = np.flatnonzero(self.place >= order - 1)
        hashes = ngram_hashes(self.tokens, order)[ends - order + 1]
        kept = min(64 - self.bits, _WORD_BITS if order == 1 else _GRAM_BITS)
        distinct, where = np.unique(hashes >> np.uint64(64 - self.bits - kept), return_inverse=True)
        own = np.bincount(where, weights=self.trained[ends], minlength=len(distinct)).astype(np.int64)
        asked = np.full(len(distinct), order == 1)
        if order > 1:  # where n-grams share a key, one that must be looked up is enough, in whatever order texts come
            asked[where[self.shared[ends] & self.shared[ends - 1]]] = True
        keys = distinct[asked]
        return Grams(ends, where, own, asked, keys & np.uint64((1 << kept) - 1), (keys >> np.uint64(kept)).astype(np.int64))

    def learn(self, grams: Grams, answers: np.ndarray) -> None:
        """Takes what :func:`_answers` gives for the n-grams that were looked up."""
        totals, shared = grams.own.copy(), np.zeros(len(grams.own), dtype=bool)
        totals[grams.asked], shared[grams.asked] = answers >> 1, answers & 1
        self.totals.append(np.zeros(len(self.tokens), dtype=np.int64))
        self.totals[-1][grams.ends] = totals[grams.where]
        self.shared = np.zeros(len(self.tokens), dtype=bool)
        self.shared[grams.ends] = shared[grams.where]

    def scores(self, base: np.ndarray, prior: float) -> list[float]:
        """Log10 probability of each text.

        With c(h) and c(h w) the counts of a state and of an arc, the arc weighs
        (c(h w) + prior * p) / (c(h) + prior), where p is the word's probability
        one state down, and the failure arc weighs prior / (c(h) + prior)."""
        arcs, failures = [base], [np.zeros(0)]
        for level in range(1, len(self.totals)):
            state = np.concatenate([[0], self.totals[level - 1][:-1]])  # reached by the token before
            failures.append(np.log10(prior / (state + prior)))
            arcs.append((self.totals[level] + prior * arcs[-1]) / (state + prior))
        # The longest state with an arc for a token, as a number of words; every word has one from the empty state.
        longest = np.sum([t > 0 for t in self.totals[1:]], axis=0, dtype=np.int64) + np.zeros(len(self.tokens), dtype=np.int64)
        arcs = [np.log10(a) for a in arcs]
        scores, state, score = [], 0, 0.0
        for low in range(0, len(self.tokens), _SLICE):
            part = slice(low, low + _SLICE)
            arc, failure = [a[part].tolist() for a in arcs], [f[part].tolist() for f in failures]
            for i, (known, last) in enumerate(zip(longest[part].tolist(), (self.tokens[part] == _END).tolist(), strict=True)):
                while state > known:
                    score += failure[state][i]
                    state -= 1
                score += arc[state][i]
                state = min(state + 1, len(arcs) - 1)
                if last:
                    scores.append(score)
                    state, score = 0, 0.0
        return scores


_SEEN = pa.schema({"range": pa.int32(), "keys": pa.binary(), "counts": pa.binary()})
_ASKED = pa.schema({"range": pa.int32(), "bundle": pa.int32(), "level": pa.int32(), "keys": pa.binary(), "counts": pa.binary()})


def _lookups(grams: Grams) -> Iterator[dict]:
    """Keys and own counts of the looked-up n-grams, one row for each range that has any."""
    own = grams.own[grams.asked]
    cuts = np.flatnonzero(np.diff(grams.ranges, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield {"range": int(grams.ranges[a]), "keys": packed_keys(grams.keys[a:b]), "counts": packed(own[a:b])}


def _summed(asked: pa.Table) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Number of keys in each row, which distinct n-gram each key is, and the total counts of these."""
    keys = [unpacked_keys(k.as_py()) for k in asked["keys"]]
    counts = [unpacked(c.as_py(), len(k)) for c, k in zip(asked["counts"], keys, strict=True)]
    distinct, where = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *keys]), return_inverse=True)
    weights = np.concatenate([np.zeros(0), *counts])
    return list(map(len, keys)), where, np.bincount(where, weights=weights, minlength=len(distinct)).astype(np.int64)


def _answers(asked: pa.Table) -> list[np.ndarray]:
    """For the keys of each row twice the total count, plus one if other bundles have the n-gram too."""
    sizes, where, totals = _summed(asked)
    answers = 2 * totals + (np.bincount(where, minlength=len(totals)) > 1)
    return np.split(answers[where], np.cumsum(sizes)[:-1]) if sizes else []


def _bundled(rows: DataFrame, bundles: int) -> DataFrame:
    """``bundle`` and ``rows``: the texts in compressed parcels, dealt out evenly."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Steps of the golden ratio spread the partitions' first parcels over the bundles.
        number = int(TaskContext.get().partitionId() * 0.6180339887498949 * bundles)
        for batch in batches:
            for first, last in row_slices(text_buffers(batch.column(1))[0], _PARCEL_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as stream:
                    stream.write_batch(batch.slice(first, last - first))
                parcel = squeezed(sink.getvalue())
                yield pa.RecordBatch.from_pydict({"bundle": pa.array([number % bundles], pa.int32()), "rows": [parcel]})
                number += 1

    return rows.mapInArrow(pack, "bundle int, rows binary")


def _unbundled(parcels: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(opened(p.as_py())).read_all() for p in parcels["rows"]])


def _training_size(rows: DataFrame, bits: int) -> tuple[int, int]:
    """How many tokens the training texts have, and how many different ones."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_slices(text_buffers(batch.column(0))[0], BUNDLE_BYTES):
                texts = pa.Table.from_batches([batch.slice(first, last - first)])
                yield from pa.Table.from_pylist(list(_lookups(Bundle(texts, bits).grams())), schema=_SEEN).to_batches()

    def size(asked: pa.Table) -> pa.Table:
        totals = _summed(asked)[2]
        return pa.table({"tokens": [int(totals.sum())], "vocabulary": [len(totals)]})

    seen = rows.where("trained").select("text", "trained").mapInArrow(words, "range int, keys binary, counts binary")
    sizes = seen.groupBy("range").applyInArrow(size, "tokens long, vocabulary long")
    return tuple(sizes.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("vocabulary"), F.lit(0))).first())


def score_texts(documents: DataFrame, trained: Column, order: int = 3, prior: float = 5.0) -> DataFrame:
    """Scores every whole text with a model of the texts where ``trained`` holds.

    Returns for each row ``doc_id``, ``trained``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens`` (all tokens
    in training), ``base_score`` (words alone, with one added to each count)
    and ``score`` (the automaton), both sums of log10 probabilities.  Null
    counts as empty text, which is an end alone.  Repeated rows count and are
    scored each.  If ``trained`` is null, the row is not learned from.  Without
    rows the result is empty.  Other columns don't matter."""
    learned = F.coalesce(trained, F.lit(False)).alias("trained")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), learned)
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    bundles = size // BUNDLE_BYTES + 1
    bits = int(bundles).bit_length()  # as many hash ranges as bundles, or up to twice as many
    bundled = _bundled(rows, bundles).groupBy("bundle")
    tokens, vocabulary = _training_size(rows, bits)

    def informed(texts: pa.Table, answers: pa.Table) -> tuple[Bundle, list[dict]]:
        """The bundle of ``texts`` with all levels answered so far, and rows that pass the answers on."""
        bundle, carried = Bundle(texts, bits), []
        for level in range(1, max(answers["level"].to_pylist()) + 1):
            own = answers.filter(pc.equal(answers["level"], level)).sort_by("range")
            grams, ranges = bundle.grams(), own["range"].to_numpy()
            sizes = [len(grams.keys)] if ranges[0] < 0 else np.bincount(grams.ranges, minlength=1 << bits)[ranges]
            found = np.concatenate([unpacked(c.as_py(), int(n)) for c, n in zip(own["counts"], sizes, strict=True)])
            bundle.learn(grams, found)
            carried.append({"level": level, "keys": None, "counts": packed(found)})
        return bundle, carried

    def ask(key: tuple, bundle: Bundle, carried: list[dict]) -> pa.Table:
        """Look-ups of the next level; what is known already takes the same way and comes back with the answers."""
        name = key[0].as_py()
        here = {"bundle": name, "range": name % (1 << bits)}
        level, none = len(carried) + 1, np.zeros(0, dtype=np.uint64)
        lookups = list(_lookups(bundle.grams())) or [{"keys": packed_keys(none), "counts": packed(none)}]
        return pa.Table.from_pylist([here | {"level": level} | row for row in [*carried, *lookups]], schema=_ASKED)

    def answer(key: tuple, asked: pa.Table) -> pa.Table:
        fresh, known = asked.filter(asked["keys"].is_valid()), asked.filter(asked["keys"].is_null())
        answers = pa.array([packed(a) for a in _answers(fresh)], pa.binary())
        fresh = fresh.select(["bundle", "level", "range"]).append_column("counts", answers)
        known = known.set_column(0, "range", pa.array([-1] * len(known), pa.int32())).select(fresh.column_names)
        return pa.concat_tables([fresh, known])

    def score(parcels: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _unbundled(parcels)
        bundle, _ = informed(texts, answers)
        known = bundle.totals[0]
        base = (known + 1) / (tokens + vocabulary + 1)
        per_text = lambda values: np.add.reduceat(values, bundle.offsets[:-1])
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "trained": texts["trained"],
                "n_tokens": np.diff(bundle.offsets),
                "n_known": per_text((known > 0).astype(np.int64)),
                "train_tokens": np.full(len(texts), tokens, dtype=np.int64),
                "base_score": per_text(np.log10(base)),
                "score": bundle.scores(base, prior),
            }
        )

    def ask_first(key: tuple, parcels: pa.Table) -> pa.Table:
        return ask(key, Bundle(_unbundled(parcels), bits), [])

    def ask_next(key: tuple, parcels: pa.Table, answers: pa.Table) -> pa.Table:
        return ask(key, *informed(_unbundled(parcels), answers))

    asked_schema = "range int, bundle int, level int, keys binary, counts binary"
    answer_schema = "bundle int, level int, range int, counts binary"
    asked = bundled.applyInArrow(ask_first, asked_schema)
    for level in range(1, order + 1):
        answered = asked.groupBy("range").applyInArrow(answer, answer_schema).groupBy("bundle")
        if level < order:
            asked = bundled.cogroup(answered).applyInArrow(ask_next, asked_schema)
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = "trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return bundled.cogroup(answered).applyInArrow(score, f"doc_id {kind}, {columns}")
