"""Near-duplicate texts, found with SetSketch registers.

A text is the set of its five-word shingles.  Each shingle draws points of a
random process; a register keeps the smallest point that falls to it, rounded
to an exponential scale.  Two texts agree in a register about as often as a
shingle of either is in both.

1. Texts with the same set are one class, which one of them represents.
2. Representatives that agree in a band of registers are candidates.
3. The likelihood of all registers, given both set sizes, rules out candidates
   that are clearly less similar than asked for.
4. The others are compared on their full sets.

Candidates are never all pairs of a band.  First each text is compared with
the one smallest id that it shares most bands with.  This joins most of a large
group.  Only texts of one band that are still in different groups are then held
against each other: those of small bands pair by pair, those of large bands in
blocks, out of which only the links come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import GOLDEN, mix, ngram_hashes, word_hashes
from tillroll.operators.components import connected_components
from tillroll.session import stored

WIDTH = 5
BANDS, BAND_ROWS = 48, 5  # misses a pair at 75 % with a chance of 2e-6
REGISTERS = BANDS * BAND_ROWS
BASE = 1.001  # of the scale that registers are rounded to
SMALL_BAND = 16  # texts that share a band and are paired by a join
BLOCK = 512  # texts of a large band that are held together
_SLICE_ROWS = 512


def shingle_sets(column: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words is one shingle; one without words has none."""
    words, offsets = word_hashes(column)
    shingles = ngram_hashes(words, width)
    sets = []
    for low, high in zip(offsets[:-1], offsets[1:], strict=True):
        if high - low >= width:
            sets.append(np.unique(shingles[low : high - width + 1]))
        else:
            sets.append(ngram_hashes(words[low:high], int(high - low)) if high > low else words[:0])
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of each set, as one row of 16-bit numbers.

    An element's points form a Poisson process with rate 1 per register, each
    point falling to a random register.  Points are drawn in rising order, so
    an element is done once it passes the largest minimum of its set."""
    elements = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    minima = np.full((len(sets), REGISTERS), np.inf)
    reached, drawn = np.zeros(len(elements)), 0
    while len(elements):
        batch = int(np.clip(500_000 // len(elements), 1, 256))
        steps = (np.arange(drawn + 1, drawn + batch + 1, dtype=np.uint64) * GOLDEN)[None, :]
        draws = mix(elements[:, None] + steps)
        gaps = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / REGISTERS
        points = reached[:, None] + np.cumsum(gaps, axis=1)
        slots = owner[:, None] * REGISTERS + (mix(draws) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(minima.reshape(-1), slots.reshape(-1), points.reshape(-1))
        reached, drawn = points[:, -1], drawn + batch
        going = reached < minima.max(axis=1)[owner]
        elements, owner, reached = elements[going], owner[going], reached[going]
    with np.errstate(divide="ignore"):
        scale = np.floor(-np.log(minima) / np.log(BASE)) + 7000
    return np.clip(scale, 0, 65535).astype(np.uint16)


def band_hashes(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of registers, different from band to band."""
    total = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) * GOLDEN, (len(registers), 1))
    for i in range(BAND_ROWS):
        total = mix(total + registers[:, i::BAND_ROWS].astype(np.uint64))
    return total.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), _SLICE_ROWS):
            part = batch.slice(first, _SLICE_ROWS)
            sets = shingle_sets(part.column(1))
            registers = sketch(sets)
            keys = [(mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + GOLDEN))) for s in sets]
            keys = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys[:, 0]),
                    pa.array(keys[:, 1]),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_sum", "set_xor", "registers"],
            )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(band_hashes(registers).reshape(-1))], ["doc_id", "band"])


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether two sketches leave a similarity of ``least`` possible.

    The most likely similarity must reach ``least``, or the joint likelihood of
    higher, equal and lower registers must be within 5 standard deviations of
    its maximum there."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)

    def log_likelihood(j: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

        # Registers hold minus the logarithm of a minimum: the larger set is above.
        more, less = share(u - v * j), share(v - u * j)
        return above * np.log(more) + below * np.log(less) + (len(a[0]) - above - below) * np.log(np.maximum(1 - more - less, 1e-12))

    highest = np.minimum(u / v, v / u)
    steps = np.linspace(0, 1, 101)
    likelihoods = np.array([log_likelihood(highest * x) for x in steps])
    likeliest = highest * steps[likelihoods.argmax(axis=0)]
    near = likelihoods.max(axis=0) - log_likelihood(np.full(len(a), least)) <= 12.5
    return (highest >= least) & ((likeliest >= least) | near)


def overlap(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share ``percent`` or more of their union."""
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared)


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the documents named in ``ids``."""
    return stored(texts.join(stored(ids.distinct(), "texts_to_compare"), "doc_id", "left_semi"), "compared_texts")


def _sides(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Pairs (a, b) with columns of both documents, each as ``<column>_a`` and ``<column>_b``."""
    for side in ("a", "b"):
        other = table.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))
        pairs = pairs.join(other, side)
    return pairs.select("a", "b", *(f"{c}_{side}" for c in columns for side in ("a", "b")))


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose registers leave an overlap of ``percent`` possible."""

    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS) for i in (2, 3))
                sizes = (batch.column(i).to_numpy().astype(np.float64) for i in (4, 5))
                yield batch.select(["a", "b"]).filter(pa.array(may_reach(a, b, *sizes, percent / 100)))

    return _sides(pairs, sketches, "registers", "n_shingles").mapInArrow(rule_out, pairs.schema)


def _in_blocks(rows: DataFrame) -> DataFrame:
    """The rows that each pair (i, j) of a band's blocks needs, strays as ``left``.

    Strays have blocks of their own.  A text goes once to each of these, and a
    stray also to each block of texts."""

    def block(members: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(members) / BLOCK)).cast("int")

    def every(members: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(members) / BLOCK).cast("int") - 1))

    columns = [c for c in rows.columns if c not in ("stray", "strays", "texts")]
    rights = rows.select(*columns, every("strays").alias("i"), block("texts").alias("j"), F.lit(False).alias("left"))
    lefts = rows.where("stray").select(*columns, block("strays").alias("i"), every("texts").alias("j"), F.lit(True).alias("left"))
    return rights.unionByName(lefts)


def _linked_in_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Links between different groups within large bands.

    ``rows`` has band, doc_id, group, stray (not of the band's main group),
    texts and strays (numbers of the band), n_shingles, registers and text.
    Each block of strays is held against each block of texts on its own, and
    each pair is compared in the first band it shares.
    A link joins its two groups at once, so a comparison of n texts finds fewer
    than n links."""

    def hold(key: tuple, part: pa.Table) -> pa.Table:
        ids, group, size = (part[c].to_numpy().copy() for c in ("doc_id", "group", "n_shingles"))
        stray = part["left"].to_numpy()
        left, right = np.flatnonzero(stray), np.flatnonzero(~stray)
        registers = np.frombuffer(b"".join(part["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        bands = band_hashes(registers)
        sets = shingle_sets(part["text"].combine_chunks())
        found = []
        for i in left:
            others = right[group[right] != group[i]]
            first = (bands[others] == bands[i]).argmax(axis=1)
            others = others[bands[i][first] == key[0].as_py()]
            # More than 5 standard deviations below the asked share of equal registers.
            others = others[(registers[others] == registers[i]).mean(axis=1) >= percent / 100 - 0.15]
            if len(others):
                own = np.repeat(i, len(others))
                likely = may_reach(
                    registers[own], registers[others], size[own].astype(float), size[others].astype(float), percent / 100
                )
                for j in others[likely]:
                    if group[i] != group[j] and overlap(sets[i], sets[j], percent):
                        found.append((i, j))
                        group[group == group[j]] = group[i]
        a, b = ids[np.array(found, dtype=np.int64).reshape(-1, 2)].T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return _in_blocks(rows).groupBy("band", "i", "j").applyInArrow(hold, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``percent``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _SLICE_ROWS):
                part = batch.slice(first, _SLICE_ROWS)
                both = zip(shingle_sets(part.column(2)), shingle_sets(part.column(3)), strict=True)
                close = [overlap(x, y, percent) for x, y in both]
                yield part.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    pairs = stored(pairs, "possible_pairs")
    needed = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), texts)
    return stored(_sides(pairs, needed, "text").mapInArrow(compare, pairs.schema), "similar_pairs")


def _mixed_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts of bands that hold several groups, with whether each is a stray:
    not of the band's largest group."""
    grouped = stored(
        members.select("band", "doc_id")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("group")),
        "grouped_members",
    )
    mixed = (
        grouped.groupBy("band", "group")
        .count()
        .groupBy("band")
        .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("groups"), F.sum("count").alias("texts"), F.max("count").alias("most"))
        .where("groups > 1")
        .select("band", "main", "texts", (F.col("texts") - F.col("most")).alias("strays"))
    )
    mixed = grouped.join(stored(mixed, "mixed_bands"), "band")
    return stored(
        mixed.select("band", "doc_id", "group", "texts", "strays", (F.col("group") != F.col("main")).alias("stray")), "mixed_members"
    )


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Groups documents linked by shingle sets that overlap by ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (whether that is the row's own) for
    each row.  Texts that are null or without words are linked with nothing,
    and so are rows without a doc_id, which are kept.  Rows that share a
    doc_id count as one document."""
    texts = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    described = f"doc_id {kind}, n_shingles long, set_sum long, set_xor long, registers binary"
    sketches = stored(texts.mapInArrow(_describe, described), "text_sketches")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = stored(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(F.min("doc_id").alias("representative")),
        "text_classes",
    )
    chosen = stored(
        sketches.join(classes.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0"),
        "class_sketches",
    )

    bands = chosen.select("doc_id", "registers").mapInArrow(_bands, f"doc_id {kind}, band long")
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    members = stored(bands.join(stored(shared.select("band", "first"), "shared_bands"), "band"), "band_members")

    nearest = (
        members.where("doc_id != first")
        .groupBy(F.col("doc_id").alias("a"), "first")
        .count()
        .groupBy("a")
        .agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("b"))
    )
    links = _confirmed(_possible(nearest, chosen, percent), texts, percent)

    mixed = _mixed_members(members, connected_components(links))
    small = mixed.where(F.col("texts") <= SMALL_BAND)
    strays = small.where("stray").select("band", F.col("doc_id").alias("x"), F.col("group").alias("group_x"))
    across = strays.join(small, "band").where(F.col("group_x") != F.col("group"))
    across = across.select(F.least("x", "doc_id").alias("a"), F.greatest("x", "doc_id").alias("b")).distinct()
    links = links.unionByName(_confirmed(_possible(across, chosen, percent), texts, percent))
    large = mixed.where(F.col("texts") > SMALL_BAND)
    compared = _texts_of(large.select("doc_id"), texts).join(chosen.select("doc_id", "n_shingles", "registers"), "doc_id")
    large = large.join(stored(compared, "texts_of_large_bands"), "doc_id")
    links = links.unionByName(_linked_in_blocks(large, percent))

    groups = stored(
        classes.join(
            connected_components(links).withColumnRenamed("node", "representative"), "representative", "left"
        ).select(*same_set, F.coalesce("component", "representative").alias("component_id")),
        "text_groups",
    )
    return (
        sketches.select("doc_id", *same_set)
        .join(groups, same_set, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
        )
    )
