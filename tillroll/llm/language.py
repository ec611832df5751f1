"""Language identification: first the language family, then the language in it.

Texts are described by how often hashed runs of three bytes occur.  A linear
support vector machine per family picks the family.  Within a family, one
machine for each two of its languages decides between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.words import text_buffers

UNDETERMINED = "und"

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ca", "gl", "ro"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "mr", "ne", "bn", "pa", "gu", "ur"),
}
_BUCKETS = 4096
_SLICE = 1 << 22  # bytes described at once
_ROWS = 1000  # texts described at once

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of unit length per text: square roots of the hashed trigram counts."""
    offsets, data = text_buffers(column)
    counts = np.zeros((len(column), _BUCKETS), dtype=np.float32)
    for row, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        for at in range(low, high, _SLICE):
            x = _LOWER[data[at : min(at + _SLICE + 2, high)]]
            if len(x) > 2:
                grams = (x[:-2] * 0x9E3779B1 + x[1:-1] * 0x85EBCA77 + x[2:] * 0xC2B2AE3D) >> np.uint32(20)
                counts[row] += np.bincount(grams, minlength=_BUCKETS)
    counts = np.sqrt(counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def fit_machine(features: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, both
    classes weighted alike); the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for step in range(steps):  # accelerated gradient descent; the loss's curvature is at most 4
        slack = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - (penalty * ahead - 2 * x.T @ (share * slack * y)) / (4 + penalty)
        ahead = moved + (step / (step + 3)) * (moved - weights)
        weights = moved
    return weights


def _sure(margin: np.ndarray) -> np.ndarray:
    """Confidence in a decision with this margin, from a half to 1."""
    return 1 / (1 + np.exp(-4 * np.clip(margin, -10, 10)))


@dataclass
class LanguageModel:
    languages: list[str]
    families: list[str]
    family_weights: np.ndarray
    pair_weights: dict[tuple[str, str], np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray, languages: np.ndarray) -> LanguageModel:
        names = sorted(set(languages))
        family = np.array([family_of(x) for x in languages])
        families = sorted(set(family))
        return cls(
            names,
            families,
            np.array([fit_machine(features, family == f) for f in families]),
            {
                (a, b): fit_machine(features[(languages == a) | (languages == b)], languages[(languages == a) | (languages == b)] == a)
                for a, b in combinations(names, 2)
                if family_of(a) == family_of(b)
            },
        )

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a confidence from 0 to 1."""
        x = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
        margins = x @ self.family_weights.T
        best = margins.argmax(axis=1)
        score = _sure(np.diff(np.sort(margins, axis=1)[:, -2:], axis=1)[:, 0]) if len(self.families) > 1 else np.ones(len(x))
        found = np.empty(len(x), dtype=object)
        for i, name in enumerate(self.families):
            rows = np.flatnonzero(best == i)
            members = [x for x in self.languages if family_of(x) == name]
            votes = np.zeros((len(rows), len(members)))
            support = np.full((len(rows), len(members)), np.inf)
            for a, b in combinations(range(len(members)), 2):
                margin = x[rows] @ self.pair_weights[members[a], members[b]]
                votes[:, a] += margin >= 0
                votes[:, b] += margin < 0
                support[:, a] = np.minimum(support[:, a], margin)
                support[:, b] = np.minimum(support[:, b], -margin)
            if len(rows):
                top = votes.argmax(axis=1)
                found[rows] = np.array(members, dtype=object)[top]
                if len(members) > 1:
                    score[rows] *= _sure(support[np.arange(len(rows)), top])
        return found, score


def fit_language_model(labelled: DataFrame, per_language: int = 1000, most: int = 10_000) -> LanguageModel | None:
    """Fits the model on about ``per_language`` documents of each ``lang``, and
    on fewer of each if that would make more than ``most`` in all.

    The sample is chosen by a hash of doc_id, and only its trigram features
    reach the driver, without those that are 0.  Rows without text or lang are
    left out.  None if no row is left."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    per_language = max(1, min(per_language, most // len(sizes)))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw < max(1, 1_000_000 * per_language // size)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                features = text_features(part.column(0))
                present = [np.flatnonzero(x) for x in features]
                places = pa.array([at.astype(np.uint16).tobytes() for at in present], pa.binary())
                values = pa.array([x[at].tobytes() for x, at in zip(features, present, strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(1), places, values], ["lang", "places", "features"])

    sample = rows.where(chosen).select("text", "lang").mapInArrow(describe, "lang string, places binary, features binary").toArrow()
    if not len(sample):
        return None
    features = np.zeros((len(sample), _BUCKETS), dtype=np.float32)
    for row, places, values in zip(features, sample["places"], sample["features"], strict=True):
        row[np.frombuffer(places.as_py(), np.uint16)] = np.frombuffer(values.as_py(), np.float32)
    return LanguageModel.fit(features, np.array(sample["lang"].to_pylist()))


def has_letters(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1), judged from ``text`` alone.

    Text that is null or has no letters is ``und`` with a score of 0, and so is
    every text if there was nothing to learn from.  Columns of these two names
    are replaced, all others stay."""
    kept = documents.drop("lang_pred", "score")
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    place = kept.columns.index("text")
    names = [*kept.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                found, score = model.predict(text_features(part.column(place)))
                columns = [*part.columns, pa.array(found, pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([*kept.schema.fields]).add("lang_pred", "string").add("score", "double")
    known = has_letters("text")
    return kept.mapInArrow(run, schema).withColumns(
        {
            "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(known, F.col("score")).otherwise(0.0),
        }
    )
