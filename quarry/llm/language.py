"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its letter n-grams (two and three letters, hashed to a fixed
number of places), weighted by term and inverse document frequency and scaled to length
one. The training texts of each language are clustered into a few centroids. A text gets
the language of the centroid with the greatest cosine; if even that one is further away
than nearly all training texts of like length are from theirs, the text is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 14
#: Characters of a text that are counted at once.
BLOCK = 1 << 20
#: Labelled texts of a language that a model is fitted on, on average.
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 3
#: Share of the least similarity of training texts below which a text is rejected.
REJECT_SHARE = 0.5


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    points = map(chr, range(sys.maxunicode + 1))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in points], np.uint32)


def term_counts(text: str) -> np.ndarray | None:
    """Hashed n-gram counts of a whole text; None if it has no letter."""
    counts = np.zeros(PLACES, np.float32)
    # Long texts go in blocks. The last two letters of a block start the next one, so that the
    # n-grams across the border are counted too, and once.
    carried = np.array([32], np.uint32)
    for at in range(0, len(text), BLOCK):
        points = np.frombuffer(text[at : at + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
        end = [32] if at + BLOCK >= len(text) else []
        letters = np.concatenate([carried, _letters()[points], end]).astype(np.uint32)
        letters = letters[np.concatenate([[True], (letters[1:] != 32) | (letters[:-1] != 32)])]
        two = letters[:-1] * np.uint32(0x9E3779B1) + letters[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + letters[2:] * np.uint32(0x27D4EB2F)
        for terms in (two[len(carried) - 1 :], three):
            counts += np.bincount((terms ^ terms >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(18), minlength=PLACES)
        carried = letters[-2:]
    return counts if counts.any() else None


@dataclass(frozen=True)
class LanguageModel:
    """``least[i]``: the least similarity accepted of texts with 2^i to 2^(i+1) n-grams."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    least: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / max(float(np.linalg.norm(weighted)), 1e-12)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine, and whether the text is near enough. Without letters: ``und``."""
        counts = term_counts(text) if text else None
        if counts is None or not self.languages:
            return "und", 0.0, False
        cosines = self.centroids @ self.vector(counts)
        best = int(np.argmax(cosines))
        score = min(1.0, max(0.0, float(cosines[best])))
        return self.languages[best], score, score >= self.least[_size(counts)]


def _size(counts: np.ndarray) -> int:
    return min(31, int(np.log2(max(1.0, float(counts.sum())))))


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means with a farthest-first start."""
    centroids = [vectors.mean(0)]
    while len(centroids) < min(k, len(vectors)):
        centroids.append(vectors[np.argmin((np.stack(centroids) @ vectors.T).max(0))])
    out = np.stack(centroids)
    for _ in range(10):
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)
        own = (vectors @ out.T).argmax(1)
        out = np.stack([vectors[own == i].mean(0) if (own == i).any() else out[i] for i in range(len(out))])
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def fit(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on a sample of the rows with a text and a language.

    The sample is drawn by a hash of ``key`` and holds about ``per_language`` texts of each
    language, however many there are; their sparse counts come to the driver. Rows with a
    null text or language are ignored. Without any, the model rejects every text.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel([], np.ones(PLACES), np.zeros((0, PLACES)), np.zeros(32))
    bits = 1 << 30
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(min(1.0, per_language / n) * bits))])
    drawn = known.where(F.pmod(F.xxhash64(F.col(key), F.lit("language sample")), F.lit(bits)) < share[F.col(lang)])

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, term_counts(t)) for k, t in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            rows = [(k, np.flatnonzero(c).astype(np.uint16), c) for k, c in rows if c is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _, _ in rows], pa.string()), pa.array([i.tobytes() for _, i, _ in rows], pa.binary()),
                 pa.array([c[i].tobytes() for _, i, c in rows], pa.binary())], ["lang", "places", "counts"])

    rows = drawn.select(F.col(lang).cast("string"), text).mapInArrow(sparse, "lang string, places binary, counts binary")
    rows = sorted(rows.collect(), key=lambda r: (r[0], r[1], r[2]))
    if not rows:
        return LanguageModel([], np.ones(PLACES), np.zeros((0, PLACES)), np.zeros(32))
    counts = np.zeros((len(rows), PLACES), np.float32)
    for i, (_, places, values) in enumerate(rows):
        counts[i, np.frombuffer(places, np.uint16)] = np.frombuffer(values, np.float32)
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors = np.log1p(counts) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    names = np.array([r[0] for r in rows])
    languages, centroids = [], []
    for name in sorted(set(names)):
        own = _clusters(vectors[names == name], CENTROIDS)
        languages += [str(name)] * len(own)
        centroids.append(own)
    centroids = np.concatenate(centroids)
    # A longer text is nearer to its centroid, so the limit may only rise with the length.
    best = (vectors @ centroids.T).max(1)
    least = np.zeros(32)
    sizes_of = np.array([_size(c) for c in counts])
    for size in range(32):
        longer = best[sizes_of >= size]
        alike = best[sizes_of == size]
        least[size] = REJECT_SHARE * min(longer.min(initial=1.0), alike.min(initial=1.0)) if len(alike) >= 20 else 0.0
    return LanguageModel(languages, idf, centroids, np.maximum.accumulate(least))


def identify(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, accepted>`` for a column of whole texts.

    ``lang`` is the nearest language, also where the text is rejected, and ``und`` for a
    null text or one without letters, which are never accepted. ``score`` is the cosine.
    """

    @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        rows = [model.nearest(t) for t in texts.to_pylist()]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        kinds = (("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_()))
        return pa.StructArray.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds, strict=True)], names=[n for n, _ in kinds])

    return nearest(text)


def keep_identified(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents whose language is recognised, with their columns as they were."""
    found = identify(F.col(text), fit(documents, key, text, lang))
    return documents.where(found["accepted"])
