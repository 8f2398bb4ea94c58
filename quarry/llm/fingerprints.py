"""Document fingerprints by consistent weighted sampling.

The terms of a document are its five-word shingles, weighted by how often they occur. For
every place of the fingerprint each term draws gamma and uniform variates that depend on
the term alone, and the term with the least value wins, together with the step of its
weight. Two documents agree in a place with a probability equal to their generalised
Jaccard similarity, the sum of the lesser weights over that of the greater.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.shingles import mixed, shingle_numbers

WIDTH = 5
PLACES = 128
#: Sets of variates. Terms that share one (1 pair in 65536) tie, and the lesser term wins.
DRAWS = 1 << 16
#: Terms compared at a time.
BLOCK = 4096


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """r and b for each draw and place, and the value that they and c give a term of weight 1."""
    random = np.random.Generator(np.random.PCG64(20))
    shape = (DRAWS, PLACES)
    r = random.standard_gamma(2.0, shape, np.float32)
    b = random.random(shape, np.float32)
    plain = np.log(random.standard_gamma(2.0, shape, np.float32))
    plain -= r * (1 - b)
    return r, b, plain


def fingerprint(text: str | None, width: int = WIDTH) -> bytes:
    """Two bytes for each place. Equal texts have equal fingerprints; a null, empty or blank
    one has that of no terms, which is all zero."""
    terms, weights = np.unique(shingle_numbers(text, width), return_counts=True)
    best = np.full(PLACES, np.inf, np.float32)
    winner = np.zeros(PLACES, np.uint64)
    r, b, plain = _variates()
    for at in range(0, len(terms), BLOCK):
        block, weight = terms[at : at + BLOCK], weights[at : at + BLOCK]
        draw = (block >> np.uint64(48)).astype(np.int64)
        values = plain[draw]
        marks = np.zeros(values.shape, np.uint64) if (weight > 1).any() else None
        if marks is not None:
            many = np.flatnonzero(weight > 1)
            own = draw[many]
            log = np.log(weight[many]).astype(np.float32)[:, None]
            step = np.floor(log / r[own] + b[own])
            values[many] -= r[own] * step
            marks[many] = step.astype(np.uint64)
        at_least = values.argmin(0)
        least = values[at_least, np.arange(PLACES)]
        chosen = block[at_least]
        if marks is not None:
            chosen = chosen + marks[at_least, np.arange(PLACES)]
        better = least < best
        best[better] = least[better]
        winner[better] = chosen[better]
    return mixed(winner).astype("<u2").tobytes()


def fingerprints(text: Column, width: int = WIDTH) -> Column:
    """The fingerprints of a column of whole texts, as hexadecimal strings."""

    @F.arrow_udf("string")
    def made(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), width).hex() for t in texts], pa.string())

    # Without this mark, Spark would make it anew inside each function of a fingerprint.
    return made.asNondeterministic()(text)


@F.arrow_udf(T.DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array(
        [
            None if x is None or y is None
            else float(np.mean(np.frombuffer(bytes.fromhex(x), "<u2") == np.frombuffer(bytes.fromhex(y), "<u2")))
            for x, y in pairs
        ],
        pa.float64(),
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity (0 to 1) of two fingerprints; null if one is."""
    return _agreement(a, b)
