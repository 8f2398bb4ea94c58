"""Numbers for the word shingles of whole texts, computed in blocks with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes of text handled at once; a block ends between words.
BLOCK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range, one to one."""
    n = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    n = (n ^ n >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return n ^ n >> np.uint64(31)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A number for each byte; A-Z have those of a-z, and white space has 0."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


def _powers(n: int) -> np.ndarray:
    size = 1 << max(6, n.bit_length())
    return _power_table(size)[:n]


@lru_cache(maxsize=4)
def _power_table(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(size, _ODD))


def word_numbers(text: str) -> np.ndarray:
    """A 64-bit number for each word of ``text``, in order.

    Words are what stands between spaces and the characters U+0009 to U+000D; A-Z count
    as a-z.
    """
    data = text.encode("utf-8", "surrogatepass")
    out, at = [], 0
    while at < len(data):
        end = at + BLOCK
        if end < len(data):
            gaps = [i for i in (data.find(s, end) for s in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")) if i >= 0]
            end = min(gaps, default=len(data))
        values = _byte_values()[np.frombuffer(data[at:end], np.uint8)]
        at = end
        inside = values != 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            continue
        first = np.cumsum(lengths) - lengths
        place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
        out.append(np.add.reduceat(values[inside] * _powers(int(lengths.max()))[place], first))
    return mixed(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def shingle_numbers(text: str | None, width: int) -> np.ndarray:
    """A 64-bit number for each run of ``width`` words, repeats included.

    With fewer words, the whole sequence is one shingle; without words there is none.
    """
    words = word_numbers(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i, factor in enumerate(_powers(width)):
        total += words[i : len(words) - width + 1 + i] * factor
    return mixed(total)
