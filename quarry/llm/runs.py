"""Find stretches of a text in which the same words come round again and again.

A run is a stretch of words that repeats with a period q, at least four times and over six
words or more, and that can't be made longer on either side. It shows as a pair of equal
word sequences, one q words after the other, that differ in the word before and in the word
after: a maximal pair. Those are read off the tree of LCP intervals.

1. Only places where five words recur close by can belong to a run. The rest of a text is
   left out by comparing hashes of five words, which decides most texts.
2. The suffixes of what is left are sorted by prefix doubling, and the words that
   neighbours share (LCP) are counted from the same ranks.
3. The LCP intervals are built bottom-up. Each holds its suffixes in lists by the word on
   their left. When two intervals merge, each suffix meets the nearest ones in the lists of
   other left words; their distance and the interval's depth decide whether they are a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from quarry.llm.shingles import mixed

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that the two sequences of a run's maximal pair share at least.
SHARED = 5
#: Words of several texts that are searched at once. A longer text is searched alone.
BLOCK_WORDS = 1 << 17
#: Different words whose numbers are remembered.
KNOWN_WORDS = 1 << 18

Run = tuple[int, int, int]
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


class WordNumbers(dict):
    """A 64-bit number for each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = number = xxh3_64_intdigest(word)
        return number


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key, equal keys alike."""
    order = np.argsort(keys, kind="stable")
    placed = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(np.concatenate([[0], placed[1:] != placed[:-1]]))
    return out


def _close_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks the words near places where ``SHARED`` words recur at a distance that a run can have.

    In a run of length L and period q, L - q - 4 places in a row see their next five words
    again after q words or fewer. So a row of m such places can only hold runs with
    periods of up to (m + 4) / 3.
    """
    marked = np.zeros(len(words) + 1, np.int64)
    n = len(words) - SHARED + 1
    if n < 2:
        return marked[:-1] > 0
    hashes = np.zeros(n, np.uint64)
    for i in range(SHARED):
        hashes = mixed(hashes + words[i : i + n])
    hashes += texts[:n].astype(np.uint64)
    whole = np.flatnonzero(texts[:n] == texts[SHARED - 1 :])
    order = whole[np.argsort(hashes[whole], kind="stable")]
    again = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]]))
    distance = np.zeros(n + 1, np.int64)
    distance[order[again]] = order[again + 1] - order[again]
    seen = np.flatnonzero(distance)
    if not len(seen):
        return marked[:-1] > 0
    breaks = np.flatnonzero((np.diff(seen) > 1) | (np.diff(texts[seen]) != 0)) + 1
    first = np.concatenate([[0], breaks])
    start, end = seen[first], seen[np.concatenate([breaks, [len(seen)]]) - 1] + 1
    longest = (end - start + SHARED - 1) // (LEAST_PERIODS - 1)
    kept = np.minimum.reduceat(distance[seen], first) <= longest
    np.add.at(marked, np.maximum(start[kept] - 1, 0), 1)
    np.add.at(marked, np.minimum(end[kept] + SHARED + longest[kept] + 1, len(words)), -1)
    return np.cumsum(marked)[:-1] > 0


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes of ``words``, and how many words each shares with the one before it."""
    ranks, width = [_ranks(words)], 1
    while ranks[-1].max() < len(words) - 1:
        after = np.zeros(len(words), np.int64)
        after[: -width or None] = ranks[-1][width:] + 1
        ranks.append(_ranks(ranks[-1] * (len(words) + 1) + after))
        width *= 2
    order = np.empty(len(words), np.int64)
    order[ranks[-1]] = np.arange(len(words))
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], [-1])
        inside = np.maximum(a, b) < len(words)
        equal = inside & (rank[np.minimum(a, len(words))] == rank[np.minimum(b, len(words))])
        step = equal * (1 << level)
        a, b, shared = a + step, b + step, shared + step
    return order, np.concatenate([[0], shared])


Interval = dict[int, list[int]]


def _merged(one: Interval, other: Interval, depth: int, found: list[Run]) -> Interval:
    """Join two intervals below one that is ``depth`` words deep; runs between them go to ``found``."""
    if sum(map(len, one.values())) < sum(map(len, other.values())):
        one, other = other, one
    reach = depth // (LEAST_PERIODS - 1)
    for left, places in other.items():
        for word, others in one.items():
            if word == left:
                continue
            for place in places:
                at = bisect_left(others, place)
                if at < len(others) and others[at] - place <= reach:
                    found.append((place, depth + others[at] - place, others[at] - place))
                if at and place - others[at - 1] <= reach:
                    found.append((others[at - 1], depth + place - others[at - 1], place - others[at - 1]))
    for left, places in other.items():
        known = one.get(left)
        if known is None:
            one[left] = places
        else:
            for place in places:
                insort(known, place)
    return one


def _maximal_pairs(words: np.ndarray) -> list[Run]:
    """The maximal pairs of ``words`` whose distance a run can have, as (start, length, period)."""
    order, shared = _sorted_suffixes(words)
    left = np.concatenate([[-1], _ranks(words)[:-1]])[order].tolist()
    found: list[Run] = []
    above: list[tuple[int, Interval]] = []
    for place, word, depth in zip(order.tolist(), left, [*shared[1:].tolist(), 0], strict=True):
        if depth < SHARED and not above:
            continue
        inner: Interval = {word: [place]}
        while above and above[-1][0] > depth:
            deeper, interval = above.pop()
            inner = _merged(interval, inner, deeper, found)
        if above and above[-1][0] == depth:
            above[-1] = depth, _merged(above[-1][1], inner, depth, found)
        elif depth >= SHARED:
            above.append((depth, inner))
    return found


def find_runs(texts: list[np.ndarray]) -> list[list[Run]]:
    """The runs of each text, given as the numbers of its words: (start, length, period), sorted.

    ``period`` is the least one.
    """
    out: list[list[Run]] = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    if not sizes.sum():
        return out
    words = np.concatenate(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    places = np.flatnonzero(_close_repeats(words, owner))
    if not len(places):
        return out
    # Texts, and stretches of them, are parted by numbers that occur once.
    parted = np.flatnonzero((np.diff(places) > 1) | (np.diff(owner[places]) != 0)) + 1
    near = np.insert(_ranks(words[places] ^ mixed(owner[places].astype(np.uint64))), parted, -1 - np.arange(len(parted)))
    places = np.insert(places, parted, -1)
    starts = np.cumsum(sizes) - sizes
    shortest: dict[tuple[int, int], int] = {}
    for start, length, period in _maximal_pairs(near):
        if length >= LEAST_WORDS:
            key = int(places[start]), length
            shortest[key] = min(period, shortest.get(key, period))
    for (start, length), period in sorted(shortest.items()):
        text, end = owner[start], start + length
        first, last = starts[text], starts[text] + sizes[text]
        # At the border of a stretch, a pair may look maximal that goes on.
        if (start > first and words[start - 1] == words[start - 1 + period]) or (end < last and words[end] == words[end - period]):
            continue
        out[text].append((int(start - first), length, period))
    return out


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words, joined by one space, without those that repeat the first period of a run."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)])


def _blocks(texts: pa.Array, numbers: WordNumbers) -> Iterator[tuple[list[list[bytes]], list[np.ndarray]]]:
    words, numbered, held = [], [], 0
    for text in texts:
        own = (text.as_py() or b"").split()
        if held and held + len(own) > BLOCK_WORDS:
            yield words, numbered
            words, numbered, held = [], [], 0
        words.append(own)
        numbered.append(np.fromiter(map(numbers.__getitem__, own), np.uint64, len(own)))
        held += len(own)
    yield words, numbered


@F.arrow_udf(FOUND)
def _described(texts: pa.Array) -> pa.Array:
    numbers = WordNumbers()
    offsets, flat, collapsed = [0], [], []
    for words, numbered in _blocks(texts, numbers):
        for own, runs in zip(words, find_runs(numbered), strict=True):
            flat += runs
            offsets.append(len(flat))
            collapsed.append(_collapsed(own, runs))
    fields = [pa.array([r[i] for r in flat], pa.int64()) for i in range(3)]
    listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.binary()).view(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A struct for each text: ``runs``, an array of (start, length, period) in words, sorted,
    and ``collapsed``, the text with only the first period of each run.

    Words are what stands between spaces and the characters U+0009 to U+000D, and are
    compared exactly. A run has at least six words and four periods. ``collapsed`` joins the
    words by one space. Null, empty and blank texts have no runs and an empty ``collapsed``.
    """
    return _described(text.cast("binary"))
