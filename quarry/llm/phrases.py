"""Find set phrases: words that stand together far more often than their counts explain.

A phrase of two to five words that occurs ``a`` times has, for each way to cut it in two,
the score ``1000 * a * n / (l * r)``, where ``n`` is the number of words of its language and
``l`` and ``r`` are the counts of the two parts. The least score counts.

Phrases grow from their beginnings, best first:

1. All words are counted. A beginning that occurs ``l`` times can't lead to a phrase that
   scores more than ``1000 * n / l``, since the rest occurs at least as often as the whole.
2. The beginnings with the highest bounds are grown by one word in a pass over the texts.
   How many go into one pass is limited, so a pass needs a fixed amount of memory; which
   they are is told to the tasks as a bitmap of hashes. A false hit of the bitmap is sorted
   out afterwards. Most of the longer phrases are rare, so short hashes of them are counted
   first, and only those whose hash is frequent are then counted as texts.
3. This goes on until no beginning has a bound as high as the score that the last of the
   wanted phrases of its language has. Ties are grown too.

A phrase is left out if a longer one that holds it occurs as often. That shows from its
occurrences alone: all have the same word before, or all have the same word after them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.ordering import saved
from quarry.llm.shingles import mixed

MOST_WORDS = 5
#: Beginnings that are grown in one pass; the last power of two of their bounds may go over it.
WAVE = 1 << 20
#: The share of all words that the beginnings grown in the first pass make up at most. Each
#: later pass may take eight times as many. So the scores of rare phrases are known early,
#: and most frequent beginnings are never grown.
FIRST_SHARE, GROWTH = 1 / 8, 8
BITMAP_BITS = 24
#: Beginnings that make up less than this share of all words are grown without counting hashes
#: first: there are few texts to move then, and a pass is saved.
FEW = 1 / 32
#: Bytes of text that are counted at once.
COUNTED_BYTES = 1 << 20
#: Bytes of text that are numbered at once; what that needs fits in a processor's cache.
BLOCK_BYTES = 1 << 15
BREAK = b"\xff"  # stands in no UTF-8 text
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)
_BASE = 0x9E3779B97F4A7C15
COUNTED = "lang string, phrase string, a long, every long, any long"


def _stretches(text: bytes) -> Iterator[bytes]:
    """Parts of a text of about ``COUNTED_BYTES`` that end at a break."""
    at = 0
    while len(text) - at > COUNTED_BYTES and (end := text.find(BREAK, at + COUNTED_BYTES)) >= 0:
        yield text[at:end]
        at = end
    yield text[at:]


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(BLOCK_BYTES, base, np.uint64))


def _located_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word between spaces starts and ends, and a 64-bit number for it.

    The number is the word's polynomial in powers of an odd base: a difference of two running
    sums over the text, divided by the power at which the word starts. Only the sums at the
    edges of words are kept, so a word of any length takes a block's memory.
    """
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    powers, inverse = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    places, sums, divisors = [], [], []
    total, factor, divisor = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    inside = False
    for at in range(0, len(text), BLOCK_BYTES):
        part = np.frombuffer(text, np.uint8, min(BLOCK_BYTES, len(text) - at), at)
        filled = part != 32
        edges = np.flatnonzero(np.diff(filled, prepend=inside))
        running = np.cumsum(values[part] * powers[: len(part)])
        places.append(edges + at)
        sums.append(total + factor * np.where(edges > 0, running[edges - 1], np.uint64(0)))
        divisors.append(divisor * inverse[edges])
        total, inside = total + factor * running[-1], filled[-1]
        factor, divisor = factor * powers[-1], divisor * inverse[-1]
    if inside:
        places.append(np.array([len(text)]))
        sums.append(total)
        divisors.append(divisor)
    place, edge, by = map(np.concatenate, (places, sums, divisors))
    return place[::2], place[1::2], mixed((edge[1::2] - edge[::2]) * by[::2])


def _longer(numbers: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers of phrases that are one word longer."""
    return mixed(numbers + words)


@F.arrow_udf(T.LongType())
def _places(phrases: pa.Array) -> pa.Array:
    """The bit of a bitmap that stands for each phrase."""
    if not len(phrases):
        return pa.array([], pa.int64())
    numbers = _located_words(b" \xff ".join(phrases.to_pylist()) + b" \xff")[2]
    ends = np.flatnonzero(numbers == _located_words(BREAK)[2])
    words = np.diff(ends, prepend=-1) - 1
    out = np.zeros(len(ends), np.uint64)
    for i in range(words.max()):
        more = np.flatnonzero(words > i)
        out[more] = _longer(out[more], numbers[(ends - words + i)[more]])
    return pa.array((out >> np.uint64(64 - BITMAP_BITS)).view(np.int64))


def _bitmap(rows: DataFrame, place: Column | None = None) -> bytes:
    """A bitmap of a fixed 2 MB with the bit ``place`` of each row, by default that of its
    ``phrase``; several phrases may share one."""
    # Spark numbers the bits of a bitmap from 1.
    place = (_places(F.col("phrase").cast("binary")) if place is None else place) + 1
    parts = rows.select(place.alias("place")).select(
        F.bitmap_bucket_number("place").alias("part"), F.bitmap_bit_position("place").alias("bit")
    )
    out = bytearray((1 << BITMAP_BITS) // 8)
    for part, bits in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        out[(part - 1) * 4096 : part * 4096] = bits
    return bytes(out)


def _holds(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers >> np.uint64(64 - BITMAP_BITS)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Languages with texts of about ``COUNTED_BYTES``, in which a break is a word of its own."""
    waiting: dict[str, list[bytes]] = {}
    size = 0

    def joined() -> Iterator[tuple[str, bytes]]:
        for lang, held in waiting.items():
            yield lang, b"\xff " + b" \xff ".join(held) + b" \xff"

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for part in _stretches(text.as_py().translate(_PLAIN)):
                waiting.setdefault(lang, []).append(part.replace(BREAK, b" \xff "))
                size += len(part)
                if size >= COUNTED_BYTES:
                    yield from joined()
                    waiting, size = {}, 0
    yield from joined()


class _Chosen:
    """The phrases to count: of as many words as ``widths`` holds and, if there are bitmaps,
    those of a beginning in ``grown`` and a word in ``last``, and those in ``asked``."""

    def __init__(self, widths: set[int], grown: bytes | None = None, last: bytes | None = None, asked: bytes | None = None):
        self.widths, self.grown, self.last, self.asked = widths, grown, last, asked

    def among(self, numbers: np.ndarray, real: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each width, where the phrases start and their numbers; ``real`` words are no breaks."""
        growing, lasting, asking = (None if m is None else np.frombuffer(m, np.uint8) for m in (self.grown, self.last, self.asked))
        ends = real if lasting is None else real & _holds(lasting, _longer(np.zeros(1, np.uint64), numbers))
        phrase = np.zeros(len(numbers), np.uint64)
        whole = np.ones(len(numbers), bool)
        for width in range(1, max(self.widths) + 1):
            n = len(numbers) - width + 1
            if n < 1:
                return
            before = phrase[:n]
            phrase = _longer(before, numbers[width - 1 :])
            whole = whole[:n] & real[width - 1 :]
            if width in self.widths:
                at = np.flatnonzero(whole & ends[width - 1 :])
                if growing is not None:
                    at = at[_holds(growing, before[at]) | _holds(asking, phrase[at])]
                yield width, at, phrase[at]


def _frequent(texts: DataFrame, chosen: _Chosen, least: int) -> bytes:
    """A bitmap with all chosen phrases that occur ``least`` times or more, and few others.

    Phrases are counted by 32 bits of their numbers. Those that share them are counted as one,
    which never makes a count too low.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop = _located_words(BREAK)[2]
        for _, text in _blocks(batches):
            numbers = _located_words(text)[2]
            found = [f >> np.uint64(32) for _, _, f in chosen.among(numbers, numbers != stop)]
            short = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.uint32))
            first = np.flatnonzero(np.concatenate([[True], short[1:] != short[:-1]])[: len(short)])
            counts = np.diff(first, append=len(short)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(short[first].view(np.int32)), pa.array(counts)], ["number", "a"])

    counts = texts.mapInArrow(count, "number int, a int").groupBy("number").agg(F.sum("a").alias("a"))
    return _bitmap(counts.where(F.col("a") >= least), F.shiftrightunsigned("number", 32 - BITMAP_BITS).cast("bigint"))


def _counted(texts: DataFrame, chosen: _Chosen, frequent: bytes | None = None) -> DataFrame:
    """Counts of the chosen phrases, in the columns ``lang`` and ``text`` (binary).

    Those that are not in the bitmap ``frequent`` are left out. ``every`` and ``any`` join the
    words before (upper half) and after (lower half) all occurrences by bitwise and and or.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop = _located_words(BREAK)[2]
        for lang, text in _blocks(batches):
            starts, ends_at, numbers = _located_words(text)
            real = numbers != stop
            around = np.where(real, numbers & np.uint64(0xFFFFFFFF) | np.uint64(1), np.uint64(0))
            for width, at, found in chosen.among(numbers, real):
                if frequent is not None:
                    held = _holds(np.frombuffer(frequent, np.uint8), found)
                    at, found = at[held], found[held]
                if not len(at):
                    continue
                order = np.argsort(found, kind="stable")
                at, found = at[order], found[order]
                first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
                sides = around[at - 1] << np.uint64(32) | around[at + width]
                spans = zip(starts[at[first]].tolist(), ends_at[at[first] + width - 1].tolist(), strict=True)
                found = [text[i:j] for i, j in spans]
                if width > 1:
                    found = [b" ".join(p.split()) if b"  " in p else p for p in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(first), pa.string()),
                        pa.array(found, pa.binary()).view(pa.string()),
                        pa.array(np.diff(np.append(first, len(at)))),
                        pa.array(np.bitwise_and.reduceat(sides, first).view(np.int64)),
                        pa.array(np.bitwise_or.reduceat(sides, first).view(np.int64)),
                    ],
                    ["lang", "phrase", "a", "every", "any"],
                )

    counts = texts.mapInArrow(count, COUNTED).groupBy("lang", "phrase")
    return counts.agg(F.sum("a").alias("a"), F.bit_and("every").alias("every"), F.bit_or("any").alias("any"))


def _words(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def _scored(phrases: DataFrame, known: DataFrame, sizes: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, a, words) with ``n``, their least-scoring cut, and ``missing``:
    the parts that ``known`` has no count of.

    A part occurs at least as often as the whole, so a cut with a missing part has at most
    the score that it gets here.
    """
    cuts = phrases.join(sizes, "lang").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns(
        {"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")}
    )
    left = known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    cuts = cuts.join(left, ["lang", "left"], "left").join(right, ["lang", "right"], "left")
    score = F.expr(
        "1000 * (cast(a as decimal(19,0)) * cast(n as decimal(14,0)))"
        " div (cast(coalesce(l, a) as decimal(19,0)) * cast(coalesce(r, a) as decimal(19,0)))"
    )
    missing = F.array_compact(F.array(F.when(F.col("l").isNull(), F.col("left")), F.when(F.col("r").isNull(), F.col("right"))))
    best = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a", "words", "n").agg(best.alias("cut"), F.flatten(F.collect_list(missing)).alias("missing"))
    return scored.select("lang", "phrase", "a", "words", "n", "cut.score", "cut.l", "cut.r", "missing")


def set_phrases(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000, wave: int = WAVE
) -> DataFrame:
    """The ``top`` phrases of each language with the highest scores.

    Columns: lang, rank (from 1), phrase, a, l, r, n, score. A-Z count as a-z. Texts are cut
    into pieces at ``. , ; : ! ?`` and line breaks, and phrases lie within a piece; words
    stand between spaces and tabs. Phrases occur at least ``least`` times, repeats and
    overlaps included. Equal scores are ordered by count, then by phrase. A null language is
    ``und``; null texts have no words. An empty table gives no rows.
    """
    texts = documents.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text")
    )
    # Only what occurs often enough is kept, but n counts all words: rare ones become one row.
    frequent = F.when(F.col("a") >= least, F.col("phrase")).alias("phrase")
    counted = _counted(texts, _Chosen({1})).groupBy("lang", frequent)
    counted = counted.agg(F.sum("a").alias("a"), F.bit_and("every").alias("every"), F.bit_or("any").alias("any"))
    counted = saved(counted, "word-counts")
    sizes = saved(counted.groupBy("lang").agg(F.sum("a").alias("n")), "language-sizes")

    def often(counts: DataFrame) -> DataFrame:
        """``kept``: no longer phrase that holds this one occurs as often."""
        every, differing = F.col("every"), F.col("every").bitwiseXOR(F.col("any"))
        before = (F.shiftrightunsigned(differing, 32) == 0) & (F.shiftrightunsigned(every, 32) != 0)
        after = (differing.bitwiseAND(0xFFFFFFFF) == 0) & (every.bitwiseAND(0xFFFFFFFF) != 0)
        words = _words("phrase")
        return counts.where(F.col("a") >= least).select("lang", "phrase", "a", words.alias("words"), ((words == MOST_WORDS) | ~(before | after)).alias("kept"))

    known = saved(often(counted.where(F.col("phrase").isNotNull())), "phrases").withColumn("grown", F.lit(False))
    last = _bitmap(known)
    pending = known.where("words > 1").select("lang", "phrase", "a", "words")
    best = _scored(pending, known, sizes)
    share = FIRST_SHARE
    while True:
        # Phrases with a missing part wait for its count; the others may be among the best.
        scored = saved(_scored(pending, known, sizes), "phrase-scores")
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        settled = best.union(scored.where(F.size("missing") == 0))
        floor = settled.withColumn("place", place).where(F.col("place") == top).select("lang", F.col("score").alias("floor"))
        limits = saved(sizes.join(floor, "lang", "left").withColumn("floor", F.coalesce("floor", F.lit(0))), "score-floors")
        floors = limits.select("lang", "floor")
        best = saved(settled.join(floors, "lang").where("score >= floor").drop("floor"), "best-phrases")
        waiting = scored.where(F.size("missing") > 0).join(floors, "lang").where("score >= floor")
        asked = saved(waiting.select("lang", F.explode("missing").alias("phrase")).distinct(), "asked-phrases")

        frontier = known.where(~F.col("grown") & (F.col("words") < MOST_WORDS)).join(limits, "lang")
        frontier = frontier.withColumn("bound", F.expr("1000 * cast(n as decimal(19,0)) div a")).where("bound >= floor")
        frontier = frontier.select("lang", "phrase", "words", "a", F.floor(F.log2("bound")).alias("band"))
        bands = sorted(frontier.groupBy("band").agg(F.count("*"), F.sum("a")).collect(), reverse=True)
        widths = {r[0] for r in asked.select(_words("phrase")).distinct().collect()}
        if not bands and not widths:
            break
        most = share * (sizes.agg(F.sum("n")).first()[0] or 0)
        lowest, rows, occurrences, taken = None, 0, 0, 0
        for band, more_rows, more in bands:
            rows, occurrences = rows + more_rows, occurrences + more
            if lowest is not None and (rows > wave or occurrences > most):
                break
            lowest, taken = band, occurrences
        few = taken < FEW * most / share
        share *= GROWTH
        chosen = saved(frontier.where(F.col("band") >= F.lit(lowest)).select("lang", "phrase", "words"), "grown-phrases")
        widths |= {r[0] + 1 for r in chosen.select("words").distinct().collect()}
        longer = _Chosen(widths, _bitmap(chosen), last, _bitmap(asked))
        counts = _counted(texts, longer, None if few else _frequent(texts, longer, least))
        found = saved(often(counts), "longer-phrases")
        beginning = F.expr("substring_index(phrase, ' ', words - 1)")
        wanted = found.withColumn("beginning", beginning).join(
            chosen.select("lang", F.col("phrase").alias("beginning")), ["lang", "beginning"], "left_semi"
        ).select("lang", "phrase").union(asked).distinct()
        new = found.join(wanted, ["lang", "phrase"], "left_semi").join(known, ["lang", "phrase"], "left_anti")
        new = saved(new, "new-phrases")
        before = known.join(chosen.select("lang", "phrase", F.lit(True).alias("_now")), ["lang", "phrase"], "left")
        before = before.withColumn("grown", F.col("grown") | F.col("_now").isNotNull()).drop("_now")
        known = saved(before.unionByName(new.withColumn("grown", F.lit(False))), "phrases")
        pending = new.where("kept").union(waiting.select("lang", "phrase", "a", "words", F.lit(True))).select("lang", "phrase", "a", "words")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
