"""Byte-level BPE encoding and decoding with a lazily built finite-state transducer.

The merge rules are compiled on demand into a transducer. Its state is the token emitted
last; it reads the longest vocabulary entry ahead and emits the longest beginning of it
that BPE would leave standing beside the last token. Each such arc is worked out when a
text first needs it and then kept. Trying them from the longest down makes the machine
deterministic: a token is final once the next one fits, at most one vocabulary entry
ahead, and the few after which nothing fits are taken back. Every place in
a word has one encoding up to it, so no place is tried twice and the work is linear in
the text, also for a word of many megabytes.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the rank files' tokenizers split a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of a word up to which its encoding is remembered, and how many words are.
CACHED_WORD_CHARS = 48
CACHED_WORDS = 250_000
#: Arcs kept at a time; beyond it, they are worked out anew.
CACHED_ARCS = 500_000

def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The contents of a rank file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Transducer:
    """Encodes single words. ``ranks``: the id, which is also the merge rank, of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {i: t for t, i in ranks.items()}
        #: The length of the longest token that begins with three given bytes.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            if len(token) > 2:
                self.reach[token[:3]] = max(self.reach.get(token[:3], 3), len(token))
        self.arcs: dict[int, bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}

    def split(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self.halves:
            top = self.ranks[token]
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, top) for a, b in zip(parts, parts[1:], strict=False)]
                at = ranks.index(min(ranks))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The tokens that stand at one edge (0: left, 1: right) while ``token`` is merged,
        each with the rank of the merge that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            part, until = self.token_bytes[token], token
            known = self.edges[side][token] = [(part, len(self.ranks) + 256)]
            while halves := self.split(part):
                part = halves[side]
                known.append((part, until))
                until = self.ranks[part]
        return known

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side.

        It does unless a merge across their border comes before those that take its two
        parts away; of equal merges, the left one comes first. A token sequence is the
        encoding of its bytes if this holds for all neighbours.
        """
        rank = self.ranks.get
        starts = self.edge(right, 0)
        for a, a_until in self.edge(left, 1):
            for b, b_until in starts:
                merged = rank(a + b)
                if merged is not None and merged < a_until and merged <= b_until:
                    return False
        return True

    def arc(self, last: int, token: int) -> bool:
        """Work out whether ``token`` leads on from state ``last``."""
        if len(self.arcs) >= CACHED_ARCS:
            self.arcs.clear()
        fits = self.arcs[last << 32 | token] = last < 0 or self.may_follow(last, token)
        return fits

    def encode(self, word: bytes) -> list[int]:
        ranks, reach, known = self.ranks, self.reach, self.arcs.get
        if word in ranks:
            return [ranks[word]]
        at, last, size = 0, -1, len(word)
        out: list[int] = []
        closed: set[int] = set()
        while at < size:
            ahead = word[at : at + reach.get(word[at : at + 3], 2)]
            while ahead:
                token = ranks.get(ahead)
                if token is not None and at + len(ahead) not in closed:
                    fits = known(last << 32 | token)
                    if fits or fits is None and self.arc(last, token):
                        out.append(token)
                        last = token
                        at += len(ahead)
                        break
                ahead = ahead[:-1]
            else:
                closed.add(at)
                at -= len(self.token_bytes[out.pop()])
                last = out[-1] if out else -1
        return out


class _Words(dict):
    """Encodings of short words as packed ids, filled on demand."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, word: str) -> bytes:
        ids = self.transducer.encode(word.encode("utf-8", "surrogatepass"))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


class Codec:
    """Encodes and decodes whole texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.words = _Words(Transducer(ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(self.tokens.take(pa.array(ids, pa.int32())).to_pylist())

    def decode_lists(self, lists: pa.Array) -> pa.Array:
        """The bytes of each list of ids. Arrow puts the tokens' bytes side by side, so only
        the borders between lists are left to find."""
        parts = self.tokens.take(lists.values)
        borders = np.frombuffer(parts.buffers()[1], np.int32)[parts.offset :][lists.offsets.to_numpy()]
        borders = pa.py_buffer(np.ascontiguousarray(borders))
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, borders, parts.buffers()[2]])

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of each chunk of ids as soon as its characters are complete.

        An incremental UTF-8 state machine keeps the bytes of a character that a token
        boundary cuts; bytes that can't be UTF-8 become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            yield machine.decode(self.decode(chunk))
        yield machine.decode(b"", True)


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> Codec:
    """The codec of a rank file's contents, built once in each Python process."""
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    return Codec({base64.b64decode(token): int(rank) for token, rank in pairs})


def _lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int64)
    if ends[-1] >= 2**31:
        raise ValueError("an Arrow batch holds more than 2^31 tokens; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    ids = np.frombuffer(b"".join(packed), dtype="<u4").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))


def encode(text: Column, rank_lines: bytes) -> Column:
    """Token ids (``array<int>``) of a text column. A null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = codec(rank_lines)
        return _lists([encoder.encode(t) if (t := x.as_py()) else b"" for x in texts])

    # Without this mark, Spark would encode anew inside each function of the ids.
    return ids.asNondeterministic()(text)


def decode(ids: Column, rank_lines: bytes) -> Column:
    """Bytes (``binary``) of a column of token ids; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        return codec(rank_lines).decode_lists(lists)

    return decoded(ids)


def each_list(lists: pa.Array) -> Iterator[np.ndarray]:
    """The entries of an Arrow array of integer lists as numpy views; null as empty."""
    values = lists.values.to_numpy(zero_copy_only=False)
    starts = lists.offsets.to_numpy()
    for i, known in enumerate(lists.is_valid().to_pylist()):
        yield values[starts[i] : starts[i + 1]] if known else values[:0]


def tokenize(documents: DataFrame, rank_lines: bytes, text: str = "text", into: str = "ids") -> DataFrame:
    """``documents`` with the token ids of its whole texts in column ``into``.

    A null or empty text has an empty list. A column called ``into`` is replaced; all
    other columns stay.
    """
    return documents.withColumn(into, encode(F.col(text), rank_lines))
