"""Pack tokenized documents into sequences of a fixed length by bounded-space best fit.

Each document ends in a separator token. One longer than a sequence is cut into full
pieces, of which the first holds the rest. A task keeps a fixed number of open sequences,
found by their free space through a bitset: a piece goes where it leaves the least room.
When a new sequence must be opened and all places are taken, the fullest closes.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import SPLIT_PATTERN, Codec
from quarry.llm.ordering import saved

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
OPEN_SEQUENCES = 1 << 16
#: Pieces that one task packs, on average. Each leaves its last sequences partly filled.
PIECES_PER_TASK = 100_000


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> bytes:
    """The contents of a byte-level BPE file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Tokenizer:
    """The tokenizer of a JSON file. Added tokens that a text spells out become their ids.

    A run of about a million spaces is too much for the fast encoder's regular expressions;
    such texts are encoded by ``Codec``, which gives the same ids.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        self.ranks, self.added = ranks, added
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.codec: Codec | None = None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.codec = self.codec or Codec(self.ranks)
        parts = re.split("(" + "|".join(map(re.escape, self.added)) + ")", text) if self.added else [text]
        packed = (self.added[p].to_bytes(4, "little") if p in self.added else self.codec.encode(p) for p in parts)
        return np.frombuffer(b"".join(packed), "<u4")


@lru_cache(maxsize=1)
def tokenizer(vocabulary: bytes) -> Tokenizer:
    """The tokenizer of a JSON file's contents, whose ids follow the order of its merges.

    The file writes bytes that don't print as characters from U+0100 on, in order.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(rest)}
    model = json.loads(vocabulary)
    added = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}
    return Tokenizer(ranks, added)


class OpenSequences:
    """A fixed number of open sequences, keyed by their free space.

    Bit ``n`` of ``spaces`` is set while a sequence with ``n`` free tokens is open, so the
    best fit for a piece is the lowest set bit from its length on, and the fullest
    sequence is the lowest set bit of all.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.size, self.most_open = size, most_open
        self.spaces, self.open, self.made = 0, 0, 0
        self.by_space: dict[int, list[int]] = {}

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of 1 to ``size`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open >= self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, number = self.size, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(number)
            self.spaces |= 1 << left
            self.open += 1
        return number, self.size - space


def token_pieces(documents: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each document: its key, ``piece`` (from 0), ``start``, ``length`` and ``ids``.

    ``ids`` are packed as little-endian unsigned 32-bit integers. A null or empty text has
    one piece with the separator alone.
    """
    kind = documents.schema[key].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = []
                for k, t in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                    ids = np.append(encoder.encode(t or ""), SEPARATOR).astype("<u4")
                    first = len(ids) % size or size
                    for piece, start in enumerate([0, *range(first, len(ids), size)]):
                        own = ids[start : start + size if piece else first]
                        rows.append((k.as_py(), piece, start, len(own), own.tobytes()))
                kinds = (part.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["key", "piece", "start", "length", "ids"]
                )

    schema = f"{key} {kind.simpleString()}, piece int, start long, length long, ids binary"
    return documents.select(key, text).mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, key: str = "doc_id", size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Columns ``piece`` and ``length`` are needed; others are carried along. Pieces are
    spread evenly over tasks, and each packs the longest first, which wastes least as long
    as its sequences can stay open. The result does not depend on the rows' order.
    """
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    scrambled = F.xxhash64(key, "piece")
    dealt = pieces.repartition(tasks, scrambled).sortWithinPartitions(F.desc("length"), scrambled, key, "piece")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(size, open_sequences)
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            places = [bins.place(n) for n in batch.column("length").to_pylist()]
            numbers = pa.array([first + n for n, _ in places], pa.int64())
            offsets = pa.array([o for _, o in places], pa.int64())
            yield batch.append_column("sequence_id", numbers).append_column("offset", offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each document goes, with a CRC-32 of its ids (``ids_crc32``).

    The ids themselves stay behind: with ``token_pieces`` they can be made again and joined
    on ``key`` and ``piece``. An empty table gives an empty result.
    """

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.as_buffer()) for x in ids], pa.int64())

    pieces = token_pieces(documents, vocabulary, key, text)
    return place_pieces(saved(pieces.withColumn("ids_crc32", checksum("ids")).drop("ids"), "token-pieces"), key)
