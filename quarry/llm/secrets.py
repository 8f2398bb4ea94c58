"""Find and mask credentials in texts.

Three fixed formats are matched by pattern: an assignment to a telling name, an access
key id, and a long run of hexadecimal digits. Secrets of no known format are found by
their randomness: a window slides over every run of key-like characters, its Shannon
entropy is kept up to date from the counts that change at its two ends, and one window above
the threshold of the run's character class marks the whole run, so no part of a key stays.
Known harmless strings are suppressed by an allow-list, and what surrounds a placeholder by
that; both apply to the spans found by entropy only.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "entropy")

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class CharacterClass:
    """Strings of ``alphabet`` are secret-like where ``window`` characters hold ``bits`` or
    more of entropy per character."""

    alphabet: re.Pattern
    window: int
    bits: float


#: The first class that holds a whole candidate decides. The thresholds miss 1 % of random
#: strings of 20 characters, and fewer of longer ones. A candidate must hold a digit, which
#: keeps prose out; 3 % of random strings of 20 letters and digits in both cases have none.
CLASSES = (
    CharacterClass(re.compile(r"[0-9+/_=-]+"), 20, math.inf),
    CharacterClass(re.compile(r"[0-9a-f-]+|[0-9A-F-]+"), 20, 2.88),
    CharacterClass(re.compile(r"[a-z0-9_-]+|[A-Z0-9_-]+"), 20, 3.38),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]+"), 20, 3.64),
)

#: Harmless strings that look random: UUIDs, and paths and slugs of words.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[/_=-]*([A-Za-z]+|[0-9]{1,8})([/_=-]+([A-Za-z]+|[0-9]{1,8}))*[/_=-]*",
)

#: Marks of made-up keys. They speak for ``PLACEHOLDER_REACH`` characters on either side,
#: unless they stand in a plain word of a path.
PLACEHOLDER = re.compile(r"EXAMPLE|example|xxxx|XXXX|0123456789|abcdefgh|ABCDEFGH")
PLACEHOLDER_REACH = 40
PLAIN_WORD = re.compile(r"(?<![A-Za-z0-9+])(?:[A-Z]?[a-z]+|[A-Z]+)(?![A-Za-z0-9+])")


def random_spans(run: str, kind: CharacterClass) -> list[tuple[int, int]]:
    """Joined windows of ``run`` whose entropy reaches the class's threshold.

    With counts c in a window of w characters the entropy is log2(w) - sum(c log2 c) / w,
    and moving the window by one changes two counts.
    """
    size = kind.window
    if len(run) < size or math.isinf(kind.bits):
        return []
    weight = [0.0, *(c * math.log2(c) for c in range(1, size + 1))]
    limit = (math.log2(size) - kind.bits) * size + 1e-9
    counts: dict[str, int] = {}
    total, out = 0.0, []
    for i, new in enumerate(run):
        if i >= size:
            old = run[i - size]
            c = counts[old]
            total += weight[c - 1] - weight[c]
            counts[old] = c - 1
        c = counts.get(new, 0)
        total += weight[c + 1] - weight[c]
        counts[new] = c + 1
        if i >= size - 1 and total <= limit:
            start = i - size + 1
            if out and start <= out[-1][1]:
                out[-1] = (out[-1][0], i + 1)
            else:
                out.append((start, i + 1))
    return out


def stretches(run: str) -> list[str]:
    """The parts of ``run`` that no placeholder speaks for."""
    if not PLACEHOLDER.search(run):
        return [run]
    out, at = [], 0
    for mark in PLACEHOLDER.finditer(PLAIN_WORD.sub(lambda word: "." * len(word[0]), run)):
        out.append(run[at : max(at, mark.start() - PLACEHOLDER_REACH)])
        at = mark.end() + PLACEHOLDER_REACH
    return [*out, run[at:]]


def find_spans(text: str, allowed: re.Pattern) -> list[Span]:
    """All spans of ``text`` as (kind, start, end) in code points, ordered by start, then kind."""
    found: list[Span] = [
        ("assign", m.start(), m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12
    ]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    for m in CANDIDATE.finditer(text):
        run = m[0]
        if not any(c.isdigit() for c in run) or allowed.fullmatch(run):
            continue
        kind = next(k for k in CLASSES if k.alphabet.fullmatch(run))
        if any(random_spans(part, kind) for part in stretches(run)):
            found.append(("entropy", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, allow: tuple[str, ...] = ()) -> Column:
    """The spans of secrets in a text column, as an array of (kind, start, end).

    ``allow``: patterns, besides the built-in ones, of whole strings that are no secrets.
    A null or empty text has no spans.
    """

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        allowed = re.compile("|".join(f"(?:{p})" for p in (*ALLOWED, *allow)))
        rows = [find_spans(t, allowed) if t else [] for t in texts.to_pylist()]
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        items = [dict(zip(("kind", "start", "end"), s, strict=True)) for row in rows for s in row]
        ends = [0]
        for row in rows:
            ends.append(ends[-1] + len(row))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(items, pa.struct(fields)))

    return spans(text)


def mask_secrets(documents: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``documents`` with each secret in column ``text`` replaced by ``mask``.

    Overlapping spans are masked as one. No row is dropped, null stays null, and no other
    column changes.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        allowed = re.compile("|".join(f"(?:{p})" for p in ALLOWED))
        out = []
        for t in texts.to_pylist():
            parts, at = [], 0
            for _, start, end in find_spans(t, allowed) if t else ():
                if start >= at:
                    parts += [t[at:start], mask]
                at = max(at, end)
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pa.array(out, pa.string())

    return documents.withColumn(text, masked(F.col(text)))
