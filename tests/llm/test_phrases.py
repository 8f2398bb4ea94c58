"""Set phrases against a plain count of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import phrases
from quarry.llm.phrases import set_phrases


def plain_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            for width in range(1, 6):
                for i in range(len(words) - width + 1):
                    counts[lang or "und"][tuple(words[i : i + width])] += 1
    out = []
    for lang, found in counts.items():
        n = sum(c for p, c in found.items() if len(p) == 1)
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        held = {
            p[i:j]
            for p, a in candidates.items()
            for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 100 * found[p[i:j]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in held:
                score, _, left, right = min(
                    (1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))
                )
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_rows() -> list[tuple]:
    rng = random.Random(9)
    common = [f"w{i}" for i in range(30)]
    fixed = ["New York City", "per se", "a a a", "in the long run of", "ÉTÉ é.T", "one\ttwo  three", "x of y", "of y z"]
    rows: list[tuple] = [("en", None), ("en", ""), (None, "., ;"), ("xx", "one")]
    for _ in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.2 else common[int(30 * rng.random() ** 2)] for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for w in words)
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows


@pytest.mark.parametrize(("top", "wave"), [(2000, 1 << 20), (12, 8)])
def test_phrases_equal_plain_ones_however_they_are_grown(spark, top, wave):
    rows = made_up_rows()
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    got = sorted(tuple(r) for r in set_phrases(documents, least=20, top=top, wave=wave).collect())
    assert got == plain_phrases(rows, 20, top)


def test_equal_words_have_equal_numbers_wherever_blocks_end(monkeypatch):
    text = b"  ab abc  ab " + b"x" * 40 + b" b abc " + b"x" * 40 + b" ab"
    plain = phrases._located_words(text)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 7)
    phrases._powers.cache_clear()
    starts, ends, numbers = phrases._located_words(text)
    phrases._powers.cache_clear()
    words = [text[i:j] for i, j in zip(starts, ends, strict=True)]
    assert words == text.split()
    assert len(set(numbers.tolist())) == len(set(words)) == len(set(zip(words, numbers.tolist(), strict=True)))
    assert numbers.tolist() == plain[2].tolist()


def test_rare_phrases_are_not_counted_as_texts(spark):
    # Made up for the test: one pair in every text, among pairs that occur once.
    rows = [("en", f"a{i} b{i} so on c{i} d{i}".encode()) for i in range(300)]
    texts = spark.createDataFrame(rows, "lang string, text binary").repartition(3)
    pairs = phrases._Chosen({2})
    assert phrases._counted(texts, pairs).count() == 1201
    frequent = phrases._frequent(texts, pairs, 300)
    assert [(r.phrase, r.a) for r in phrases._counted(texts, pairs, frequent).collect()] == [("so on", 300)]


def test_an_empty_table_gives_no_rows(spark):
    assert set_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
