"""Letter n-grams of long texts are counted whole, wherever the text is cut into blocks."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from quarry.llm import language

TEXTS = ["Ein Satz, der   weiter geht.", "a", " a ", "ab  cd", "12 x 34", "    y    z", "\u0130stanbul \u00c9t\u00e9 \u65e5\u672c\u8a9e"]


@pytest.mark.parametrize("block", [1, 2, 3, 5, 1 << 20])
def test_counts_do_not_depend_on_the_blocks(monkeypatch, block):
    whole = [language.term_counts(t) for t in TEXTS]
    monkeypatch.setattr(language, "BLOCK", block)
    for text, expected in zip(TEXTS, whole, strict=True):
        assert np.array_equal(language.term_counts(text), expected)
        words = "".join(c.lower()[0] if c.isalpha() else " " for c in text).split()
        line = f" {' '.join(words)} "
        grams = Counter(line[i : i + n] for n in (2, 3) for i in range(len(line) - n + 1))
        assert expected.sum() == grams.total()


def test_a_text_without_letters_has_no_counts(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 2)
    assert language.term_counts("12 34 ...") is None and language.term_counts("") is None
