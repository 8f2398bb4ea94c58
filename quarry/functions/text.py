"""Tokenizer expressions, all JVM-side column expressions.

Two tokenizers are in use:

- Words of a text line: maximal runs of characters other than space, tab, line feed,
  carriage return and form feed. Vertical tab and Unicode spaces (no-break, thin,
  ideographic) are word characters, so ``\\s`` must not be used.
- Tokens of a message: the message with trailing spaces removed, split at every
  single space. Empty tokens before or between spaces are kept; a message that is
  null or only spaces has no tokens, and an empty message is one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate words: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"


def words(text: Column | str) -> Column:
    """Array of the words of ``text``, in order; empty for null or blank text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.coalesce(col, F.lit("")), WORD_SEPARATORS), lambda w: w != "")


def message_tokens(value: Column | str) -> Column:
    """Array of the space-separated tokens of a message, as the streaming job splits it."""
    col = F.col(value) if isinstance(value, str) else value
    no_tokens = col.isNull() | col.rlike("^ +\\z")
    return F.when(no_tokens, F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(col), " ")
    )
