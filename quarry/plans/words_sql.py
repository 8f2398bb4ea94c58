"""Reference SQL (DuckDB dialect) for the text-corpus jobs, over ``text_lines`` and
``documents``."""

_WORDS = r"""
WITH w AS (
  SELECT path, line_no, unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM text_lines
), words AS (SELECT * FROM w WHERE word <> '')
"""

WORD_COUNT_SQL = _WORDS + "SELECT word, count(*) AS n FROM words GROUP BY word"

WORD_COUNT_RESULT_FILE_SQL = WORD_COUNT_SQL

TOP_WORDS_SQL = WORD_COUNT_SQL + " ORDER BY n DESC, word DESC LIMIT 10"

WORD_COUNT_PER_FILE_SQL = _WORDS + "SELECT path, word, count(*) AS n FROM words GROUP BY path, word"

WORD_COUNT_DOCUMENTS_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""

LINE_TOKENS_SQL = r"""
WITH l AS (
  SELECT path, line_no, list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda x: x <> '') AS ws
  FROM text_lines
)
SELECT path, line_no, CAST(unnest(range(len(ws))) AS INTEGER) AS pos, unnest(ws) AS word FROM l
"""

FILE_KEYWORDS_SQL = _WORDS + """
, counts AS (SELECT path, word, count(*) AS n FROM words GROUP BY path, word)
, spread AS (SELECT word, count(*) AS df FROM counts GROUP BY word)
, files AS (SELECT count(DISTINCT path) AS total FROM text_lines)
, scored AS (
  SELECT path, word, n, n * ln(total / df) AS score FROM counts JOIN spread USING (word), files WHERE df < total
), ranked AS (
  SELECT path, row_number() OVER (PARTITION BY path ORDER BY round(score, 6) DESC, word DESC) AS rank,
    word, n, score
  FROM scored
)
SELECT path, rank, word, n, score FROM ranked WHERE rank <= 10
"""

WORD_COLLOCATIONS_SQL = r"""
WITH l AS (
  SELECT list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda x: x <> '') AS ws FROM text_lines
), occurrences AS (SELECT unnest(ws[:-2]) AS first, unnest(ws[2:]) AS second FROM l WHERE len(ws) > 1)
, pairs AS (SELECT first, second, count(*) AS o11 FROM occurrences GROUP BY 1, 2)
, sums AS (
  SELECT *, sum(o11) OVER (PARTITION BY first) AS r1, sum(o11) OVER (PARTITION BY second) AS c1, sum(o11) OVER () AS total
  FROM pairs
), cells AS (
  SELECT first, second, o11, unnest([
    {'o': o11, 'e': r1 * c1 / total},
    {'o': r1 - o11, 'e': r1 * (total - c1) / total},
    {'o': c1 - o11, 'e': (total - r1) * c1 / total},
    {'o': total - r1 - c1 + o11, 'e': (total - r1) * (total - c1) / total}
  ], recursive := true)
  FROM sums WHERE o11 >= 5 AND o11 > r1 * c1 / total
), scored AS (
  SELECT first, second, o11 AS n, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
  FROM cells GROUP BY ALL
)
SELECT first, second, n, score FROM scored ORDER BY round(score, 3) DESC, first DESC, second DESC LIMIT 100
"""
