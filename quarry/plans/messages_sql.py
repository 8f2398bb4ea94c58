"""Reference SQL (DuckDB dialect) for the message jobs, over ``topic_records``."""

_TOKENS = r"""
WITH m AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", ts, value
  FROM topic_records WHERE topic = 'avg'
), t AS (
  SELECT partition, "offset", ts, CAST(floor(epoch_us(ts) / 2000000) AS BIGINT) AS batch_id,
    CASE WHEN value IS NULL OR regexp_full_match(value, ' +') THEN CAST([] AS VARCHAR[])
         ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM m
), tokens AS (
  SELECT partition, "offset", ts, batch_id,
         CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word
  FROM t
), checked AS (
  SELECT *, split_part(word, ',', 1) AS key,
    CASE WHEN NOT contains(word, ',') THEN 'no_comma'
         WHEN NOT regexp_full_match(split_part(word, ',', 2), '[+-]?[0-9]+')
              OR TRY_CAST(split_part(word, ',', 2) AS INTEGER) IS NULL THEN 'bad_value' END AS reason,
    CASE WHEN contains(word, ',') AND regexp_full_match(split_part(word, ',', 2), '[+-]?[0-9]+')
         THEN TRY_CAST(split_part(word, ',', 2) AS INTEGER) END AS v
  FROM tokens
), pairs AS (SELECT * FROM checked WHERE reason IS NULL)
"""

MESSAGE_TOKENS_SQL = _TOKENS + 'SELECT partition, "offset", pos, word FROM tokens'

MESSAGE_PAIRS_SQL = _TOKENS + 'SELECT partition, "offset", pos, key, v FROM pairs'

REJECTED_MESSAGE_PAIRS_SQL = _TOKENS + """
SELECT partition, "offset", pos, word, reason FROM checked WHERE reason IS NOT NULL
"""

BATCH_TOKEN_COUNTS_SQL = _TOKENS + "SELECT batch_id, word, count(*) AS n FROM tokens GROUP BY 1, 2"

SMOOTHED_COUNTS_BATCH_SQL = _TOKENS + """
SELECT word, list_reduce(list(n ORDER BY batch_id), lambda s, x: (s + x) / 2) AS count
FROM (SELECT word, batch_id, CAST(count(*) AS DOUBLE) AS n FROM tokens GROUP BY 1, 2)
GROUP BY word
"""

RUNNING_MEAN_BY_KEY_SQL = _TOKENS + """
SELECT key, count(*) AS n, avg(CAST(v AS DOUBLE)) AS mean FROM pairs GROUP BY key
"""

HALVING_MEAN_BY_KEY_SQL = _TOKENS + """
SELECT key, list_reduce(list(CAST(v AS DOUBLE) ORDER BY ts, partition, "offset", pos),
                        lambda s, x: (s + x) / 2) AS halved
FROM pairs GROUP BY key
"""

TOKEN_TOTALS_SQL = _TOKENS + "SELECT word, count(*) AS n FROM tokens GROUP BY word"

INGEST_MESSAGES_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", ts, value,
       CAST(floor(epoch_us(ts) / 2000000) AS BIGINT) AS batch_id
FROM topic_records WHERE topic = 'avg'
"""

BURST_ALERTS_SQL = _TOKENS + """
, counts AS (SELECT word, batch_id, count(*) AS n FROM tokens GROUP BY 1, 2),
listed AS (SELECT word, list(batch_id ORDER BY batch_id) AS b, list(n ORDER BY batch_id) AS ns FROM counts GROUP BY 1),
placed AS (SELECT word, b, ns, unnest(range(2, len(ns) + 1)) AS i FROM listed),
smoothed AS (
    SELECT b[i] AS batch_id, word, ns[i] AS n,
           list_reduce(list_transform(ns[1:i - 1], lambda x: CAST(x AS DOUBLE)), lambda s, x: (s + x) / 2) AS expected
    FROM placed)
SELECT batch_id, word, n, expected FROM smoothed WHERE n > 3 * expected + 0.000001
"""

MISSING_OFFSET_RANGES_SQL = """
WITH records AS (SELECT topic, partition, "offset" AS o, min(ts) AS ts FROM topic_records GROUP BY ALL),
neighbours AS (
  SELECT topic, partition, o, ts, lag(o) OVER w AS before_o, lag(ts) OVER w AS before_ts
  FROM records WINDOW w AS (PARTITION BY topic, partition ORDER BY o)
)
SELECT topic, partition, before_o + 1 AS first_offset, o - 1 AS last_offset, o - before_o - 1 AS missing,
  before_ts, ts AS after_ts
FROM neighbours WHERE o > before_o + 1
"""

MINUTE_SUMMARY_SQL = _TOKENS + """
SELECT date_trunc('minute', ts) AS minute, key, count(*) AS n,
  first(v ORDER BY ts, partition, "offset", pos) AS first_v, last(v ORDER BY ts, partition, "offset", pos) AS last_v,
  min(v) AS min_v, max(v) AS max_v, avg(CAST(v AS DOUBLE)) AS mean
FROM pairs GROUP BY 1, 2
"""
