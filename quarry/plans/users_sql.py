"""Reference SQL (DuckDB dialect) for the user-dump jobs, over a view ``user_rows``.

Attribute values are taken with patterns rather than an XML parser; the dump's
``Id`` and ``Reputation`` values hold no entities, so the two readings agree there.
"""

_CHECKED = r"""
WITH r AS (
  SELECT value,
    regexp_extract_all(value, '([A-Za-z_:][-A-Za-z0-9_.:]*)\s*=\s*(?:"[^"]*"|''[^'']*'')', 1) AS names,
    trim(regexp_extract(value, '\sId\s*=\s*"([^"]*)"', 1)) AS id_t,
    trim(regexp_extract(value, '\sReputation\s*=\s*"([^"]*)"', 1)) AS rep_t
  FROM user_rows WHERE regexp_matches(value, '^\s*<row[\s/>]')
), c AS (
  SELECT value,
    len(names) <> len(list_distinct(names)) AS repeated,
    list_contains(names, 'Id') AS has_id,
    list_contains(names, 'Reputation') AS has_rep,
    CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(rep_t, '[+-]?[0-9]+') THEN TRY_CAST(rep_t AS BIGINT) END AS reputation
  FROM r
), checked AS (
  SELECT value, id, reputation,
    CASE WHEN repeated THEN 'repeated_attribute'
         WHEN NOT has_id THEN 'missing_id'
         WHEN NOT has_rep THEN 'missing_reputation'
         WHEN id IS NULL THEN 'bad_id'
         WHEN reputation IS NULL THEN 'bad_reputation' END AS reason
  FROM c
), valid AS (
  SELECT id, reputation FROM checked WHERE reason IS NULL
)
"""

PARSE_USER_ROWS_SQL = _CHECKED + "SELECT id, reputation FROM valid"

REJECTED_USER_ROWS_SQL = _CHECKED + "SELECT value, reason FROM checked WHERE reason IS NOT NULL"

ONE_USER_PER_REPUTATION_SQL = _CHECKED + "SELECT reputation, max(id) AS id FROM valid GROUP BY reputation"

TOP_USERS_BY_REPUTATION_SQL = ONE_USER_PER_REPUTATION_SQL + " ORDER BY reputation DESC LIMIT 10"

TOP_USERS_ALL_ROWS_SQL = _CHECKED + """
SELECT DISTINCT reputation, id FROM valid ORDER BY reputation DESC, id DESC LIMIT 10
"""

REPUTATION_HISTOGRAM_SQL = _CHECKED + """
SELECT reputation, count(DISTINCT id) AS users FROM valid GROUP BY reputation
"""

UPSERT_REP_BOARD_SQL = TOP_USERS_BY_REPUTATION_SQL.replace(
    "SELECT reputation, max(id) AS id FROM valid GROUP BY reputation ORDER BY reputation DESC LIMIT 10",
    """, top AS (SELECT reputation, max(id) AS id FROM valid GROUP BY reputation
              ORDER BY reputation DESC LIMIT 10)
SELECT reputation, info FROM rep_board WHERE reputation NOT IN (SELECT reputation FROM top)
UNION ALL
SELECT reputation, {'id': id, 'rep': reputation} AS info FROM top""",
)

SIGNUP_COHORTS_SQL = _CHECKED + r"""
, seen AS (
  SELECT id,
    try_strptime(regexp_extract(value, '\sCreationDate\s*=\s*"\s*([^"]*?)\s*"', 1), '%Y-%m-%dT%H:%M:%S.%g') AS created,
    try_strptime(regexp_extract(value, '\sLastAccessDate\s*=\s*"\s*([^"]*?)\s*"', 1), '%Y-%m-%dT%H:%M:%S.%g') AS accessed
  FROM checked WHERE id IS NOT NULL AND reason IS DISTINCT FROM 'repeated_attribute'
), people AS (
  SELECT id, min(created) AS created, max(accessed) AS accessed FROM seen WHERE created IS NOT NULL GROUP BY id
)
SELECT strftime(created, '%Y-%m') AS month, count(*) AS users,
  count(*) FILTER (accessed >= created + INTERVAL 720 HOURS) AS active_month,
  count(*) FILTER (accessed >= created + INTERVAL 8760 HOURS) AS active_year
FROM people GROUP BY 1
"""

REPUTATION_PERCENTILES_SQL = _CHECKED + """
, people AS (SELECT id, max(reputation) AS reputation FROM valid GROUP BY id)
, ranked AS (
  SELECT reputation, row_number() OVER down AS place, count(*) OVER () AS users_all,
    sum(CAST(reputation AS HUGEINT)) OVER down AS held, sum(CAST(reputation AS HUGEINT)) OVER () AS held_all
  FROM people WINDOW down AS (ORDER BY reputation DESC, id ROWS UNBOUNDED PRECEDING)
)
SELECT CAST(percent AS INTEGER) AS percent, place AS users, reputation,
  CASE WHEN held_all > 0 THEN CAST(held AS DOUBLE) / CAST(held_all AS DOUBLE) END AS share
FROM range(1, 101) AS p(percent) JOIN ranked ON place = (percent * users_all + 99) // 100
"""
