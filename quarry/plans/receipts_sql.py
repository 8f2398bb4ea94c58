"""Reference SQL (DuckDB dialect) for the keyed sales-cell jobs, over ``receipt_cells``
and ``day_totals``."""

_CHECKED = r"""
WITH d AS (
  SELECT row_key, cf.sales AS sales, NULLIF(split_part(row_key, '#', 1), '') AS day,
    CASE WHEN regexp_full_match(cf.sales, '[+-]?[0-9]+') THEN TRY_CAST(cf.sales AS INTEGER) END AS amount
  FROM receipt_cells
), checked AS (
  SELECT row_key, day, amount,
    CASE WHEN day IS NULL THEN 'empty_day'
         WHEN sales IS NULL THEN 'missing_amount'
         WHEN amount IS NULL THEN 'bad_amount' END AS reason
  FROM d
)
"""

RECEIPT_DAY_KEYS_SQL = """
SELECT row_key, NULLIF(split_part(row_key, '#', 1), '') AS day FROM receipt_cells
"""

SCAN_RECEIPT_FAMILY_SQL = "SELECT row_key, cf.sales AS sales, cf.units AS units FROM receipt_cells"

VALID_RECEIPT_AMOUNTS_SQL = _CHECKED + "SELECT row_key, day, amount FROM checked WHERE reason IS NULL"

REJECTED_RECEIPT_CELLS_SQL = _CHECKED + "SELECT row_key, reason FROM checked WHERE reason IS NOT NULL"

SALES_BY_DAY_SQL = _CHECKED + """
SELECT day, CAST(sum(amount) AS BIGINT) AS total FROM checked WHERE reason IS NULL GROUP BY day
"""

SALES_BY_MONTH_SQL = _CHECKED + """
SELECT substr(day, 1, 6) AS month, CAST(sum(amount) AS BIGINT) AS total
FROM checked WHERE reason IS NULL GROUP BY 1
"""

UPSERT_DAY_TOTALS_SQL = _CHECKED + """
, new AS (SELECT day, CAST(sum(amount) AS BIGINT) AS total FROM checked WHERE reason IS NULL GROUP BY day)
SELECT day, total, checked_by FROM day_totals WHERE day NOT IN (SELECT day FROM new)
UNION ALL
SELECT n.day, n.total, o.checked_by FROM new n LEFT JOIN day_totals o USING (day)
"""

RECONCILE_DAY_TOTALS_SQL = _CHECKED + """
, sums AS (SELECT day, CAST(sum(amount) AS BIGINT) AS total FROM checked WHERE reason IS NULL GROUP BY day)
SELECT coalesce(o.day, n.day) AS day, o.total AS stored_total, n.total AS sales_total, o.checked_by,
  CASE WHEN o.day IS NULL THEN 'unstored' WHEN n.day IS NULL THEN 'unsupported'
       WHEN o.total = n.total THEN 'same' ELSE 'changed' END AS status
FROM day_totals o FULL JOIN sums n ON o.day = n.day
"""

STORE_MONTHLY_RANKING_SQL = r"""
WITH d AS (
  SELECT meta.store AS store, split_part(row_key, '#', 1) AS day,
    CASE WHEN regexp_full_match(cf.sales, '[+-]?[0-9]+') THEN TRY_CAST(cf.sales AS INTEGER) END AS amount
  FROM receipt_cells
), totals AS (
  SELECT store, substr(day, 1, 6) AS month, CAST(sum(amount) AS BIGINT) AS total
  FROM d
  WHERE regexp_full_match(day, '[0-9]{8}') AND day >= '00010101' AND try_strptime(day, '%Y%m%d') IS NOT NULL
    AND amount IS NOT NULL AND store IS NOT NULL
  GROUP BY 1, 2
)
SELECT n.store, n.month, n.total, CAST(rank() OVER (PARTITION BY n.month ORDER BY n.total DESC) AS INTEGER) AS place,
  p.total AS previous, n.total - p.total AS change
FROM totals n LEFT JOIN totals p
  ON n.store = p.store AND strptime(n.month, '%Y%m') = strptime(p.month, '%Y%m') + INTERVAL 1 MONTH
"""
