"""Reference SQL (DuckDB dialect) for the data-quality summary."""

from quarry.plans.catalog_sql import REJECTED_VIDEO_ROWS_SQL
from quarry.plans.receipts_sql import REJECTED_RECEIPT_CELLS_SQL
from quarry.plans.users_sql import REJECTED_USER_ROWS_SQL

REJECTED_REASON_COUNTS_SQL = f"""
SELECT 'video_rows' AS source, reason, count(*) AS n FROM ({REJECTED_VIDEO_ROWS_SQL}) GROUP BY reason
UNION ALL
SELECT 'user_rows' AS source, reason, count(*) AS n FROM ({REJECTED_USER_ROWS_SQL}) GROUP BY reason
UNION ALL
SELECT 'receipt_cells' AS source, reason, count(*) AS n FROM ({REJECTED_RECEIPT_CELLS_SQL}) GROUP BY reason
"""
