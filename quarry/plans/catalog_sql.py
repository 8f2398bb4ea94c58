"""Reference SQL (DuckDB dialect) for the catalog jobs, over a view ``video_rows``.

Each statement restates a job's result independently of the DataFrame code; the
tests run them in DuckDB and compare.
"""

_FIELDS = r"""
WITH split AS (
  SELECT value, string_split(rtrim(value, chr(9)), chr(9)) AS p FROM video_rows
), fields AS (
  SELECT value, len(p) AS n_fields, p[1] AS video_id, p[2] AS uploader, p[3] AS age,
         p[4] AS category, p[5] AS length, p[6] AS views, p[7] AS rating
  FROM split
), complete AS (
  SELECT *,
    coalesce(length(age) >= 2 AND regexp_matches(age, '^[0-9]')
         AND length(views) >= 2 AND regexp_matches(views, '^[0-9]'), false) AS guard,
    regexp_full_match(age, '[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AS age_ok,
    regexp_full_match(views, '[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') AS views_ok,
    CASE WHEN length(rating) >= 2 AND regexp_matches(rating, '^[0-9]')
          AND regexp_full_match(rating, '[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(rating AS DOUBLE) END AS rating_d
  FROM fields WHERE n_fields >= 6
), kept AS (
  SELECT *,
    CASE WHEN guard THEN TRY_CAST(age AS DOUBLE) ELSE 0.0 END AS age_d,
    CASE WHEN guard THEN TRY_CAST(views AS DOUBLE) ELSE 0.0 END AS views_d
  FROM complete WHERE NOT guard OR (age_ok AND views_ok)
)
"""

CATEGORY_AVG_VIEWS_SQL = _FIELDS + """
SELECT category, avg(views_d) AS avg_views FROM kept GROUP BY category
"""

TOP_CATEGORIES_BY_AVG_VIEWS_SQL = CATEGORY_AVG_VIEWS_SQL + """
ORDER BY avg_views DESC, category DESC LIMIT 5
"""

CATEGORY_UPLOAD_COUNTS_SQL = _FIELDS + """
SELECT category, count(*) AS uploads FROM complete GROUP BY category
"""

UPLOADS_BY_CATEGORY_SQL = CATEGORY_UPLOAD_COUNTS_SQL + """
ORDER BY uploads DESC, category DESC LIMIT 5
"""

UPLOADER_UPLOAD_COUNTS_SQL = _FIELDS + """
SELECT uploader, count(*) AS uploads FROM complete GROUP BY uploader
"""

TOP_UPLOADERS_SQL = UPLOADER_UPLOAD_COUNTS_SQL + """
ORDER BY uploads DESC, uploader DESC LIMIT 5
"""

REJECTED_VIDEO_ROWS_SQL = _FIELDS + """
SELECT value, 'short' AS reason FROM fields WHERE n_fields < 6
UNION ALL
SELECT value, 'bad_number' AS reason FROM complete WHERE guard AND NOT (age_ok AND views_ok)
"""

CATEGORY_REPORT_SQL = _FIELDS + """
SELECT c.category, c.uploads, coalesce(k.kept, 0) AS kept, k.avg_views, c.avg_rating
FROM (SELECT category, count(*) AS uploads, avg(rating_d) AS avg_rating
      FROM complete GROUP BY category) c
LEFT JOIN (SELECT category, count(*) AS kept, avg(views_d) AS avg_views
           FROM kept GROUP BY category) k USING (category)
"""

UPLOADER_REPORT_SQL = _FIELDS + """
SELECT c.uploader, c.uploads, coalesce(k.total_views, 0.0) AS total_views, k.avg_views, c.avg_rating
FROM (SELECT uploader, count(*) AS uploads, avg(rating_d) AS avg_rating
      FROM complete GROUP BY uploader) c
LEFT JOIN (SELECT uploader, sum(views_d) AS total_views, avg(views_d) AS avg_views
           FROM kept GROUP BY uploader) k USING (uploader)
"""

TOP_VIDEOS_BY_VIEWS_SQL = _FIELDS + """
SELECT video_id, max(views_d) AS views FROM kept GROUP BY video_id
ORDER BY views DESC, video_id DESC LIMIT 10
"""

TOP_VIRAL_VIDEOS_SQL = _FIELDS + """
SELECT video_id, max(views_d / age_d) AS view_rate FROM kept WHERE age_d <> 0
GROUP BY video_id ORDER BY view_rate DESC, video_id DESC LIMIT 10
"""

CATEGORY_AVG_RATING_SQL = _FIELDS + """
SELECT category, count(rating_d) AS rated, avg(rating_d) AS avg_rating FROM complete GROUP BY category
"""

UPLOADER_AVG_VIEWS_SQL = _FIELDS + """
SELECT uploader, count(*) AS lines, avg(views_d) AS avg_views FROM kept GROUP BY uploader
"""

TOP_UPLOADERS_BY_VIEWS_SQL = _FIELDS + """
SELECT uploader, sum(views_d) AS total_views FROM kept GROUP BY uploader
ORDER BY total_views DESC, uploader DESC LIMIT 5
"""

_UNGUARDED = _FIELDS + """
, unguarded AS (
  SELECT category,
         CASE WHEN regexp_matches(views, '^[0-9]') THEN TRY_CAST(views AS DOUBLE) ELSE 0.0 END AS v
  FROM complete WHERE NOT coalesce(regexp_matches(views, '^[0-9]'), false) OR views_ok
)
"""

CATEGORY_AVG_VIEWS_UNGUARDED_SQL = _UNGUARDED + """
SELECT category, avg(v) AS avg_views FROM unguarded GROUP BY category
"""

TOP_CATEGORIES_BY_AVG_VIEWS_UNGUARDED_SQL = CATEGORY_AVG_VIEWS_UNGUARDED_SQL + """
ORDER BY avg_views DESC, category DESC LIMIT 5
"""

PARSE_VIDEO_ROWS_SQL = _FIELDS + """
SELECT video_id, uploader, age, category, length, views, rating, CAST(n_fields AS INTEGER) AS n_fields
FROM complete
"""

GUARDED_VIDEO_METRICS_SQL = _FIELDS + """
SELECT video_id, uploader, category, age_d AS age, views_d AS views FROM kept
"""

VIDEO_VIEW_RATES_SQL = _FIELDS + """
SELECT video_id, CASE WHEN age_d <> 0 THEN views_d / age_d END AS view_rate FROM kept
"""

VIDEO_RATINGS_SQL = _FIELDS + """
SELECT video_id, category, rating_d AS rating FROM complete
"""

AVG_VIEWS_CHART_SQL = f"""
SELECT list(category ORDER BY avg_views DESC, category DESC) AS labels,
       list(avg_views ORDER BY avg_views DESC, category DESC) AS data
FROM ({TOP_CATEGORIES_BY_AVG_VIEWS_SQL}) top
"""
