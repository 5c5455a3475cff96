"""Reference SQL (DuckDB dialect) for the jobs on authors' activity and on the nearest documents."""

from geotrends.plans.reports_sql import DOC_POINTS, STATUS_POINTS, haversine

IMPOSSIBLE_MOVES = f"""
WITH {STATUS_POINTS},
once AS (
  SELECT * FROM status_pt WHERE lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, user_id, lat, lon) = 1),
steps AS (
  SELECT user_id, id AS to_id, lag(id) OVER w AS from_id, {haversine('lat', 'lon', 'lag(lat) OVER w', 'lag(lon) OVER w')} AS km,
         (epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 1e6 AS seconds
  FROM once WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id))
SELECT user_id, from_id, to_id, km, seconds FROM steps
WHERE from_id IS NOT NULL AND km > 1 AND km > 1000 * seconds / 3600"""

NEAREST_DOCS_PER_PLACE = f"""
WITH {DOC_POINTS},
pairs AS (
  SELECT p.place_id, d.docid, min(round({haversine('d.lat', 'd.lon', 'p.lat', 'p.lon')}, 6)) AS distance_km
  FROM docs_pt d, places p
  WHERE d.lat IS NOT NULL AND isfinite(p.lat) AND isfinite(p.lon) AND p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180
  GROUP BY ALL)
SELECT place_id, row_number() OVER (PARTITION BY place_id ORDER BY distance_km, docid) AS rank, docid, distance_km
FROM pairs QUALIFY rank <= 40"""

AUTHOR_BURSTS = """
WITH posts AS (SELECT DISTINCT user_id, id, created_at FROM statuses),
marked AS (
  SELECT *, CASE WHEN created_at <= lag(created_at) OVER w + INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins
  FROM posts WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY created_at, id) AS burst FROM marked)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n_statuses
FROM numbered GROUP BY user_id, burst HAVING count(*) >= 5"""
