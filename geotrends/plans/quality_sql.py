"""Reference SQL (DuckDB dialect) for the data checks and record conversions."""

from geotrends.plans.reports_sql import DOC_POINTS

PARSE_LOCATIONS = f"""WITH {DOC_POINTS}
SELECT docid, location, lat, lon FROM docs_pt WHERE location IS NOT NULL"""

VALIDATE_PLACES = """
SELECT place_id, reason IS NULL AS valid, reason FROM (
  SELECT place_id, CASE
    WHEN NOT coalesce(isfinite(lat) AND lat BETWEEN -90 AND 90, false) THEN 'bad_lat'
    WHEN NOT coalesce(isfinite(lon) AND lon BETWEEN -180 AND 180, false) THEN 'bad_lon'
    WHEN NOT coalesce(isfinite(km) AND km >= 0, false) THEN 'bad_km' END AS reason
  FROM places)"""

VALIDATE_STATUSES = """
SELECT id, received_at, reason FROM (
  SELECT id, received_at, CASE
    WHEN geo.lat IS NULL OR geo.lon IS NULL THEN 'missing_part'
    WHEN NOT isfinite(geo.lat) OR NOT isfinite(geo.lon) THEN 'not_finite'
    WHEN geo.lat NOT BETWEEN -90 AND 90 OR geo.lon NOT BETWEEN -180 AND 180 THEN 'out_of_range' END AS reason
  FROM statuses WHERE geo IS NOT NULL)
WHERE reason IS NOT NULL"""

DUPLICATE_DOCIDS = """
SELECT docid, count(*) AS n_rows, count(DISTINCT (message, hashTags, location)) AS n_versions
FROM docs GROUP BY docid HAVING count(*) >= 2"""

FIELD_ROWS = """
SELECT doc_key, e.key AS field, e.value AS value
FROM (SELECT doc_key, unnest(map_entries(fields)) AS e FROM index_records)
WHERE e.value IS NOT NULL"""

STRINGIFY_RECORDS = """
SELECT map_from_entries(list_filter(map_entries(fields), lambda e: e.value IS NOT NULL)) AS fields
FROM index_records"""

RECORDS_TO_DOCS = """
SELECT map_extract_value(fields, 'docid') AS docid, map_extract_value(fields, 'message') AS message,
       coalesce(map_extract_value(fields, 'hashTags'), '') AS hashTags,
       map_extract_value(fields, 'location') AS location
FROM index_records"""

COMPACT_DOCS = """SELECT docid, message, hashTags, location, write_id FROM docs"""
