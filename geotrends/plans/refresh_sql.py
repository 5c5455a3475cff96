"""Reference SQL (DuckDB dialect) for the refresh jobs that output stored keys only."""

# A docs row is in the key-hash sample of seed 42 at fraction 0.1; a valid docid is an
# optional ASCII sign and ASCII digits within the signed 64-bit range.
REFRESH_REJECTS = """
WITH sampled AS (
  SELECT docid, CASE WHEN regexp_full_match(docid, '[+-]?[0-9]+') THEN try_cast(docid AS BIGINT) END AS id
  FROM docs
  WHERE ('0x' || substr(md5('42:' || docid), 1, 8))::BIGINT < 0.1 * 4294967296)
SELECT s.docid, CASE WHEN s.id IS NULL THEN 'invalid_id' ELSE 'not_found' END AS reason
FROM sampled s LEFT JOIN latest_statuses l ON l.id = s.id
WHERE l.id IS NULL"""

PURGE_DELETED_DOCS = """
SELECT docid, message, hashTags, location, write_id
FROM (SELECT *, CASE WHEN regexp_full_match(docid, '[+-]?[0-9]+') THEN try_cast(docid AS BIGINT) END AS id FROM docs)
WHERE id IS NULL OR id IN (SELECT id FROM latest_statuses)"""

REFRESH_SWEEP = """
WITH ids AS (SELECT DISTINCT docid FROM docs),
hits AS (
  SELECT docid, min(r) AS first_round FROM ids, range(1, 201) t(r)
  WHERE ('0x' || substr(md5(r || ':' || docid), 1, 8))::BIGINT < 0.1 * 4294967296
  GROUP BY docid)
SELECT i.docid, CAST(h.first_round AS INTEGER) AS first_round FROM ids i LEFT JOIN hits h USING (docid)"""
