"""Reference SQL (DuckDB dialect) for the report jobs, used to check them.

Each constant states what one job returns, over views named like the tables. The
fragments below spell out the shared rules once: what counts as a point, the
haversine distance, the tokeniser and a valid report centre.
"""

# A stored location read as (lat, lon); both null unless it is exactly two numbers in range.
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
DOC_POINTS = f"""
docs_pt AS (
  SELECT *,
    CASE WHEN ok THEN try_cast(split_part(location, ',', 1) AS DOUBLE) END AS lat,
    CASE WHEN ok THEN try_cast(split_part(location, ',', 2) AS DOUBLE) END AS lon
  FROM (SELECT *, coalesce(regexp_full_match(location, '{_NUM},{_NUM}')
                  AND try_cast(split_part(location, ',', 1) AS DOUBLE) BETWEEN -90 AND 90
                  AND try_cast(split_part(location, ',', 2) AS DOUBLE) BETWEEN -180 AND 180, false) AS ok
        FROM docs))"""


def haversine(lat: str, lon: str, lat0: str, lon0: str) -> str:
    """Great-circle distance in km, Earth radius 6371.0088."""
    return (f"(2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians({lat} - {lat0}) / 2), 2)"
            f" + cos(radians({lat0})) * cos(radians({lat})) * pow(sin(radians({lon} - {lon0}) / 2), 2)))))")


def split(s: str) -> str:
    """Split on single spaces, trailing empties dropped, '' gives [''], blanks give []."""
    return (f"(CASE WHEN {s} = '' THEN [''] WHEN rtrim({s}, ' ') = '' THEN []::VARCHAR[]"
            f" ELSE string_split(rtrim({s}, ' '), ' ') END)")


STATUS_POINTS = """
status_pt AS (
  SELECT *, CASE WHEN geo IS NOT NULL AND isfinite(geo.lat) AND isfinite(geo.lon)
                  AND geo.lat BETWEEN -90 AND 90 AND geo.lon BETWEEN -180 AND 180
             THEN geo.lat END AS lat,
            CASE WHEN geo IS NOT NULL AND isfinite(geo.lat) AND isfinite(geo.lon)
                  AND geo.lat BETWEEN -90 AND 90 AND geo.lon BETWEEN -180 AND 180
             THEN geo.lon END AS lon
  FROM statuses)"""

NEAR_SF = f"""{DOC_POINTS},
near AS (SELECT * FROM docs_pt WHERE lat IS NOT NULL AND {haversine('lat', 'lon', '37.7749', '-122.4194')} <= 50)"""

VALID_PLACES = """
valid_places AS (
  SELECT place_id, lat AS plat, lon AS plon, km FROM places
  WHERE isfinite(lat) AND isfinite(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    AND km IS NOT NULL AND isfinite(km) AND km >= 0)"""

PLACE_NEAR = f"""{DOC_POINTS},{VALID_PLACES},
place_near AS (
  SELECT p.place_id, d.*, {haversine('d.lat', 'd.lon', 'p.plat', 'p.plon')} AS distance_km
  FROM docs_pt d JOIN valid_places p ON {haversine('d.lat', 'd.lon', 'p.plat', 'p.plon')} <= p.km
  WHERE d.lat IS NOT NULL)"""


def _words(source: str, keep: str = "") -> str:
    return f"""
words AS (
  SELECT {keep} w AS word FROM (
    SELECT {keep} unnest({split('v')}) AS w FROM (
      SELECT {keep} unnest([docid, message, hashTags, location]) AS v FROM {source}) WHERE v IS NOT NULL)
  WHERE w <> '(null)')"""


def _tags(source: str, keep: str = "") -> str:
    return f"""
tags AS (SELECT {keep} unnest({split("coalesce(hashTags, '')")}) AS tag FROM {source})"""


TOP_TAGS_NEARBY = f"""WITH {NEAR_SF},{_tags('near')}
SELECT tag, count(*) AS cnt FROM tags GROUP BY tag ORDER BY cnt DESC, tag LIMIT 40"""

TAG_COUNTS_NEARBY = f"""WITH {NEAR_SF},{_tags('near')}
SELECT tag, count(*) AS cnt FROM tags GROUP BY tag"""

WORD_COUNTS_NEARBY = f"""WITH {NEAR_SF},{_words('near')}
SELECT word, count(*) AS cnt FROM words GROUP BY word"""

TAG_STRING_COUNTS = f"""WITH {NEAR_SF}
SELECT coalesce(hashTags, '') AS hashTags, count(*) AS cnt FROM near GROUP BY 1"""

TOP_TAGS_ALL = f"""WITH {_tags('docs')}
SELECT tag, count(*) AS cnt FROM tags GROUP BY tag ORDER BY cnt DESC, tag LIMIT 40"""

TOP_WORDS_ALL = f"""WITH {_words('docs')}
SELECT word, count(*) AS cnt FROM words GROUP BY word ORDER BY cnt DESC, word LIMIT 40"""

LOCATION_REPORT = f"""WITH {NEAR_SF},{_tags('near')},{_words('near')},
tag_rank AS (SELECT tag AS token, count(*) AS cnt FROM tags GROUP BY 1 ORDER BY cnt DESC, token LIMIT 40),
word_rank AS (SELECT word AS token, count(*) AS cnt FROM words GROUP BY 1 ORDER BY cnt DESC, token LIMIT 40),
tr AS (SELECT token, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, token) AS INTEGER) AS pos FROM tag_rank),
wr AS (SELECT token, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, token) AS INTEGER) AS pos FROM word_rank)
SELECT 'top tags' AS section, pos, token || ',' || cnt AS line FROM tr
UNION ALL SELECT 'top words', pos, token || ',' || cnt FROM wr
UNION ALL SELECT 'top NC', pos, token FROM wr"""

TOP_TAGS_PER_PLACE = f"""WITH {PLACE_NEAR},{_tags('place_near', 'place_id,')},
counts AS (SELECT place_id, tag, count(*) AS cnt FROM tags GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY place_id ORDER BY cnt DESC, tag) AS INTEGER) AS rank FROM counts)
SELECT place_id, rank, tag, cnt FROM ranked WHERE rank <= 40"""

TOP_WORDS_PER_PLACE = f"""WITH {PLACE_NEAR},{_words('place_near', 'place_id,')},
counts AS (SELECT place_id, word, count(*) AS cnt FROM words GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY place_id ORDER BY cnt DESC, word) AS INTEGER) AS rank FROM counts)
SELECT place_id, rank, word, cnt FROM ranked WHERE rank <= 40"""

NEARBY_COUNTS_PER_PLACE = f"""WITH {PLACE_NEAR}
SELECT v.place_id, count(n.place_id) AS n_rows, count(DISTINCT n.docid) AS n_docids
FROM valid_places v LEFT JOIN place_near n ON n.place_id = v.place_id GROUP BY v.place_id"""

PLACE_DOCS = f"""WITH {PLACE_NEAR}
SELECT place_id, docid, distance_km FROM place_near"""

TOP_TAGS_NEARBY_STATUSES = f"""WITH {STATUS_POINTS},
near AS (SELECT * FROM status_pt WHERE lat IS NOT NULL AND {haversine('lat', 'lon', '37.7749', '-122.4194')} <= 50),
tags AS (SELECT unnest({split("coalesce(array_to_string(hashtags, ' '), '')")}) AS tag FROM near)
SELECT tag, count(*) AS cnt FROM tags GROUP BY tag ORDER BY cnt DESC, tag LIMIT 40"""

STATUS_PLACE_COUNTS = f"""WITH {STATUS_POINTS},{VALID_PLACES}
SELECT p.place_id, count(*) AS n_rows
FROM status_pt s JOIN valid_places p ON {haversine('s.lat', 's.lon', 'p.plat', 'p.plon')} <= p.km
WHERE s.lat IS NOT NULL GROUP BY p.place_id"""

TAG_TRENDS_PER_PLACE = f"""WITH {STATUS_POINTS},{VALID_PLACES},
near AS (
  SELECT p.place_id, CAST(s.created_at AT TIME ZONE 'UTC' AS DATE) AS day, s.hashtags
  FROM status_pt s JOIN valid_places p ON {haversine('s.lat', 's.lon', 'p.plat', 'p.plon')} <= p.km
  WHERE s.lat IS NOT NULL),
tags AS (SELECT place_id, day, unnest({split("coalesce(array_to_string(hashtags, ' '), '')")}) AS tag FROM near),
daily AS (SELECT place_id, day, tag, count(*) AS cnt FROM tags GROUP BY ALL),
joined AS (
  SELECT d.place_id, d.day, d.tag, d.cnt, coalesce(b.cnt, 0) AS prev_cnt, d.cnt - coalesce(b.cnt, 0) AS change
  FROM daily d LEFT JOIN daily b ON b.place_id = d.place_id AND b.tag = d.tag AND b.day = d.day - INTERVAL 1 DAY),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY place_id, day ORDER BY change DESC, tag) AS INTEGER) AS rank
  FROM joined WHERE change > 0)
SELECT place_id, day, rank, tag, cnt, prev_cnt, change FROM ranked WHERE rank <= 10"""

LOCAL_TAGS_PER_PLACE = f"""WITH {PLACE_NEAR},{_tags('place_near', 'place_id,')},
store_tags AS (SELECT unnest({split("coalesce(hashTags, '')")}) AS tag FROM docs),
store AS (SELECT tag, count(*) AS store_cnt FROM store_tags GROUP BY tag),
near AS (SELECT place_id, tag, count(*) AS cnt FROM tags GROUP BY ALL),
counts AS (
  SELECT *, sum(cnt) OVER (PARTITION BY place_id) AS total, (SELECT count(*) FROM store_tags) AS store_total
  FROM near JOIN store USING (tag)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY cnt * store_total - store_cnt * total DESC, tag) AS rank
  FROM counts WHERE cnt * store_total > store_cnt * total)
SELECT place_id, rank::INTEGER AS rank, tag, cnt, cnt / total AS share, store_cnt / store_total AS store_share
FROM ranked WHERE rank <= 40"""
