"""Data checks, record conversions and refresh samples agree with their reference SQL."""

import pytest

from geotrends import jobs
from geotrends.plans import activity_sql, quality_sql, refresh_sql, reports_sql
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    ("parse_locations", quality_sql.PARSE_LOCATIONS),
    ("validate_places", quality_sql.VALIDATE_PLACES),
    ("validate_statuses", quality_sql.VALIDATE_STATUSES),
    ("duplicate_docids", quality_sql.DUPLICATE_DOCIDS),
    ("field_rows", quality_sql.FIELD_ROWS),
    ("stringify_records", quality_sql.STRINGIFY_RECORDS),
    ("records_to_docs", quality_sql.RECORDS_TO_DOCS),
    ("compact_docs", quality_sql.COMPACT_DOCS),
    ("copy_store", quality_sql.COMPACT_DOCS),
    ("purge_deleted_docs", refresh_sql.PURGE_DELETED_DOCS),
    ("local_tags_per_place", reports_sql.LOCAL_TAGS_PER_PLACE),
    ("refresh_rejects", refresh_sql.REFRESH_REJECTS),
    ("refresh_sweep", refresh_sql.REFRESH_SWEEP),
    ("stream_top_tags_nearby", reports_sql.TOP_TAGS_NEARBY_STATUSES),
    ("stream_place_counts", reports_sql.STATUS_PLACE_COUNTS),
    ("impossible_moves", activity_sql.IMPOSSIBLE_MOVES),
    ("nearest_docs_per_place", activity_sql.NEAREST_DOCS_PER_PLACE),
    ("stream_author_bursts", activity_sql.AUTHOR_BURSTS),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, query, folder):
    root = f"{data_root()}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), query)
