"""Report jobs agree with their reference SQL on the sf0.01 tables and the odd copy."""

import pytest

from geotrends import jobs
from geotrends.plans import reports
from geotrends.plans import reports_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    ("top_tags_nearby", sql.TOP_TAGS_NEARBY, True),
    ("tag_counts_nearby", sql.TAG_COUNTS_NEARBY, False),
    ("word_counts_nearby", sql.WORD_COUNTS_NEARBY, False),
    ("tag_string_counts", sql.TAG_STRING_COUNTS, False),
    ("top_tags_all", sql.TOP_TAGS_ALL, True),
    ("top_words_all", sql.TOP_WORDS_ALL, True),
    ("location_report", sql.LOCATION_REPORT, False),
    ("top_tags_per_place", sql.TOP_TAGS_PER_PLACE, False),
    ("top_words_per_place", sql.TOP_WORDS_PER_PLACE, False),
    ("nearby_counts_per_place", sql.NEARBY_COUNTS_PER_PLACE, False),
    ("place_docs", sql.PLACE_DOCS, False),
    ("tag_trends_per_place", sql.TAG_TRENDS_PER_PLACE, False),
    ("top_tags_nearby_statuses", sql.TOP_TAGS_NEARBY_STATUSES, True),
]


@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, query, ordered, folder):
    from tests.conftest import data_root
    root = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, duck(root), query, ordered=ordered)


def test_report_text_is_ordered_and_never_replaces_a_folder(spark, tmp_path):
    # Made-up documents: two near San Francisco, one far away.
    rows = [("1", "the fog the bay #sf #fog", "sf fog", "37.7749,-122.4194"),
            ("2", "the bay again #sf", "sf", "37.78,-122.41"),
            ("3", "far away #nyc", "nyc", "40.71,-74.00")]
    docs = spark.createDataFrame(rows, "docid string, message string, hashTags string, location string")
    report = reports.location_report(docs)
    out = str(tmp_path / "report")
    reports.write_report_text(report, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    sections = [line.split("\t")[0] for line in lines]
    order = [reports.TAGS_SECTION, reports.WORDS_SECTION, reports.BARE_WORDS_SECTION]
    assert sections == sorted(sections, key=order.index)
    got = {tuple(line.split("\t")) for line in lines}
    assert got == {(r.section, str(r.pos), r.line) for r in report.collect()}
    assert f"{reports.TAGS_SECTION}\t1\tsf,2" in lines
    assert not any("nyc" in line for line in lines)
    with pytest.raises(Exception):
        reports.write_report_text(report, out)
    assert [r.value for r in spark.read.text(out).collect()] == lines
