"""The physical plans have the shape large data needs."""

import pytest

from geotrends import jobs
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.01"


@pytest.mark.parametrize("name", [
    "top_tags_nearby", "location_report", "top_tags_per_place", "top_words_per_place", "nearby_counts_per_place",
    "place_docs", "tag_counts_nearby", "word_counts_nearby", "top_words_all", "stale_docs", "refresh_rejects",
    "approx_distinct_tags_per_place", "top_tags_nearby_statuses",
])
def test_exact_jobs_stay_on_the_jvm(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_is_partial_and_pruned(spark, root):
    plan = plan_of(jobs.top_tags_nearby(spark, root))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<hashTags:string,location:string>" in plan


def test_per_place_ranking_limits_before_the_shuffle(spark, root):
    df = jobs.top_tags_per_place(spark, root)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final and "BroadcastHashJoin" in final


def test_report_scans_the_store_once(spark, root):
    from geotrends.plans import reports
    from geotrends.sources.tables import read_table

    df = reports.location_report(read_table(spark, root, "docs"))
    assert plan_of(df).count("FileScan parquet") == 1


def test_status_box_reaches_the_scan(spark, root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(jobs.top_tags_nearby_statuses(spark, root))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(geo.lat" in pushed and "LessThanOrEqual(geo.lon" in pushed
