"""Approximate rankings and distinct counts stay within their stated error."""

import pytest
from pyspark.sql import functions as F

from geotrends.operators.nearby import near_docs
from geotrends.operators.tokens import tag_tokens, word_tokens
from geotrends.plans import reports
from geotrends.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def docs(request, spark):
    return read_table(spark, f"{data_root()}/{request.param}", "docs")


@pytest.mark.parametrize("kind", ["tag", "word"])
def test_approx_top_k_meets_the_bounds(spark, docs, kind):
    near = near_docs(docs, 37.7749, -122.4194, 50)
    tokens = tag_tokens(near) if kind == "tag" else word_tokens(near)
    exact = sorted(((r.cnt, r[kind]) for r in tokens.groupBy(kind).agg(F.count(F.lit(1)).alias("cnt")).collect()),
                   reverse=True)
    total = sum(c for c, _ in exact)
    c40 = exact[min(39, len(exact) - 1)][0]
    fn = reports.approx_top_tags_nearby if kind == "tag" else reports.approx_top_words_nearby
    got = {r[kind]: r.cnt for r in fn(docs).collect()}
    truth = {t: c for c, t in exact}
    assert len(got) <= 40
    for token, cnt in got.items():
        assert abs(cnt - truth[token]) <= 0.001 * total
    for c, token in exact:
        if c >= c40 + 0.002 * total:
            assert token in got


def test_approx_distinct_tags_per_place(spark, docs):
    places = read_table(spark, f"{data_root()}/sf0.01", "places")
    got = {r.place_id: r.n_tags for r in reports.approx_distinct_tags_per_place(docs, places).collect()}
    exact = {r.place_id: r.d for r in reports.tags_near_places(docs, places).groupBy("place_id").agg(
        F.countDistinct("tag").alias("d")).collect()}
    valid = {r.place_id for r in reports.valid_places(places).collect()}
    assert set(got) == valid
    for place, n in got.items():
        d = exact.get(place, 0)
        assert abs(n - d) <= 0.05 * d + 2
