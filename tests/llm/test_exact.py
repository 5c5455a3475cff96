"""Exact duplicates against plain Python."""

import hashlib
from collections import defaultdict

from geotrends.llm import exact
from tests.llm.rows import clashing, documents


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows) -> list[tuple]:
    groups = defaultdict(list)
    for r in rows:
        groups[lowered(r.text)].append(r.doc_id)
    return sorted((r.doc_id, max(ids), len(ids), r.doc_id == max(ids), hashlib.sha256(lowered(r.text).encode()).hexdigest())
                  for r in rows for ids in [groups[lowered(r.text)]])


def test_groups_match_plain_python(spark):
    docs = clashing(documents(spark), "recipe", "chunk_id", "keep_id", "kept", "norm_text", "gone_id", "digest")
    assert sorted(map(tuple, exact.duplicate_groups(docs).collect())) == expected(docs.collect())
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in expected(docs.collect()) if r[3])


def test_chunks_join_to_the_text(spark):
    docs = documents(spark).where("text is not null")
    rows = docs.select("text", exact.chunks(docs.text).alias("chunks")).collect()
    assert all("".join(r.chunks) == r.text for r in rows)
    assert max(len(r.chunks) for r in rows) > 3


def test_clashing_identifiers_are_found_and_do_not_merge_texts(spark, monkeypatch):
    monkeypatch.setattr(exact, "chunk_id", lambda c: exact.F.length(c).cast("long"))  # clashes on purpose
    docs = documents(spark)
    assert exact.unverified_ids(docs.na.drop(), "text").count() > 0
    assert sorted(map(tuple, exact.duplicate_groups(docs).collect())) == expected(docs.collect())


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (1, "y"), (1, "Y"), (None, "y"), (2, None), (3, "")],
                                 "doc_id long, text string")
    got = sorted(" ".join(map(str, r[:4])) for r in exact.duplicate_groups(docs).collect())
    assert got == ["1 1 3 True", "1 1 3 True", "2 3 2 False", "3 3 2 True",
                   "None 1 3 False", "None None 2 True", "None None 2 True"]
    assert exact.drop_exact_duplicates(docs).count() == 5
    assert exact.duplicate_groups(docs.limit(0)).count() == 0
