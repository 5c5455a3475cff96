"""Language identification on held-out text, licence scans against all pairs of line and template."""

import os

import pytest

from geotrends.llm import language, licences
from tests.llm.rows import clashing, documents, prose


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")


def test_held_out_accuracy(corpus):
    model = language.learn(corpus.where("doc_id % 3 <> 1"))
    held_out = corpus.where("doc_id % 3 = 1")
    right = held_out.join(language.predict_languages(held_out, model), "doc_id").where("lang = lang_pred").count()
    assert right >= 0.98 * held_out.count()


def test_backoff_goes_from_words_to_shorter_grams():
    model = language.LanguageModel(["a", "b"], {0: {"word": (1.0, 2.0)}, 2: {"xy": (3.0, 1.0)}, 1: {"z": (1.0, 5.0)}})
    assert list(model.word_costs("word")) == [1, 2]
    assert list(model.word_costs("xyz")) == [3, 1]
    assert list(model.word_costs("zz")) == [1, 5]
    assert list(model.word_costs("q")) == [0, 0]
    assert model.predict("Word xyz", {})[0] == "b"


def test_odd_texts_get_a_defined_language(spark):
    docs = clashing(documents(spark), "id", "score", "entry")
    rows = language.predict_languages(docs, language.learn(docs, max_docs=1000)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or ""))
        assert 0 <= r.score <= 1
    nothing = language.learn(docs.where("lang is null"))
    assert {r.lang_pred for r in language.predict_languages(docs, nothing).collect()} == {"und"}
    assert language.predict_languages(docs.limit(0), nothing).count() == 0


def dice(a: str, b: str) -> float:
    x, y = licences.bigrams(a), licences.bigrams(b)
    return 2 * len(x & y) / (len(x) + len(y)) if x or y else 0.0


def test_lines_match_brute_force(spark):
    # Notices changed for the test: cut short, extended, other case.
    changed = [text for _, text in licences.TEMPLATES]
    changed += [t.upper() for t in changed] + [t + " All rights reserved." for t in changed] + [t[:len(t) // 2] for t in changed]
    docs = clashing(documents(spark, [f"first line\n{t}\nlast" for t in changed] + [None, "", "under", "\n\n"]), "id", "line")
    want = {}
    for r in docs.collect():
        for at, line in enumerate((r.text or "").split("\n")):
            best = max(dice(line, t) for _, t in licences.TEMPLATES)
            if best >= 0.8:
                want[r.doc_id, at] = best
    got = licences.scan_licences(docs).where("n_lines = 1").collect()
    assert {(r.doc_id, r.line): r.dice for r in got} == want
    assert len(want) > 30


def test_wrapped_notice_is_one_paragraph(spark):
    text = "intro\n\n" + dict(licences.TEMPLATES)["BSD-3-Clause"].replace(" with ", "\nwith ").replace("permitted ", "permitted\n") + "\n\nend"
    row, = licences.scan_licences(documents(spark, [text, "x"])).collect()
    assert (row.line, row.n_lines, row.licence, row.dice) == (2, 3, "BSD-3-Clause", 1.0)
    assert licences.scan_licences(documents(spark, ["x"]).limit(0)).count() == 0


def test_unabridged_texts_are_named(spark):
    texts = dict(licences.licence_texts())
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= texts.keys()
    bare = {name: texts[name].split("END OF TERMS AND CONDITIONS")[0] for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0")}
    cases = [*texts.items(), *bare.items(), ("MIT", " ".join(texts["MIT"].split()))]
    docs = documents(spark, [f"A made-up readme.\n\n{text}\n\nThat was the licence." for _, text in cases])
    order = {r.text: r.doc_id for r in docs.collect()}
    found = {r.doc_id: r.licence for r in licences.scan_licences(docs).collect()}
    assert [found.get(i) for i in order.values()] == [
        next(name for name, text in cases if text in doc) for doc in order]
    assert licences.scan_licences(docs).count() == len(cases)


def test_two_texts_in_one_document():
    index = licences.Templates(licences.licence_texts(), 0.8)
    texts = dict(licences.licence_texts())
    both = f"{texts['MIT']}\n\n{texts['BSD-2-Clause']}\n\n{texts['MIT']}"
    assert [name for _, _, name, _ in licences.notices(both, index)] == ["MIT", "BSD-2-Clause", "MIT"]


def test_file_notices_and_notices_in_prose(spark):
    gpl2 = ("This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public "
            "License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version.")
    prose = "We wrote this tool for our own maps and use it daily. This project is licensed under the MIT License. Have fun with it."
    row, = licences.scan_licences(documents(spark, [gpl2])).collect()
    assert (row.licence, row.n_lines) == ("GPL-2.0", 4)
    row, = licences.scan_licences(documents(spark, [f"Intro\n{prose}"])).collect()
    assert (row.line, row.n_lines, row.licence, row.dice) == (1, 0, "MIT", 1.0)


def test_number_signs_are_no_letters_and_long_runs_teach(spark):
    """Made-up text; the second language is written without spaces and is rare."""
    long = ["".join(chr(0x4E00 + (7 * i + j * j) % 40) for j in range(300)) for i in range(6)]
    rows = [(f"{prose(i, 40)}", "en") for i in range(400)] + [(t, "zz") for t in long]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), max_docs=60)
    assert model.languages == ["en", "zz"]
    texts = ["\u00bd \u2460 12", "", long[0][5:90], "\u00bdthe and of"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model).collect()}
    assert [got[i] for i in range(4)] == ["und", "und", "zz", "en"]
