"""Quality rules against plain Python, and on made-up clean and junk documents."""

import math
import re
from collections import Counter

import pytest

from geotrends.llm import quality
from tests.llm.rows import clashing, documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark):
    again = prose(3, 12)
    texts = [*odd_texts(), f"{again} {again} x {again}", f"a b c d e f g h\na b c d e f g h\n{again}", "a # $$ <b>|\n" * 5]
    docs = clashing(documents(spark, texts), "text_words", "repeats", "word_hashes", "n_words")
    rows = quality.with_counts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r[c] for c in quality.COUNTS) == plain_counts(r.text)


def test_scores_are_mean_log_ratios(spark, monkeypatch):
    monkeypatch.setattr(quality, "BUCKETS", 64)
    docs = documents(spark, [prose(i, 40) for i in range(6)] + [None, "", "x"])
    trusted = docs.doc_id % 2 == 0
    judged = quality.with_verdict(docs, trusted, 0.0)
    tokens = quality.token_hashes(quality.whole_text("text"))
    grams = docs.select("doc_id", tokens.alias("h")).select("doc_id", quality.ngram_buckets("h").alias("g")).collect()
    every = Counter(b for r in grams for b in r.g)
    target = Counter(b for r in grams if r.doc_id % 2 == 0 for b in r.g)
    ratio = {b: math.log((target[b] + 1) / (target.total() + 64) / ((every[b] + 1) / (every.total() + 64))) for b in range(64)}
    want = {r.doc_id: sum(ratio[b] for b in r.g) / len(r.g) if r.g else 0.0 for r in grams}
    got = {r.doc_id: (r.llr, r.kept, r.n_words) for r in judged.collect()}
    for i, (llr, kept, n_words) in got.items():
        assert llr == pytest.approx(want[i])
        assert kept == (n_words >= 20 and llr >= 0)


def test_clean_documents_stay_and_junk_goes(spark):
    clean = [prose(i, 60 + i) for i in range(300)]
    symbols = [" ".join(f"{w}%%%" for w in prose(i, 80).split()) for i in range(1000, 1030)]
    tables = [" | ".join(prose(i, 80).split()) for i in range(2000, 2030)]
    docs = clashing(documents(spark, clean + symbols + tables + ["one two"]), "log_ratios", "gram_buckets", "kept")
    kept = {r.text for r in quality.with_verdict(docs, quality.spotless(), -0.15).where("kept").collect()}
    assert kept == set(clean)
    assert quality.with_verdict(docs.limit(0), quality.spotless(), 0.0).count() == 0


def test_common_footers_reject_no_clean_document(spark):
    # Made-up pages: most of the rarer language, and all of one source, end in a line with symbols.
    german = [prose(i, 60 + i % 50)[::-1] + "\nImpressum | Kontakt" * (i % 5 < 3) for i in range(5000, 5100)]
    english = [prose(i, 60 + i % 50) + "\nHome | About us | Terms & conditions" * (i % 4 == 0) for i in range(300)]
    tables = [" | ".join(prose(i, 80).split()) for i in range(2000, 2030)]
    rows = [(t, lang) for lang, texts in (("de", german), ("en", english), ("en", tables), (None, german[:5])) for t in texts]
    docs = spark.createDataFrame(rows, "text string, lang string")
    judged = quality.with_verdict(docs, quality.spotless(), -0.15, lang_col="lang").collect()
    assert len(judged) == len(rows)
    assert {r.text for r in judged if not r.kept} == set(tables)
