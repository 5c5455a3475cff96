"""The corpus pipeline stage by stage on made-up documents with planted copies and junk."""

import numpy as np

import corpus_pipeline
from geotrends.llm.tokenizer import load_tokenizer
from tests.llm.rows import documents, prose


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    clean = [prose(i, 150) for i in range(60)]
    shared = prose(500, 60)
    copies = [clean[0], clean[1].upper()]
    near = [clean[2].replace(" the ", " ", 1) + " end"]
    junk = ["short text", " | ".join(prose(900, 100).split()), None, ""]
    passages = [f"{prose(600 + i, 80)} {shared} {prose(700 + i, 80)}" for i in range(3)]
    docs = documents(spark, clean + copies + near + junk + passages)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    columns, counts = docs.columns, []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(n)))
        docs = spark.read.parquet(str(tmp_path / str(n)))
        counts.append(docs.count())
        if n < 4:
            assert docs.columns == columns
        if n == 3:
            texts = [r.text for r in docs.collect()]
    assert counts[:4] == [66, 64, 63, 63]
    assert sum(shared[20:-20] in t for t in texts) == 1
    assert sum(t in clean for t in texts) >= 57
    ids = sorted((r.doc_id, r.start, r.ids) for r in docs.collect())
    decoded = {}
    for doc, _, piece in ids:
        decoded[doc] = decoded.get(doc, []) + np.frombuffer(piece, "<u4").tolist()
    assert sorted(load_tokenizer().decode(d[:-1]) for d in decoded.values()) == sorted(texts)
    again = corpus_pipeline.run(spark, str(tmp_path))
    assert again.count() == counts[-1]
