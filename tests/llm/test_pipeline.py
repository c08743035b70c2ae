"""The whole corpus pipeline on the smallest sample tables, and on a table with odd rows made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_leaves_distinct_texts_and_their_tokens(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len(rows) < len(texts)
    assert all(r.decoded == texts[r.doc_id] and r.n_tokens == len(r.ids) for r in rows)
    assert len({r.decoded for r in rows}) == len(rows)


def test_stages_take_odd_rows(spark, data_root):
    columns = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").schema
    odd = [(1, None), (2, ""), (3, "same text"), (3, "same text"), (None, None), (None, "no id")]
    for rows in (odd, []):
        docs = spark.createDataFrame([tuple({"doc_id": i, "text": t}.get(c) for c in columns.names) for i, t in rows], columns)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, f"{data_root}/sf0.001")
            assert docs.columns == columns.names, name
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() <= len(rows)
