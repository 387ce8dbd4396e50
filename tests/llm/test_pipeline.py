"""The pipeline's decisions on planted documents, all made up for the test."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from tests.llm.test_operators import prose


def test_stages_drop_what_they_should(spark):
    passage, item = "\n".join(prose(900 + i, 20) for i in range(3)), prose(950, 25)
    texts = [prose(1, 120), prose(2, 120), prose(2, 120), f"{prose(3, 60)}\n{passage}", f"{prose(4, 60)}\n{passage}",
             f"{prose(5, 80)} {item} {prose(6, 30)}", "123 456", None]
    folder = tempfile.mkdtemp(prefix="offerlens-corpus-")
    spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 4, 5], [0, 1, 3, 4, 5], [0, 1, 3, 4, 5], [0, 1, 3, 4]]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {0, 1, 3, 4}


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, prose(1, 20), None), (2, None, None)], "doc_id bigint, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2
