"""The pipeline's stages on the small documents table."""

from __future__ import annotations

import corpus_pipeline
from keyfold.llm.tables import read_table


def test_stages_pass_on_documents(spark, sf0001):
    docs = first = read_table(spark, sf0001, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, sf0001), "test")
        assert docs.columns == first.columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
    assert packed.filter("length(ids) = 4 * length").count() == packed.count()
