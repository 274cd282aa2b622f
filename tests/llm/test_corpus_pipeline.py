"""The stages in a row: each keeps the document columns and its decisions take effect."""

from __future__ import annotations

import zlib

import corpus_pipeline


def test_stages(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, sf_medium))
        assert docs.columns == columns, name
        counts.append(docs.count())
    everything, clean, lines, single, passages = counts
    assert everything > clean == lines > single == passages > 0.3 * everything
    packed = corpus_pipeline.run(spark, sf_medium).collect()
    assert len({r.doc_id for r in packed}) == docs.select("doc_id").distinct().count()
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)
