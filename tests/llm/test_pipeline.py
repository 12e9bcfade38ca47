"""The corpus pipeline keeps the document columns and packs what remains."""

from __future__ import annotations

import corpus_pipeline


def test_stages_narrow_the_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_stages_take_odd_tables(spark, data_dir, small):
    # Clashing names are made up for the test; the odd table has nulls and repeated rows.
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").selectExpr(
        "*", "1 AS _key", "'x' AS digest", "2 AS repeats", "3 AS score", "'y' AS text_sha256", "4 AS kept")
    for rows in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, small)
            assert kept.columns == docs.columns, name
            assert kept.count() <= rows.count(), name
            assert kept.exceptAll(rows).isEmpty(), name
        assert corpus_pipeline.pack(spark, rows, small).select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
