"""The whole pipeline from documents to packed sequences, stage by stage."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from statframe.llm.queries import load


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_whole_documents_and_their_columns(spark, tables, scratch_dir, folder):
    base = os.path.join(tables, folder)
    documents = load(spark, base, "documents")
    columns, sizes = documents.columns, [documents.count()]
    for number, (name, stage) in enumerate(pipeline.STAGES):
        stage(spark, documents, base).write.parquet(f"{scratch_dir}/{number}")
        before, documents = documents, spark.read.parquet(f"{scratch_dir}/{number}")
        sizes.append(documents.count())
        if name == "packing":
            break
        assert documents.columns == columns, name
        assert documents.join(before, "doc_id", "left_anti").count() == 0, name
        if name in ("quality rules", "near-duplicate documents"):
            assert documents.exceptAll(before).count() == 0, name  # rows go or stay as they are
        if name == "line dedup":
            assert documents.where("n_chars <> length(text)").count() == 0
    quality, lines, near = sizes[1:4]
    assert sizes[0] > quality >= lines >= near > 0
    assert documents.count() > 0


def test_empty_tables_and_tables_without_lengths(spark, tables, scratch_dir):
    base = os.path.join(tables, "sf0.001")
    for name in ("documents", "labels"):
        load(spark, base, name).limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert pipeline.run(spark, scratch_dir).count() == 0
    # made-up rows: an exact copy of a line, and a null text
    rows = spark.createDataFrame([(1, "one line here\nanother line"), (2, "one line here\nof its own"), (3, None)], "doc_id long, text string")
    kept = pipeline.remove_repeated_lines(spark, rows, scratch_dir).orderBy("doc_id").select("doc_id", F.col("text"))
    assert [tuple(r) for r in kept.collect()] == [(1, "one line here\nanother line"), (2, "of its own")]
