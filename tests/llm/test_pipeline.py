"""The whole pipeline on the smallest sample: what each stage takes and leaves."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_most_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder))
        assert kept.dtypes == docs.dtypes, name
        assert 0.5 * left < kept.count() <= left, name
        docs, left = kept, kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == left


def test_empty_documents_pass_through(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = corpus_pipeline.stored(spark.read.parquet(f"{folder}/documents.parquet").where("false"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_repeated_and_missing_ids(spark, data_root):
    """Each row is judged by itself: one copy stays, and rows that only share an id, or have none, don't mix."""
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
    clean = docs.where("length(text) between 800 and 20000").orderBy("doc_id").limit(6).toArrow().to_pylist()
    quote = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 100").orderBy("item_id").first()["text"]
    twice, one, other, copied, alone, quoting = clean
    # made-up rows: real texts with changed ids, a passage that stands in two of them and a benchmark quote
    passage = "".join(f" {k} made up for the test" for k in range(30))
    rows = [twice, twice, one, other | {"doc_id": one["doc_id"]}, copied | {"doc_id": None}, copied | {"doc_id": None},
            alone | {"doc_id": None, "text": alone["text"] + passage}, one | {"doc_id": one["doc_id"], "text": other["text"][::-1] + passage},
            quoting | {"doc_id": None, "text": f"{quoting['text']}\n{quote}"}]
    docs = corpus_pipeline.stored(spark.createDataFrame(rows, docs.schema).repartition(3))
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in docs.collect())
    assert found == sorted([(twice["doc_id"], twice["text"]), (one["doc_id"], one["text"]), (one["doc_id"], other["text"]),
                            (-1, copied["text"]), (-1, alone["text"]), (one["doc_id"], other["text"][::-1])])
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.where(F.col("piece") == 0).count() == len(found)
