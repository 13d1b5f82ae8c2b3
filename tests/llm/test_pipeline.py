import os

import corpus_pipeline
from citygrid.llm.frames import stored


def test_stages_keep_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stored(stage(spark, docs, folder), name)
        kept.append(docs.select("doc_id").distinct().count())
        if name == "quality":
            assert good <= {r.doc_id for r in docs.collect()}
        if name != "packing":
            assert docs.columns == columns and docs.dtypes == before.dtypes
    print("kept", kept)
    assert kept[0] * 0.6 < kept[-1] == kept[-2] < kept[0]


def test_odd_documents_pass(spark, documents, data_root):
    made = documents([(None, None), (1, None), (1, ""), (2, "a\nb\nc\nd"), (2, "a\nb\nc\nd"), (3, "a\nb\nc"), (4, "x " * 50_000)])
    for _, stage in corpus_pipeline.STAGES:
        made = stage(spark, made, os.path.join(data_root, "sf0.001"))
    assert made.count() > 0
