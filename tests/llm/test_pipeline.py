"""All stages of the corpus pipeline, one after the other, on small tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm.similarity import similar_groups
from meterflow.session import BATCH_BYTES


def test_every_stage_works_on_what_the_last_one_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = docs.columns
    kept = {"start": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.land(stage(spark, docs, sf001), name.replace(" ", "-"))
        kept[name] = docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    counts = {name: frame.count() for name, frame in kept.items()}
    assert counts["start"] >= counts["toxicity"] >= counts["quality"] >= counts["near copies"] > 0
    assert counts["quality"] > 0.5 * counts["start"]

    # No two of the documents that stay are near copies, and every group keeps one.
    groups = similar_groups(kept["near copies"], words=5, percent=80)
    assert groups.where("component_id <> doc_id").isEmpty()
    before = similar_groups(kept["quality"], words=5, percent=80).select("component_id").distinct()
    assert before.count() == counts["near copies"]

    packed = kept["packing"]
    assert set(packed.columns) >= {"doc_id", "piece", "sequence_id", "offset", "length"}
    longest = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0]
    assert longest <= 2048
    assert packed.select("doc_id").distinct().count() == kept["source mix"].select("doc_id").distinct().count()


def test_the_whole_run_packs_documents(spark, sf001):
    assert os.path.isdir(sf001)
    assert corpus_pipeline.run(spark, sf001).count() > 0


def test_a_stage_run_alone_sets_up_the_session(spark):
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(size)
    docs = spark.createDataFrame([(1, "one text"), (2, "one text")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert spark.conf.get(size) == BATCH_BYTES
