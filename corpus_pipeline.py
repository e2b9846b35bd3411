"""From collected documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps; ``folder`` holds
the labels that the classifiers learn from.  All stages but the last return the
columns of ``documents``, and each sets the session up.  ``run`` writes each stage's result before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.jobs import CAPACITY, LEAST_TAIL, TOXIC_FROM, tokenizer_path
from meterflow.llm.mixing import mix
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality import fit_quality
from meterflow.llm.similarity import drop_similar
from meterflow.llm.tables import land, read_table
from meterflow.llm.texts import word_count
from meterflow.llm.toxicity import fit_toxicity
from meterflow.session import prepare


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier finds toxic."""
    prepare(spark)
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlikely to be of the top quality grade."""
    prepare(spark)
    ratings = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("grade"))
    model = fit_quality(docs, ratings)
    return docs.where(model.judge(F.col("text"))["tail"] >= LEAST_TAIL)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    prepare(spark)
    return drop_similar(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that sources come to their target weights."""
    prepare(spark)
    return mix(docs, word_count(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    prepare(spark)
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), CAPACITY, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(prepare(spark), folder, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
