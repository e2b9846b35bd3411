"""One job per operator: each takes the session and a folder of tables.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages``, each as
``<name>.parquet``.  Every job works on all rows of its table and on whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.embeddings import link_vectors
from meterflow.llm.language import fit_language
from meterflow.llm.mixing import mixed_sizes
from meterflow.llm.negatives import mine_negatives
from meterflow.llm.packing import pack_documents
from meterflow.llm.pages import fit_pages
from meterflow.llm.quality import fit_quality
from meterflow.llm.rules import apply_rules
from meterflow.llm.similarity import similar_groups
from meterflow.llm.tables import read_table
from meterflow.llm.texts import word_count
from meterflow.llm.tokenfile import read_tokens, write_tokens
from meterflow.llm.toxicity import fit_toxicity
from meterflow.llm.whitening import finite, fit_whitening, on_grid, same_length
from meterflow.llm.windows import pack_windows
from meterflow.session import prepare, scratch_folder

#: A text is kept when its chance of the top quality grade is at least this.
LEAST_TAIL = 0.5
TOXIC_FROM = 0.5
CAPACITY = 2048
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the crc32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def quality_grades(spark: SparkSession, folder: str, least_tail: float = LEAST_TAIL) -> DataFrame:
    """Expected quality grade of every document, and which ones to keep.

    Ratings are the ``quality`` grades of the labels table; one fold in five is
    held out of the fit.
    """
    docs = read_table(prepare(spark), folder, "documents")
    ratings = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("grade"))
    model = fit_quality(docs, ratings.where(fold(F.col("doc_id"), 5) != 0))
    return docs.select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        model.judge(F.col("text")).alias("judged"),
    ).select(
        "doc_id",
        "held_out",
        F.col("judged.expected").alias("expected_grade"),
        F.col("judged.tail").alias("tail_probability"),
        (F.col("judged.tail") >= least_tail).alias("kept"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, ratios and verdict of the quality rules for every document."""
    docs = read_table(prepare(spark), folder, "documents").select("doc_id", "text")
    return apply_rules(docs, into="q").select("doc_id", "q.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out of the fit."""
    docs = read_table(prepare(spark), folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return docs.select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2, 3 in turn, takes of every document."""
    docs = read_table(prepare(spark), folder, "documents")
    mixed = mixed_sizes(docs, word_count(F.col("text")))
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of the same label."""
    linked = link_vectors(read_table(prepare(spark), folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    docs = read_table(prepare(spark), folder, "documents")
    return similar_groups(docs, words=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    docs = read_table(prepare(spark), folder, "documents")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), CAPACITY, end_id=0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(prepare(spark), folder, "pages")
    text = fit_pages(pages).extract(F.col("html")).alias("text")
    return pages.select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold in four is held out of the fit."""
    docs = read_table(prepare(spark), folder, "documents")
    learned = docs.where(fold(F.col("doc_id"), 4) != 2)
    found = fit_language(learned, learned).identify(F.col("text")).alias("found")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids, read the files back and sum up each document."""
    docs = read_table(prepare(spark), folder, "documents")
    path = scratch_folder(spark, "tokens")
    write_tokens(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_tokens(spark, path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one row each, with what they explain.

    Embeddings are put on a grid of 1/64 first.  ``identity_error`` is measured on the
    whitened vectors themselves.
    """
    vectors = same_length(read_table(prepare(spark), folder, "embeddings"))
    vectors = vectors.withColumn("embedding", on_grid(F.col("embedding"), steps=64, shift=1_000_000))
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances))
    place = F.posexplode("whitened").alias("place", "value")
    return model.apply(vectors).select("vec_id", "deviation", place).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
    )


def even_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in near-equal training windows of 1024 tokens."""
    docs = read_table(prepare(spark), folder, "documents")
    return pack_windows(docs, tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=0)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, for each of its five nearest of the same label.

    Every seventh row counts with the next label, as a stand-in for label noise.
    Entries are put on a grid of 1/256, which makes scores exact.
    """
    vectors = read_table(prepare(spark), folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    sound = vectors.where(finite(F.col("embedding")) & F.col("label").isNotNull())
    rows = sound.select("vec_id", moved.alias("label"), on_grid(F.col("embedding"), 256).alias("embedding"))
    return mine_negatives(rows, F.col("vec_id") % 50 == 0, positives=5, negatives=3, least=50, most=95)
