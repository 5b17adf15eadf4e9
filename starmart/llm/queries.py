"""Queries that run the operators with production settings on the tables in a corpus folder.

A corpus folder has one Parquet file or dataset per table: ``documents`` (doc_id, text), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, when

from starmart.llm.decontamination import benchmark_overlaps, flag_contaminated
from starmart.llm.embedding_duplicates import embedding_components
from starmart.llm.frames import select_id_and_text
from starmart.llm.language_model import score_documents, train_language_model
from starmart.llm.licences import scan_licences
from starmart.llm.main_text import extract_main_text
from starmart.llm.near_duplicates import near_duplicate_classes
from starmart.llm.packing import chunk_documents, pack
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.llm.sharding import assign_shards
from starmart.llm.tokens import Vocabulary
from starmart.sources.scratch import materialize

JUNK, FLUENT_BUT_TOXIC, CLEAN = 0, 1, 2

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SHARDS = 24


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` labels to a ``grade``, or null if they are inconclusive."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 1), FLUENT_BUT_TOXIC)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def build_packing_plan(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, with a checksum of each chunk's token ids.

    The tokenizer is read from ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = Vocabulary.from_json(path.read_text(encoding="utf-8"))
    chunks = chunk_documents(documents, vocabulary, END_OF_DOCUMENT_ID).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(materialize(chunks, "pieces"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's declared licences and its effective licence."""
    return scan_licences(read_corpus_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade and flag those likely to be neither junk nor toxic."""
    documents = read_corpus_table(spark, folder, "documents")
    model = fit_quality_model(
        documents, labels_to_ratings(read_corpus_table(spark, folder, "labels"))
    )
    return score_quality(documents, model, min_grade=CLEAN)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's edges at cosine similarity >= 0.95 and its connected component."""
    return embedding_components(read_corpus_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of any benchmark item."""
    documents = read_corpus_table(spark, folder, "documents")
    overlaps = benchmark_overlaps(
        documents, read_corpus_table(spark, folder, "benchmark")
    )
    return flag_contaminated(documents, overlaps)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_corpus_table(spark, folder, "documents")).drop(
        "digest"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(read_corpus_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split of the corpus."""
    documents = read_corpus_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(documents.filter(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into shards balanced by row count and return each one's shard and slot."""
    metadata = select_id_and_text(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + 8).alias("size"),
        crc32("text").alias("text_crc32"),
    )
    return assign_shards(materialize(metadata, "sizes"), SHARDS).select(
        *metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
