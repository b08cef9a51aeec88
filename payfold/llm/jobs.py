"""The corpus operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfold.llm import (jaccard_join, mixing, near_vectors, passages, phrases, pieces, quality, sharding,
                         token_alignment, toxicity, vector_search, wrappers)
from payfold.session import cut_lineage

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return sharding.shard_documents(_table(spark, folder, "documents"), shards=8)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.9."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"), threshold=0.9)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_main_text(_table(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, counted and hashed, and the hash of what they decode to."""
    return pieces.piece_digests(_table(spark, folder, "documents").select("doc_id", "text"), piece_model()).drop("text")


def best_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector id among all embeddings."""
    return vector_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "places")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt without the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.quality_scores(docs, _table(spark, folder, "labels")).select(
        "doc_id", quality.held_out().alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents by shared four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), n=4, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return passages.drop_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a hash of its groups."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    aligned = token_alignment.align_tokenizers(docs, tokenizer, piece_model())
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    digests = cut_lineage(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return token_alignment.link_strengths(digests).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt without the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.toxicity_scores(docs, _table(spark, folder, "labels")).select(
        "doc_id", quality.held_out().alias("held_out"), "score", "predicted")


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of every language."""
    return phrases.collocations(_table(spark, folder, "documents"), longest=3, min_count=10, top=2000)
