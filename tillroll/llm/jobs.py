"""Corpus jobs over a table folder, with production parameters.

Each function reads whole tables of the folder through one operator of this
package and reduces its output to a narrow result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.centroids import cluster_vectors
from tillroll.llm.exact_duplicates import exact_duplicates
from tillroll.llm.language import fit_language_model, predict_language
from tillroll.llm.manifest import verified_manifest
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.near_vectors import near_duplicate_vectors
from tillroll.llm.ngram_model import score_texts
from tillroll.llm.personal_data import KINDS, find_personal_data, span_list
from tillroll.llm.pieces import encode_and_decode
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.word_pairs import encode_words
from tillroll.sources.pos import read_table

#: Shares of the training mix: the bulk source is held to a fifth of the text.
MIX_WEIGHTS = {"src0": 0.2}
MIX_REST = 0.8


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources reach the target weights."""
    return mix_sources(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_REST)


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), piece_model())
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out(4).alias("held_out"))
    model = fit_language_model(documents.where(~F.col("held_out")))
    found = predict_language(documents.drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context length."""
    return count_tokens(read_table(spark, tables_dir, "documents"), piece_model())


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per fixed format, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = F.col("format_spans.kind")
    count = {k: (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long") for k in KINDS}
    return found.select(
        "doc_id",
        *(n.alias(f"n_{k}") for k, n in count.items()),
        F.sha2(span_list(F.col("format_spans")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("format_spans", "context_spans"))).alias("spans"),
        F.size("context_spans").cast("long").alias("n_context"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six of seven."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out(7))
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with digests of the centroids."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")


def word_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair ids of every document and the text they decode to, as digests."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_words(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_proofs(documents: DataFrame, received_text: str) -> DataFrame:
    """Checks documents as received against the manifest, with digests of the proofs."""
    found = verified_manifest(documents, ["doc_id", "source", "lang", "n_chars", "text"], {"text": received_text})
    digests = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(digests, 256).alias("proof_sha256"), "folded_root", "verified")
