"""The corpus operators over a folder of tables, each `fn(spark, folder) -> DataFrame`.

The folder holds `documents` (doc_id, text, lang, n_chars) and `labels` (doc_id, quality).
Vocabulary files are read from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from saldo.llm.alignment import score_alignment
from saldo.llm.exact_duplicates import exact_duplicates
from saldo.llm.fingerprints import neighbour_likeness
from saldo.llm.language import identify_language
from saldo.llm.markov_model import score_texts
from saldo.llm.near_duplicates import near_duplicates
from saldo.llm.packing import pack
from saldo.llm.piece_encoding import piece_digests
from saldo.llm.prefix_counts import token_limits
from saldo.llm.quality import score_quality
from saldo.llm.secrets import secret_summary
from saldo.llm.simhash import similar_fingerprints


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and their likeness."""
    return neighbour_likeness(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores learned from the labels, a third of them held out."""
    return score_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and linked credential parts of each document."""
    return secret_summary(documents(spark, folder))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document and the text they decode to, as digests."""
    return piece_digests(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    return identify_language(documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, folder), shingle=3, percent=85)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document against a context of 2,048 tokens."""
    return token_limits(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z."""
    return exact_duplicates(documents(spark, folder))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document under two language models."""
    return score_texts(documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4,096 tokens."""
    return pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits at most."""
    return similar_fingerprints(documents(spark, folder), shingle=3, distance=2)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how common their links are."""
    return score_alignment(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
