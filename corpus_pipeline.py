"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it kept, and
returns a table with the columns of `documents`; the last returns the packed pieces. An
empty table stays empty, and other columns are kept as they are.
`run` writes every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.exact_duplicates import drop_exact_duplicates
from saldo.llm.language import keep_identified
from saldo.llm.near_duplicates import drop_near_duplicates
from saldo.llm.packing import pack
from saldo.llm.queries import documents, tokenizer_file
from saldo.llm.secrets import mask_secrets
from saldo.sources.workspace import new_workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without an identifiable language go: null and empty texts, those without a letter,
    and long ones that look like no language, such as encoded data."""
    return keep_identified(docs)


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id stays; null counts as empty. Of rows that
    repeat that id, one stays."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, the one with the smallest id
    stays. Texts without words are like no other and stay."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in the texts are masked; every document stays, with its new length. A null
    text or length stays null."""
    masked = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all tokens in training sequences; a null or empty text has its end token alone."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_languages),
    ("exact duplicates", remove_exact_duplicates),
    ("near duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; results lie in the shared folder."""
    docs, folder = documents(spark, sf_dir), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
