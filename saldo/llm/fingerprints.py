"""Document fingerprints by consistent weighted sampling.

Each sample picks one word of a text, with gamma and uniform random numbers drawn from the
word alone, so that two texts pick the same word and level with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the sum of the
larger ones. A word's weight is the number of bytes it covers in the text, which makes the
similarity the share of text that two documents have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.texts import map_texts
from saldo.llm.words import LOWER, find_words, hash_words, mix, text_buffer

SAMPLES = 64
# Slices are small enough for the numbers drawn for their words to stay in a core's cache.
_SLICE_BYTES = 1 << 20


def _weighted_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a slice; and for each text's distinct words: their text, the number
    of the word, and its weight."""
    data = LOWER[data]
    starts, ends, begins = find_words(data, offsets)
    words, number = np.unique(hash_words(data, starts, ends), return_inverse=True)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
    pairs, place = np.unique(text * len(words) + number, return_inverse=True)
    weights = np.bincount(place, ends - starts, len(pairs))
    return words, pairs // max(len(words), 1), pairs % max(len(words), 1), weights


def _draw(words: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """r ~ Gamma(2, 1), ln c with c ~ Gamma(2, 1), and beta ~ U(0, 1) for each word."""
    bits = mix(words + np.uint64(0x9E3779B97F4A7C15 * (2 * sample + 1) % (1 << 64)))
    more = mix(bits + np.uint64(0x9E3779B97F4A7C15))

    def uniform(values, shift, width):
        part = (values >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        return (part.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-width)

    r = -np.log(uniform(bits, 0, 22) * uniform(bits, 22, 21))
    c = -np.log(uniform(more, 0, 22) * uniform(more, 22, 21))
    return r, np.log(c), uniform(bits, 43, 21)


def sample_words(data: np.ndarray, offsets: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """A row of 16-bit samples for each text; a text without words has zeros."""
    words, text, number, weights = _weighted_words(data, offsets)
    out = np.zeros((len(offsets) - 1, samples), np.int32)
    if not len(words):
        return out
    first = np.flatnonzero(np.diff(text, prepend=-1))
    log_weight, names = np.log(weights).astype(np.float32), mix(words).astype(np.int64) & 0xFFFFFFFF
    for sample in range(samples):
        r, log_c, beta = (drawn[number] for drawn in _draw(words, sample))
        level = np.floor(log_weight / r + beta)
        value = log_c - r * (level - beta + 1)
        # The smallest value wins; its float bits, made to sort as integers, come before the
        # word and level in one number, so the winner is known with its minimum.
        bits = value.view(np.int32)
        bits = bits ^ ((bits >> 31) & 0x7FFFFFFF)
        picked = (names[number] * 31 + level.astype(np.int64) * 0x9E3779B1) & 0xFFFFFFFF
        best = np.minimum.reduceat((bits.astype(np.int64) << 32) | picked, first)
        out[text[first], sample] = 1 + mix((best & 0xFFFFFFFF).view(np.uint64)) % np.uint64(0xFFFF)
    return out


def fingerprints(docs: DataFrame) -> DataFrame:
    """`docs` without its text, with a `fingerprint` (list of samples) instead. Equal texts
    have equal fingerprints; null counts as empty."""

    def make():
        def compute(texts: pa.Array) -> list:
            drawn = sample_words(*text_buffer(texts))
            at = np.arange(0, drawn.size + 1, SAMPLES, dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(at), pa.array(drawn.ravel()))]

        return compute

    return map_texts(docs, make, "fingerprint array<int>", most_bytes=_SLICE_BYTES)


def likeness(one: str, other: str) -> F.Column:
    """Share of equal samples: the estimated similarity of two fingerprints, from 0 to 1."""
    same = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda equal: equal)
    return F.size(same) / F.lit(float(SAMPLES))


def as_text(fingerprint: str) -> F.Column:
    """A fingerprint in hexadecimal, four digits a sample."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.hex(s), 4, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text) with the text of the next one by doc_id, then by text;
    the first document follows the last.

    Documents are cut into ranges of ids, and each range also gets the first document of the
    range after it, so texts are shuffled once and no task sees more than its range.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One boundary for each range reaches the driver, whatever the number of documents.
    cuts = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if docs.schema["doc_id"].dataType.typeName() != "string" else []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        known = ids.fillna(np.iinfo(np.int64).min).astype("int64")
        return pd.Series(np.searchsorted(cuts, known, "right").astype(np.int32))

    placed = docs.select("doc_id", "text", range_of(F.col("doc_id").cast("long")).alias("range"))
    heads = docs.select("doc_id", range_of(F.col("doc_id").cast("long")).alias("range")).groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("head"))
    heads = sorted((row["range"], row["head"]["doc_id"]) for row in heads.collect())
    # Where the first document of a range goes as well: to the end of the range before.
    before = [(doc_id, heads[i - 1][0]) for i, (_, doc_id) in enumerate(heads)]
    targets = spark.createDataFrame(before, "doc_id long, range int")
    guards = docs.select("doc_id", "text").join(F.broadcast(targets), docs["doc_id"].eqNullSafe(targets["doc_id"])).select(docs["doc_id"], "text", "range")
    rows = placed.withColumn("guard", F.lit(False)).unionByName(guards.withColumn("guard", F.lit(True)))
    order = Window.partitionBy("range").orderBy("guard", "doc_id", "text")
    return rows.withColumn("next_text", F.lead("text", 1, "").over(order)).withColumn("place", F.row_number().over(order))


def edited_text(text: str, following: str) -> F.Column:
    """The text with its last quarter replaced by as much of the beginning of `following`."""
    quarter = F.expr(f"char_length({text}) div 4")
    return F.concat(F.substring(text, 1, F.char_length(text) - quarter), F.substring(following, 1, quarter))


def neighbour_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's last quarter comes from the next document by doc_id. `near_edited` is the
    likeness of a text to its copy, `near_next` to the next document. Null texts count as
    empty; a table of one document is its own next one; an empty table gives no rows.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs).withColumn("edited", edited_text("text", "next_text"))
    rows = rows.select("range", "place", "guard", "doc_id", "text", "edited", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    rows = fingerprints(rows).withColumnsRenamed({"fingerprint": "own", "edited": "text"})
    rows = fingerprints(rows).withColumnRenamed("fingerprint", "copy")
    rows = rows.withColumn("following", F.lead("own").over(Window.partitionBy("range").orderBy("place"))).where("not guard")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("copy").alias("edited_fingerprint"),
        likeness("own", "copy").alias("near_edited"), likeness("own", "following").alias("near_next"),
    )
