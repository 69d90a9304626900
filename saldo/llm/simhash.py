"""Near duplicates by SimHash fingerprints that differ in few bits.

A bit of a text's fingerprint is the majority of that bit over the hashes of its shingles.
Two fingerprints meet in the middle: when they differ in at most `distance` bits, some value
lies within half of that distance of both. So every distinct fingerprint is sent to all values
in that ball around it, and only fingerprints that land on one value are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saldo.llm.components import connected_components
from saldo.llm.texts import map_texts
from saldo.llm.words import LOWER, SPACES, find_words, text_buffer
from saldo.sources.workspace import stage

SEED = 42
# Shingle hashes whose bits are counted at once.
_BLOCK = 1 << 16


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with A-Z lower-cased and one space between words, and their new offsets."""
    space = SPACES[data]
    kept = ~space
    kept[1:] |= ~space[:-1]
    return np.where(space, np.uint8(0x20), LOWER[data])[kept], np.append(0, np.cumsum(kept))[offsets]


def majority_bits(hashes: np.ndarray) -> int:
    """The value whose bits are those set in more than half of the 64-bit hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at : at + _BLOCK].astype(">u8").view(np.uint8)
        ones += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(size: int):
    def compute(texts: pa.Array) -> list:
        data, offsets = spaced_words(*text_buffer(texts))
        starts, ends, begins = find_words(data, offsets)
        raw, found = data.tobytes(), np.zeros(len(texts), np.uint64)
        for i, (first, last) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)):
            if first < last:
                count = max(1, last - first - size + 1)
                # A text with fewer words than a shingle has its whole sequence as the only one.
                until = ends[min(first + size, last) - 1 : last]
                ranges = zip(starts[first : first + count].tolist(), until.tolist(), strict=True)
                found[i] = majority_bits(np.fromiter((xxh64_intdigest(raw[a:b], SEED) for a, b in ranges), np.uint64, count))
        return [found.view(np.int64)]

    return lambda: compute


def simhash(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """doc_id and `bits`, the 64-bit fingerprint of every document in `docs` (doc_id, text).

    Shingles are `shingle` consecutive words with A-Z lower-cased, repeats included. A text
    without words, a null one included, has the fingerprint 0.
    """
    return map_texts(docs.select("doc_id", "text"), _fingerprints(shingle), "bits long")


def ball(radius: int) -> list[int]:
    """All signed 64-bit masks of at most `radius` bits, fewest bits first."""
    masks = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(64), size)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def linked_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all values of `bits` differing in at most `distance` bits.

    Of the fingerprints that land on one value, each is paired with one that lies within the
    smaller half of the distance, so a value's links grow in step with its fingerprints. Of
    these there are never more than the ball has values.
    """
    near = distance // 2
    masks = F.explode(F.lit(np.array(ball(distance - near), np.int64))).alias("mask")
    spread = distinct.select("bits", masks).select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("value"), (F.bit_count("mask") > near).alias("outer"))
    nearest = Window.partitionBy("value").orderBy("outer", "bits")
    pairs = spread.select(F.first("bits").over(nearest).alias("a"), F.col("bits").alias("b")).where("a != b")
    return pairs.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def similar_fingerprints(docs: DataFrame, shingle: int = 5, distance: int = 3) -> DataFrame:
    """For every document in `docs` (doc_id, text): its fingerprint in hexadecimal digits, and
    component_id, the smallest doc_id reachable through fingerprints that differ in at most
    `distance` bits.

    Texts without words, null ones included, share the fingerprint 0 and are linked like any
    other. Rows without an id take part, but name a component only if no row in it has an id,
    which leaves it null. Repeated rows give repeated results, an empty table an empty one;
    other columns are ignored.
    """
    marked = stage(simhash(docs, shingle))
    classes = stage(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    links = stage(linked_fingerprints(classes.select("bits"), distance))
    groups = connected_components(links).withColumnRenamed("id", "bits")
    named = classes.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # One row per distinct fingerprint; a fingerprint that very many documents share makes a
    # long partition of `marked`, which adaptive execution splits.
    named = named.join(smallest, "component").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
