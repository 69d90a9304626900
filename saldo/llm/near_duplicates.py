"""Near duplicates: MinHash signatures joined by Hamming distance over several indexes.

A signature has one short minimum hash per position, and two documents' signatures differ
at a position with a probability of one less their similarity. The positions are split into
chunks. By the pigeonhole principle, signatures that differ in fewer than twice as many
positions as there are chunks have a chunk with at most one difference. Leaving out each
position of a chunk in turn lists all ways to have that one, so such a pair always shares
a key.

Links are confirmed on the whole shingle sets. Documents that share a key are first compared
with the most central of them, so a large group of copies costs few comparisons. Only pairs
that those links do not connect are looked at further, and only if their sets can be similar
enough: each set has a wide row of bits, one flipped by each shingle, and two rows never
differ in more bits than the sets differ in shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.components import connected_components
from saldo.llm.texts import map_texts
from saldo.llm.words import LOWER, find_words, hash_words, mix, text_buffer
from saldo.sources.workspace import stage

# Positions of a chunk, and bits of a signature's position.
CHUNK = 6
BITS = 16
# Pairs at the similarity limit that may differ too much in all chunks.
MISSED = 2e-4
# 64-bit words of the bits that shingles flip.
WIDE = 16

_SEEDS = np.random.default_rng(17).integers(1, 1 << 63, 1024, dtype=np.uint64) | np.uint64(1)


def chunks_needed(percent: int) -> int:
    """Chunks for which a pair at the limit lacks a shared key with a chance below MISSED."""
    same = percent / 100
    apart = 1 - same**CHUNK - CHUNK * same ** (CHUNK - 1) * (1 - same)
    return max(1, math.ceil(math.log(MISSED) / math.log(apart)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and the n + 1 offsets between texts. A text
    with fewer words than a shingle has its whole sequence as the only one."""
    data = LOWER[data]
    starts, ends, begins = find_words(data, offsets)
    words, counts = hash_words(data, starts, ends), np.diff(begins)
    left = np.repeat(begins[1:], counts) - np.arange(len(words))
    nth = np.arange(len(words)) - np.repeat(begins[:-1], counts)
    first = np.flatnonzero((left >= size) | (nth == 0))
    shingles, padded = np.zeros(len(first), np.uint64), np.append(words, np.zeros(size, np.uint64))
    for i in range(size):
        word = np.where(left[first] > i, padded[first + i], np.uint64(i + 1))
        shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + word)
    text = np.repeat(np.arange(len(counts)), counts)[first]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def _minima(shingles: np.ndarray, begins: np.ndarray, seed: np.uint64) -> np.ndarray:
    values = shingles * seed
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return np.minimum.reduceat(values, begins)


def index_keys(shingles: np.ndarray, begins: np.ndarray, chunks: int) -> np.ndarray:
    """A row of keys for each non-empty set: each chunk of its signature with each position
    left out in turn."""
    keys = np.empty((len(begins), chunks * CHUNK), np.uint64)
    for chunk in range(chunks):
        places = [(mix(_minima(shingles, begins, _SEEDS[chunk * CHUNK + i])) & np.uint64((1 << BITS) - 1)) for i in range(CHUNK)]
        for left_out in range(CHUNK):
            key = np.full(len(begins), chunk * CHUNK + left_out + 1, np.uint64)
            for i in range(CHUNK):
                if i != left_out:
                    key = mix((key << np.uint64(BITS)) ^ (key >> np.uint64(48)) ^ places[i])
            keys[:, chunk * CHUNK + left_out] = key
    return keys


def _sketches(size: int, chunks: int):
    """Per text: size of its set, two sums that tell sets apart, and the keys."""

    def compute(texts: pa.Array) -> list:
        shingles, at = shingle_sets(*text_buffer(texts), size)
        sizes = np.diff(at)
        some = np.flatnonzero(sizes)
        sums, keys = np.zeros((2, len(sizes)), np.uint64), np.zeros((0, chunks * CHUNK), np.uint64)
        if len(some):
            begins = at[some]
            sums[0, some] = np.add.reduceat(shingles, begins)
            sums[1, some] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), begins)
            keys = index_keys(shingles, begins, chunks)
        ends = np.append(0, np.cumsum((sizes > 0) * chunks * CHUNK)).astype(np.int32)
        return [sizes, *sums.view(np.int64), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))]

    return lambda: compute


def _full_sets(size: int):
    """Per text: its sum again, all shingles, and the bits that they flip."""

    def compute(texts: pa.Array) -> list:
        shingles, at = shingle_sets(*text_buffer(texts), size)
        sizes = np.diff(at)
        some, sums = np.flatnonzero(sizes), np.zeros(len(sizes), np.uint64)
        if len(some):
            sums[some] = np.add.reduceat(shingles, at[some])
        flips = flipped_bits(shingles, np.repeat(np.arange(len(sizes)), sizes), len(sizes))
        ends = np.arange(0, flips.size + 1, WIDE, dtype=np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(e), pa.array(v.view(np.int64))) for e, v in ((at.astype(np.int32), shingles), (ends, flips.ravel()))]
        return [sums.view(np.int64), *lists]

    return lambda: compute


def flipped_bits(shingles: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """WIDE words for each text, in which every shingle has flipped one bit."""
    place, flips = mix(shingles ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(64 * WIDE), np.zeros((texts, WIDE), np.uint64)
    np.bitwise_xor.at(flips, (text, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return flips


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    both = pairs.join(one, "a").join(other, "b").withColumn("shared", F.size(F.array_intersect("one", "other")))
    return both.where(100 * F.col("shared") >= percent * (F.size("one") + F.size("other") - F.col("shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """For every document in `docs` (doc_id, text): n_shingles, component_id and kept.

    Two documents are linked when their sets of `shingle`-word shingles, A-Z lower-cased,
    share at least `percent` of their union. component_id is the smallest doc_id reachable
    through links; that document is the one kept. Texts without words, null ones included,
    are linked with nothing. Rows without an id have no component but their group's, and
    stay if it has none. Repeated rows give repeated results, an empty table an empty one.
    """
    chunks = chunks_needed(percent)
    docs = docs.select("doc_id", "text")
    sketches = stage(map_texts(docs, _sketches(shingle, chunks), "n_shingles long, sum long, check long, keys array<long>"))
    # Equal sets are one class, so exact copies are never compared with each other.
    same = ["n_shingles", "sum", "check"]
    classes = stage(sketches.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")).where("id is not null"))

    rows = classes.select("id", F.posexplode("keys").alias("nth", "key"))
    members = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stage(rows.join(members, "key"))
    # Central documents share their keys with many others.
    central = shared.groupBy("id").agg(F.struct(F.sum("members"), -F.col("id")).alias("rank"))
    hubs = shared.join(central, "id").groupBy("key").agg(F.max_by("id", "rank").alias("hub"))
    shared = stage(shared.join(hubs, "key").select("key", "nth", "id", "hub"))
    members = shared.select(F.col("id").alias("doc_id")).distinct().join(classes.select(F.col("id").alias("doc_id"), "sum", "n_shingles"), "doc_id")
    sets = map_texts(docs.join(members, "doc_id"), _full_sets(shingle), "own_sum long, shingles array<long>, flips array<long>")
    # An id may stand on several rows: the set is that of the row which the class is named after.
    sets = sets.where("own_sum = sum").dropDuplicates(["doc_id"])
    sets = stage(sets.select(F.col("doc_id").alias("id"), "n_shingles", "shingles", "flips"))

    links = stage(_confirmed(shared.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct(), sets, percent))
    known = connected_components(links)

    # What is left: pairs that share a key and are not connected yet.
    parts = shared.select("key", "nth", "id").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = parts.groupBy("key").agg((F.min("component") != F.max("component")).alias("mixed")).where("mixed").select("key")
    details = sets.select("id", "n_shingles", "flips").join(classes.select("id", "keys"), "id")
    parts = stage(parts.join(mixed, "key").join(details, "id"))
    one, other = parts.alias("one"), parts.alias("other")
    differ = " + ".join(f"bit_count(one.flips[{i}] ^ other.flips[{i}])" for i in range(WIDE))
    pairs = one.join(
        other,
        F.expr(
            "one.key = other.key and one.id < other.id and one.component != other.component"
            f" and 100 * least(one.n_shingles, other.n_shingles) >= {percent} * greatest(one.n_shingles, other.n_shingles)"
            # Sets at the limit differ in this share of their shingles.
            f" and {100 + percent} * ({differ}) <= {100 - percent} * (one.n_shingles + other.n_shingles)"
            # A pair counts at the first key it shares.
            " and not arrays_overlap(slice(one.keys, 1, one.nth), slice(other.keys, 1, other.nth))"
        ),
    ).select(F.col("one.id").alias("a"), F.col("other.id").alias("b"))
    found = connected_components(links.unionByName(_confirmed(pairs, sets, percent)))

    named = classes.select(*same, "id").join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    rows = sketches.select("doc_id", *same).join(named, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` that stay when each group of near duplicates keeps one document.

    Texts without words, null ones included, all stay, as do rows without an id. Repeated rows
    of a document that stays are all kept; an empty table gives an empty one.
    """
    found = near_duplicates(docs, shingle, percent).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
