"""Exact duplicates by content-defined chunk recipes.

A rolling hash over the last bytes cuts each text into chunks of about a kilobyte, so the
borders depend on the content alone. A text's recipe is the ordered list of its chunks'
identifiers; texts are equal when their recipes are. Only recipes are shuffled and
compared: the texts themselves never leave the task that reads them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import by_position, map_texts
from saldo.llm.words import LOWER, text_buffer
from saldo.sources.workspace import stage

# Bytes that a border depends on, and the leading zero bits of its hash: 2 ** 10 bytes a chunk.
WINDOW = 32
BORDER_BITS = 10

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)

UPPER_ASCII, LOWER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def borders(data: np.ndarray) -> np.ndarray:
    """Positions after which a chunk ends, by a hash of the last WINDOW bytes."""
    rolled, width = _GEAR[data], 1
    while width < WINDOW:
        # Twice the window: the older half is shifted past the newer one.
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
        width *= 2
    return np.flatnonzero(rolled >> np.uint32(32 - BORDER_BITS) == 0) + 1


def recipes(docs: DataFrame) -> DataFrame:
    """doc_id, `text_sha256` of the text with A-Z lower-cased, and its recipe: `chunks`, a
    list of 64-bit identifiers with as many further bits of each chunk's digest to check."""

    def make():
        def compute(texts: pa.Array) -> list:
            data, offsets = text_buffer(texts)
            data = LOWER[data]
            cuts, raw = borders(data), memoryview(data.tobytes())
            whole, chunks = [], []
            for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                whole.append(hashlib.sha256(raw[first:last]).hexdigest())
                # Nearer to the start, the hash still covers bytes of the text before.
                own = cuts[np.searchsorted(cuts, first + WINDOW) : np.searchsorted(cuts, last)].tolist()
                digests = [hashlib.sha256(raw[a:b]).digest() for a, b in zip([first, *own], [*own, last], strict=True)]
                numbers = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 4)
                chunks.append([{"id": i, "check": c} for i, c in numbers[:, :2].tolist()])
            return [whole, chunks]

        return compute

    return map_texts(docs.select("doc_id", "text"), make, "text_sha256 string, chunks array<struct<id: long, check: long>>")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of `docs` (doc_id, text): keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row
    with the largest doc_id of a group stays; of rows that repeat that id, one stays. Rows
    without an id stay only where none of their group has one. An empty table gives no rows.
    """
    found = stage(recipes(docs))
    # An identifier is verified by its chunks' check values: one that stands for several
    # contents (2 ** -64 a pair) is told apart by adding the check value to the recipe.
    table = found.select(F.inline("chunks")).groupBy("id").agg(F.min("check").alias("low"), F.max("check").alias("high"))
    clashing = [row["id"] for row in table.where("low != high").select("id").toLocalIterator()]
    recipe = F.transform("chunks", lambda c: c["id"])
    if clashing:
        recipe = F.concat(recipe, F.transform(F.filter("chunks", lambda c: c["id"].isin(clashing)), lambda c: c["check"]))
    rows = found.select("doc_id", "text_sha256", recipe.alias("recipe"))
    # Counting before joining: a text that fills a third of the table is one row here.
    rows = rows.groupBy("recipe", "text_sha256", "doc_id").agg(F.count("*").alias("copies"))
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.posexplode(F.expr("array_repeat(text_sha256, cast(copies as int))")).alias("copy", "text_sha256")
    ).select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 0)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay when each group of equal texts keeps one, as they are."""
    found = exact_duplicates(docs)
    rows = by_position(docs)
    doc_id = rows.columns[docs.columns.index("doc_id")]
    plain = F.translate(F.coalesce("text", F.lit("")), UPPER_ASCII, LOWER_ASCII)
    rows = rows.withColumn("digest", F.sha2(plain.cast("binary"), 256))
    staying = found.where("kept").select(F.col("text_sha256").alias("digest"), "keep_id")
    kept = rows.join(staying, "digest").where(F.col(doc_id).eqNullSafe(F.col("keep_id")))
    if not found.where("doc_id <=> keep_id and not kept").isEmpty():
        # Some rows repeat the id that stays.
        kept = kept.dropDuplicates(["digest"])
    return kept.select([c for c in rows.columns if c != "digest"]).toDF(*docs.columns)
