"""Harmonic packing of tokenised documents into sequences of a fixed capacity.

A piece belongs to class k when k such pieces, and no more, fill one sequence. Each class
fills its sequences with exactly k pieces, so a piece's sequence follows from its number
within the class, and every worker places its pieces on its own. Documents are cut so that
a full sequence of any class is nearly full: a remainder that would leave too much padding
first gives off a piece of exactly the next class's size.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saldo.llm.texts import map_texts
from saldo.llm.words import WordTable, find_runs, join_ids, text_buffer
from saldo.sources.workspace import stage

# Padding that a full sequence of any class may have, as a part of its capacity.
SLACK = 1 / 32


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces that a document of `tokens` ids is cut into, in order."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        count = capacity // rest
        piece = rest if capacity - count * rest <= capacity * SLACK else capacity // (count + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32 and the document's doc_tokens."""

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)

        special = next(iter(tokenizer.get_added_tokens_decoder().items()), None)

        def encode(words: list[bytes]) -> list[bytes]:
            texts = [w.decode() for w in words]
            if special is None or any(special[1].content in t for t in texts):
                found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
                return [np.array(f.ids, np.int32).tobytes() for f in found]
            # One text of many words is faster; a special token keeps them apart.
            groups = ["".join(t + special[1].content for t in texts[i : i + 2000]) for i in range(0, len(texts), 2000)]
            ids = np.array([i for f in tokenizer.encode_batch_fast(groups, add_special_tokens=False) for i in f.ids], np.int32)
            ends, raw = (4 * np.flatnonzero(ids == special[0])).tolist(), ids.tobytes()
            return [raw[a:b] for a, b in zip([0, *(e + 4 for e in ends[:-1])], ends, strict=True)]

        table = WordTable(encode)

        def compute(texts: pa.Array) -> list:
            data, offsets = text_buffer(texts)
            data, starts, ends, begins = find_runs(data, offsets, b"<|")
            values, number = table.look_up(data, starts, ends)
            ids, at = join_ids(values, number, begins, end_id)
            raw, pieces = memoryview(ids.astype("<u4").tobytes()), []
            for first, last in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                own, start = [], 0
                for length in cut(last - first, capacity):
                    part = raw[4 * (first + start) : 4 * (first + start + length)]
                    own.append({"start": start, "length": length, "ids_crc32": zlib.crc32(part)})
                    start += length
                pieces.append(own)
            return [np.diff(at), pieces]

        return compute

    schema = "doc_tokens long, pieces array<struct<start: long, length: long, ids_crc32: long>>"
    return map_texts(docs.select("doc_id", "text"), make, schema).select("doc_id", "doc_tokens", F.inline("pieces"))


def _first_fit(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Places the pieces, longest first, each in the first sequence with room for it;
    `sequence_id` comes in as the first free number."""
    pieces = pieces.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=False, kind="stable")
    room = np.full(len(pieces), capacity)
    sequence, offset = [], []
    for length in pieces["length"]:
        to = int(np.argmax(room >= length))
        sequence.append(to)
        offset.append(capacity - room[to])
        room[to] -= length
    return pieces.assign(sequence_id=pieces["sequence_id"] + np.array(sequence, int), offset=offset)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Where each piece of every document in `docs` (doc_id, text) goes.

    A document is the tokenizer's ids of its text, then `end_id`; a null or empty text is
    `end_id` alone. Each id lies in one piece, and a sequence's pieces follow each other from
    offset 0 without gaps. Repeated rows are packed once each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stage(tokenised_pieces(docs, tokenizer_file, end_id, capacity))
    pieces = pieces.withColumn("per_sequence", F.expr(f"{capacity} div length"))
    # A class may hold most pieces, so it is numbered in blocks: a piece's number is that
    # within its block plus the sizes of the blocks before.
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("block", F.expr(f"pmod(xxhash64(doc_id, start, ids_crc32), {blocks})"))
    sizes = pieces.groupBy("per_sequence", "block").agg(F.count("*").alias("size"))
    one_class = Window.partitionBy("per_sequence")
    sizes = sizes.select(
        "per_sequence", "block",
        (F.sum("size").over(one_class.orderBy("block")) - F.col("size")).alias("before"),
        F.expr("sum(size) over (partition by per_sequence) div per_sequence").alias("sequences"),
    )
    # Classes are at most 2 * sqrt(capacity), so this window holds few rows.
    classes = sizes.groupBy("per_sequence").agg(F.first("sequences").alias("own"))
    classes = classes.select(
        "per_sequence",
        (F.sum("own").over(Window.orderBy("per_sequence")) - F.col("own")).alias("first_sequence"),
        F.sum("own").over(Window.partitionBy()).alias("all_sequences"),
    )
    in_block = Window.partitionBy("per_sequence", "block").orderBy("doc_id", "start", "length", "ids_crc32")
    placed = (
        pieces.withColumn("number", F.row_number().over(in_block) - 1)
        .join(sizes, ["per_sequence", "block"])
        .join(F.broadcast(classes), "per_sequence")
        .withColumn("number", F.col("number") + F.col("before"))
        .withColumn("full", F.expr("number < sequences * per_sequence"))
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    placed = stage(placed.select(*columns, "full", "number", F.expr("if(full, first_sequence + number div per_sequence, all_sequences)").alias("sequence_id")))
    full = placed.where("full").withColumn(
        "offset", F.sum("length").over(Window.partitionBy("sequence_id").orderBy("number")) - F.col("length")
    )
    # What is left is less than one sequence of each class, however large the table.
    rest = placed.where("not full").select(*columns, "sequence_id")
    rest = rest.groupBy().applyInPandas(lambda rows: _first_fit(rows, capacity), rest.withColumn("offset", F.lit(0).cast("long")).schema)
    return full.select(*columns, "sequence_id", "offset").unionByName(rest)
