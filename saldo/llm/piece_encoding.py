"""SentencePiece encoding and decoding through a table of distinct chunks.

Where no piece of a vocabulary crosses from a character into a whitespace marker, the
marked text falls apart before each run of markers, and every chunk is segmented the same
way wherever it stands. So each distinct chunk (a marked word) is segmented once, and a
text's ids are the chunks' ids joined by position. A line feed is no part of any piece
either, so chunks end there too.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from saldo.llm.texts import map_texts
from saldo.llm.words import WordTable, join_ids, join_ranges, text_buffer

MARK = "▁"


class ChunkEncoder:
    """Encodes whole texts chunk by chunk; raises for a vocabulary that does not allow it."""

    def __init__(self, model_file: str):
        self.library = SentencePieceProcessor(model_file=model_file)
        model = model_format.ModelProto()
        model.ParseFromString(self.library.serialized_model_proto())
        rules, pieces = model.normalizer_spec, model.pieces
        plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        if not plain or not model.trainer_spec.byte_fallback or any(re.search(f"[^{MARK}]{MARK}|\n", p.piece) for p in pieces):
            raise ValueError("this vocabulary does not split at whitespace markers")
        self.end, self.mark = self.library.eos_id(), self.library.piece_to_id(MARK)
        # Bytes that each piece stands for: byte pieces are one byte, control pieces none.
        kinds = model_format.ModelProto.SentencePiece
        spelt = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else b"" if p.type == kinds.CONTROL else p.piece.replace(MARK, " ").encode() for p in pieces]
        self.sizes = np.array([len(s) for s in spelt])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.spelling = np.frombuffer(b"".join(spelt), np.uint8)
        self.table = WordTable(self._segment)

    def _segment(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of each chunk. The library puts a marker before every text: it stands for
        the chunk's first blank, or is taken off again where the chunk begins with a line feed."""
        texts = [c.decode() for c in chunks]
        found = self.library.encode([t if t[0] == "\n" else t[1:] for t in texts], num_threads=1)
        return [np.array(ids[1:] if t[0] == "\n" else ids or [self.mark], np.int32).tobytes() for t, ids in zip(texts, found, strict=True)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Each text's ids, with the end id; null counts as empty."""
        # A marker in the text itself means a blank to the library; so does the one put before it.
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), MARK, " ")
        empty = np.asarray(pc.equal(texts, ""))
        data, offsets = text_buffer(pc.if_else(pa.array(empty), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))))
        blank, line = data == 0x20, data == 0x0A
        cut = line.copy()
        cut[1:] |= blank[1:] & ~blank[:-1]
        cut[offsets[:-1][~empty]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        values, number = self.table.look_up(data, starts, ends)
        ids, at = join_ids(values, number, np.searchsorted(starts, offsets), self.end)
        return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        flat, at = np.asarray(ids.flatten()), np.asarray(ids.offsets) - ids.offsets[0].as_py()
        data = join_ranges(self.spelling, self.starts[flat], self.sizes[flat])
        at = np.append(0, np.cumsum(self.sizes[flat]))[at]
        # The blank put before a text when encoding is dropped again.
        first = at[:-1] + (at[1:] > at[:-1]) * (data[np.minimum(at[:-1], max(len(data) - 1, 0))] == 0x20 if len(data) else 0)
        raw = data.tobytes()
        return pa.array([raw[a:b].decode(errors="replace") for a, b in zip(first.tolist(), at[1:].tolist(), strict=True)], pa.string())


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, `ids` and `decoded` text of every document in `docs` (doc_id, text).

    `ids` equal the library's for the whole text plus the end id; `decoded` is what they
    decode to. A null text counts as empty: its ids are the end id alone. Repeated rows
    give repeated results, an empty table an empty one; other columns are ignored.
    """

    def make():
        encoder = ChunkEncoder(model_file)

        def compute(texts: pa.Array) -> list:
            ids = encoder.encode(texts)
            return [ids, encoder.decode(ids)]

        return compute

    return map_texts(docs.select("doc_id", "text"), make, "ids array<int>, decoded string")


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids in decimal and of the decoded text."""
    return encode_pieces(docs, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
