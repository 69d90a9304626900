"""Aligning the tokens of two tokenizers, and scoring links by how common they are.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text
falls into groups; inside a group, tokens whose bytes overlap are linked. Most groups are one
token on each side with the same bytes. For those, an array over the first vocabulary names
the partner, so their documents are counted in arrays as long as the vocabulary. Only the
other pairs of ids go through a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from saldo.llm.texts import map_texts
from saldo.llm.words import WordTable, join_ranges, text_buffer
from saldo.operators.bounded import broadcast_if_small
from saldo.sources.workspace import new_workspace, stage

MARK = "▁"
# Links by pair of ids may be copied to every executor up to this many rows.
PAIR_ROWS = 4_000_000
# Distinct chunks a task remembers, with all their links.
CHUNKS = 100_000
# Chunks that are cut and linked at once.
_BLOCK = 4096
# Characters of a chunk that is cut by ranks.
_LONGEST = 100_000
# How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1
    characters stand for themselves, characters from U+0100 on for the other bytes in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def rank_encoding(byte_file: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file as ranks, without its special tokens."""
    with open(byte_file, encoding="utf-8") as file:
        rules = json.load(file)
    model, symbols = rules["model"], byte_symbols()
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if rules["normalizer"] or rules["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("a byte-level vocabulary with ids in the order of its merges is needed")
    special = {t["content"] for t in rules["added_tokens"]}
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenizerPair:
    """Tokens of both vocabularies for any chunk of text, and how they are linked."""

    def __init__(self, byte_file: str, piece_file: str):
        self.whole = Tokenizer.from_file(byte_file)
        self.whole.encode_special_tokens = True
        self.first = rank_encoding(byte_file)
        self.second = SentencePieceProcessor(model_file=piece_file)
        size = self.second.get_piece_size()
        first = [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        pieces = [self.second.id_to_piece(i) for i in range(size)]
        second = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.size, self.spelling = size, (first, second)
        self.sizes = [np.array([len(b) for b in side]) for side in self.spelling]
        # Each id followed by each of the marks that may stand after it.
        self.names = [f"{i}{mark}" for i in range(max(len(first), size)) for mark in ",|;"]
        # The identity map: for each id of the first vocabulary, the id with the same bytes.
        own = {b: i for i, b in enumerate(second) if not self.second.is_byte(i) and not self.second.is_control(i)}
        self.same = np.array([own.get(b, -1) for b in first], np.int64)

    def _first_ids(self, chunk: str) -> list[int]:
        """By ranks, which takes a quarter of the time but fails on very long white space."""
        return self.first.encode_ordinary(chunk) if len(chunk) <= _LONGEST else self.whole.encode(chunk, add_special_tokens=False).ids

    def _second_ids(self, chunks: list[str]) -> list[list[int]]:
        """The piece library puts a blank before every text: it stands for a chunk's first
        blank, or is taken off again where the chunk begins with a line feed."""
        found = self.second.encode([c if c[0] == "\n" else c[1:] for c in chunks], num_threads=1)
        return [ids[1:] if c[0] == "\n" else ids or [self.second.piece_to_id(MARK)] for c, ids in zip(chunks, found, strict=True)]

    def link(self, chunks: list[bytes]) -> list[tuple | bool]:
        """For each chunk: tokens on both sides, groups, links (as first id times the second
        vocabulary's size plus second id) and the groups as text; False where a side does not
        spell the chunk."""
        found = []
        for at in range(0, len(chunks), _BLOCK):
            found += self._link_block(chunks[at : at + _BLOCK])
        return found

    def _link_block(self, chunks: list[bytes]) -> list[tuple | bool]:
        texts = [c.decode() for c in chunks]
        ids = list(map(self._first_ids, texts)), self._second_ids(texts)
        first, second = (own.__getitem__ for own in self.spelling)
        spelt = [b"".join(map(first, a)) == c == b"".join(map(second, b)) for c, a, b in zip(chunks, *ids, strict=True)]
        flat = [np.fromiter(chain.from_iterable(compress(side, spelt)), np.int64) for side in ids]
        ends = [np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, flat, strict=True)]
        # The bytes between two neighbouring ends belong to one token on each side: one link.
        every = np.union1d(*ends)
        first, second = (side[np.searchsorted(end, every)] for side, end in zip(flat, ends, strict=True))
        links = first * self.size + second
        # Tokens in the order of the groups' text, where a group's first ids precede its second.
        common = np.intersect1d(*ends, assume_unique=True)
        place = np.concatenate([2 * np.searchsorted(common, end) + side for side, end in enumerate(ends)])
        order = np.argsort(place, kind="stable")
        place = place[order]
        mark = np.where(np.diff(place, append=-1) == 0, 0, 1 + place % 2)
        names = [self.names[n] for n in (3 * np.concatenate(flat)[order] + mark).tolist()]

        sizes = np.array([len(c) for c in compress(chunks, spelt)], np.int64)
        upto = np.append(0, np.cumsum(sizes))
        at = [np.searchsorted(e, upto, "right").tolist() for e in (*ends, common, every)]
        named = np.searchsorted(place, 2 * np.array(at[2])).tolist()
        # Where one chunk ends, the next one's numbers begin.
        rows = iter(zip(*(zip(a[:-1], a[1:], strict=True) for a in (*at, named)), strict=True))
        found = []
        for good in spelt:
            if good:
                a, b, groups, (low, high), (start, end) = next(rows)
                found.append((a[1] - a[0], b[1] - b[0], groups[1] - groups[0], links[low:high].tobytes(), "".join(names[start:end])[:-1]))
            else:
                found.append(False)
        return found


@lru_cache(maxsize=1)
def _linker(byte_file: str, piece_file: str) -> tuple[TokenizerPair, WordTable]:
    """Kept between the tasks of a worker process."""
    pair = TokenizerPair(byte_file, piece_file)
    return pair, WordTable(pair.link, CHUNKS)


def find_chunks(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Starts of parts that both tokenizers cut alike wherever they stand: texts begin at
    `begins`, other parts at a blank or line feed after something visible."""
    before = np.append(np.zeros(3, np.uint8), data)
    last, middle, lead = before[2:-1], before[1:-2], before[:-3]
    # Some white space is two or three bytes long; characters with such first bytes are kept whole.
    wide = (last >= 0x80) & ((middle == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3)))
    cut = ((data == 0x20) | (data == 0x0A)) & (last > 0x20) & ~wide
    cut[begins] = True
    return np.flatnonzero(cut)


COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups string, same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>"


def _lists(values: np.ndarray, text: np.ndarray, texts: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)), pa.array(values))


def _links(byte_file: str, piece_file: str):
    def make():
        pair, table = _linker(byte_file, piece_file)

        def compute(texts: pa.Array) -> list:
            texts = texts.cast(pa.large_string()).fill_null("")
            data, offsets = text_buffer(pa.array([" " + t if t else "" for t in texts.to_pylist()], pa.large_string()))
            starts = find_chunks(data, offsets[:-1][np.diff(offsets) > 0])
            values, number = table.look_up(data, starts, np.append(starts[1:], len(data))[: len(starts)])
            begins = np.searchsorted(starts, offsets)
            spelt = np.array([v is not False for v in values], bool)
            text = np.repeat(np.arange(len(texts)), np.diff(begins))
            whole = np.bincount(text, ~spelt[number], len(texts)) == 0
            values = [v or (0, 0, 0, b"", "") for v in values]
            counts = np.array([v[:3] for v in values], np.int64).reshape(-1, 3)
            links = np.frombuffer(b"".join([v[3] for v in values]), np.int64)
            sizes = np.array([len(v[3]) // 8 for v in values], np.int64)
            kept = whole[text]
            number, text = number[kept], text[kept]
            totals = [np.bincount(text, c[number], len(texts)).astype(np.int64) for c in (*counts.T, sizes)]
            names, groups = [v[4] for v in values], []
            edges = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                groups.append(";".join([names[n] for n in number[first:last].tolist()]))
            # Distinct links of each text, with how often they occur there.
            own = join_ranges(links, (np.cumsum(sizes) - sizes)[number], sizes[number])
            span = len(pair.same) * pair.size
            keys, times = np.unique(np.repeat(text, sizes[number]) * span + own, return_counts=True)
            text, keys = keys // span, keys % span
            first, second = keys // pair.size, keys % pair.size
            exact = pair.same[first] == second
            lists = [(first[exact], exact), (times[exact], exact), ((first << 32 | second)[~exact], ~exact), (times[~exact], ~exact)]
            return [*totals, pa.array(groups, pa.string()), *(_lists(v, text[of], len(texts)) for v, of in lists)]

        return compute

    return make


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Tokens, groups and links of every document in `docs` (doc_id, text).

    A blank and the text are cut by the byte-level vocabulary in `byte_file` (a) and by the
    piece vocabulary in `piece_file` (b). `groups` lists the ids between common ends, as in
    `a1,a2|b1;a3|b2`. Distinct links stand in `same` (ids of a whose partner has the same
    bytes) and `pairs` (id of a times 2 ** 32 plus id of b), each with its number in the text.
    Texts that are null or empty, or that a side does not spell, have no tokens. Repeated rows
    give repeated results, an empty table an empty one; other columns are ignored.
    """
    return map_texts(docs.select("doc_id", "text"), _links(byte_file, piece_file), COLUMNS, most_bytes=1 << 20)


def _count_same(vocabulary: int):
    """Documents of each id with its same-bytes partner, summed in one array per task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch.column(0).flatten()), minlength=vocabulary)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["first", "part"])

    return run


def link_counts(linked: DataFrame, vocabulary: int) -> tuple[DataFrame, DataFrame]:
    """In how many documents each link stands: (first, n, most) for links to the same bytes
    and (pair, n, most) for all others. `most` is the largest n of any link of the first id."""
    same = linked.select("same").mapInArrow(_count_same(vocabulary), "first long, part long").groupBy("first").agg(F.sum("part").alias("n"))
    pairs = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).withColumn("first", F.shiftright("pair", 32))
    same, pairs = stage(same), stage(pairs)
    most = same.unionByName(pairs.drop("pair")).groupBy("first").agg(F.max("n").alias("most"))
    # As long as the first vocabulary at most.
    most = F.broadcast(stage(most))
    return same.join(most, "first"), pairs.join(most, "first").drop("first")


def score_alignment(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Tokens of two vocabularies in every document, and how common their links are.

    Per row of `docs` (doc_id, text): the counts and a SHA-256 of the groups of
    `align_tokens`; n_best, links that stand in as many documents as any link of their first
    id; count_sum, the number of documents of each link, summed over all links. Rows without
    tokens have zeros and an empty `groups_sha256`.
    """
    spark, path = docs.sparkSession, new_workspace(docs.sparkSession, "alignment")
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    linked = align_tokens(docs, byte_file, piece_file).withColumn("groups_sha256", digest).drop("groups")
    linked.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    linked = spark.read.parquet(path)

    same, pairs = link_counts(linked, Tokenizer.from_file(byte_file).get_vocab_size())
    scored = []
    for ids, times, key, counts in (("same", "same_times", "first", F.broadcast(same)), ("pairs", "pair_times", "pair", broadcast_if_small(pairs, PAIR_ROWS))):
        links = linked.select("row", F.inline(F.arrays_zip(F.col(ids).alias(key), F.col(times).alias("times"))))
        scored.append(links.join(counts, key).select("row", F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0).alias("best"), (F.col("times") * F.col("n")).alias("total")))
    scores = scored[0].unionByName(scored[1]).groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("total").alias("count_sum"))
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return linked.join(scores, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *totals, "groups_sha256")
