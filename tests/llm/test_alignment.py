"""Links between the tokens of two vocabularies, against encoding whole texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from saldo.llm.alignment import byte_symbols, score_alignment
from tests.llm.samples import SCHEMA

EDGES = ["a  b", " lead", "trail ", "\n\nx\n y\n", "\t\ttab\t x", "café   b c", "　 wide   x", "it's we'll 'tis", "a▁b", "<|endoftext|> </s>", "\x00 \x1c\x1f  z", "9 99  999", "😀 😀", " ", "\n", "é x", "  a  "]


def plain_scores(rows: list[tuple], folder: str) -> list[tuple]:
    """Every text encoded whole and every pair of tokens compared."""
    first, second = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    first.encode_special_tokens = True
    symbols, found, holders = byte_symbols(), [], Counter()

    def spans(spelt: list[bytes]) -> list[tuple]:
        ends = np.cumsum([len(s) for s in spelt]).tolist()
        return list(zip([0, *ends[:-1]], ends, strict=True))

    def piece(p: str) -> bytes:
        return bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()

    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelt = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a], [piece(second.id_to_piece(i)) for i in b]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelt):
            found.append((doc_id, [], [], [], ""))
            continue
        at = spans(spelt[0]), spans(spelt[1])
        links = [(x, y) for x, (s, e) in zip(a, at[0], strict=True) for y, (t, f) in zip(b, at[1], strict=True) if s < f and t < e]
        holders.update(set(links))
        groups, start = [], 0
        for end in sorted({e for _, e in at[0]} & {e for _, e in at[1]}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, own, strict=True) if start <= s and e <= end) for ids, own in zip((a, b), at, strict=True)))
            start = end
        found.append((doc_id, a, b, links, ";".join(groups)))
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    return [
        (i, len(a), len(b), g.count(";") + 1 if g else 0, len(links), sum(holders[k] == most[k[0]] for k in links), sum(holders[k] for k in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for i, a, b, links, g in found
    ]


@pytest.mark.parametrize("table", ["documents", "odd", "edges", "nothing"])
def test_alignment_equals_comparing_all_pairs(spark, request, tokenizers, table):
    docs = spark.createDataFrame(list(enumerate(EDGES)), "doc_id long, text string") if table == "edges" else request.getfixturevalue(table)
    if table == "documents":
        docs = docs.where("n_chars < 3000")
    if table == "odd":
        docs = docs.where("doc_id is null or doc_id not in (7, 8)")
    found = score_alignment(docs, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    expected = plain_scores([(r.doc_id, r.text) for r in docs.collect()], tokenizers)
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, expected))


def test_very_long_words_are_aligned(spark, tokenizers):
    docs = spark.createDataFrame([(1, "x" * 200_000, 0), (2, "word " * 100_000, 1), (3, " " * 1_000_000 + "x", 1)], "doc_id long, text string, n int")
    rows = score_alignment(docs, os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model")).collect()
    assert all(r.n_a and r.n_links >= max(r.n_a, r.n_b) for r in rows)
