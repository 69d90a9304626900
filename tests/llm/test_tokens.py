"""Encoding, counting and packing against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from saldo.llm.packing import cut, pack
from saldo.llm.piece_encoding import encode_pieces, piece_digests
from saldo.llm.prefix_counts import PrefixCounter, count_tokens, fit_budget, token_limits


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_pieces_equal_the_library(request, tokenizers, table):
    docs = request.getfixturevalue(table)
    library = SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    texts = sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
    found = sorted((r.doc_id or 0, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in piece_digests(docs, f"{tokenizers}/piece_bpe_32k.model").collect())
    expected = []
    for doc_id, text in texts:
        ids = [*library.encode(text), library.eos_id()]
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids))]
        expected.append((doc_id, len(ids), *digests))
    assert found == sorted(expected)


def test_pieces_of_an_empty_text_are_the_end_alone(odd, nothing, tokenizers):
    found = {r.doc_id: (r.ids, r.decoded) for r in encode_pieces(odd, f"{tokenizers}/piece_bpe_32k.model").collect()}
    assert found[2] == found[3] == ([2], "")
    assert encode_pieces(nothing, f"{tokenizers}/piece_bpe_32k.model").count() == 0


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_counts_equal_the_library(request, tokenizers, table):
    docs, file = request.getfixturevalue(table), f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(file)
    expected = sorted((r.doc_id or 0, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(docs, file).collect()) == expected
    assert token_limits(docs, file, 100).where("over_limit").count() == sum(n > 100 for _, _, n in expected)


def test_every_prefix_is_counted(tokenizers):
    file = f"{tokenizers}/word_bpe_49k.json"
    counter, library = PrefixCounter(file), Tokenizer.from_file(file)
    for word in ("internationalisation", "aaaaaaaaaaaaaaaaaaaaa", "internationally", "thththththt", "zzxqj"):
        assert counter.prefixes(word) == [len(library.encode(word[:i], add_special_tokens=False).ids) for i in range(1, len(word) + 1)]


def test_budget_keeps_the_longest_fitting_prefix(documents, tokenizers):
    file = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(file)
    texts = {r.doc_id: r.text for r in documents.collect()}
    for row in fit_budget(documents, file, 50).collect():
        text, kept = texts[row.doc_id], row.fitting
        assert text.startswith(kept) and len(library.encode(kept).ids) <= 50
        if kept != text:
            following = kept + text[len(kept) :][: len(text[len(kept) :]) - len(text[len(kept) :].lstrip())] + text[len(kept) :].split()[0]
            assert len(library.encode(following).ids) > 50


def test_cuts_cover_a_document_and_fill_sequences():
    for tokens in [*range(1, 5000, 7), 4096, 100_000]:
        pieces = cut(tokens, 4096)
        assert sum(pieces) == tokens and all(0 < p <= 4096 for p in pieces)
        assert all(4096 - (4096 // p) * p <= 4096 / 32 for p in pieces)


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_packing_places_every_token_once(request, tokenizers, table):
    docs, file = request.getfixturevalue(table), f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(file)
    placed = pack(docs, file).toPandas()
    ids = [(r.doc_id, np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")) for r in docs.collect()]
    assert placed["length"].sum() == sum(len(i) for _, i in ids)
    by_doc = dict(ids)
    for piece in placed[placed["doc_id"].notna()].itertuples():
        own = by_doc[int(piece.doc_id)]
        assert piece.doc_tokens == len(own)
        assert piece.ids_crc32 == zlib.crc32(own[piece.start : piece.start + piece.length].tobytes())
    ordered = placed.sort_values(["sequence_id", "offset"])
    sequences = ordered.groupby("sequence_id")["length"]
    assert (sequences.cumsum() - ordered["length"] == ordered["offset"]).all()
    assert sequences.sum().max() <= 4096
    assert sequences.sum().sum() > 0.9 * 4096 * (sequences.ngroups - 1)


def test_packing_nothing_gives_nothing(nothing, tokenizers):
    assert pack(nothing, f"{tokenizers}/word_bpe_49k.json").count() == 0
