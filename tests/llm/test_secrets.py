"""Secrets against plain regular expressions. All credentials are made up for the tests."""

from __future__ import annotations

import re
import time

import pytest

from saldo.llm.secrets import base_spans, endpoints, linked_spans, secret_summary

ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.mark.parametrize("table", ["documents", "odd"])
def test_base_spans_equal_plain_expressions(request, table):
    docs = request.getfixturevalue(table)
    found = sorted((str(r.doc_id), r.n_assign, r.n_access, r.n_hex) for r in secret_summary(docs).collect())
    expected = []
    for row in docs.collect():
        text = row.text or ""
        assigned = [m for m in re.finditer(ASSIGNED, text, re.I | re.A) if len(m[2]) >= 12]
        access, digits = ([m for m in re.findall(p, text) if len(m) >= n] for p, n in (("AKIA[A-Z0-9]+", 18), ("[0-9a-f]+", 16)))
        expected.append((str(row.doc_id), len(assigned), len(access), len(digits)))
    assert found == sorted(expected)


@pytest.mark.parametrize("unit", ["a", "abc-def.", "1", "A1a", "token", "token ", "host:", "a://", "://", "AKIA", "user=", "+"])
def test_very_long_words_take_time_in_proportion(unit):
    text = unit * (1_000_000 // len(unit))
    start = time.process_time()
    linked_spans(text, base_spans(text))
    assert time.process_time() - start < 10


def test_addresses_begin_at_their_scheme():
    text = "see 1https://a.example/x, host=db.example:5432 and '://none' svn+ssh://b.example; server: http://c.example"
    assert [text[a:b] for a, b in endpoints(text)] == ["https://a.example/x,", "host=db.example:5432", "svn+ssh://b.example;", "server: http://c.example"]
