"""Rows made up for the tests, and plain versions of what several operators share."""

from __future__ import annotations

import re
import zlib

# `kept`, `score` and `word` clash with names that operators use for themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, score string, word double"


def odd_rows() -> list[tuple]:
    texts = [
        (1, "The cat sat on the mat and looked at the dog"), (1, "The cat sat on the mat and looked at the dog"), (2, None), (3, ""), (4, "   \n\t "),
        (5, "the CAT sat on the mat and looked at the dog"), (6, "12345 !!! ---"), (7, "word " * 30_000), (8, "x" * 50_000), (9, "日本語 のテキスト é́ 😀 \x00\x1c"),
        (None, "a text without an id"), (10, "a"), (11, "<|endoftext|> </s> ▁▁ x"), (12, "Der Hund und die Katze sitzen auf der Matte"), (13, "line one\n\nline two\r\n"),
    ]
    return [(i, t, None if i in (3, 5) else "de" if i == 12 else "en", None if i == 4 else "web", None if i == 6 else len(t or ""), i, None, 0.5) for i, t in texts]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", lowered(text))


def in_fold(doc_id: int | None, folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold
