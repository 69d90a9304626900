"""Exact token counts at every prefix of a text, for byte-pair vocabularies with word ends.

For a word, dynamic programming finds how many tokens each of its prefixes takes: the last
token of a prefix is the one that fits the tokens before it, so its count is that of a
shorter prefix plus one. Words that begin alike share those states. Counts of texts are
sums over words, so length limits and budgets are answered without encoding anything again.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from saldo.llm.texts import map_texts
from saldo.llm.words import WordTable, find_runs, text_buffer


class PrefixCounter:
    """Token counts of words and of their prefixes under the merges of a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        self.end = model["end_of_word_suffix"]
        if not self.end or model["dropout"] or model["byte_fallback"] or model["ignore_merges"] or model["continuing_subword_prefix"]:
            raise ValueError("a byte-pair vocabulary with word ends is needed")
        self.merges = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        # How each token comes about: the rank of its merge and the two parts.
        self.made = {}
        for (left, right), rank in self.merges.items():
            self.made.setdefault(left + right, (rank, left, right))
        self.tokens = set(model["vocab"]) - {t["content"] for t in rules["added_tokens"]}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.tokens)
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalise = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        if any(not t["content"].startswith("<|") or t["normalized"] for t in rules["added_tokens"]):
            raise ValueError("special tokens have to begin with <|")
        special = [re.escape(t["content"]) for t in rules["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.fits: dict[tuple[str, str], bool] = {}
        # States of the word read last: its last token and count at every prefix.
        self.word, self.last, self.counts = "", [""], [0]

    def _fit(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart: undoing their merges, latest first, no merge across
        the border may come before the merge that used up one of its sides."""
        key = (left, right)
        known = self.fits.get(key)
        if known is not None:
            return known
        left_used = right_used = math.inf
        while True:
            rank = self.merges.get((left, right), math.inf)
            if rank < left_used and rank <= right_used:
                apart = False
                break
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left is None and made_right is None:
                apart = True
                break
            # Of equal merges the left one happens first, so the right one is undone first.
            if made_right is None or made_left is not None and made_left[0] > made_right[0]:
                left_used, left = made_left[0], made_left[2]
            else:
                right_used, right = made_right[0], made_right[1]
        if len(self.fits) > 1_000_000:
            self.fits.clear()
        self.fits[key] = apart
        return apart

    def _last_token(self, word: str, size: int, end: str) -> tuple[str, int]:
        """The last token of a prefix that ends in `end`, and the prefix's number of tokens."""
        for start in range(max(0, size - self.longest), size):
            token = word[start:size] + end
            if token in self.tokens and (start == 0 or self._fit(self.last[start], token)):
                return token, self.counts[start] + 1
        raise ValueError(f"no token covers {word[:size]!r}")

    def _extend(self, word: str) -> None:
        """Moves the states to `word`, keeping those of the prefix it shares with the last one."""
        same = 0
        for a, b in zip(word, self.word, strict=False):
            if a != b:
                break
            same += 1
        same = min(same, len(self.last) - 1)
        del self.last[same + 1 :], self.counts[same + 1 :]
        for size in range(same + 1, len(word)):
            token, count = self._last_token(word, size, "")
            self.last.append(token)
            self.counts.append(count)
        self.word = word

    def count(self, word: str) -> int:
        """Tokens of one word, as split and spelt by the tokenizer."""
        self._extend(word)
        return self._last_token(word, len(word), self.end)[1]

    def prefixes(self, word: str) -> list[int]:
        """Tokens of every prefix of a word, each taken as a word of its own."""
        self._extend(word)
        return [self._last_token(word, size, self.end)[1] for size in range(1, len(word) + 1)]

    def _parts(self, text: str) -> list[str]:
        return [part for part, _ in self.split(self.normalise(text))]

    def count_all(self, words: list[bytes]) -> list[int]:
        """Tokens of each run of text between blanks; special tokens in it count as one."""
        counts, parts = [0] * len(words), []
        for i, word in enumerate(words):
            text = word.decode()
            if self.special and self.special.search(text):
                counts[i] += len(self.special.findall(text))
                text = self.special.sub(" ", text)
            parts += [(part, i) for part in self._parts(text)]
        for part, i in sorted(parts):
            counts[i] += self.count(part)
        return counts


def _per_word(tokenizer_file: str):
    counter = PrefixCounter(tokenizer_file)
    table = WordTable(counter.count_all)

    def sums(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes, text offsets, run ends, run numbers of texts, tokens up to each run's end."""
        data, offsets = text_buffer(texts)
        runs, starts, ends, begins = find_runs(data, offsets, b"<|")
        values, number = table.look_up(runs, starts, ends)
        return data, offsets, ends, begins, np.append(0, np.cumsum(np.array(values, np.int64)[number]))

    return counter, sums


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document in `docs` (doc_id, text).

    Counts equal the tokenizer's own without added special tokens. A null text counts as
    empty (0 and 0); repeated rows give repeated results, an empty table an empty one.
    """

    def make():
        _, sums = _per_word(tokenizer_file)

        def compute(texts: pa.Array) -> list:
            _, offsets, _, begins, total = sums(texts)
            return [np.diff(offsets), np.diff(total[begins])]

        return compute

    return map_texts(docs.select("doc_id", "text"), make, "n_bytes long, n_tokens long")


def fit_budget(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """doc_id and `fitting`: each text's longest prefix of whole runs (words, or the marks after them) within `budget` tokens."""

    def make():
        _, sums = _per_word(tokenizer_file)

        def compute(texts: pa.Array) -> list:
            data, offsets, ends, begins, total = sums(texts)
            raw, kept = data.tobytes(), []
            for i in range(len(texts)):
                first, last = begins[i], begins[i + 1]
                words = int(np.searchsorted(total[first : last + 1], total[first] + budget, "right")) - 1
                to = offsets[i + 1] if words == last - first else ends[first + words - 1] if words else offsets[i]
                kept.append(raw[offsets[i] : to].decode())
            return [pa.array(kept, pa.string())]

        return compute

    return map_texts(docs.select("doc_id", "text"), make, "fitting string")


def token_limits(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Sizes of every document and whether it has more than `limit` tokens."""
    return count_tokens(docs, tokenizer_file).withColumn("over_limit", F.col("n_tokens") > limit)
