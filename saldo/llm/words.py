"""Words of many texts at once, straight from Arrow string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words are found and hashed for a whole slice of texts with numpy, so no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
# Words are hashed over spans of at most this many bytes (longer words get a span each).
_SPAN = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = at if len(at) else np.zeros(1, np.int64)
    buffer = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return buffer[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most_bytes: int = SLICE_BYTES, most_texts: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts, each within both limits or a single text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), first + most_texts, n)
        yield first, last
        first = last


def sliced(texts: pa.Array, most_bytes: int = SLICE_BYTES, most_texts: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, bytes, offsets) for each slice of a column of texts."""
    data, offsets = text_buffer(texts)
    for first, last in slices(offsets, most_bytes, most_texts):
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 word numbers at which texts begin."""
    inside = ~SPACES[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[:1] = False
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[-1:] = False
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below size; kept for the usual span."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, _SPAN), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= _SPAN:
            _powers[base] = known
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all their bits look random."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from prefix sums of a polynomial in an odd base:
    a difference of two sums, divided by the power at which the range starts."""
    out, first = np.empty(len(starts), np.uint64), 0
    inverse = pow(_BASE, -1, 1 << 64)
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + _SPAN, "right")), first + 1)
        size = int(ends[last - 1] - base)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[base : base + size]] * _power_table(_BASE, size), out=sums[1:])
        at, to = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[to] - sums[at]) * _power_table(inverse, size)[at]
        first = last
    return mix(out)


def join_ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[starts[0] : starts[0] + sizes[0]], then the next range, and so on."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def join_ids(values: list[bytes], number: np.ndarray, begins: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' token ids and the n + 1 offsets between texts. Word i of a slice has the
    32-bit ids in values[number[i]]; texts begin at the words in `begins` and close with `end`."""
    ids = np.frombuffer(b"".join([*values, np.int32(end).tobytes()]), np.int32)
    sizes = np.array([*(len(v) // 4 for v in values), 1])
    number = np.insert(number, begins[1:], len(values))
    joined = join_ranges(ids, (np.cumsum(sizes) - sizes)[number], sizes[number])
    return joined, np.append(0, np.cumsum(sizes[number])[number == len(values)])


class WordTable:
    """What a function returns for each distinct word, worked out once per task.

    `compute` takes a list of distinct words (bytes) and returns one value for each. Only
    memory is bounded here: words beyond the limits are worked out again when met.
    """

    def __init__(self, compute, most_words: int = 500_000, longest: int = 100):
        self.compute, self.most_words, self.longest = compute, most_words, longest
        self.known: dict[bytes, object] = {}

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[list, np.ndarray]:
        """The values of the distinct words, and for each word the number of its value."""
        _, first, number = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        values = list(map(self.known.get, words))
        new = [i for i, v in enumerate(values) if v is None]
        if new:
            if len(self.known) + len(new) > self.most_words:
                self.known.clear()
            for i, value in zip(new, self.compute([words[i] for i in new]), strict=True):
                values[i] = value
                if len(words[i]) <= self.longest:
                    self.known[words[i]] = value
        return values, number


_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[33:127] = ~_LETTER[33:127]
_MARK[ord("'")] = False


def find_runs(data: np.ndarray, offsets: np.ndarray, special: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parts of words that a lower-casing tokenizer treats alike wherever they stand: the
    bytes, starts, ends and the run numbers at which texts begin.

    Words fall apart between an ASCII letter and an ASCII digit or mark, but for apostrophes,
    which may open a contraction. A slice that has the opening of a `special` token in it
    keeps its words whole and their case as it is.
    """
    starts, ends, begins = find_words(data, offsets)
    if special in data.tobytes():
        return data, starts, ends, begins
    letter, mark = _LETTER[data], _MARK[data]
    between = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    # Where one text ends and the next begins, a word does so already.
    between = between[~np.isin(between, offsets)]
    starts, ends = np.sort(np.append(starts, between)), np.sort(np.append(ends, between))
    return LOWER[data], starts, ends, np.searchsorted(starts, offsets)
