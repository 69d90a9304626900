"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads running text byte by byte, forwards and backwards, and labels each position
with a probability for every language; a document's probabilities are the mean over all its
positions. Texts are read in windows that overlap, so that both directions know what lies
around a position, and each position counts once. The network is trained in numpy by
backpropagation through time. It also learns what no language looks like, from letters and
digits drawn at random; `keep_identified` drops texts that look so nearly throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import by_position, held_out, map_texts
from saldo.llm.words import LOWER, text_buffer
from saldo.operators.bounded import broadcast_if_small

UNKNOWN = "und"
STATE = 8
# Bytes whose labels count in one window, and bytes read before and after them.
WINDOW = 224
LEAD = 16
# The training sample: pieces of running text for each language, and their length in bytes.
PIECES = 2000
PIECE = 64
# From fewer different pieces, the network does not learn what no language looks like.
LEAST_PIECES = 100
# A text goes when its positions look like no language with this mean probability. Texts of
# fewer bytes stay: in them, one number or key may outweigh all words.
NO_LANGUAGE = 0.9
LEAST_BYTES = 256
# Windows read at once: few, so that a task needs little memory however long its texts are.
_BATCH = 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.exp(np.negative(x, x), x)
    x += 1
    return np.reciprocal(x, x)


@dataclass
class Direction:
    """One gated recurrent layer, which reads windows from their first byte or their last.
    Inputs are rows of a table, one for each byte value."""

    inputs: np.ndarray
    recurrent: np.ndarray
    backwards: bool

    def run(self, steps: np.ndarray, active: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """States at each byte: (place, unit, window). Windows are sorted by length, longest
        first: the first active[t] of them have a byte at place t."""
        size, kind = self.recurrent.shape[1], self.inputs.dtype
        state = np.zeros((size, steps.shape[1]), kind)
        states = np.zeros((len(steps), size, steps.shape[1]), kind)
        for t in self._places(len(steps)):
            n = active[t]
            before = state[:, :n]
            given, kept = np.ascontiguousarray(self.inputs.take(steps[t, :n], 0).T), self.recurrent @ before
            gates, new = given[: 2 * size], given[2 * size :]
            gates += kept[: 2 * size]
            _sigmoid(gates)
            new += gates[size:] * kept[2 * size :]
            np.tanh(new, new)
            if trace is not None:
                trace[t] = before.copy(), gates[:size], gates[size:], new, kept[2 * size :]
            state[:, :n] = states[t, :, :n] = new + gates[:size] * (before - new)
        return states

    def _places(self, length: int) -> range:
        return range(length - 1, -1, -1) if self.backwards else range(length)

    def learn(self, steps: np.ndarray, active: np.ndarray, trace: dict, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of both tables from the errors of each state, last read first."""
        recurrent, flowing = np.zeros_like(self.recurrent), np.zeros_like(errors[0])
        through, read = [], []
        for t in reversed(self._places(len(steps))):
            n = active[t]
            before, update, reset, new, kept = trace[t]
            error = flowing[:, :n] + errors[t, :, :n]
            new_error = error * (1 - update) * (1 - new**2)
            gates = np.vstack([error * (before - new) * update * (1 - update), new_error * kept * reset * (1 - reset)])
            through.append(np.vstack([gates, new_error]))
            read.append(steps[t, :n])
            back = np.vstack([gates, new_error * reset])
            recurrent += back @ before.T
            flowing[:, :n] = error * update + self.recurrent.T @ back
        values = np.concatenate(read)
        inputs = np.column_stack([np.bincount(values, row, 256) for row in np.hstack(through)])
        return [inputs.astype(self.inputs.dtype), recurrent]


@dataclass
class LanguageNetwork:
    """Its last output stands for no language."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], random: np.random.Generator, kind: type = np.float32) -> LanguageNetwork:
        def table(spread: float, *shape: int) -> np.ndarray:
            return random.normal(0, spread, shape).astype(kind)

        one, other = (Direction(table(0.3, 256, 3 * STATE), table(STATE**-0.5, 3 * STATE, STATE), back) for back in (False, True))
        return cls(languages, one, other, table(0.2, len(languages) + 1, 2 * STATE), np.zeros((len(languages) + 1, 1), kind))

    def tables(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.recurrent, self.backward.inputs, self.backward.recurrent, self.output, self.bias]

    def _label(self, states: np.ndarray) -> np.ndarray:
        scores = self.output @ states + self.bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The weighted cross entropy over all positions of windows sorted by length, longest
        first, and how it changes with each table."""
        steps, active, inside = _windows(data, starts, lengths)
        traces: tuple[dict, dict] = ({}, {})
        states = np.concatenate([self.forward.run(steps, active, traces[0]), self.backward.run(steps, active, traces[1])], 1)
        found, at = self._label(states), np.arange(len(labels))
        weighted = (inside * weights).astype(found.dtype)
        loss = -(np.log(found[:, labels, at]) * weighted).sum()
        found[:, labels, at] -= 1
        error = found * weighted[:, None]
        below = self.output.T @ error
        changes = self.forward.learn(steps, active, traces[0], below[:, :STATE]) + self.backward.learn(steps, active, traces[1], below[:, STATE:])
        return loss, [*changes, np.tensordot(error, states, ((0, 2), (0, 2))), error.sum((0, 2))[:, None]]

    def text_means(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the mean probabilities of all its positions."""
        sizes = np.diff(offsets)
        parts = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(sizes)), parts)
        first = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * WINDOW
        last = np.minimum(first + WINDOW, offsets[text + 1])
        starts = np.maximum(first - LEAD, offsets[text])
        lengths = np.minimum(last + LEAD, offsets[text + 1]) - starts
        order, sums = np.argsort(-lengths, kind="stable"), np.zeros((len(text), len(self.bias)))
        for at in range(0, len(order), _BATCH):
            own = order[at : at + _BATCH]
            steps, active, _ = _windows(data, starts[own], lengths[own])
            found = self._label(np.concatenate([self.forward.run(steps, active), self.backward.run(steps, active)], 1))
            place = np.arange(len(steps))[:, None] + starts[own]
            counted = (place >= first[own]) & (place < last[own])
            sums[own] = np.einsum("tkn,tn->nk", found, counted.astype(found.dtype))
        return np.column_stack([np.bincount(text, column, len(sizes)) for column in sums.T]) / np.maximum(sizes, 1)[:, None]


def _windows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes by place and window, the number of windows with a byte at each place, and which have."""
    at = np.arange(lengths[0])[:, None]
    inside = at < lengths
    return data[np.where(inside, starts + at, 0)], inside.sum(1), inside


def _without_language(count: int, random: np.random.Generator) -> list[bytes]:
    """Pieces like those of encoded data: letters and digits drawn at random."""
    signs = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
    return [piece.tobytes() for piece in random.choice(signs, (count, PIECE))]


def fit(pieces: list[bytes], labels: np.ndarray, languages: list[str], steps: int = 500, batch: int = 256, rate: float = 0.02) -> LanguageNetwork:
    """Trains on pieces of text labelled with their document's language, by Adam. Every
    position bears the label; languages weigh the same however many pieces they have."""
    random = np.random.default_rng(3)
    network = LanguageNetwork.new(languages, random)
    noise = _without_language(min(len(pieces), PIECES), random) if len(set(pieces)) >= LEAST_PIECES else []
    pieces, labels = pieces + noise, np.append(labels, np.full(len(noise), len(languages), int))
    data, lengths = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
    starts = np.cumsum(lengths) - lengths
    weights = lengths.sum() / (len(languages) + 1) / np.maximum(np.bincount(labels, lengths), 1)
    first, second = [np.zeros_like(t) for t in network.tables()], [np.zeros_like(t) for t in network.tables()]
    waiting = np.zeros(0, int)
    for step in range(1, steps + 1):
        if not len(waiting):
            waiting = random.permutation(len(pieces))
        part, waiting = waiting[:batch], waiting[batch:]
        part = part[np.argsort(-lengths[part], kind="stable")]
        _, gradients = network.gradients(data, starts[part], lengths[part], labels[part], weights[labels[part]] / lengths[part].sum())
        pace = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
        for table, gradient, m, v in zip(network.tables(), gradients, first, second, strict=True):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            table -= (pace * m / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(table.dtype)
    return network


def training_pieces(docs: DataFrame, folds: int, fold: int, pieces: int = PIECES) -> DataFrame:
    """lang and piece: about `pieces` pieces for each language, or all where there are fewer,
    drawn by a hash from every part of every labelled text outside the held-out fold."""
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.octet_length("text") > 0) & ~held_out("doc_id", folds, fold))
    known = known.select("doc_id", "lang", F.col("text").cast("binary").alias("bytes"), F.ceil(F.octet_length("text") / PIECE).alias("parts"))
    sizes = known.groupBy("lang").agg(F.sum("parts").alias("size"))
    drawn = f"filter(sequence(0L, parts - 1), i -> pmod(xxhash64(doc_id, i), 1099511627776) < 1099511627776D * {pieces} / size)"
    piece = F.expr(f"explode(transform({drawn}, i -> substring(bytes, int(i * {PIECE} + 1), {PIECE})))")
    return known.join(broadcast_if_small(sizes), "lang").select("lang", piece.alias("piece"))


def train(docs: DataFrame, folds: int = 4, fold: int = 2, pieces: int = PIECES) -> LanguageNetwork | None:
    """The network for the languages in `docs`, or None if no document has both a text and a
    language. The driver holds the drawn pieces: about `pieces` times PIECE bytes a language."""
    found = training_pieces(docs, folds, fold, pieces).toPandas()
    if found.empty:
        return None
    drawn = sorted((lang, LOWER[np.frombuffer(piece, np.uint8)].tobytes()) for lang, piece in zip(found["lang"], found["piece"], strict=True))
    languages = sorted({lang for lang, _ in drawn})
    return fit([piece for _, piece in drawn], np.array([languages.index(lang) for lang, _ in drawn]), languages)


def _predictor(network: LanguageNetwork | None):
    """Language, its probability among the languages, and the probability of none, per text."""

    def compute(texts: pa.Array) -> list:
        data, offsets = text_buffer(texts)
        letters = np.asarray(pc.match_substring_regex(texts.fill_null(""), r"\p{L}"))
        if network is None or not len(data):
            return [pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts)), np.zeros(len(texts))]
        means = network.text_means(LOWER[data], offsets)
        known, none = means[:, :-1], means[:, -1]
        score = np.clip(known.max(1) / np.maximum(known.sum(1), 1e-30), 0, 1)
        names = [network.languages[i] if some else UNKNOWN for i, some in zip(known.argmax(1), letters, strict=True)]
        return [pa.array(names), np.where(letters, score, 0.0), none]

    return lambda: compute


_FOUND = "lang_pred string, score double, no_language double"


def identify_language(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document in `docs` (doc_id, text, lang).

    `lang` only trains the network. A null text or one without a letter is `und` with score
    0, as is everything where no document can train it. Ties go to the first language in
    order of name; repeated rows give repeated results, an empty table an empty one.
    """
    found = map_texts(docs.select("doc_id", "text"), _predictor(train(docs, folds, fold)), _FOUND)
    return found.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is identified, as they are. Null texts and texts without a
    letter go, and so do those of LEAST_BYTES or more that look like no language nearly
    throughout, such as encoded data. Where little or no text has a language to learn from, every text with a letter stays."""
    network, rows = train(docs), by_position(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = map_texts(rows, _predictor(network), _FOUND, keep_text=True)
    readable = (F.col("no_language") < NO_LANGUAGE) | (F.octet_length("text") < LEAST_BYTES)
    return found.where((F.col("lang_pred") != UNKNOWN) & readable).select(rows.columns).toDF(*docs.columns)
