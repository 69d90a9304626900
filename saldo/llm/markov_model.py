"""Language-model scores from a hidden Markov model of words.

Word counts cover all training texts. Every word that is not rare is a symbol of its own, so
the model grows with the texts; rare words share a symbol with those that end like them.
Latent states emit symbols and follow each other; Baum-Welch trains them, with expected counts
summed over all partitions. A symbol's probability times that of the word within its symbol
gives the word's, so a text's score is an exact log likelihood over an open vocabulary.

The words with symbols of their own go to every task, with their probabilities in each state.
Rare words are joined to their counts by a shuffle in which common words take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import held_out, map_texts
from saldo.llm.words import LOWER, find_words, hash_words, text_buffer
from saldo.sources.workspace import stage

STATES = 8
# Occurrences in the training texts from which on a word is a symbol of its own.
LEAST_COUNT = 10
# Symbols shared by rare words with like endings.
ENDINGS = 254
# Passes over all training texts. They start from a model of a few documents, none of them
# long, that the driver fits.
PASSES = 2
START_PASSES = 20
START_DOCUMENTS = 500
START_LONGEST = 4096
# Words that are trained on as one sequence; longer texts are several. Scores use whole texts.
SEGMENT = 256
_BATCH = 1024


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all words, and the n + 1 word numbers at which texts begin."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends, begins = find_words(data, offsets)
    last, before = data[ends - 1].astype(np.int64), data[np.maximum(ends - 2, 0)].astype(np.int64)
    endings = (last * 256 + np.where(ends - starts > 1, before, 0)) * 40503 % 65537 % ENDINGS
    return hash_words(data, starts, ends).view(np.int64), endings, begins


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, count) over all texts of `docs`, words by their hash."""

    def compute(texts: pa.Array) -> list:
        words, endings, _ = text_words(texts)
        words, first, counts = np.unique(words, return_index=True, return_counts=True)
        # The slice's counts stand in its first row.
        ends = np.full(len(texts) + 1, len(words), np.int32)
        ends[0] = 0
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(column)) for column in (words, endings[first], counts)]

    found = map_texts(docs.select("text"), lambda: compute, "words array<long>, endings array<long>, counts array<long>")
    rows = found.select(F.inline(F.arrays_zip("words", "endings", "counts"))).toDF("word", "ending", "count")
    return rows.groupBy("word", "ending").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """The words with symbols of their own, sorted by hash, and their counts. Their symbols
    follow those of the endings and of the end. `ending_totals` is the log10 of what each
    ending's rare words share; `tokens` and `types` cover all words and the end."""

    words: np.ndarray
    counts: np.ndarray
    ending_totals: np.ndarray
    ends: int
    tokens: int
    types: int

    @property
    def size(self) -> int:
        return ENDINGS + 1 + len(self.words)


def learn_vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    """Sums the word counts and picks the words that are not rare."""
    own = counts.where(F.col("count") >= LEAST_COUNT).select("word", "count").toPandas().sort_values("word")
    rare = F.when(F.col("count") < LEAST_COUNT, F.col("count") + 1).otherwise(0)
    totals = counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("types"), F.sum(rare).alias("shared")).toPandas()
    tokens, types = int(totals["tokens"].sum()) + documents, int(totals["types"].sum()) + (documents > 0)
    shared = np.ones(ENDINGS)
    shared[totals["ending"].to_numpy(int)] += totals["shared"].to_numpy(float)
    return Vocabulary(own["word"].to_numpy(np.int64), own["count"].to_numpy(np.int64), np.log10(shared), documents, tokens, types)


def _encode(shared: Broadcast[Vocabulary]):
    """Per text: its symbols (the end is symbol ENDINGS), sums over the words with symbols of
    their own and over the endings, and the rare words with their numbers of occurrences."""

    def compute(texts: pa.Array) -> list:
        vocabulary = shared.value
        words, endings, begins = text_words(texts)
        n, text = len(texts), np.repeat(np.arange(len(texts)), np.diff(begins))
        at = np.minimum(np.searchsorted(vocabulary.words, words), max(len(vocabulary.words) - 1, 0))
        held = vocabulary.words[at] == words if len(vocabulary.words) else np.zeros(len(words), bool)
        logs = np.where(held, np.log10(vocabulary.counts[at] + 1.0), 0) if len(vocabulary.words) else np.zeros(len(words))
        symbols = np.insert(np.where(held, ENDINGS + 1 + at, endings), begins[1:], ENDINGS).astype("<i4")
        raw, to = symbols.tobytes(), 4 * (begins + np.arange(n + 1))
        rare = np.flatnonzero(~held)
        order = rare[np.lexsort((words[rare], text[rare]))]
        new = np.ones(len(order), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
        first = np.flatnonzero(new)
        ends = pa.array(np.searchsorted(text[order][first], np.arange(n + 1)).astype(np.int32))
        times = np.diff(np.append(first, len(order)))
        return [
            pa.array([raw[a:b] for a, b in zip(to[:-1].tolist(), to[1:].tolist(), strict=True)], pa.binary()),
            np.bincount(text, held, n).astype(np.int64),
            np.bincount(text, logs, n),
            -np.bincount(text, vocabulary.ending_totals[endings] * ~held, n),
            pa.ListArray.from_arrays(ends, pa.array(words[order][first])),
            pa.ListArray.from_arrays(ends, pa.array(times)),
        ]

    return lambda: compute


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @staticmethod
    def random(symbols: int) -> HiddenMarkovModel:
        random = np.random.default_rng(23)
        moves = random.uniform(0.5, 1.5, (STATES, STATES)) + 8 * np.eye(STATES)
        return HiddenMarkovModel.of(np.ones(STATES), moves, random.uniform(0.5, 1.5, (STATES, symbols)))

    @staticmethod
    def of(start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> HiddenMarkovModel:
        """From expected counts; every symbol keeps a small probability in every state."""
        overall = emits.sum(0, dtype=np.float64) + 1
        emits = np.add(emits, 10 * overall / overall.sum() + 1e-3, dtype=np.float32, casting="same_kind")
        emits /= emits.sum(1, keepdims=True, dtype=np.float64)
        moves, start = moves + 0.1, start + 0.1
        return HiddenMarkovModel(start / start.sum(), moves / moves.sum(1, keepdims=True), emits)

    def among(self, sequences: list[np.ndarray]) -> tuple[np.ndarray, HiddenMarkovModel, list[np.ndarray]]:
        """The symbols that occur in the sequences, and the model and sequences in terms of them."""
        flat, places = np.concatenate(sequences), np.zeros(self.emits.shape[1], np.int32)
        places[flat] = 1
        seen = np.flatnonzero(places)
        places[seen] = np.arange(len(seen))
        return seen, HiddenMarkovModel(self.start, self.moves, self.emits[:, seen]), np.split(places[flat], np.cumsum([len(s) for s in sequences])[:-1])

    def log_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """log10 of each whole sequence's probability, by the forward recursion; the states'
        weights are scaled to sum to 1 at each step and the scales' logarithms are added."""
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")
        sizes = lengths[order]
        flat = np.concatenate([sequences[i] for i in order])
        begins, emits = np.cumsum(sizes) - sizes, np.ascontiguousarray(self.emits.T)
        total, weights = np.zeros(len(sizes)), np.tile(self.start, (len(sizes), 1))
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        for t, n in enumerate(active):
            if t:
                weights = weights[:n] @ self.moves
            weights = weights[:n] * emits[flat[begins[:n] + t]]
            scale = weights.sum(1)
            weights /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(sizes))
        out[order] = total
        return out

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Expected starts, moves and emissions over sequences cut to SEGMENT symbols, flat."""
        parts = sorted((s[i : i + SEGMENT] for s in sequences for i in range(0, len(s), SEGMENT)), key=len, reverse=True)
        start, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros(self.emits.shape)
        by_symbol = np.ascontiguousarray(self.emits.T)
        for at in range(0, len(parts), _BATCH):
            part = parts[at : at + _BATCH]
            lengths = np.array([len(p) for p in part])
            symbols = np.zeros((lengths[0], len(part)), np.int64)
            inside = np.arange(lengths[0])[:, None] < lengths
            symbols.T[inside.T] = np.concatenate(part)
            active, given = inside.sum(1), by_symbol[symbols]
            ahead, scale = np.zeros(given.shape), np.ones(symbols.shape)
            for t, n in enumerate(active):
                weights = (ahead[t - 1, :n] @ self.moves if t else self.start) * given[t, :n]
                scale[t, :n] = weights.sum(1)
                ahead[t, :n] = weights / scale[t, :n, None]
            back = np.ones((len(part), STATES))
            for t in range(len(active) - 1, -1, -1):
                n = active[t]
                ahead[t, :n] *= back[:n]
                if t:
                    arriving = given[t, :n] * back[:n] / scale[t, :n, None]
                    moves += ahead[t - 1, :n].T @ arriving
                    back[:n] = arriving @ self.moves.T
            start += ahead[0].sum(0)
            flat = symbols[inside]
            for state in range(STATES):
                emits[state] += np.bincount(flat, ahead[:, :, state][inside], emits.shape[1])
        return np.concatenate([start, (moves * self.moves).ravel(), emits.ravel()])

    def improved(self, counts: np.ndarray) -> HiddenMarkovModel:
        start, moves, emits = np.split(counts, [STATES, STATES + STATES**2])
        return HiddenMarkovModel.of(start, moves.reshape(STATES, STATES), emits.reshape(STATES, -1))


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s, "<i4") for s in column.to_pylist()]


def first_model(few: list[np.ndarray], symbols: int) -> HiddenMarkovModel:
    """Trained on a few sequences; symbols that do not occur there are as likely in every state."""
    if not few:
        return HiddenMarkovModel.random(symbols)
    seen, flat = np.unique(np.concatenate(few), return_inverse=True)
    few = np.split(flat, np.cumsum([len(s) for s in few])[:-1])
    model = HiddenMarkovModel.random(len(seen))
    for _ in range(START_PASSES):
        model = model.improved(model.expected_counts(few))
    emits = np.full((STATES, symbols), 1 / symbols, np.float32)
    emits[:, seen] += model.emits
    emits /= 2
    return HiddenMarkovModel(model.start, model.moves, emits)


def train(encoded: DataFrame, symbols: int) -> HiddenMarkovModel:
    """Baum-Welch over the `symbols` column of all rows of `encoded`."""
    short = encoded.select("row", "symbols").where(F.length("symbols") <= 4 * START_LONGEST)
    few = short.orderBy(F.xxhash64("row")).limit(START_DOCUMENTS).toPandas()
    model = first_model([np.frombuffer(s, "<i4") for s in few["symbols"]], symbols)
    values = [f"state_{i}" for i in range(STATES)]

    def expected(batches: Iterator[pa.RecordBatch], shared: Broadcast[HiddenMarkovModel]) -> Iterator[pa.RecordBatch]:
        # Rows of one value per state: the starts, the moves from each state, then the symbols.
        for batch in batches:
            for first in range(0, len(batch), _BATCH):
                seen, model, sequences = shared.value.among(_sequences(batch.column(0).slice(first, _BATCH)))
                fixed, emits = np.split(model.expected_counts(sequences), [STATES + STATES**2])
                rows = np.concatenate([np.arange(1 + STATES), 1 + STATES + seen])
                sums = np.concatenate([fixed.reshape(-1, STATES), emits.reshape(STATES, -1).T])
                # In steps of 2^-12 they add up exactly in any order, and take less room on the way.
                sums = np.round(sums.T * 4096) / 4096
                yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), *map(pa.array, np.ascontiguousarray(sums))], ["cell", *values])

    for _ in range(PASSES):
        shared = encoded.sparkSession.sparkContext.broadcast(model)
        cells = encoded.select("symbols").mapInArrow(lambda batches, now=shared: expected(batches, now), "cell int, " + ", ".join(f"{v} double" for v in values))
        sums = cells.groupBy("cell").agg(*[F.sum(v).cast("float").alias(v) for v in values]).toArrow()
        shared.unpersist()
        if len(sums):
            counts = np.zeros((STATES, 1 + STATES + symbols), np.float32)
            for state, value in enumerate(values):
                counts[state, sums["cell"].to_numpy()] = sums[value].to_numpy()
            del sums
            model = HiddenMarkovModel.of(counts[:, 0], counts[:, 1 : 1 + STATES].T, counts[:, 1 + STATES :])
    return model


def score_texts(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """Scores of every document in `docs` (doc_id, text) under models of those outside the
    held-out fold.

    n_tokens counts the words, A-Z lower-cased, and one end; n_known those seen in training;
    train_tokens is all of them there. base_score is the log10 probability under smoothed
    word counts, score that under the hidden Markov model. A null or empty text is the end
    alone. Repeated rows count and are scored once each; an empty table gives no rows, and
    without training texts every word is unseen.
    """
    docs = docs.select("doc_id", "text", held_out("doc_id", folds, fold).alias("held_out"))
    learning = docs.where("not held_out")
    counts = stage(count_words(learning))
    vocabulary = learn_vocabulary(counts, learning.count())
    schema = "symbols binary, n_held long, all_logs double, ending_logs double, rare array<long>, times array<long>"
    context = docs.sparkSession.sparkContext
    encoded = stage(map_texts(docs, _encode(context.broadcast(vocabulary)), schema).withColumn("row", F.monotonically_increasing_id()))
    trained = context.broadcast(train(encoded.where("not held_out"), vocabulary.size))

    rare = encoded.select("row", F.inline(F.arrays_zip("rare", "times"))).withColumnRenamed("rare", "word")
    rare = rare.join(counts.select("word", "count"), "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_logs"),
        F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
    )

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, model, sequences = trained.value.among(_sequences(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.log_likelihood(sequences))], ["row", "likelihood"])

    likelihoods = encoded.select("row", "symbols").mapInArrow(forward, "row long, likelihood double")
    rows = encoded.select("row", "doc_id", "held_out", "n_held", "all_logs", "ending_logs", F.expr("length(symbols) div 4").alias("n_tokens"))
    rows = rows.join(likelihoods, "row").join(rare, "row", "left")
    ends, unit = float(np.log10(vocabulary.ends + 1)), float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return rows.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_held") + F.coalesce("n_rare", F.lit(0)) + int(vocabulary.ends > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("all_logs") + rare_logs + ends - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("likelihood") + F.col("ending_logs") + rare_logs).alias("score"),
    )
