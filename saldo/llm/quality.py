"""Quality scores from a factorisation machine.

Features of a text are its hashed words, statistics of its structure and numeric metadata.
Every pair of features interacts through the product of their low-rank factors; the sum over
all pairs comes from the squared sum less the sum of squares, so a text is scored in time
linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import held_out, map_texts
from saldo.llm.words import LOWER, find_words, hash_words, text_buffer

BUCKETS = 2048
RANK = 8
# Labelled rows that the machine is fitted on at most: what the driver holds at once.
SAMPLE = 6000
_STATISTICS = 14
_MOST_TEXTS = 512

_CLASSES = {"upper": [(65, 91)], "lower": [(97, 123)], "digit": [(48, 58)], "blank": [(32, 33), (9, 14)], "line": [(10, 11)], "mark": [(33, 48), (58, 65), (91, 97), (123, 127)], "other": [(128, 256)]}
_KINDS = np.zeros((len(_CLASSES), 256), np.float32)
for _row, _ranges in enumerate(_CLASSES.values()):
    for _from, _to in _ranges:
        _KINDS[_row, _from:_to] = 1


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text: hashed word frequencies scaled to length 1, then statistics."""
    texts = len(offsets) - 1
    data_lower = LOWER[data]
    starts, ends, begins = find_words(data_lower, offsets)
    text = np.repeat(np.arange(texts), np.diff(begins))
    bucket = (hash_words(data_lower, starts, ends) % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(text * BUCKETS + bucket, minlength=texts * BUCKETS).reshape(texts, BUCKETS).astype(np.float32)
    used = (counts > 0).sum(1)
    counts = np.sqrt(counts)
    counts /= np.maximum(np.sqrt((counts**2).sum(1, keepdims=True)), 1e-6)

    sizes, words = np.diff(offsets), np.diff(begins)
    by_byte = np.bincount(np.repeat(np.arange(texts), sizes) * 256 + data, minlength=texts * 256).reshape(texts, 256)
    shares = by_byte @ _KINDS.T / np.maximum(sizes, 1)[:, None]
    lengths = ends - starts
    marked = _KINDS[5][data[ends - 1]] if len(ends) else lengths

    def mean(values):
        return np.bincount(text, values, texts) / np.maximum(words, 1)

    statistics = np.column_stack([
        shares, np.log1p(sizes) / 10, np.log1p(words) / 10, mean(lengths) / 10, mean(lengths == 1), mean(marked),
        used / np.maximum(np.minimum(words, BUCKETS), 1), (sizes == 0),
    ])
    return np.hstack([counts, statistics.astype(np.float32)])


def _with_metadata(rows: np.ndarray, metadata: list[np.ndarray]) -> np.ndarray:
    """Adds each number as its logarithm, and whether it is missing."""
    known = [np.nan_to_num(np.log1p(np.maximum(m, 0)) / 10) for m in metadata]
    return np.column_stack([rows, *known, *(np.isnan(m) for m in metadata)]).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Weighted sum of the features and of all their pairs."""
        together = rows @ self.factors
        pairs = (together**2).sum(1) - (rows**2) @ (self.factors**2).sum(1)
        return self.bias + rows @ self.weights + pairs / 2

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.05, penalty: float = 1e-4) -> FactorisationMachine:
    """Minimises the log loss, both classes weighing the same, by Adam over the whole sample."""
    random, size = np.random.default_rng(5), rows.shape[1]
    state = np.zeros((size + 1, RANK + 1), np.float32)
    state[:-1, 1:] = random.normal(0, 0.05, (size, RANK))
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3)) / max(len(labels), 1)
    squares, first, second = rows**2, np.zeros_like(state), np.zeros_like(state)
    machine = FactorisationMachine(0.0, state[:-1, 0], state[:-1, 1:])
    for step in range(1, steps + 1):
        machine.bias = float(state[-1, 0])
        error = ((machine.score(rows) - labels) * weight).astype(np.float32)
        gradient = np.zeros_like(state)
        gradient[-1, 0] = error.sum()
        gradient[:-1, 0] = error @ rows
        gradient[:-1, 1:] = rows.T @ (error[:, None] * (rows @ machine.factors)) - (error @ squares)[:, None] * machine.factors
        gradient += penalty * state
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        state -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(state[-1, 0]), state[:-1, 0].copy(), state[:-1, 1:].copy())


def _extract(docs: DataFrame, metadata: list[str], schema: str, make_result) -> DataFrame:
    """Features of every text handed to `make_result`, metadata among them."""
    columns = [F.coalesce(F.col(m).cast("double"), F.lit(float("nan"))) for m in metadata]
    rows = docs.select(*[c for c in docs.columns if c not in ("text", *metadata)], F.struct("text", F.array(*columns).cast("array<double>").alias("numbers")).alias("text"))

    def make():
        def compute(values: pa.Array) -> list:
            texts = values.field(0)
            numbers = np.asarray(values.field(1).flatten()).reshape(len(texts), len(metadata))
            return make_result(_with_metadata(features(*text_buffer(texts)), list(numbers.T)))

        return compute

    return map_texts(rows, make, schema, most_texts=_MOST_TEXTS)


def train(docs: DataFrame, labels: DataFrame, metadata: list[str], folds: int = 3, fold: int = 1, sample: int = SAMPLE) -> FactorisationMachine | None:
    """Fits on at most `sample` labelled documents outside the held-out fold, picked by a
    hash of their id. None if no labelled document of that kind exists."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out("doc_id", folds, fold) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(known), "doc_id")
    found = _extract(rows, metadata, "features binary", lambda x: [[r.astype(np.float16).tobytes() for r in x]]).toPandas()
    if found.empty:
        return None
    found = found.sort_values(["doc_id", "features"]).head(sample)
    x = np.frombuffer(b"".join(found["features"]), np.float16).reshape(len(found), -1).astype(np.float32)
    return fit(x, found["quality"].to_numpy(np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), folds: int = 3, fold: int = 1) -> DataFrame:
    """doc_id, held_out, score and predicted quality of every document in `docs`.

    A higher score makes label 1 likelier; `predicted` is 1 from 0.5 on. Null texts count as
    empty and are scored like any other; missing metadata is a feature of its own. Labels
    train the machine but are no input of a score. Without any usable label all scores are
    0.5. Repeated rows give repeated results, an empty table an empty one.
    """
    metadata = list(metadata)
    machine = train(docs, labels, metadata, folds, fold)
    rows = docs.select("doc_id", "text", *metadata)
    scored = _extract(rows, metadata, "score double", lambda x: [np.full(len(x), 0.5) if machine is None else machine.score(x)])
    return scored.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
