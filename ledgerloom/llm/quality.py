"""Quality classifier: random-indexing word vectors, pooled per document, in a two-layer network.

Every word has a fixed sparse random *index vector*.  Adding up the index
vectors of its neighbours over the whole corpus gives the word's *context
vector*, so that words used alike have similar vectors.  A document is the
mean of its words' vectors; a small network learns from labelled documents,
and a temperature fitted on documents it has not seen makes its outputs
probabilities.

Besides the words themselves their shapes count as words (lower case,
capitalized, capitals, mixed, said again), and so do runs of punctuation and of digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerloom.llm.shingles import mix, run_hashes, text_slices

WORDS = 1 << 14
WIDTH = 64
MARKS = 4
REACH = 2
HIDDEN = 32
TOGETHER = 64
#: Bytes of text at a time; half of what other operators take, as word pairs need more room.
SLICE = 1 << 19
_U = np.uint64

_LETTER, _DIGIT, _SIGN = 1, 2, 3
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[[32, 9, 10, 11, 12, 13]] = 0


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below ``WORDS`` of all words and shapes in reading order, and the text each belongs to.

    Both are 32-bit, and so is a pair of them: a slice has fewer than 2^17 texts.
    """
    hashes, starts, ends, first = run_hashes(data, offsets, _KIND)
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    high = capitals[ends] - capitals[starts]
    letters = _KIND[data[starts]] == _LETTER
    leading = (data[starts] >= 65) & (data[starts] <= 90)
    long = ends - starts > 1
    shape = np.where(high == 0, 0, np.where(leading & (high == 1), 1, np.where((2 * high >= ends - starts) & long, 2, 3)))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    shape[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])] = 4
    number = (hashes % _U(WORDS - 5)).astype(np.int64) + 5
    both = np.stack([np.where(letters, shape, -1), number], axis=1).reshape(-1).astype(np.int32)
    keep = both >= 0
    return both[keep], np.repeat(owner.astype(np.int32), 2)[keep]


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the ``MARKS`` entries of every word's index vector."""
    noise = mix(np.arange(WORDS * MARKS, dtype=_U) + _U(1)).reshape(WORDS, MARKS)
    return (noise % _U(WIDTH)).astype(np.int64), np.where(noise >> _U(63), 1.0, -1.0)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the neighbours' index vectors for every word of a partition."""
    places, signs = _index_vectors()
    total = np.zeros(WORDS * WIDTH)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0), SLICE):
            word, owner = _words(data, offsets)
            # Most neighbours meet again and again, so each pair of words is added once, times its count.
            pair = [(word[:-step] * WORDS + word[step:])[owner[step:] == owner[:-step]] for step in range(1, REACH + 1)]
            pair, times = np.unique(np.concatenate(pair), return_counts=True)
            left, right = pair // WORDS, pair % WORDS
            for a, b in ((left, right), (right, left)):
                at = a[:, None] * WIDTH + places[b]
                total += np.bincount(at.reshape(-1), weights=(signs[b] * times[:, None]).reshape(-1), minlength=len(total))
    total = total.reshape(WORDS, WIDTH).astype(np.int64)
    used = np.flatnonzero(total.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(WIDTH))], names=["word", *(f"c{k}" for k in range(WIDTH))])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Context vectors over all texts: one unit row per word number, a table of fixed size."""
    fields = [f"c{k}" for k in range(WIDTH)]
    sums = (texts.mapInArrow(_contexts, "word long, " + ", ".join(f"{c} long" for c in fields))
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in fields]))
    vectors = np.zeros((WORDS, WIDTH))
    for row in sums.toLocalIterator():
        vectors[row[0]] = row[1:]
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(size, 1)).astype(np.float32)


def _renumbered(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers that occur, and each word's position among them."""
    occurs = np.bincount(word, minlength=WORDS) > 0
    return np.flatnonzero(occurs), (np.cumsum(occurs) - 1)[word]


def _pooled(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector per text, and the logarithm of its number of words."""
    word, owner = _words(data, offsets)
    n = len(offsets) - 1
    count = np.bincount(owner, minlength=n)
    out = np.zeros((n, WIDTH + 1))
    first = np.concatenate([[0], np.cumsum(count)])
    for i in range(0, n, TOGETHER):
        j = min(i + TOGETHER, n)
        here = word[first[i]:first[j]]
        if len(here):
            used, column = _renumbered(here)
            cell = (owner[first[i]:first[j]] - i) * len(used) + column
            times = np.bincount(cell, minlength=(j - i) * len(used)).reshape(j - i, len(used))
            out[i:j, :WIDTH] = times @ vectors[used].astype(np.float64) / np.maximum(count[i:j, None], 1)
    out[:, WIDTH] = np.log1p(count) / 10
    return out


@dataclass
class QualityModel:
    """Word vectors, the network's weights and its temperature."""

    vectors: np.ndarray
    middle: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(_logits((features - self.middle) / self.scale, self.weights)[0] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _logits(x: np.ndarray, weights: tuple) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden @ w2 + b2, hidden


def _train(x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.01, decay: float = 1e-3) -> tuple:
    """Fit the network by Adam on all rows; both classes weigh the same."""
    rng = np.random.default_rng(0)
    values = [rng.standard_normal((x.shape[1], HIDDEN)) * np.sqrt(2 / x.shape[1]), np.zeros(HIDDEN), rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    share = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    for step in range(1, steps + 1):
        z, hidden = _logits(x, values)
        error = (_sigmoid(z) - y) * share
        back = np.outer(error, values[2]) * (hidden > 0)
        for v, g, (m, s) in zip(values, (x.T @ back + decay * values[0], back.sum(0), hidden.T @ error + decay * values[2], error.sum(keepdims=True)), moments):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return tuple(values)


def _temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which unseen labels are likeliest."""
    tried = np.geomspace(0.25, 8, 41)
    loss = [-np.mean(np.log(np.where(y > 0, p := np.clip(_sigmoid(z / t), 1e-9, 1 - 1e-9), 1 - p))) for t in tried]
    return float(tried[int(np.argmin(loss))])


def _features(vectors: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(1), SLICE):
                pooled = _pooled(data, offsets, vectors.value)
                at = np.arange(j - i + 1, dtype=np.int32) * pooled.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(pa.array(at), pa.array(pooled.reshape(-1)))],
                                                 names=["label", "features"])
    return run


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality") -> QualityModel:
    """Learn from documents labelled 1 (good) or 0 (bad).

    Word vectors come from all documents.  The network learns from at most
    ``sample`` labelled documents, those with the lowest hashes of their
    ids; a fifth of them only sets the temperature.  Other labels and NULLs
    are ignored.  Without both labels every score is the share of label 1
    (one half without any label).
    """
    spark = docs.sparkSession
    vectors = word_vectors(docs.select(text_col))
    known = (labels.filter(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
             .orderBy(F.xxhash64(id_col), id_col).limit(sample))
    # At most ``sample`` ids and labels: broadcast, they spare the texts a shuffle.
    rows = (docs.select(id_col, text_col).join(F.broadcast(known), id_col).select("label", F.col(text_col).alias("text"))
            .mapInArrow(_features(spark.sparkContext.broadcast(vectors)), "label int, features array<double>").collect())
    rows.sort()
    x = np.array([r.features for r in rows]).reshape(-1, WIDTH + 1)
    y = np.array([r.label for r in rows], float)
    nothing = (np.zeros((WIDTH + 1, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN))
    if y.min(initial=1) == y.max(initial=0) or not len(y):
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        return QualityModel(vectors, np.zeros(WIDTH + 1), np.ones(WIDTH + 1), (*nothing, float(np.log(share / (1 - share)))), 1.0)
    middle, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - middle) / scale
    apart = np.random.default_rng(1).permutation(len(y)) % 5 == 0
    weights = _train(x[~apart], y[~apart])
    return QualityModel(vectors, middle, scale, weights, _temperature(_logits(x[apart], weights)[0], y[apart]) if apart.any() else 1.0)


def _scores(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for i, j, data, offsets in text_slices(batch.column(at), SLICE):
                score = model.value.score(_pooled(data, offsets, model.value.vectors))
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=[*batch.schema.names, "score"])
    return run


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 is likelier) to rows with a ``text`` column.

    NULL and empty texts are scored as texts without words.  A column named
    ``score`` is replaced.
    """
    rows = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_scores(shared), StructType([*rows.schema.fields, StructField("score", DoubleType())]))
