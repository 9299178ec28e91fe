"""Score the quality of texts with random-indexing word vectors and a small network.

Every word has a sparse random index vector.  A word's vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike point
alike.  Words share a fixed number of vectors by their hash: in a large
vocabulary rare words take on the vector of a frequent one, in return for a model
that fits every worker.  A text is pooled to the mean and the spread of its
words' vectors and the share of steps between words that do not change the
vector.  A two-layer network learns quality from labelled texts, and a
temperature fitted on labelled texts it has not seen turns its output into a
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.language import held_out
from skein.llm.scored import with_text_columns
from skein.llm.words import LETTER_OR_DIGIT, NOT_SPACE, slices, split_words

#: Words share this many vectors by their hash, each of so many numbers.
VECTORS, WIDTH = 1 << 14, 32
#: Neighbours on each side that shape a word's vector.
REACH = 2
#: The matrix of vectors is summed in this many parts, in a tree: so many shares meet at a time, on so many levels.
PARTS, MEETING, LEVELS = 32, 128, 3
HIDDEN = 32


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector number of each word and each run of punctuation, in order, and the bounds of the texts."""
    words, marks = split_words(texts, LETTER_OR_DIGIT), split_words(texts, NOT_SPACE & ~LETTER_OR_DIGIT)
    order = np.argsort(np.concatenate([words.start, marks.start]), kind="stable")
    return (np.concatenate([words.hash, marks.hash])[order] >> np.uint64(50)).astype(np.int64), words.first + marks.first


def _neighbour_sums(batches):
    """This task's share of every word vector."""
    total = np.zeros(VECTORS * WIDTH, np.float64)
    for batch in slices(batches, "text"):
        slot, bounds = _slots(batch.column("text"))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        spread = slot * 2654435761
        for k in range(1, REACH + 1):
            near = text[k:] == text[:-k]
            for word, other in ((slot[k:][near], spread[:-k][near]), (slot[:-k][near], spread[k:][near])):
                for shift in (8, 20):  # each index vector has two numbers that are not 0
                    total += np.bincount(word * WIDTH + (other >> shift) % WIDTH, 1.0 - 2 * (other >> (shift + 6) & 1), VECTORS * WIDTH)
    task = TaskContext.get().partitionId()
    yield pa.record_batch({"part": pa.array(range(PARTS), pa.int32()), "share": pa.array([task] * PARTS, pa.int32()), "sums": pa.array([x.tobytes() for x in np.split(total, PARTS)], pa.binary())})


def _add_up(key: tuple, table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float64) for x in table.column("sums"))
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "share": pa.array([key[1].as_py()], pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Unit vectors of all words, from all texts; the result has the same size whatever the corpus.

    No task adds up more than ``MEETING`` shares of a part, for as many tasks as
    ``MEETING ** LEVELS``; beyond that, the driver adds up the rest.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    shape = "part int, share int, sums binary"
    sums = texts.mapInArrow(_neighbour_sums, shape)
    for _ in range(LEVELS):
        sums = sums.withColumn("share", F.floor(F.col("share") / MEETING).cast("int")).groupBy("part", "share").applyInArrow(_add_up, shape)
    total = np.zeros((PARTS, VECTORS * WIDTH // PARTS))
    for row in sums.collect():
        total[row["part"]] += np.frombuffer(row["sums"], np.float64)
    vectors = total.reshape(VECTORS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and standstill of the word vectors of each text; zeros for a text without words."""
    slot, bounds = _slots(texts)
    out = np.zeros((len(bounds) - 1, 2 * WIDTH + 1), np.float32)
    step = 1 << 16
    for lo in range(0, len(slot), step):
        part = vectors[slot[lo : lo + step]]
        own = np.flatnonzero((bounds[:-1] < lo + step) & (bounds[1:] > lo) & (bounds[1:] > bounds[:-1]))
        start = np.maximum(bounds[:-1][own] - lo, 0)
        out[own, :WIDTH] += np.add.reduceat(part, start)
        out[own, WIDTH:-1] += np.add.reduceat(part * part, start)
    same = np.concatenate([[0, 0], np.cumsum(slot[1:] == slot[:-1])])[: len(slot) + 1]
    out[:, -1] = same[bounds[1:]] - same[np.minimum(bounds[:-1] + 1, bounds[1:])]
    out /= np.maximum(np.diff(bounds), 1)[:, None]
    out[:, WIDTH:-1] = np.sqrt(np.maximum(out[:, WIDTH:-1] - out[:, :WIDTH] ** 2, 0))
    return out


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` divides the output before the logistic function."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.centre) / self.scale @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 1) -> Network:
    """Train on four fifths of the rows; calibrate the temperature on the rest."""
    draw = np.random.Generator(np.random.PCG64(seed))
    order = draw.permutation(len(x))
    aside, seen = order[: len(x) // 5], order[len(x) // 5 :]
    model = Network(x[seen].mean(axis=0), x[seen].std(axis=0) + 1e-3, [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)])
    mean, square, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
    scaled = (x - model.centre) / model.scale
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(seen), max(1, len(seen) // 256)):
            a, b, c, d = model.weights
            hidden = np.tanh(scaled[rows] @ a + b)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * c * (1 - hidden**2)
            step += 1
            for w, m, s, g in zip(model.weights, mean, square, (scaled[rows].T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if len(aside):
        logits, truth = model.logits(x[aside]), np.where(y[aside] > 0.5, 1, -1)
        model.temperature = float(min(np.geomspace(0.25, 8, 60), key=lambda t: np.logaddexp(0, -truth * logits / t).mean()))
    return model


@dataclass
class QualityModel:
    """Word vectors and the network over their pools; without labels every text scores 0.5."""

    vectors: np.ndarray
    network: Network | None

    def score(self, texts: pa.Array) -> np.ndarray:
        x = pooled(texts, self.vectors)
        return self.network.probability(x).astype(np.float64) if self.network else np.full(len(x), 0.5)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", max_labels: int = 20_000) -> QualityModel:
    """Learn from ``labels`` (1 is good, 0 is bad) of documents in ``docs``.

    Word vectors come from all texts.  The network sees at most ``max_labels``
    labelled texts, drawn by a hash of the id.  Null ids and labels are passed over.
    """
    vectors = word_vectors(docs, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label is not null")
    drawn = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_labels)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(drawn), "id")
    rows = with_text_columns(texts, "text", "pool binary", lambda t: [pa.array([x.tobytes() for x in pooled(t, shared.value)], pa.binary())], keep=["label"]).toArrow()
    if not rows.num_rows:
        return QualityModel(vectors, None)
    x = np.frombuffer(b"".join(rows.column("pool").to_pylist()), np.float32).reshape(rows.num_rows, -1).astype(np.float64)
    order = np.lexsort(x.T[:4])
    return QualityModel(vectors, fit_network(x[order], rows.column("label").to_numpy()[order].astype(np.float64)))


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that its text is good; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text_column, "score double", lambda texts: [shared.value.score(texts)], keep)


def document_quality(spark, data_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled documents that are not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality_model(docs, labels.where(~held_out()))
    scored = with_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
