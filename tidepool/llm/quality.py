"""Score the quality of texts with a small network over word vectors.

Word vectors come from random indexing: each word has a fixed sparse random vector, and a
word's own vector adds up those of its neighbours in all texts.  A document is the mean of
its words' vectors, with how alike neighbouring ones are.  A two-layer network learns from labelled documents, and a temperature,
fitted on labelled documents that the network did not learn from, turns its output into
probabilities.

A word is a run of letters and digits, or one other visible character.  Words share a table
of fixed size by their hash, so what tasks hold and exchange does not grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text import columns_of, word_hashes

WORD = re.compile(r"\w+|[^\w\s]")
SLOTS = 1 << 16
DIMENSIONS = 32
FEATURES = DIMENSIONS + 2
WINDOW = 2
CHUNK_CHARACTERS = 4_000_000

MAX_TRAINING_DOCS = 20_000
HIDDEN = 24
EPOCHS = 60
BATCH = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


def word_chunks(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``texts`` in chunks of bounded size: (first text, text number and word of each place, hash of each word)."""
    start, words, owners, held = 0, [], [], 0
    for number, text in enumerate(texts):
        found = WORD.findall(text or "")
        words += found
        owners.append(len(found))
        held += len(text or "")
        if held >= CHUNK_CHARACTERS or number == len(texts) - 1:
            coded = pa.array(words, pa.string()).dictionary_encode()
            hashes = word_hashes([word.encode() for word in coded.dictionary.to_pylist()]) if words else np.empty(0, np.uint64)
            yield start, np.repeat(np.arange(len(owners)), owners), coded.indices.to_numpy().astype(np.int64), hashes
            start, words, owners, held = number + 1, [], [], 0


def neighbour_sums(texts: list[str | None]) -> np.ndarray:
    """For each slot of the word table, the random vectors of its words' neighbours in ``texts``, added up."""
    sums = np.zeros(SLOTS * DIMENSIONS)
    for _, owner, word, hashes in word_chunks(texts):
        row = (hashes % np.uint64(SLOTS)).astype(np.int64)[word] * DIMENSIONS
        # A random vector is 1 in one dimension and -1 in another.
        up = (hashes >> np.uint64(32)) % np.uint64(DIMENSIONS)
        down = (up + np.uint64(1) + (hashes >> np.uint64(48)) % np.uint64(DIMENSIONS - 1)) % np.uint64(DIMENSIONS)
        up, down = up.astype(np.int64)[word], down.astype(np.int64)[word]
        for distance in range(1, WINDOW + 1):
            same = np.flatnonzero(owner[distance:] == owner[:-distance])
            for one, other in ((same, same + distance), (same + distance, same)):
                sums += np.bincount(row[one] + up[other], minlength=len(sums))
                sums -= np.bincount(row[one] + down[other], minlength=len(sums))
    return sums.reshape(SLOTS, DIMENSIONS)


def learn_word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors from all of ``texts`` (text); a word without neighbours has a zero vector."""
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SLOTS, DIMENSIONS))
        for (bodies,) in columns_of(batches, "text"):
            sums += neighbour_sums(bodies)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(column) for column in sums[used].T)], ["slot", *names])

    schema = ", ".join(["slot long", *(f"{name} double" for name in names)])
    summed = texts.select("text").mapInArrow(gather, schema).groupBy("slot").agg(*[F.sum(name).alias(name) for name in names])
    table = summed.toPandas()
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    found = table[names].to_numpy()
    vectors[table["slot"].to_numpy()] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    return vectors


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text, its length, and how alike neighbouring words are; zeros without words."""
    means = np.zeros((len(texts), FEATURES))
    for start, owner, word, hashes in word_chunks(texts):
        if not len(word):
            continue
        of_word = vectors[(hashes % np.uint64(SLOTS)).astype(np.int64)]
        counts = np.bincount(owner)
        chunk = means[start : start + len(counts)]
        likeness = np.zeros(len(word) - 1)
        for i in range(DIMENSIONS):
            values = of_word[:, i][word]
            likeness += values[1:] * values[:-1]
            chunk[:, i] = np.bincount(owner, weights=values) / np.maximum(counts, 1)
        likeness[owner[1:] != owner[:-1]] = 0
        chunk[:, -1] = np.bincount(owner[1:], weights=likeness, minlength=len(counts)) / np.maximum(counts - 1, 1)
        chunk[:, -2] = np.linalg.norm(chunk[:, :DIMENSIONS], axis=1)
    return means


@dataclass(frozen=True)
class Network:
    """Two layers over scaled features; ``temperature`` divides the output before it becomes a probability."""

    center: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.tanh((features - self.center) / self.scale @ first + first_bias) @ second + second_bias

    def scores(self, features: np.ndarray) -> np.ndarray:
        return probability(self.raw(features) / self.temperature)


def probability(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def log_loss(raw: np.ndarray, label: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, raw) - label * raw))


def train(features: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest.

    Without rows every score is one half.
    """
    rng = np.random.default_rng(0)
    size = features.shape[1]
    weights = [rng.normal(0, size**-0.5, (size, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(labels):
        return Network(np.zeros(size), np.ones(size), tuple(weights), 1.0)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    center, scale = features[used].mean(axis=0), features[used].std(axis=0) + 1e-6
    inputs, wanted = (features[used] - center) / scale, labels[used]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        shuffled = rng.permutation(len(wanted))
        for start in range(0, len(wanted), BATCH):
            batch = shuffled[start : start + BATCH]
            hidden = np.tanh(inputs[batch] @ weights[0] + weights[1])
            error = (probability(hidden @ weights[2] + weights[3]) - wanted[batch]) / len(batch)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            slopes = [inputs[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for weight, slope, (mean, square) in zip(weights, slopes, moments):
                slope = slope + WEIGHT_DECAY * weight
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weight -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    network = Network(center, scale, tuple(weights), 1.0)
    if not len(held):
        return network
    raw = network.raw(features[held])
    temperature = min(np.geomspace(0.25, 8, 61), key=lambda t: log_loss(raw / t, labels[held]))
    return Network(center, scale, tuple(weights), float(temperature))


def learn_quality(texts: DataFrame, labels: DataFrame, vectors: np.ndarray, max_docs: int = MAX_TRAINING_DOCS) -> Network:
    """Learn from ``labels`` (doc_id, quality) and their ``texts`` (doc_id, text).

    About ``max_docs`` labelled documents, drawn by a hash of their id, train the network.
    Labels that are null are left out.
    """
    labelled = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("quality") == 1).cast("double").alias("label"))
    share = max_docs / max(labelled.count(), 1)
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    known = texts.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, bodies in columns_of(batches, "doc_id", "label", "text"):
            features = pooled(bodies, known.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(values, pa.float64()), pa.array(list(features), pa.list_(pa.float64()))],
                ["doc_id", "label", "features"],
            )

    # At most about ``max_docs`` short rows, so the texts stay where they are.
    sample = texts.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "label", "text")
    rows = sample.mapInArrow(pool, "doc_id long, label double, features array<double>").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return train(np.array(rows["features"].tolist()).reshape(-1, FEATURES), rows["label"].to_numpy())


def with_quality(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """``docs`` (doc_id, text, ...) as doc_id and score, the probability of good quality.

    Whole texts are read.  Null texts and texts without words get the score of an average
    of no words; rows that repeat an id are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for ids, bodies in columns_of(batches, "doc_id", "text"):
            scores = network.scores(pooled(bodies, vectors))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out())
    vectors = learn_word_vectors(docs)
    scored = with_quality(docs, vectors, learn_quality(docs, labels, vectors))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
