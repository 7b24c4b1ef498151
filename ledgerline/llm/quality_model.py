"""Quality classifier on learned subword embeddings.

Words, word pairs and character n-grams are hashed to a fixed number of vectors.  A
document is the average of its vectors, and a softmax layer over it gives the
probability of good quality.  Vectors and layer are learned together by
stochastic gradient descent in numpy, on a bounded sample of labelled
documents.

Since the layer is linear, each vector adds a fixed amount to a document's
score.  Scoring therefore looks up one number per feature instead of a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import fresh_name, table, text_or_empty

#: Hashed vectors; a power of two.
VECTORS = 2**15
DIMENSIONS = 16
NGRAM_LENGTHS = (3, 4)
#: Labelled documents that a model is fitted on at most.
TRAINING_DOCUMENTS = 8_000
EPOCHS = 8
BATCH = 64
#: Probability of good quality from which a document is accepted.
THRESHOLD = 0.3
#: Bytes of text that are hashed at a time.
BLOCK_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POSITION_FACTORS = np.random.default_rng(1).integers(1, 2**32, 64, dtype=np.uint32) | np.uint32(1)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """The vector of each 32-bit hash: its top bits after a last multiplication."""
    return (hashes * np.uint32(2654435769)) >> np.uint32(32 - VECTORS.bit_length() + 1)


def text_features(text: bytes) -> Iterator[np.ndarray]:
    """Vector numbers of all features of a text, in blocks: its words, word pairs and character n-grams.

    Characters are bytes of UTF-8.  Features do not reach over the blocks that
    a very long text is cut into.
    """
    for at in range(0, len(text), BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8, min(BLOCK_BYTES, len(text) - at), at)
        wide = data.astype(np.uint32)
        in_word = ~_IS_SPACE[data]
        starts = np.flatnonzero(in_word & np.concatenate(([True], ~in_word[:-1])))
        if len(starts):
            at_byte = np.arange(len(data))
            word_start = np.zeros(len(data), np.int64)
            word_start[starts] = starts
            place = at_byte - np.maximum.accumulate(word_start)
            letters = (wide + np.uint32(1)) * _POSITION_FACTORS[place & 63] * in_word
            words = np.add.reduceat(letters, starts, dtype=np.uint32)
            yield _bucket(words)
            # Exclusive or gives every word that follows itself the same pair, so repetition has a vector of its own.
            yield _bucket((words[1:] ^ words[:-1]) + np.uint32(BLOCK_BYTES))
        for n in NGRAM_LENGTHS:
            if len(data) >= n:
                hashes = np.full(len(data) - n + 1, n, np.uint32)
                for i in range(n):
                    hashes = hashes * np.uint32(16777619) ^ wide[i : len(data) - n + 1 + i]
                yield _bucket(hashes)


@dataclass(frozen=True)
class QualityModel:
    """What each vector adds to the log-odds of good quality, and the log-odds of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """The probability of good quality."""
        total, n = 0.0, 0
        for features in text_features(text.encode("utf-8", "replace")):
            total += float(self.weights[features].sum(dtype=np.float64))
            n += len(features)
        return float(1 / (1 + np.exp(-(self.bias + total / max(n, 1)))))


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> QualityModel:
    """Fit vectors and softmax layer to documents given as (vector numbers, shares of the features)."""
    rng = np.random.default_rng(7)
    vectors = rng.uniform(-1, 1, (VECTORS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    squares = [np.full(p.shape, 1e-8, np.float32) for p in (vectors, layer, bias)]
    targets = np.eye(2, dtype=np.float32)[labels]
    # Both classes weigh the same in total, so the rare one is not drowned out.
    weight = (len(labels) / 2 / np.maximum(1, np.bincount(labels, minlength=2)))[labels].astype(np.float32)
    for epoch in range(EPOCHS):
        rate = 0.1 * (1 - epoch / EPOCHS)
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            shares = np.zeros((len(batch), VECTORS), np.float32)
            for i, k in enumerate(batch):
                shares[i, rows[k][0]] = rows[k][1]
            means = shares @ vectors
            logits = means @ layer + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - targets[batch]) * weight[batch, None] / len(batch)
            gradients = (shares.T @ (error @ layer.T), means.T @ error, error.sum(axis=0))
            for weights, gradient, square in zip((vectors, layer, bias), gradients, squares):
                square += gradient * gradient
                weights -= rate * gradient / np.sqrt(square)
    difference = layer[:, 1] - layer[:, 0]
    return QualityModel(vectors @ difference, float(bias[1] - bias[0]))


def _train_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fit one model to all rows (draw, label, text) of a task."""
    # One buffer for all documents: it goes back to the system when the task ends.
    features, shares, rows = bytearray(), bytearray(), []
    for batch in batches:
        for draw, label, text in zip(batch["draw"], batch["label"], batch["text"]):
            counts = np.zeros(VECTORS, np.int64)
            for block in text_features(text.encode("utf-8", "replace")):
                counts += np.bincount(block, minlength=VECTORS)
            used = np.flatnonzero(counts)
            rows.append((draw, label, len(features) // 2, len(used)))
            features += used.astype("<u2").tobytes()
            shares += (counts[used] / max(1, counts.sum())).astype("<f4").tobytes()
    rows.sort(key=lambda row: (row[0], row[1], row[3]))  # the same order whatever the partitioning
    numbers, values = np.frombuffer(features, "<u2"), np.frombuffer(shares, "<f4")
    documents = [(numbers[at : at + n], values[at : at + n]) for _, _, at, n in rows]
    model = train(documents, np.array([label for _, label, _, _ in rows], np.int64))
    yield pd.DataFrame({"weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias]})


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training_documents: int = TRAINING_DOCUMENTS,
) -> QualityModel:
    """Fit a model to at most ``training_documents`` labelled documents, drawn by a hash of their ids.

    Labels are 0 and 1; rows with a null id or label are left out, and an id
    with several labels counts with the smallest.  Without any labelled
    document the model scores every text 0.5.
    """
    drawn = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
        .filter("id is not null and label in (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", F.xxhash64("id"))
        .orderBy("draw", "id")
        .limit(training_documents)
    )
    texts = documents.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    sample = texts.join(drawn, "id").select("draw", "label", "text").repartition(1)
    fitted = sample.mapInPandas(_train_on, "weights binary, bias double").first()
    if fitted is None:
        return QualityModel(np.zeros(VECTORS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted["weights"], "<f4"), fitted["bias"])


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability of good quality of each text."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(id_column: str) -> Column:
    """Whether a document is kept from training, to measure the model on: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def classify_quality(
    documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with ``quality_score`` from a model fitted to the labels of those not held out.

    Null and empty texts get the score of a text without features.  Repeated
    rows are scored one by one.  A column of that name gets an underscore
    behind the new one's.
    """
    model = fit_quality_model(documents, labels.filter(~held_out(id_column)), id_column=id_column, text_column=text_column)
    name = fresh_name(documents, "quality_score")
    return documents.withColumn(name, quality_score(model, text_or_empty(text_column)))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored for quality by a model learned from the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = classify_quality(documents, table(spark, folder, "labels"))
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
