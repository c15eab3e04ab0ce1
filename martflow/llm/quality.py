"""Document quality from a conditional random field that calls every line good or bad."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import crf
from martflow.llm import text as tx
from martflow.llm.calibration import fit_logistic, labelled_sample, predict_logistic
from martflow.session import table_path

THRESHOLD = 0.3
# Bounds of the training sample: documents of each class, and their length; longer ones are not learned from.
SAMPLE_DOCS = 3000
SAMPLE_CHARS = 20_000
_CLASSES = [
    tx.byte_class("#$%&*|<>=_~^@{}[]\\/"),
    tx.byte_class("!?"),
    tx.byte_class(".,;:'\"()-"),
    tx.byte_class("0123456789"),
    tx.byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    tx.SPACES,
]


@dataclass(frozen=True)
class QualityModel:
    chain: crf.Chain
    weights: np.ndarray


def _line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that holds text, its length in bytes, and the number of such lines per text.

    Shares of symbols, marks, digits, capitals and of words that repeat the one before, each also as a
    steep step, then the same of the line before and the line after in the same text.
    """
    starts, ends, owner = tx.lines(data, bounds)
    held = ends > starts
    starts, ends, owner = starts[held], ends[held], owner[held]
    size = ends - starts
    counts = tx.class_counts(data, _CLASSES, starts, ends)
    first, last, _ = tx.words(data, bounds)
    line = np.searchsorted(starts, first, "right") - 1
    hashed = tx.hashes(data, first, last)
    again = np.zeros(len(first), bool)
    again[1:] = (hashed[1:] == hashed[:-1]) & (line[1:] == line[:-1])
    words = np.maximum(np.bincount(line, minlength=len(starts)), 1)
    repeats = np.bincount(line, again, minlength=len(starts)) / words
    shares = np.column_stack([counts[:, :5] / size[:, None], repeats, words / (counts[:, 5] + 1) - 1])
    own = np.column_stack([shares, np.minimum(shares * 12, 1), np.log1p(size) / 5, np.minimum(size / words, 30) / 10])
    same = np.zeros(len(starts) + 1, bool)
    same[1:-1] = owner[1:] == owner[:-1]
    before = np.where(same[:-1, None], np.roll(own, 1, axis=0), 0)
    after = np.where(same[1:, None], np.roll(own, -1, axis=0), 0)
    features = np.column_stack([own, before, after, ~same[:-1], ~same[1:], np.ones(len(starts))])
    return features, size, np.bincount(owner, minlength=len(bounds) - 1)


def _document_features(data: np.ndarray, bounds: np.ndarray, chain: crf.Chain) -> np.ndarray:
    """Per text: length-weighted mean of its lines' chances to be good, and of their log odds; even for a text without lines."""
    features, size, lines = _line_features(data, bounds)
    held = np.flatnonzero(lines)
    good = crf.Sequences(lines[held]).marginals(chain, features)[0][:, 1] if len(held) else np.zeros(0)
    odds = np.log(np.clip(good, 1e-4, 1) / np.clip(1 - good, 1e-4, 1))
    owner = np.repeat(np.arange(len(lines)), lines)
    total = np.maximum(np.bincount(owner, size, minlength=len(lines)), 1)
    mean = np.where(lines > 0, np.bincount(owner, good * size, minlength=len(lines)) / total, 0.5)
    return np.column_stack([mean, np.bincount(owner, odds * size, minlength=len(lines)) / total / 4])


def train(sample: pd.DataFrame) -> QualityModel | None:
    """A model from texts with label 1 (good) or 0; None if either class is missing.

    Every line starts with its document's label. What the field learns about lines is then weighed
    against the documents' labels by a logistic regression.
    """
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return None
    data, bounds = tx.texts(pa.array(sample["text"], pa.large_string()))
    features, _, lines = _line_features(data, bounds)
    chain = crf.fit(features, np.repeat(labels, lines), lines[lines > 0], 2)
    return QualityModel(chain, fit_logistic(_document_features(data, bounds, chain), labels))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """`docs` with column quality, 0 to 1, over their whole texts. Null and blank texts get an even line score.

    Without a model (no labels of one class) every quality is 0.5.
    """
    if model is None:
        return docs.withColumn("quality", F.lit(0.5))
    kept = [c for c in docs.columns if c != "quality"]
    schema = docs.select(*kept).schema.add("quality", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            data, bounds = tx.texts(batch.column("text"))
            scores = predict_logistic(model.weights, _document_features(data, bounds, model.chain))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*kept, "quality"])

    return docs.select(*kept).mapInArrow(run, schema)


def quality_model(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> QualityModel | None:
    """A model from a bounded sample of the labelled documents (columns doc_id, quality) that are not held out."""
    allowed = F.lit(True) if held_out is None else ~held_out
    return train(labelled_sample(docs, labels, "quality", allowed, SAMPLE_DOCS, SAMPLE_CHARS))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; labels of the held-out fifth (by the id's CRC-32) are not learned from."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(docs, quality_model(docs, labels, held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
