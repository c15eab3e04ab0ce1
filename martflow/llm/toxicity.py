"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's windows more."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import text as tx
from martflow.llm.calibration import fit_logistic, labelled_sample, predict_logistic
from martflow.session import table_path

WINDOW_WORDS = 5
THRESHOLD = 0.7
# Bounds of the training sample: documents of each class, and their length; longer ones are not learned from.
SAMPLE_DOCS = 4000
SAMPLE_CHARS = 20_000
ORDINARY_BYTES = 8192
TOXIC_BYTES = 3000
STEM_BYTES = range(4, 13)
# A beginning marks toxic texts if it has this many contexts there, at least, and so many times its share elsewhere.
MIN_CONTEXTS = 4
CONTEXT_SHARE = 0.02
ODDS = 20
# Pairs of words that are held before they are merged with those of earlier texts.
MAX_HELD = 1 << 17
# Toxic texts are rarer than others, so each counts for this many in the calibration.
TOXIC_WEIGHT = 5.0
# ASCII letters lower-cased, digits and bytes beyond ASCII kept, all else a space.
_CLEAN = bytes(tx.LOWER[b] if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries of equal length and the weights that turn window gains into a score."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def _compressor(dictionary: bytes) -> zstd.ZstdCompressor:
    settings = zstd.ZstdCompressionParameters(
        window_log=17, chain_log=14, hash_log=14, search_log=5, min_match=4, target_length=64,
        strategy=zstd.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
    data = zstd.ZstdCompressionDict(dictionary, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstd.ZstdCompressor(dict_data=data, compression_params=settings)


def _features(words: list[bytes], ordinary: zstd.ZstdCompressor, toxic: zstd.ZstdCompressor) -> list[float]:
    """How often and how much the toxic dictionary shortens the windows of one whole text."""
    a, b = ordinary.compress, toxic.compress
    gains = []
    for at in range(0, max(1, len(words)), WINDOW_WORDS):
        window = b" " + b" ".join(words[at : at + WINDOW_WORDS]) + b" "
        gains.append(len(a(window)) - len(b(window)))
    g = np.array(gains)
    shares = [float((g >= bytes_saved).mean()) for bytes_saved in (2, 3, 4, 5)]
    return [*shares, float(np.log1p((g >= 4).sum())), min(int(g.max()), 8) / 8, float(g.mean()) / 4]


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_CLEAN).split()


def _contexts(texts: Iterable[str]) -> tuple[dict[bytes, int], int]:
    """For every word: how many different words stand before it (or none, at the start of a text); and the sum of these counts.

    Pairs of words are held as pairs of numbers and merged as they come, as texts split into words take many times their size.
    """
    numbers = {b"": 0}
    pairs, held, size = np.zeros(0, np.int64), [], 0
    for text in itertools.chain(texts, [None]):
        if text is not None:
            row = np.array([0, *(numbers.setdefault(w, len(numbers)) for w in _words(text))], np.int64)
            held.append(np.unique(row[1:] << 32 | row[:-1]))
            size += len(held[-1])
        if text is None or size > MAX_HELD:
            pairs, held, size = np.unique(np.concatenate([pairs, *held])), [], 0
    return dict(zip(numbers, np.bincount(pairs >> 32, minlength=len(numbers)).tolist())), len(pairs)


def _stems(word: bytes) -> set[bytes]:
    return {(word + b" ")[:n] for n in STEM_BYTES if n <= len(word) + 1}


def _marks(toxic: pd.Series, ordinary: pd.Series) -> list[bytes]:
    """Words, or beginnings of words, that follow many different words in toxic texts and hardly any elsewhere, rarest first.

    Beginnings catch inflected forms of a word that are rare one by one. Counting the different words before them,
    not texts, keeps the ordinary words of a toxic text that was copied often from standing out.
    """
    here, there = Counter(), Counter()
    words, size = _contexts(toxic)
    for word, n in words.items():
        for stem in _stems(word):
            here[stem] += n
    least = max(MIN_CONTEXTS, CONTEXT_SHARE * len(toxic))
    here = {stem: n for stem, n in here.items() if n >= least}
    words, other_size = _contexts(ordinary)
    for word, n in words.items():
        for stem in _stems(word) & here.keys():
            there[stem] += n
    marked = [s for s, n in here.items() if n / size > ODDS * (there[s] + 1) / other_size]
    # Of beginnings that go on from each other, the one that explains most bytes stands for all.
    chosen: dict[bytes, int] = {}
    for stem in sorted(marked, key=lambda s: (-here[s] * len(s), s)):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen[stem] = here[stem]
    return sorted(chosen, key=lambda s: (chosen[s], s))


def _tail(words: list[bytes], size: int) -> bytes:
    """The last whole words that fit into `size` bytes, each with a space behind it."""
    joined = b" " + b" ".join(words) + b" "
    return joined[-size - 1 :].partition(b" ")[2] if words else b""


def train(sample: pd.DataFrame) -> ToxicityModel | None:
    """Dictionaries and weights from texts with label 1 (toxic) or 0; None if either class is missing.

    Both dictionaries hold the same common words at the same distance, so ordinary text shortens alike under both.
    The toxic one ends with what marks toxic texts, the ordinary one with as many empty bytes. Each text's windows
    are then compressed both ways, and a logistic regression sets the thresholds on what the toxic one saves.
    """
    labels = sample["label"].to_numpy()
    toxic, plain = sample["text"][labels == 1], sample["text"][labels == 0]
    if not len(toxic) or not len(plain):
        return None
    counts = Counter(w for text in plain for w in _words(text))
    common = _tail([w for w, _ in reversed(counts.most_common(5000))], ORDINARY_BYTES)
    marked = _tail([stem.strip() for stem in _marks(toxic, plain)], TOXIC_BYTES)
    ordinary_data, toxic_data = common + bytes(len(marked)), common + marked
    pair = _compressor(ordinary_data), _compressor(toxic_data)
    features = np.array([_features(_words(text), *pair) for text in sample["text"]])
    weights = fit_logistic(features, labels, positive_weight=TOXIC_WEIGHT)
    return ToxicityModel(ordinary_data, toxic_data, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, column: str = "toxicity") -> DataFrame:
    """`docs` with column `column`, 0 to 1, which replaces an earlier one of that name. Null and blank texts are scored as texts without a toxic window.

    Without a model (no labels of one class) every toxicity is 0.
    """
    if model is None:
        return docs.withColumn(column, F.lit(0.0))
    kept = [c for c in docs.columns if c != column]
    schema = docs.select(*kept).schema.add(column, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _compressor(model.ordinary), _compressor(model.toxic)
        for batch in tx.slices(batches):
            data, bounds = tx.texts(batch.column("text"))
            clean = data.tobytes().translate(_CLEAN)
            features = [_features(clean[a:b].split(), *pair) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            scores = predict_logistic(model.weights, np.array(features))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*kept, column])

    return docs.select(*kept).mapInArrow(run, schema)


def toxicity_model(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> ToxicityModel | None:
    """A model from a bounded sample of the labelled documents (columns doc_id, toxic) that are not held out."""
    allowed = F.lit(True) if held_out is None else ~held_out
    return train(labelled_sample(docs, labels, "toxic", allowed, SAMPLE_DOCS, SAMPLE_CHARS))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out third (by the id's CRC-32) are not learned from."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, toxicity_model(docs, labels, held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
