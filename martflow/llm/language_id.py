"""Languages of a text as a mixture: expectation-maximisation over its words, then the set worth its size.

Every word is drawn from one language. Its likelihood in each comes from letter trigrams counted over the
labelled documents; a text's language proportions are those that make all its words likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from martflow.llm import text as tx
from martflow.session import table_path

UNKNOWN = "und"
# The most frequent labels are learned, up to this many; it bounds the model, not the documents counted.
MAX_LANGUAGES = 100
GRAM_BITS = 16
STEPS = 12
# ASCII letters and all bytes beyond ASCII make words.
BETWEEN_WORDS = np.ones(256, bool)
BETWEEN_WORDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CLEAN = np.where(BETWEEN_WORDS, 32, tx.LOWER).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of all trigram classes, one row per language."""

    languages: list[str]
    table: np.ndarray


def _grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every byte the class of the trigram around it; beyond a text's ends there are spaces."""
    middle = _CLEAN[data]
    before, after = np.roll(middle, 1), np.roll(middle, -1)
    filled = np.diff(bounds) > 0
    before[bounds[:-1][filled]] = 32
    after[bounds[1:][filled] - 1] = 32
    return ((before << 16 | middle << 8 | after) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def learn_languages(docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel | None:
    """A model from all documents (text, lang) with a language; None if there are none."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    common = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    languages = sorted(row["lang"] for row in common)
    if not languages:
        return None
    number = {lang: n for n, lang in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << GRAM_BITS, np.int64)
        for batch in tx.slices(batches):
            data, bounds = tx.texts(batch.column("text"))
            owner = np.array([number.get(lang, -1) for lang in batch.column("lang").to_pylist()], np.int64)
            owner = np.repeat(owner, np.diff(bounds))
            held = ~BETWEEN_WORDS[data] & (owner >= 0)
            counts += np.bincount((owner[held] << GRAM_BITS) + _grams(data, bounds)[held], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], ["gram", "n"])

    # At most one row per language and trigram class reaches the driver.
    sums = labelled.mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), 1 << GRAM_BITS))
    counts.ravel()[sums["gram"].to_numpy(np.int64)] = sums["n"].to_numpy()
    share = (counts + 0.01) / (counts + 0.01).sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(share).astype(np.float32))


class _Mixtures:
    """Distinct words of some texts with their likelihood in every language; `first` is each text's first word."""

    def __init__(self, model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> None:
        starts, ends, owner = tx.words(data, bounds, BETWEEN_WORDS)
        hashed = tx.hashes(data, starts, ends)
        order = np.lexsort((hashed, owner))
        new = np.ones(len(order), bool)
        new[1:] = (hashed[order][1:] != hashed[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        at = np.flatnonzero(new)
        self.times = np.diff(np.append(at, len(order))).astype(float)
        starts, ends, self.text = starts[order[at]], ends[order[at]], owner[order[at]]
        grams = _grams(data, bounds)
        logs = np.empty((len(starts), len(model.languages)))
        total = np.zeros(len(data) + 1)
        for k, row in enumerate(model.table):
            np.cumsum(row[grams], out=total[1:])
            logs[:, k] = total[ends] - total[starts]
        self.best = logs.max(axis=1, initial=-np.inf)
        self.likelihood = np.exp(logs - self.best[:, None])

    def fit(self, texts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Better shares for the given texts (ascending, none without words), and their log likelihood.

        A share of 0 stays 0. The maximisation step is weighed with one more word that is equally of all languages left.
        """
        held = np.isin(self.text, texts)
        likelihood, times = self.likelihood[held], self.times[held]
        row = np.searchsorted(texts, self.text[held])
        first = np.searchsorted(row, np.arange(len(texts)))
        size = np.add.reduceat(times, first)
        prior = (shares > 0) / (shares > 0).sum(axis=1, keepdims=True)
        for _ in range(STEPS):
            joint = likelihood * shares[row]
            joint *= (times / np.maximum(joint.sum(axis=1), 1e-300))[:, None]
            shares = (np.add.reduceat(joint, first, axis=0) + prior) / (size + 1)[:, None]
        chance = np.log(np.maximum((likelihood * shares[row]).sum(axis=1), 1e-300)) + self.best[held]
        return shares, np.add.reduceat(times * chance, first)


def _select(mixtures: _Mixtures, n_texts: int, n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of all languages in each text, and the shares left when those not worth their penalty are dropped.

    The weakest language goes as long as the log likelihood loses less than half the log of the text's length.
    """
    every, chosen = np.zeros((n_texts, n_languages)), np.zeros((n_texts, n_languages))
    open_texts = np.unique(mixtures.text)
    if not len(open_texts):
        return every, chosen
    penalty = np.log(np.bincount(mixtures.text, mixtures.times, minlength=n_texts) + 1) / 2
    shares, fit = mixtures.fit(open_texts, np.full((len(open_texts), n_languages), 1 / n_languages))
    every[open_texts] = chosen[open_texts] = shares
    for _ in range(n_languages - 1):
        fewer = shares.copy()
        fewer[np.arange(len(fewer)), np.where(fewer > 0, fewer, 2).argmin(axis=1)] = 0
        fewer, worse = mixtures.fit(open_texts, fewer / fewer.sum(axis=1, keepdims=True))
        better = worse + penalty[open_texts] >= fit
        open_texts, shares, fit = open_texts[better], fewer[better], worse[better]
        if not len(open_texts):
            break
        chosen[open_texts] = shares
    return every, chosen


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """`docs` with columns language, language_score and languages (a map from each language held to its share).

    `language` has the largest share of those selected (ties: the first by code point); its score, 0 to 1, is its
    share before the selection, which short or unclear texts keep low. A text that is null or has no letter, and
    every text if there is no model, is of language 'und' with score 0 and an empty map. Earlier columns of these
    names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("language", "language_score", "languages")]
    if model is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("language_score"),
                           F.expr("CAST(map() AS map<string,double>)").alias("languages"))
    # The letter rule covers all of Unicode, so it is left to Spark's regular expressions.
    source = docs.select(*kept, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("__lettered"))
    names = source.columns[:-1]
    schema = (docs.select(*kept).schema.add("language", "string").add("language_score", "double")
              .add("languages", MapType(StringType(), DoubleType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            data, bounds = tx.texts(batch.column(names.index("text")))
            every, chosen = _select(_Mixtures(model, data, bounds), batch.num_rows, len(model.languages))
            lettered = batch.column(len(names)).to_numpy(zero_copy_only=False)
            top = chosen.argmax(axis=1)
            score = np.where(lettered, every[np.arange(len(top)), top], 0.0)
            found = [model.languages[k] if held else UNKNOWN for k, held in zip(top.tolist(), lettered.tolist())]
            mixes = [[(model.languages[k], float(row[k])) for k in np.flatnonzero(row)] if held else []
                     for row, held in zip(chosen, lettered.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(np.clip(score, 0, 1)),
                 pa.array(mixes, pa.map_(pa.string(), pa.float64()))], [*names, "language", "language_score", "languages"])

    return source.mapInArrow(run, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; the held-out quarter (by the id's CRC-32) is not learned from."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("language_score").alias("score"), "languages")
