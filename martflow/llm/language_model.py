"""Interpolated modified Kneser-Ney bigram model: counted by Spark, kept as sorted hash arrays, memory-mapped to score.

The model lives in a folder of the shared file system that every worker has mounted (spark.checkpoint.dir).
Each task maps the arrays instead of loading them, so a worker needs memory only for the pages it touches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import text as tx
from martflow.session import table_path, work_dir

START, END = np.uint64(1), np.uint64(2)
# Tokens counted together before anything is sent on; more of them repeat more pairs.
FLUSH = 1_000_000
# Bytes of training text for each shard, so that one fits in a task's memory however large the corpus.
SHARD_TEXT = 128 << 20
# The pairs of one frequent word are dealt over this many shards.
SPREAD = 8


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (words, then one end for each text), of the tokens before them, and each text's first token."""
    data, bounds = tx.texts(batch.column(batch.schema.get_field_index("text")))
    first, last, owner = tx.words(data, bounds)
    tokens = np.full(len(first) + len(bounds) - 1, END)
    tokens[np.arange(len(first)) + owner] = tx.hashes(data, first, last)
    sizes = np.bincount(owner, minlength=len(bounds) - 1) + 1
    begins = np.cumsum(sizes) - sizes
    before = np.concatenate(([START], tokens[:-1]))
    before[begins] = START
    return tokens, before, begins


def _pair_hash(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return tx.mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _pair_shard(before: np.ndarray, tokens: np.ndarray, shards: int) -> np.ndarray:
    return (tx.mix(before + (tokens % np.uint64(SPREAD))) % np.uint64(shards)).astype(np.int32)


def _combine(keys: np.ndarray, *amounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sum of each amount per key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(a[order], first, dtype=a.dtype) if len(keys) else a for a in amounts)


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write under a name of its own first: a repeated or lost task never leaves half a file."""
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    if name.startswith(("counts", "facts")):
        array = array.astype(np.min_scalar_type(array.max(initial=0)))
    with open(draft, "wb") as file:
        np.save(file, array)
    os.replace(draft, f"{folder}/{name}.npy")


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _count_pairs(shards: int):
    """Task side of the first count: (shard, before, token, n) with packed arrays of pairs that are distinct per flush."""

    def flush(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens, before = (np.concatenate(side) for side in zip(*parts))
        _, at, n = np.unique(_pair_hash(before, tokens), return_index=True, return_counts=True)
        tokens, before, n = tokens[at], before[at], n.astype(np.uint32)
        shard = _pair_shard(before, tokens, shards)
        order = np.lexsort((before, shard))
        tokens, before, n, shard = tokens[order], before[order], n[order], shard[order]
        cuts = np.searchsorted(shard, np.arange(shards + 1)).tolist()
        spans = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        packed = [pa.array([side[a:b].tobytes() for _, a, b in spans], pa.binary()) for side in (before, tokens, n)]
        return pa.RecordBatch.from_arrays([pa.array([s for s, _, _ in spans], pa.int32()), *packed], ["shard", "before", "token", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in tx.slices(batches):
            tokens, before, _ = _tokens(batch)
            parts.append((tokens, before))
            held += len(tokens)
            if held >= FLUSH:
                yield flush(parts)
                parts, held = [], 0
        if parts:
            yield flush(parts)

    return run


def _write_pairs(folder: str, shards: int):
    """One shard of pairs: save its counts, pass on what each word needs from them."""

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        before, tokens, n = _joined(rows["before"], np.uint64), _joined(rows["token"], np.uint64), _joined(rows["n"], np.uint32).astype(np.uint64)
        hashed = _pair_hash(before, tokens)
        order = np.argsort(hashed, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], np.diff(hashed[order]) != 0)))
        hashed, before, tokens, n = hashed[order][first], before[order][first], tokens[order][first], (np.add.reduceat(n[order], first) if len(first) else n)
        _save(folder, f"pairs-{key[0].as_py()}", hashed)
        _save(folder, f"counts-{key[0].as_py()}", n)
        followed = _combine(before, n, *((np.minimum(n, 3) == k).astype(np.uint64) for k in (1, 2, 3)))
        preceded = _combine(tokens, np.ones(len(tokens), np.uint64))
        none = [np.zeros(len(preceded[0]), np.uint64)] * 4
        words = np.concatenate((followed[0], preceded[0]))
        facts = np.column_stack([np.concatenate(side) for side in zip([*followed[1:], np.zeros(len(followed[0]), np.uint64)], [*none, preceded[1]])])
        part = (words % np.uint64(shards)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(shards + 1)).tolist()
        spans = [(s, order[a:b]) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        kinds = [int((n == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table({
            "part": pa.array([s for s, _ in spans], pa.int32()),
            "word": pa.array([words[at].tobytes() for _, at in spans], pa.binary()),
            "facts": pa.array([facts[at].tobytes() for _, at in spans], pa.binary()),
            "kinds": pa.array([kinds if k == 0 else [0] * 4 for k in range(len(spans))], pa.list_(pa.int64()))})

    return run


def _write_words(folder: str):
    """One part of the vocabulary: per word its count, its numbers of followers seen once, twice, more often, and of predecessors."""

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        facts = _joined(rows["facts"], np.uint64).reshape(-1, 5)
        words, *sums = _combine(_joined(rows["word"], np.uint64), *facts.T)
        facts = np.column_stack(sums)
        _save(folder, f"words-{key[0].as_py()}", words)
        _save(folder, f"facts-{key[0].as_py()}", facts)
        total, preceded = facts[:, 0].astype(np.int64), facts[:, 4].astype(np.int64)
        kinds = [int((preceded == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table({"tokens": [int(total.sum())], "words": [int((total > 0).sum())], "pairs": [int(preceded.sum())],
                         "beyond": [int((preceded > 2).sum())], "kinds": pa.array([kinds], pa.list_(pa.int64()))})

    return run


def _discounts(kinds: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many things occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(k, 1) for k in kinds)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


@dataclass(frozen=True)
class BigramModel:
    folder: str
    shards: int
    tokens: int  # in the training texts, ends included
    words: int  # distinct ones, the end included
    pairs: int  # distinct ones
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float  # share of the unigram level that goes to all words alike


def train(docs: DataFrame) -> BigramModel:
    """Count all pairs of neighbouring tokens of all rows of `docs` (column text; null is empty)."""
    spark = docs.sparkSession
    root = work_dir(spark, "language_model")
    folder = root.removeprefix("file://").removeprefix("file:")
    if "://" in folder:
        raise ValueError(f"the language model needs a shared folder that all workers have mounted, not {root}")
    os.makedirs(folder)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_TEXT))
    pairs = docs.select("text").mapInArrow(_count_pairs(shards), "shard int, before binary, token binary, n binary")
    (pairs.repartition(shards, "shard").groupBy("shard").applyInArrow(_write_pairs(folder, shards), "part int, word binary, facts binary, kinds array<long>")
     .write.parquet(f"{root}/facts"))
    facts = spark.read.parquet(f"{root}/facts")
    sums = lambda: [F.sum(F.col("kinds")[k]) for k in range(4)]
    pair_kinds = [k or 0 for k in facts.agg(*sums()).first()]
    written = facts.groupBy("part").applyInArrow(_write_words(folder), "tokens long, words long, pairs long, beyond long, kinds array<long>")
    tokens, words, types, beyond, *kinds = (v or 0 for v in written.agg(*map(F.sum, ("tokens", "words", "pairs", "beyond")), *sums()).first())
    taken = _discounts(kinds)
    spare = float(taken[1:] @ [kinds[0], kinds[1], beyond]) / types if types else 1.0
    return BigramModel(folder, shards, tokens, words, types, _discounts(pair_kinds), taken, spare)


@lru_cache(maxsize=4096)
def _mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def _look_up(folder: str, keys_name: str, values_name: str, shard: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """Values of all keys from the sorted arrays of their shards; zeros for keys that are not there."""
    out = np.zeros((len(keys), width), np.int64)
    order = np.lexsort((keys, shard))
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        at = order[a:b]
        known = _mapped(f"{folder}/{keys_name}-{shard[at[0]]}.npy")
        if known is None:
            continue
        place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
        found = known[place] == keys[at]
        out[at[found]] = _mapped(f"{folder}/{values_name}-{shard[at[0]]}.npy")[place[found]].reshape(-1, width)
    return out


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) per row of `docs`, over whole texts.

    score is the log10 probability of the text and its end; 10 ** (-score / n_tokens) is its perplexity.
    base_score is that of single tokens with one added to every count.
    """
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, size=2 << 20):
            tokens, before, begins = _tokens(batch)
            distinct, at = np.unique(np.concatenate((tokens, [START])), return_inverse=True)
            facts = _look_up(model.folder, "words", "facts", (distinct % np.uint64(model.shards)).astype(np.int32), distinct, 5)
            token_at, start_at = at[:-1], at[-1]
            context = np.concatenate(([start_at], token_at[:-1]))
            context[begins] = start_at
            count = facts[:, 0].astype(float)
            count[distinct == END] = count[start_at]  # every text that starts also ends
            preceded = facts[:, 4].astype(float)
            unigram = np.maximum(preceded - model.word_discounts[np.minimum(facts[:, 4], 3)], 0) / max(model.pairs, 1)
            unigram += model.spare / (model.words + 1)
            total = np.maximum(facts[:, 0], 1)
            freed = np.where(facts[:, 0] > 0, facts[:, 1:4] @ model.pair_discounts[1:] / total, 1.0)
            n = _look_up(model.folder, "pairs", "counts", _pair_shard(before, tokens, model.shards), _pair_hash(before, tokens), 1)[:, 0]
            own = np.maximum(n - model.pair_discounts[np.minimum(n, 3)], 0) / total[context]
            chance = np.log10(own + freed[context] * unigram[token_at])
            base = np.log10((count + 1) / (model.tokens + model.words + 1))[token_at]
            known = (count > 0)[token_at].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(np.diff(np.append(begins, len(tokens)))), pa.array(np.add.reduceat(known, begins)),
                 pa.array(np.add.reduceat(base, begins)), pa.array(np.add.reduceat(chance, begins))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model of all but the held-out seventh (by the id's CRC-32)."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
