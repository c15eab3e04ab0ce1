"""Ranked lexical search in reverse: the queries are indexed, and every document runs through their index once.

The corpus is never indexed, shuffled or moved. Each task keeps the best documents of every query in a
bounded heap; only these heaps are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm import text as tx
from martflow.session import table_path

TOP = 10
# Query texts whose index goes to every task at once; more of them take further passes over the documents.
BLOCK_BYTES = 8 << 20
# Scores of this many (document, query) pairs are held at a time.
CELLS = 1 << 21
# A term is a run of ASCII letters, digits and any characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass(frozen=True)
class QueryIndex:
    """The queries that hold each term: `queries[first[t] : first[t + 1]]` for the t-th of the sorted term hashes."""

    ids: list
    terms: np.ndarray
    first: np.ndarray
    queries: np.ndarray

    @staticmethod
    def build(rows: list[tuple[object, str | None]]) -> QueryIndex:
        """From (id, text) rows; rows that share an id are one query with the terms of all of them."""
        ids = list(dict.fromkeys(key for key, _ in rows))
        number = {key: n for n, key in enumerate(ids)}
        data, bounds = tx.texts(pa.array([text for _, text in rows], pa.large_string()))
        starts, ends, row = tx.words(data, bounds, BETWEEN_TERMS)
        terms, term = np.unique(tx.hashes(data, starts, ends), return_inverse=True)
        query = np.array([number[key] for key, _ in rows], np.int64)[row]
        held = np.unique(term * len(ids) + query) if len(term) else np.zeros(0, np.int64)
        first = np.searchsorted(held // max(1, len(ids)), np.arange(len(terms) + 1))
        return QueryIndex(ids, terms, first, held % max(1, len(ids)))

    def count(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each document, then (document, indexed term, occurrences) for every pair that occurs."""
        data, bounds = tx.texts(batch.column("text"))
        starts, ends, doc = tx.words(data, bounds, BETWEEN_TERMS)
        sizes = np.bincount(doc, minlength=batch.num_rows)
        if not len(starts) or not len(self.terms):
            return sizes, *(np.zeros(0, np.int64) for _ in range(3))
        hashed = tx.hashes(data, starts, ends)
        term = np.minimum(np.searchsorted(self.terms, hashed), len(self.terms) - 1)
        known = self.terms[term] == hashed
        pairs, times = np.unique(doc[known] * len(self.terms) + term[known], return_counts=True)
        return sizes, pairs // len(self.terms), pairs % len(self.terms), times


def _corpus_counts(docs: DataFrame, index: QueryIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the number of documents that hold each indexed term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = total = 0
        holders = np.zeros(len(index.terms), np.int64)
        for batch in tx.slices(batches):
            sizes, _, term, _ = index.count(batch)
            filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
            holders += np.bincount(term, minlength=len(holders))
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held.tolist()], pa.int64()),
                                          pa.array([filled, total, *holders[held].tolist()], pa.int64())], ["term", "n"])

    # One row per indexed term at most, so this fits on the driver as the index does.
    sums = dict(docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(t, 0) for t in range(len(index.terms))], np.int64)


class _Heaps:
    """The best documents of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, top: int) -> None:
        self.top = top
        self.floor = np.ones(queries, np.int64)  # what a document must reach; scores of 0 never enter
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """Take in the scores of some documents (rows) for all queries (columns)."""
        floor = self.floor
        if len(docs) > self.top:
            floor = np.maximum(floor, np.partition(scores, len(docs) - self.top, axis=0)[len(docs) - self.top])
        row, query = np.nonzero(scores >= floor)
        if not len(row):
            return
        query, score, doc = (np.concatenate(pair) for pair in (
            (self.query, query), (self.score, scores[row, query]), (self.doc, docs[row])))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        first = np.searchsorted(query, np.arange(len(self.floor)))
        place = np.arange(len(query)) - first[query]
        last = place == self.top - 1
        self.floor[query[last]] = score[last]
        kept = place < self.top
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]


def _search(docs: DataFrame, index: QueryIndex, top: int) -> DataFrame:
    """(query, doc_id, score): the best documents of every task for each query of one index."""
    filled, total, holders = _corpus_counts(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    breadth = np.diff(index.first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = _Heaps(len(index.ids), top)
        rows = max(1, CELLS // max(1, len(index.ids)))
        for whole in tx.slices(batches):
            for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
                sizes, doc, term, times = index.count(batch)
                length = 10 + 90 * sizes * filled // max(1, total)
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
                # Each pair of a document and a term adds to all queries that hold the term.
                spread = breadth[term]
                opening = np.cumsum(spread) - spread
                posting = np.arange(spread.sum()) - np.repeat(opening - index.first[term], spread)
                scores = np.zeros(batch.num_rows * len(index.ids), np.int64)
                np.add.at(scores, np.repeat(doc * len(index.ids), spread) + index.queries[posting], np.repeat(gain, spread))
                heaps.add(scores.reshape(batch.num_rows, -1), batch.column("doc_id").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (heaps.query, heaps.doc, heaps.score)], ["query", "doc_id", "score"])

    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(run, "query long, doc_id long, score long")


def _blocks(queries: DataFrame, block_bytes: int) -> Iterator[QueryIndex]:
    """Indexes over all queries, each of about `block_bytes` of text. Rows with one id stay together."""
    rows, size, last = [], 0, None
    for row in queries.orderBy("item_id").toLocalIterator():
        if size > block_bytes and row["item_id"] != last:
            yield QueryIndex.build(rows)
            rows, size = [], 0
        rows.append((row["item_id"], row["text"]))
        size, last = size + len(row["text"] or ""), row["item_id"]
    if rows:
        yield QueryIndex.build(rows)


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` best documents (doc_id, text) for each query (item_id, text).

    A term weighs more the fewer documents hold it, and counts less the more often it is repeated and the
    longer the document is. Scores are whole numbers, so they do not depend on how documents are spread over
    tasks; equal ones rank by doc_id. Documents that share no weighted term with a query are not ranked, so
    null and blank texts never are. Rows without a doc_id count as documents but cannot be found. Query rows
    that share an item_id are one query; one without terms has no result. Other columns are ignored.
    """
    spark, found = docs.sparkSession, []
    id_type = queries.schema["item_id"].dataType
    for index in _blocks(queries.select("item_id", "text"), block_bytes):
        ids = spark.createDataFrame(list(enumerate(index.ids)), f"query long, item_id {id_type.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = _search(docs, index, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.append(ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    schema = f"item_id {id_type.simpleString()}, rank int, doc_id long, score long"
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents most like each benchmark text, by the terms they share."""
    return best_documents(spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text"),
                          spark.read.parquet(table_path(sf_dir, "benchmark")))
