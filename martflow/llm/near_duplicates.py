"""Near-duplicate documents: SimHash fingerprints linked with the help of pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import text as tx
from martflow.llm.graph import components
from martflow.llm.joins import small_side
from martflow.session import table_path, work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
# Reference fingerprints; more of them discard more pairs before the exact comparison.
PIVOTS = np.random.default_rng(11).integers(0, 2**64, 12, dtype=np.uint64)
# A group of fingerprints that share a block key is compared in parts of at most this many.
PART = 4096
# Groups of up to this many are compared pair by pair, many groups at a time.
FEW = 16


def simhash(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """One fingerprint per text: the bits set in over half of its shingles' XXH64 hashes (0 without words)."""
    out = np.zeros(len(texts), np.uint64)
    hashes: list[int] = []
    first, rows = [], []
    digest = xxhash.xxh64_intdigest
    for row, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        k = min(shingle_words, len(words))
        first.append(len(hashes))
        rows.append(row)
        hashes += [digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())]
    out[rows] = tx.majority_bits(np.array(hashes, np.uint64), np.array(first, np.int64))
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of `docs`; a null or blank text has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            data, bounds = tx.texts(batch.column(1))
            raw = data.tobytes()
            fps = simhash([raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def link_group(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every pair of distinct fingerprints within `max_bits`, directly or over others.

    Distances to the pivots are computed once. By the triangle inequality a pair is hopeless if any
    of its two distances to one pivot differ by more than `max_bits`; only the others are compared bit
    by bit. A fingerprint that has been reached is not compared again, so a dense group costs little.
    """
    fps = np.unique(fps)
    table = np.bitwise_count(fps[:, None] ^ PIVOTS).astype(np.int16)
    order = np.argsort(table[:, 0], kind="stable")
    fps, table = fps[order], table[order]
    left: list[int] = []
    right: list[int] = []
    rest = np.arange(len(fps))
    queue: list[int] = []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        at = queue.pop()
        lo, hi = np.searchsorted(table[rest, 0], [table[at, 0] - max_bits, table[at, 0] + max_bits + 1])
        near = rest[lo:hi]
        for pivot in range(1, len(PIVOTS)):
            if len(near) < 64:
                break
            near = near[np.abs(table[near, pivot] - table[at, pivot]) <= max_bits]
        near = near[np.bitwise_count(fps[near] ^ fps[at]) <= max_bits]
        if len(near):
            left += [at] * len(near)
            right += near.tolist()
            queue += near.tolist()
            rest = np.setdiff1d(rest, near, assume_unique=True)
    return fps[left], fps[right]


def block_masks(max_bits: int) -> list[int]:
    """Masks over two of max_bits + 2 equal blocks: any pair within max_bits agrees under at least one."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def link_groups(fps: np.ndarray, sizes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within many groups that stand one after the other, as `link_group` gives them for one.

    All groups of few fingerprints are compared at once, by the same pivot test.
    """
    group = np.repeat(np.arange(len(sizes)), sizes)
    few = np.repeat(sizes <= FEW, sizes)
    small, owner = fps[few], group[few]
    table = np.bitwise_count(small[:, None] ^ PIVOTS).astype(np.int8)
    found = []
    for gap in range(1, min(FEW, len(small))):
        at = np.flatnonzero(owner[gap:] == owner[:-gap])
        if not len(at):
            break
        at = at[np.abs(table[at] - table[at + gap]).max(axis=1) <= max_bits]
        at = at[np.bitwise_count(small[at] ^ small[at + gap]) <= max_bits]
        found.append((small[at], small[at + gap]))
    ends = np.cumsum(sizes)
    found += [link_group(fps[ends[k] - sizes[k] : ends[k]], max_bits) for k in np.flatnonzero(sizes > FEW)]
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (fps[:0], fps[:0])


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of column `fp` within `max_bits` of each other.

    `distinct` holds every fingerprint once. Groups that share a block key are split into parts of bounded
    size and every two parts are compared with each other, so no task holds more than two parts, however
    many fingerprints share a key.
    """
    spark = distinct.sparkSession
    masks = [F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("key"))
             for i, m in enumerate(block_masks(max_bits))]
    keyed = distinct.select("fp", F.inline(F.array(*masks)))
    path = work_dir(spark, "shared_blocks")
    (keyed.groupBy("t", "key").agg(F.count("*").alias("n"), F.min("fp").alias("low"), F.max("fp").alias("high"))
     .where("n > 1").write.parquet(path))
    shared = spark.read.parquet(path)
    crowded = shared.where("n > 2").select("t", "key", "n")
    parts = F.ceil(F.col("n") / PART).cast("int")
    dealt = (keyed.join(small_side(crowded), ["t", "key"])
             .withColumn("part", F.pmod(F.xxhash64("fp"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .groupBy("t", "key", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"))
             .agg(F.collect_list("fp").alias("fps")))
    groups = shared.where("n = 2").select(F.array("low", "high").alias("fps")).union(dealt.select("fps"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            sizes = np.diff(column.offsets.to_numpy())
            a, b = link_groups(column.flatten().to_numpy().view(np.uint64), sizes, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return groups.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) per row: documents joined by chains of fingerprints within `max_bits`.

    component_id is the smallest doc_id of the group. Texts without words share fingerprint 0 and link
    like any other. Repeated rows each get their row; a null doc_id counts only if a group has no other.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(classes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    classes = classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(classes.join(smallest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` without near duplicates: of each group the document with the smallest doc_id stays.

    Rows that repeat a doc_id are one document and stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    path = work_dir(docs.sparkSession, "kept_documents")
    groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct().write.parquet(path)
    kept = docs.sparkSession.read.parquet(path)
    return docs.join(small_side(kept), docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the `documents` table."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(sf_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
