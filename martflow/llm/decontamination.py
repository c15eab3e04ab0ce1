"""Find benchmark texts inside documents by greedy string tiling, also when their parts are in another order."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import text as tx
from martflow.llm.joins import small_side
from martflow.session import table_path, work_dir

MIN_MATCH = 5
MIN_COVERAGE = 0.8
# Characters of benchmark text that go to all tasks at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 10_000_000
_ROLL = np.uint64(0x100000001B3)


def window_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of `size` tokens."""
    count = max(0, len(tokens) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(size):
        rolled = rolled * _ROLL + tokens[k : k + count]
    return rolled


@dataclass(frozen=True)
class Tokens:
    """Tokens of some texts in a row, ready to compare spans of any length by their Karp-Rabin hashes."""

    bounds: np.ndarray
    owner: np.ndarray
    sums: np.ndarray
    hashes: np.ndarray  # of the windows that lie inside one text
    places: np.ndarray
    led: np.ndarray  # hash of each such window with the token before it

    @classmethod
    def of(cls, texts: pa.Array, size: int, edge: int) -> Tokens:
        """`edge` stands for the token before a text's first one."""
        data, byte_bounds = tx.texts(texts)
        first, last, owner = tx.words(data, byte_bounds)
        tokens = tx.hashes(data, first, last)
        bounds = np.searchsorted(owner, np.arange(len(byte_bounds)))
        sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * tx.power_tables(len(tokens) + 1)[0][: len(tokens)], out=sums[1:])
        before = np.concatenate((np.zeros(1, np.uint64), tokens))[: len(tokens)]
        before[bounds[:-1][np.diff(bounds) > 0]] = edge
        hashes = window_hashes(tokens, size)
        places = np.flatnonzero(owner[: len(hashes)] == owner[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
        hashes = hashes[places]
        return cls(bounds, owner, sums, hashes, places, tx.mix(hashes + tx.mix(before[places])))

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (self.sums[starts + sizes] - self.sums[starts]) * tx.power_tables(len(self.sums))[1][starts]


@dataclass(frozen=True)
class Seeds:
    """The benchmark items of one pass, with their windows in the order of their hashes."""

    item_ids: np.ndarray
    tokens: Tokens

    @classmethod
    def of(cls, item_ids: np.ndarray, texts: pa.Array, size: int) -> Seeds:
        found = Tokens.of(texts, size, edge=1)
        order = np.lexsort((found.led, found.hashes))
        return cls(item_ids, replace(found, hashes=found.hashes[order], places=found.places[order], led=found.led[order]))


def common_runs(seeds: Tokens, docs: Tokens, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(benchmark start, document start, length) of every run of equal tokens that cannot grow on either side.

    A run starts where windows of `size` tokens are equal and the tokens before them differ, so only such pairs
    are listed: a word repeated a thousand times on both sides gives thousands of runs, not a million pairs.
    """
    low, high = np.searchsorted(seeds.hashes, docs.hashes), np.searchsorted(seeds.hashes, docs.hashes, "right")
    hit = np.flatnonzero(high > low)
    low, high = low[hit], high[hit]
    # Seeds with the same token before them lie together within the seeds of one window.
    blocks = np.flatnonzero(np.concatenate(([True], seeds.led[1:] != seeds.led[:-1]))) if len(seeds.led) else np.zeros(0, np.int64)
    ends = np.append(blocks[1:], len(seeds.led))
    by_led = np.argsort(seeds.led[blocks], kind="stable")
    skip = np.zeros(len(hit), np.int64)
    start = high.copy()
    if len(hit):
        at = by_led[np.minimum(np.searchsorted(seeds.led[blocks][by_led], docs.led[hit]), len(blocks) - 1)]
        same = seeds.led[blocks[at]] == docs.led[hit]
        start[same], skip[same] = blocks[at[same]], (ends - blocks)[at[same]]
    n = high - low - skip
    nth = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    nth += np.where(nth >= np.repeat(start, n), np.repeat(skip, n), 0)
    ours, theirs = seeds.places[nth], docs.places[np.repeat(hit, n)]
    # The longest equal span from each start, by halving.
    known = np.full(len(ours), size)
    limit = np.minimum(seeds.bounds[seeds.owner[ours] + 1] - ours, docs.bounds[docs.owner[theirs] + 1] - theirs)
    while len(more := np.flatnonzero(known < limit)):
        half = (known[more] + limit[more] + 1) // 2
        equal = seeds.spans(ours[more], half) == docs.spans(theirs[more], half)
        known[more[equal]], limit[more[~equal]] = half[equal], half[~equal] - 1
    return ours, theirs, known


def tile(ours: np.ndarray, theirs: np.ndarray, sizes: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (our start, their start, length) from all runs of equal tokens.

    Again and again the longest run that touches no tile becomes one, and what it covers is cut out of the
    others, until no run of `least` tokens is left. Of equally long runs the first in our text wins.
    """
    tiles = []
    while len(sizes):
        longest = np.flatnonzero(sizes == sizes.max())
        at = longest[np.lexsort((theirs[longest], ours[longest]))[0]]
        a, b, n = int(ours[at]), int(theirs[at]), int(sizes[at])
        tiles.append((a, b, n))
        # Offsets at which a run enters and leaves the tile, on our side and on theirs.
        gaps = np.sort(np.stack((a - ours, b - theirs)), axis=0)
        cuts = [(np.zeros_like(sizes), gaps[0]), (gaps[0] + n, gaps[1]), (gaps[1] + n, sizes)]
        clear = (gaps[0] + n <= 0) | (gaps[0] >= sizes), (gaps[1] + n <= 0) | (gaps[1] >= sizes)
        untouched = clear[0] & clear[1]
        parts = [(ours[untouched], theirs[untouched], sizes[untouched])]
        for start, end in cuts:
            start, end = np.clip(start, 0, sizes), np.clip(end, 0, sizes)
            left = ~untouched & (end - start >= least)
            parts.append((ours[left] + start[left], theirs[left] + start[left], (end - start)[left]))
        ours, theirs, sizes = (np.concatenate(side) for side in zip(*parts))
    return tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, n_tiles, longest) for every document that holds most of a benchmark text.

    Words are compared without regard to A-Z case and spacing. A pair's coverage is the share of the
    benchmark text's words under tiles of at least `min_match` words; pairs from `min_coverage` on count. Benchmark
    texts shorter than `min_match` words, and null ones, match nothing. Rows that repeat give repeated results.
    """
    spark = docs.sparkSession
    benchmark = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = max(1, math.ceil((benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    schema = "doc_id long, item_id long, coverage double, n_tiles int, longest int"

    def finder(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seeds: Seeds = shared.value
            items = seeds.tokens
            for batch in tx.slices(batches):
                docs = Tokens.of(batch.column(1), min_match, edge=2)
                ours, theirs, sizes = common_runs(items, docs, min_match)
                item, doc = items.owner[ours], docs.owner[theirs]
                order = np.lexsort((item, doc))
                ours, theirs, sizes, item, doc = ours[order], theirs[order], sizes[order], item[order], doc[order]
                cuts = np.flatnonzero(np.diff(doc * len(seeds.item_ids) + item, prepend=-1, append=-1))
                if len(cuts) < 2:
                    continue
                lengths = np.diff(items.bounds)[item[cuts[:-1]]]
                # Even without overlaps the runs of other pairs cannot cover enough.
                worth = np.flatnonzero(np.add.reduceat(sizes, cuts[:-1]) >= min_coverage * lengths)
                rows = []
                for a, b, size in zip(cuts[worth].tolist(), cuts[worth + 1].tolist(), lengths[worth].tolist()):
                    tiles = tile(ours[a:b], theirs[a:b], sizes[a:b], min_match)
                    covered = sum(n for _, _, n in tiles) / size
                    if covered >= min_coverage:
                        rows.append((int(doc[a]), int(seeds.item_ids[item[a]]), covered, len(tiles), max(n for _, _, n in tiles)))
                if rows:
                    at, *found = zip(*rows)
                    kinds = (pa.int64(), pa.float64(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()).take(pa.array(at)), *map(pa.array, found, kinds)],
                                                     ["doc_id", "item_id", "coverage", "n_tiles", "longest"])

        return run

    found = []
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        seeds = Seeds.of(items["item_id"].to_numpy(), items["text"].combine_chunks(), min_match)
        found.append(docs.select("doc_id", "text").mapInArrow(finder(spark.sparkContext.broadcast(seeds)), schema))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without those that hold most of a benchmark text. Rows that repeat a doc_id go together."""
    path = work_dir(docs.sparkSession, "benchmark_leaks")
    find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id")).distinct().write.parquet(path)
    leaks = docs.sparkSession.read.parquet(path)
    return docs.join(small_side(leaks), docs["doc_id"].eqNullSafe(leaks["leak_id"]), "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of the `documents` table that hold texts of the `benchmark` table."""
    return find_leaks(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "benchmark")))
