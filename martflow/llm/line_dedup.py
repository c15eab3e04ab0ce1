"""Fuzzy line deduplication: of every group of like lines in a corpus, one occurrence stays."""

from __future__ import annotations

import functools
import itertools
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import text as tx
from martflow.llm.graph import components
from martflow.llm.joins import small_side
from martflow.session import release_work_dir, shuffles_released, table_path, work_dir

MIN_WORDS = 5
MIN_SIMILARITY = 0.8
# More than FEW lines with a common word pair are split by the words around it. In a group that is still larger, a line is first
# compared with its next NEIGHBOURS in two orders, then with all that are not yet connected with it, in parts of PART lines.
FEW = 16
NEIGHBOURS = 4
PART = 4096
# Bits that tell the words of a line, at least; lines of more words than a quarter of this have more.
WORD_BITS = 512
# Rows that a task compares at once, at least, and from which on it cuts a group.
PIECE = 1 << 16
MAX_ROWS = 1 << 20
_ROLL = 0x100000001B3
# Word pairs are counted by the first bits of their hash, and summed in blocks of cells.
_CELL_BITS = 20
_BLOCK = 1 << 12
# A set of line keys is held as bits: SLOTS for each key, 2**MAX_SLOT_BITS at most. A bit may stand for several keys.
SLOTS = 32
MAX_SLOT_BITS = 30
_BITMAP_BITS = 15  # of the bitmaps that Spark builds
# A word pair's rank: 5 bits for how common it is, then 42 bits of its hash. Lines are ranked in blocks, numbered by the other 17 bits.
_RANK_BITS = 47
_LINES = 1 << (64 - _RANK_BITS)
_NONE = np.uint64((1 << _RANK_BITS) - 1)
# A listed word pair is held as 40 bits of its hash and 6 bits of each of the two words before and after it; its line as
# 22 bits, each the parity of how many of its words fall to it, and its number of words, up to 1,023.
_AROUND_BITS = 24
_PARITY_BITS = 22
_MAX_SIZE = 1023
# To find the word pairs of several lines, a listed pair is held as the first 36 bits of its hash and 28 bits that tell its line.
_TAG_BITS = 28
_BUCKET_BITS = 10
_HELD = 1 << 18
# Of the words around a pair: those that make four in a row with it.
_RUNS = (0xFFF, 0x3FFC0, 0xFFF000)


def _edits_allowed(words: np.ndarray | int, min_similarity: float) -> np.ndarray:
    return np.floor((1 - min_similarity) * words + 1e-9).astype(np.int64)


def _pair_hashes(hashes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """A hash of every two neighbouring words of one line."""
    both = np.flatnonzero(line[1:] == line[:-1])
    return tx.mix(hashes[both] * np.uint64(_ROLL) + hashes[both + 1])


def _words_of_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash and line of every word; text number and number within the text of every line."""
    starts, _, owner = tx.lines(data, bounds)
    first, last, _ = tx.words(data, bounds)
    # Of equal starts (an empty last line before the next text) the last one belongs to the word's text.
    return (tx.hashes(data, first, last) if len(first) else np.zeros(0, np.uint64), np.searchsorted(starts, first, "right") - 1,
            owner, np.arange(len(starts)) - np.searchsorted(owner, owner))


def _line_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of the words of every line, in their order; the lines have `sizes` words, none of them 0."""
    begins = np.cumsum(sizes) - sizes
    place = (np.arange(len(hashes)) - np.repeat(begins, sizes)).astype(np.uint64)
    return tx.mix(np.add.reduceat(tx.mix(hashes + place * np.uint64(_ROLL)), begins))


def common_pairs(docs: DataFrame) -> np.ndarray:
    """For each value of the first bits of a word pair's hash: the binary logarithm of its count in all of `docs`, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = np.zeros(1 << _CELL_BITS, np.int64), []
        for batch in itertools.chain(tx.slices(batches), [None]):
            if batch is not None:
                hashes, line, _, _ = _words_of_lines(*tx.texts(batch.column(0)))
                held.append((_pair_hashes(hashes, line) >> np.uint64(64 - _CELL_BITS)).astype(np.int64))
            if held and (batch is None or len(held) == 16):
                counts += np.bincount(np.concatenate(held), minlength=len(counts))
                held = []
        blocks = counts.reshape(-1, _BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array([x.tobytes() for x in blocks])], ["block", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in parts["counts"].to_pylist())
        return pa.table({"block": parts["block"][:1], "counts": [total.tobytes()]})

    columns = "block long, counts binary"
    found = docs.select("text").mapInArrow(run, columns).groupBy("block").applyInArrow(add, columns).toArrow()
    table = np.zeros(((1 << _CELL_BITS) // _BLOCK, _BLOCK), np.uint8)
    for block, counts in zip(found["block"].to_pylist(), found["counts"].to_pylist()):
        table[block] = np.minimum(np.log2(np.maximum(np.frombuffer(counts, np.int64), 1)), 31)
    return table.ravel()


@functools.cache
def _least_run_size(min_similarity: float) -> int:
    """From this number of words on, lines that are alike enough have four words in a row in common, whatever the edits are."""
    sizes = np.arange(1, 1 << 16)
    without = sizes[sizes - 3 - 4 * _edits_allowed(sizes, min_similarity) < 1]
    return int(without[-1]) + 1 if without[-1] < sizes[-1] else 1 << 62


def _near_short(sizes: np.ndarray, min_similarity: float) -> np.ndarray:
    """Lines that are too short for a common run, or can be like such a line."""
    return min_similarity * sizes < _least_run_size(min_similarity) - 1 + 1e-9


def _rarest(ranks: np.ndarray, line: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which ranks are among the lowest of their line, of which `wanted` has the number, or equal to one of these."""
    values = np.sort(line.astype(np.uint64) << np.uint64(_RANK_BITS) | ranks)
    counts = np.bincount(line, minlength=len(wanted))
    last = np.cumsum(counts) - counts + np.minimum(wanted, counts) - 1
    return ranks <= (values[np.maximum(last, 0)] & _NONE)[line]


def _rare_pairs(hashes: np.ndarray, line: np.ndarray, sizes: np.ndarray, common: np.ndarray, min_similarity: float) -> np.ndarray:
    """Places of the words that begin a listed pair; `line` counts from 0 without gaps, with less than _LINES lines.

    An edit changes four runs of four words at most, so of the rarest runs of a line, one more than can be lost is also in
    each line like it. Of each such run its rarest pair is listed. A run is as rare as this pair, so both lines list it.
    Lines that are too short for a common run, and those that can be like them, list their rarest pairs in the same way: an
    edit changes two pairs at most.
    """
    pairs = _pair_hashes(hashes, line)
    rank = np.full(len(hashes) + 3, _NONE)
    begins = np.flatnonzero(line[1:] == line[:-1])
    rank[begins] = common[(pairs >> np.uint64(64 - _CELL_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(42) | pairs & np.uint64((1 << 42) - 1)
    listed = np.zeros(len(hashes), bool)

    def lost(run: int) -> np.ndarray:
        return np.floor(run * (1 - min_similarity) * sizes + 1e-9).astype(np.int64)

    begins = begins[_near_short(sizes, min_similarity)[line[begins]]]
    if len(begins):
        listed[begins[_rarest(rank[begins], line[begins], lost(2) + 1)]] = True
    starts = np.flatnonzero(line[3:] == line[:-3])
    starts = starts[sizes[line[starts]] >= _least_run_size(min_similarity)]
    if len(starts):
        runs = np.minimum(np.minimum(rank[starts], rank[starts + 1]), rank[starts + 2])
        kept = _rarest(runs, line[starts], lost(4) + 1)
        starts, runs = starts[kept], runs[kept]
        for k in range(3):
            listed[starts[rank[starts + k] == runs] + k] = True
    return np.flatnonzero(listed)


def _long_lines(data: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Hash and line of the words, then size, key, text number and number within the text of the lines of at least `min_words` words."""
    hashes, line, owner, number = _words_of_lines(data, bounds)
    sizes = np.bincount(line, minlength=len(owner))
    lines = np.flatnonzero(sizes >= min_words)
    hashes, sizes = hashes[sizes[line] >= min_words], sizes[lines]
    keys = _line_keys(hashes, sizes) if len(lines) else np.zeros(0, np.uint64)
    return hashes, np.repeat(np.arange(len(sizes)), sizes), sizes, keys, owner[lines], number[lines]


def _keys_of_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, line, key) of every line of at least `min_words` words. A-Z case and spacing do not count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            *_, keys, owner, number = _long_lines(*tx.texts(batch.column(1)), min_words)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()).take(pa.array(owner)), pa.array(number.astype(np.int32)),
                                              pa.array(keys.view(np.int64))], ["doc_id", "line", "key"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, line int, key long")


def _list_pairs(batches: Iterator[pa.RecordBatch], common: np.ndarray, min_words: int, min_similarity: float) -> Iterator[pa.RecordBatch]:
    """Task side of `_listed_pairs`; equal lines count once in a task."""
    seen: set[int] = set()
    for batch in tx.slices(batches):
        hashes, line, sizes, keys, _, _ = _long_lines(*tx.texts(batch.column(0)), min_words)
        values, at = np.unique(keys, return_index=True)
        at = np.sort(at[[k not in seen for k in values.tolist()]]) if len(at) else at
        seen.update(values.tolist())
        fresh = np.zeros(len(keys), bool)
        fresh[at] = True
        hashes, sizes, keys = hashes[fresh[line]], sizes[fresh], keys[fresh]
        ends = np.cumsum(sizes)
        for low in range(0, len(sizes), _LINES - 1):
            part = slice(low, low + _LINES - 1)
            first = ends[low] - sizes[low]
            yield _pair_rows(hashes[first : ends[part][-1]], sizes[part], keys[part], common, min_similarity)


def _listed_pairs(docs: DataFrame, common: np.ndarray, min_words: int, min_similarity: float, shared: np.ndarray | None = None) -> DataFrame:
    """(pair, key, facts) of every listed word pair with the words around it, its line, and the line's parities and size.

    With `shared`, the bits of `_shared_pairs`, word pairs that only one line lists are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _list_pairs(batches, common, min_words, min_similarity):
            if shared is not None:
                slot = rows.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - (8 * len(shared)).bit_length() + 1)
                rows = rows.filter(pa.array((shared[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)))
            yield rows

    return docs.select("text").mapInArrow(run, "pair long, key long, facts int")


def _two_of_each(values: np.ndarray) -> np.ndarray:
    """The values in order; of those that differ in their last _TAG_BITS only, the first and the last."""
    values = np.unique(values)
    new = np.diff(values >> np.uint64(_TAG_BITS)) > 0
    return values[np.append(True, new) | np.append(new, True)] if len(values) else values


def _shared_pairs(docs: DataFrame, common: np.ndarray, min_words: int, min_similarity: float, path: str) -> np.ndarray:
    """Bits of which those are set that the first bits of a word pair's hash number, if several lines list this pair.

    Most of the rare pairs are in one line only and link nothing. Here they are told apart by 8 bytes each, in a few large
    rows, so that only the others need to be shuffled with their lines. A task passes on two lines of a pair at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)]
        for rows in itertools.chain(_list_pairs(batches, common, min_words, min_similarity), [None]):
            if rows is not None:
                pair, key = (column.to_numpy().view(np.uint64) for column in rows.columns[:2])
                name = pair >> np.uint64(_TAG_BITS)
                held.append(name << np.uint64(_TAG_BITS) | tx.mix(key ^ name) >> np.uint64(64 - _TAG_BITS))
            if rows is None or sum(map(len, held)) >= _HELD:
                values = _two_of_each(np.concatenate(held))
                held = [values[:0]]
                bucket = (values >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                parts = [x.tobytes() for x in np.split(values, starts[1:])] if len(starts) else []
                yield pa.RecordBatch.from_arrays([pa.array(bucket[starts]), pa.array(parts, pa.binary())], ["bucket", "pairs"])

    def several(parts: pa.Table) -> pa.Table:
        values = _two_of_each(np.concatenate([np.frombuffer(x, np.uint64) for x in parts["pairs"].to_pylist()]))
        found = values[1:][np.diff(values >> np.uint64(_TAG_BITS)) == 0]
        return pa.table({"bucket": parts["bucket"][:1], "n": [len(found)], "pairs": pa.array([found.tobytes()], pa.binary())})

    (docs.select("text").mapInArrow(run, "bucket long, pairs binary").groupBy("bucket")
     .applyInArrow(several, "bucket long, n long, pairs binary").write.parquet(path))
    found = docs.sparkSession.read.parquet(path)
    slot_bits = min(max((SLOTS * (found.agg(F.sum("n")).first()[0] or 0)).bit_length(), _BUCKET_BITS + 3), MAX_SLOT_BITS)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, pairs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                bits = np.zeros(1 << (slot_bits - _BUCKET_BITS), np.uint8)
                bits[(np.frombuffer(pairs, np.uint64) >> np.uint64(64 - slot_bits)) & np.uint64(len(bits) - 1)] = 1
                yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["bucket", "bits"])

    marks = np.zeros((1 << _BUCKET_BITS, 1 << (slot_bits - _BUCKET_BITS - 3)), np.uint8)
    pieces = found.where("n > 0").select("bucket", "pairs").mapInArrow(mark, "bucket long, bits binary").toArrow()
    for bucket, bits in zip(pieces["bucket"].to_pylist(), pieces["bits"]):
        marks[bucket] = np.frombuffer(bits.as_buffer(), np.uint8)
    return marks.ravel()


def _pair_rows(hashes: np.ndarray, sizes: np.ndarray, keys: np.ndarray, common: np.ndarray, min_similarity: float) -> pa.RecordBatch:
    line = np.repeat(np.arange(len(sizes)), sizes)
    at = _rare_pairs(hashes, line, sizes, common, min_similarity)
    owner = line[at]
    pair = tx.mix(hashes[at] * np.uint64(_ROLL) + hashes[at + 1]) >> np.uint64(_AROUND_BITS)
    for step in (-2, -1, 2, 3):
        other = np.clip(at + step, 0, len(hashes) - 1)
        pair = pair << np.uint64(6) | np.where(line[other] == owner, hashes[other] >> np.uint64(58), np.uint64(0))
    parity = np.bitwise_xor.reduceat(np.uint32(1) << ((hashes >> np.uint64(20)) % np.uint64(_PARITY_BITS)).astype(np.uint32), np.cumsum(sizes) - sizes)
    facts = parity << np.uint32(10) | np.minimum(sizes, _MAX_SIZE).astype(np.uint32)
    return pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(keys[owner].view(np.int64)), pa.array(facts[owner].view(np.int32))],
                                      ["pair", "key", "facts"])


def word_edits(a: list[str], b: list[str]) -> int:
    """Fewest words to insert, delete or replace to turn a into b.

    A column of the distance table differs from one row to the next by 1 at most, so two integers hold it:
    the bits of `up` mark rows where the distance grows, those of `down` rows where it falls.
    """
    if not a:
        return len(b)
    places: dict[str, int] = {}
    for row, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << row
    rows, last = (1 << len(a)) - 1, len(a) - 1
    up, down, edits = rows, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        more, less = down | (rows & ~(level | up)), up & level
        edits += (more >> last & 1) - (less >> last & 1)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(same | down | more)) & rows, more & (same | down) & rows
    return edits


def edit_similarity(a: list[str], b: list[str], least: float = 0.0) -> float:
    """1 minus the number of word edits that turn a into b, divided by the longer one's words; 0 if below `least`."""
    longest = max(len(a), len(b))
    if not longest:
        return 1.0
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    same = next((k for k, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), min(len(a), len(b)))
    a, b = a[: len(a) - same], b[: len(b) - same]
    most = int(_edits_allowed(longest, least))
    if abs(len(a) - len(b)) > most:
        return 0.0
    if sum((Counter(a) & Counter(b)).values()) < max(len(a), len(b)) - most:
        return 0.0  # too few words in common for so few edits
    edits = word_edits(a, b)
    return 1 - edits / longest if edits <= most else 0.0


def _marks(keys: DataFrame) -> np.ndarray:
    """Bits of which those that the last bits of a key in column `key` number are set; a few bytes for each key."""
    slots = 1 << min(max((SLOTS * keys.count()).bit_length(), _BITMAP_BITS), MAX_SLOT_BITS)
    slot = F.col("key").bitwiseAND(F.lit(slots - 1))
    found = (keys.select(F.shiftright(slot, _BITMAP_BITS).alias("part"), slot.bitwiseAND(F.lit((1 << _BITMAP_BITS) - 1)).alias("bit"))
             .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow())
    marks = np.zeros((slots >> _BITMAP_BITS, (1 << _BITMAP_BITS) // 8), np.uint8)
    for part, bits in zip(found["part"].to_pylist(), found["bits"]):
        marks[part] = np.frombuffer(bits.as_buffer(), np.uint8)
    return marks.ravel()


def _is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys.view(np.uint64) & np.uint64(8 * len(marks) - 1)).astype(np.int64)
    return (marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _pick_lines(marks: np.ndarray, min_words: int) -> callable:
    """Task side: the lines whose keys are marked, as (key, line), each once in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in tx.slices(batches):
            data, bounds = tx.texts(batch.column(0))
            hashes, line, owner, _ = _words_of_lines(data, bounds)
            sizes = np.bincount(line, minlength=len(owner))
            lines = np.flatnonzero(sizes >= min_words)
            if not len(lines):
                continue
            keys = _line_keys(hashes[sizes[line] >= min_words], sizes[lines])
            marked = np.flatnonzero(_is_marked(marks, keys))
            starts, ends, _ = tx.lines(data, bounds)
            found = {}
            for key, at in zip(keys[marked].view(np.int64).tolist(), lines[marked].tolist()):
                if key not in seen:
                    seen.add(key)
                    found[key] = " ".join(data[starts[at] : ends[at]].tobytes().decode().lower().split())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], ["key", "words"])

    return run


def _few_edits(a: pa.Array, b: pa.Array, min_similarity: float) -> np.ndarray:
    """Which texts of `a` and `b` are alike enough if their words are compared from the left up to some place and from the right after it.

    This finds copies with other words and one longer or shorter passage; no text may be empty.
    """
    sides = []
    for column in (a, b):
        data, bounds = tx.texts(column)
        first, last, line = tx.words(data, bounds)
        sides.append((tx.hashes(data, first, last), np.bincount(line, minlength=len(column))))
    (a_words, a_size), (b_words, b_size) = sides
    short = np.minimum(a_size, b_size)
    begins = np.cumsum(short) - short
    place = np.arange(short.sum()) - np.repeat(begins, short)
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    left = a_words[np.repeat(a_end - a_size, short) + place] != b_words[np.repeat(b_end - b_size, short) + place]
    right = a_words[np.repeat(a_end - short, short) + place] != b_words[np.repeat(b_end - short, short) + place]
    change = np.cumsum(left.astype(np.int64) - right)
    before = np.append(0, change)[begins]
    edits = np.abs(a_size - b_size) + np.add.reduceat(right.astype(np.int64), begins) + np.minimum(np.minimum.reduceat(change, begins) - before, 0)
    return edits <= _edits_allowed(np.maximum(a_size, b_size), min_similarity)


def _verified(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b) of the pairs (a, b, a_words, b_words) whose texts are alike enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "a_words"):
            alike = _few_edits(batch.column("a_words"), batch.column("b_words"), min_similarity)
            rest = np.flatnonzero(~alike)
            alike[rest] = [edit_similarity(x.split(" "), y.split(" "), min_similarity) > 0
                           for x, y in zip(*(batch.column(side).take(pa.array(rest)).to_pylist() for side in ("a_words", "b_words")))]
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return pairs.select("a", "b", "a_words", "b_words").mapInArrow(run, "a long, b long")


def _compare(order: np.ndarray, most: int, group: np.ndarray, pair: np.ndarray, key: np.ndarray, facts: np.ndarray, min_similarity: float,
             root: np.ndarray | None = None, same_words: Callable | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(a, b): keys of lines of one group, up to `most` places apart in `order`, that may be alike; with `root`, only of different roots.

    `same_words` is a further test of two lines, as `_words_test` makes it.

    Nothing is lost here: lines that are alike have similar sizes, few words of odd number that the other has not, and
    unless one is short, four words in a row in common.
    """
    size, parity, run_size = facts & _MAX_SIZE, facts.view(np.uint32) >> np.uint32(10), _least_run_size(min_similarity)
    order = order[np.bincount(group[order], minlength=1)[group[order]] > 1]
    left, a, b = np.arange(len(order)), [key[:0]], [key[:0]]
    for gap in range(1, most + 1):
        left = left[left + gap < len(order)]
        left = left[group[order[left]] == group[order[left + gap]]]
        if not len(left):
            break
        x, y = order[left], order[left + gap]
        around = pair[x] ^ pair[y]
        near = np.minimum(size[x], size[y]) < run_size
        for run in _RUNS:
            near |= around & run == 0
        near &= key[x] != key[y]
        if root is not None:
            near &= root[x] != root[y]
        x, y = x[near], y[near]
        edits = _edits_allowed(np.maximum(size[x], size[y]), min_similarity)
        near = (np.abs(size[x] - size[y]) <= edits) & (np.bitwise_count(parity[x] ^ parity[y]) <= 2 * edits)
        x, y = x[near], y[near]
        if same_words is not None and len(x):
            near = same_words(x, y)
            x, y = x[near], y[near]
        a.append(key[x])
        b.append(key[y])
    a, b = np.concatenate(a), np.concatenate(b)
    return np.minimum(a, b), np.maximum(a, b)


def _whole_groups(batches: Iterator[pa.RecordBatch], groups: int, most: int | None = None) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Columns of sorted rows in pieces that end with a group, the group of each row, and whether it was cut, which happens from `most` rows on.

    The first `groups` columns tell groups apart, the last of them without the words around a pair.
    """
    held, more, cut = None, [], None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            more.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if sum(len(columns[0]) for columns in more) < PIECE:
                continue
        held = [np.concatenate(parts) for parts in zip(*([held] if held else []), *more)]
        more = []
        if not held or not len(held[0]):
            continue
        names = np.stack([*held[: groups - 1], held[groups - 1] >> _AROUND_BITS])
        new = np.ones(names.shape[1], bool)
        new[1:] = (names[:, 1:] != names[:, :-1]).any(axis=0)
        starts = np.flatnonzero(new)
        whole = batch is None or most is not None and starts[-1] == 0 and len(new) >= most
        done = len(new) if whole else starts[-1]
        if done:
            yield [h[:done] for h in held], np.cumsum(new[:done]) - 1, (names[:, :done] == cut).all(axis=0) if cut is not None else np.zeros(done, bool)
            cut = names[:, done - 1 : done] if whole else cut
            held = [h[done:] for h in held]


def _by_run(pair: np.ndarray, size: np.ndarray, min_similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, runs): lines with a common word pair, split by each run of four words around it; short lines are not split."""
    for kind, mask in enumerate((0, *_RUNS)):
        rows = np.flatnonzero(size >= _least_run_size(min_similarity) if mask else _near_short(size, min_similarity))
        yield rows, kind << _AROUND_BITS | pair[rows] & mask


def _held(part: np.ndarray, splits: list[np.ndarray]) -> np.ndarray:
    """Whether all rows of a row's part are together in one part of another split as well; there, -1 stands for no part."""
    held = np.zeros(len(part), bool)
    if len(part):
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        for split in splits:
            low, high = (f.reduceat(split[order], starts) for f in (np.minimum, np.maximum))
            held |= ((low == high) & (low >= 0))[part]
    return held


def _first_links(listed: DataFrame, min_similarity: float, thorough: bool) -> DataFrame:
    """(a, b, pair, run, facts): lines (a, b) that may be alike, and without b the lines of groups that were not compared in full."""
    names = ["a", "b", "pair", "run", "facts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group, cut in _whole_groups(batches, 1, None if thorough else MAX_ROWS):
            fresh = np.ones(len(group), bool)  # several tasks may have listed a line
            fresh[1:] = (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])
            pair, key, facts, group, cut = (column[fresh] for column in (*rows, group, cut))
            large = (np.bincount(group)[group] > FEW) | cut if not thorough else np.zeros(len(key), bool)
            links = [_compare(np.flatnonzero(~large), len(key), group, pair, key, facts, min_similarity)]
            at, splits = np.flatnonzero(large), []
            for some, runs in _by_run(pair[at], facts[at] & _MAX_SIZE, min_similarity):
                some = at[some]
                _, part, counts = np.unique(group[some] << 32 | runs, return_inverse=True, return_counts=True)
                within = np.full(len(key), -1)
                within[some] = part
                fresh = ~_held(part, [earlier[some] for earlier in splits]) | cut[some]
                splits.append(within)
                some, runs, part = some[fresh], runs[fresh], part[fresh]
                many = (counts[part] > FEW) | cut[some]
                few = some[~many]
                links.append(_compare(few[np.argsort(within[few], kind="stable")], FEW, within, pair, key, facts, min_similarity))
                some, runs = some[many], runs[many]
                around, parity = pair[some] & ((1 << _AROUND_BITS) - 1), facts[some] >> 10
                for order in (key[some], parity, around, within[some]), (key[some], around, parity, within[some]):
                    links.append(_compare(some[np.lexsort(order)], NEIGHBOURS, within, pair, key, facts, min_similarity))
                yield pa.RecordBatch.from_arrays([pa.array(key[some]), pa.nulls(len(some), pa.int64()), pa.array(pair[some]),
                                                  pa.array(runs.astype(np.int32)), pa.array(facts[some])], names)
            a, b = np.unique(np.stack([np.concatenate(side) for side in zip(*links)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int32()),
                                              pa.nulls(len(a), pa.int32())], names)

    return (listed.repartition(F.shiftright("pair", _AROUND_BITS)).sortWithinPartitions("pair", "key")
            .mapInArrow(run, "a long, b long, pair long, run int, facts int"))


def _other_links(rest: DataFrame, roots: DataFrame, parities: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b): lines that may be alike among the lines `rest` of large groups, but for those that `roots` connects already.

    Every two parts of a group are compared, so no task holds more than a few parts, however large the group is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _, _, pair, key, facts, root, size, words), group, _ in _whole_groups(batches, 4):
            a, b = _compare(np.arange(len(key)), len(key), group, pair, key, facts, min_similarity, root, _words_test(size, words, min_similarity))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    name = F.shiftright("pair", _AROUND_BITS)
    rows = (rest.select("pair", "run", F.col("a").alias("key"), "facts").join(roots.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("root", F.coalesce("root", "key")).withColumn("name", name))
    groups = rows.groupBy("name", "run").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    parts = F.ceil(F.col("n") / PART).cast("long")
    dealt = (rows.join(groups.select("name", "run", "n"), ["name", "run"]).join(parities, "key")
             .withColumn("part", F.pmod(F.xxhash64("key"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select(F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"), "run", "pair", "key", "facts", "root", "size", "words"))
    return (dealt.repartition("lo", "hi", "run", name).sortWithinPartitions("lo", "hi", "run", "pair").mapInArrow(run, "a long, b long").distinct())


def _word_parities(texts: DataFrame) -> DataFrame:
    """(key, size, words): for each line its number of words, and bits, each the parity of how many of its words fall to it.

    The number of bits is a power of 2 and at least four for each word, so that long lines are told apart as well as others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "words", 1 << 16):
            data, bounds = tx.texts(batch.column(1))
            first, last, line = tx.words(data, bounds)
            sizes = np.bincount(line, minlength=batch.num_rows)
            widths = WORD_BITS << np.ceil(np.log2(np.maximum(4 * sizes / WORD_BITS, 1))).astype(np.int64)
            ends = np.cumsum(widths)
            bit = (tx.hashes(data, first, last) & (widths[line] - 1).astype(np.uint64)).astype(np.int64)
            odd = np.packbits((np.bincount((ends - widths)[line] + bit, minlength=ends[-1]) & 1).astype(np.uint8))
            words = [x.tobytes() for x in np.split(odd, ends[:-1] // 8)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(words)], ["key", "size", "words"])

    return texts.select("key", "words").mapInArrow(run, "key long, size long, words binary")


def _words_test(size: np.ndarray, words: np.ndarray, min_similarity: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of two arrays of line numbers: which of these lines have so many words in common that they may be alike.

    Lines of similar size have the same number of bits, or one has twice as many; its halves are then laid over each other.
    """
    width = np.array([len(x) for x in words])
    place, bits = {}, {}
    for least in np.unique(width).tolist():
        rows = [np.flatnonzero(width == least * times) for times in (1, 2)]
        bits[least] = np.concatenate([np.bitwise_xor.reduce(np.frombuffer(b"".join(words[some]), np.uint64).reshape(len(some), times, least // 8), axis=1)
                                      for times, some in enumerate(rows, 1)])
        place[least] = np.zeros(len(words), np.int64)
        place[least][np.concatenate(rows)] = np.arange(len(bits[least]))

    def test(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        edits = _edits_allowed(np.maximum(size[x], size[y]), min_similarity)
        near, least = np.abs(size[x] - size[y]) <= edits, np.minimum(width[x], width[y])
        for some in bits:
            at = np.flatnonzero(near & (least == some))
            one, other = (bits[some][place[some][side[at]]] for side in (x, y))
            near[at] = np.bitwise_count(one ^ other).sum(axis=1) <= 2 * edits[at]
        return near

    return test


def _near(links: DataFrame, parities: DataFrame, min_similarity: float) -> DataFrame:
    """The links (a, b) whose lines have so many words in common that they may be alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, words = (np.concatenate([batch.column(f"{side}_{name}").to_numpy(zero_copy_only=False) for side in "ab"]) for name in ("size", "words"))
            at = np.arange(batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(_words_test(size, words, min_similarity)(at, at + len(at))))

    for side in "ab":
        links = links.join(parities.toDF(side, f"{side}_size", f"{side}_words"), side)
    return links.select("a", "b", "a_size", "b_size", "a_words", "b_words").mapInArrow(run, "a long, b long")


def _alike(links: DataFrame, texts: DataFrame, min_similarity: float, path: str) -> DataFrame:
    """The links (a, b) whose lines are alike enough. Only texts of linked lines are shuffled."""
    spark = links.sparkSession
    links.write.parquet(f"{path}/near")
    links = spark.read.parquet(f"{path}/near")
    marks = _marks(links.select(F.explode(F.array("a", "b")).alias("key")).distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_is_marked(marks, batch.column(0).to_numpy())))

    texts = texts.select("key", "words").mapInArrow(run, "key long, words string").dropDuplicates(["key"])
    pairs = (links.join(texts.select(F.col("key").alias("a"), F.col("words").alias("a_words")), "a")
             .join(texts.select(F.col("key").alias("b"), F.col("words").alias("b_words")), "b"))
    _verified(pairs, min_similarity).write.parquet(f"{path}/alike")
    return spark.read.parquet(f"{path}/alike")


def _line_groups(docs: DataFrame, min_words: int, min_similarity: float, thorough: bool, root: str) -> DataFrame:
    """(node, root): keys of the lines that are connected by likeness with one of a smaller key, and the smallest."""
    spark = docs.sparkSession
    common = common_pairs(docs)
    shared = _shared_pairs(docs, common, min_words, min_similarity, f"{root}/shared")
    listed = _listed_pairs(docs, common, min_words, min_similarity, shared)
    _first_links(listed, min_similarity, thorough).write.parquet(f"{root}/compared")
    compared = spark.read.parquet(f"{root}/compared")
    compared.where("b IS NOT NULL").select("a", "b").distinct().write.parquet(f"{root}/links")
    links, rest = spark.read.parquet(f"{root}/links"), compared.where("b IS NULL")
    keys = links.select(F.explode(F.array("a", "b")).alias("key")).union(rest.select("a")).distinct()
    # Whole documents are only scanned here, never shuffled, however many of them hold such a line.
    docs.select("text").mapInArrow(_pick_lines(_marks(keys), min_words), "key long, words string").write.parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts")
    _word_parities(texts).distinct().write.parquet(f"{root}/parities")
    parities = spark.read.parquet(f"{root}/parities")
    roots = components(_alike(_near(links, parities, min_similarity), texts, min_similarity, f"{root}/first"))
    if rest.isEmpty():
        return roots
    others = _alike(_other_links(rest, roots, parities, min_similarity), texts, min_similarity, f"{root}/others")
    return components(roots.toDF("a", "b").union(others))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY, thorough: bool = False) -> DataFrame:
    """(doc_id, lines): numbers of the lines of each document that repeat a line kept elsewhere or above.

    Lines of fewer than `min_words` words always stay. Equal lines (but for A-Z case and spacing) form one class.
    Two classes are linked if at least `min_similarity` of their words agree in order. Every such link counts, directly
    or over other links. Of every connected group the occurrence with the smallest doc_id, then line, stays. Documents
    without such lines have no row.

    Lines that share a word pair with many others are compared in two steps, so that large groups of near copies are not
    compared pair by pair. With `thorough` there is one step, which suits small corpora.
    """
    if min_words - 2 < int(2 * (1 - min_similarity) * min_words + 1e-9):
        raise ValueError(f"lines of {min_words} words can be {min_similarity} alike without a common word pair")
    spark = docs.sparkSession
    root, out = work_dir(spark, "line_dedup"), work_dir(spark, "repeated_lines")
    with shuffles_released(spark):
        _write_repeats(docs, min_words, min_similarity, thorough, root, out)
    release_work_dir(spark, root)
    return spark.read.parquet(out)


def _write_repeats(docs: DataFrame, min_words: int, min_similarity: float, thorough: bool, root: str, out: str) -> None:
    spark = docs.sparkSession
    _keys_of_lines(docs, min_words).write.parquet(f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("kept"), F.count("*").alias("n")).write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    roots = _line_groups(docs, min_words, min_similarity, thorough, root)
    grouped = classes.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = grouped.groupBy("root").agg(F.min("kept").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.select("key", "root").join(groups, "root").select("key", "kept")
    (lines.select("doc_id", "line", "key").join(repeated, "key").where("NOT (doc_id <=> kept.doc_id AND line = kept.line)")
     .groupBy("doc_id").agg(F.collect_set("line").alias("lines")).write.parquet(out))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY,
                        counted: str = "n_removed") -> DataFrame:
    """`docs` with text (and n_chars, if there) without repeated lines, and in column `counted` the lines taken out.

    Documents keep their rows even if nothing of their text is left; a null text stays null. Rows that
    repeat a doc_id are one document: their lines do not count as repeats of each other.
    """
    spark = docs.sparkSession
    repeats = repeated_lines(docs, min_words, min_similarity).select(F.col("doc_id").alias("__repeats_id"), F.col("lines").alias("__lines"))
    kept = [c for c in docs.columns if c != counted]
    schema = docs.select(*kept).schema.add(counted, "integer")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            removed = batch.column("__lines").to_pylist()
            texts = batch.column("text").to_pylist()
            for row, numbers in enumerate(removed):
                if numbers and texts[row] is not None:
                    out = set(numbers)
                    texts[row] = "\n".join(line for k, line in enumerate(texts[row].split("\n")) if k not in out)
            columns = {name: batch.column(name) for name in kept} | {"text": pa.array(texts, batch.column("text").type)}
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array([len(x or ()) for x in removed], pa.int32())], [*kept, counted])

    joined = docs.select(*kept).join(small_side(repeats), docs["doc_id"].eqNullSafe(repeats["__repeats_id"]), "left").drop("__repeats_id")
    return joined.mapInArrow(run, schema)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the `documents` table with the text that is left after line deduplication."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs)
