"""Whole texts as byte arrays inside Arrow tasks: words, lines and 64-bit hashes without Python loops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to n; kept for the next call."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text each; one longer text makes a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = texts(batch.column(batch.schema.get_field_index(column)))
        cuts = np.flatnonzero(np.diff(bounds[1:] // size)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n+1 bounds between them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of its text. A word never spans two texts."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~separators[data]
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    filled = np.diff(bounds) > 0
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, ASCII letters lower-cased."""
    powers, inverses = power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts])


def majority_bits(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each run of values that begins at `first`: the bits set in more than half of the run."""
    if not len(first):
        return np.zeros(0, np.uint64)
    sizes = np.diff(np.append(first, len(values)))
    # Eight one-byte counters fit in a 64-bit sum, so runs are summed in pieces of at most 255 values.
    pieces = -(-sizes // 255)
    opening = np.cumsum(pieces) - pieces
    starts = np.repeat(first, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(opening, pieces))
    lanes = np.uint64(0x0101010101010101)
    counts = np.stack([np.add.reduceat((values >> np.uint64(k)) & lanes, starts).view(np.uint8).reshape(-1, 8) for k in range(8)], axis=2)
    votes = np.add.reduceat(counts.reshape(-1, 64), opening, axis=0, dtype=np.int64)
    return np.packbits(votes * 2 > sizes[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line (empty ones too), and the number of its text; empty texts have one line."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((bounds[1:], breaks)), kind="stable")
    per_text = np.diff(np.searchsorted(breaks, bounds)) + 1
    return starts, ends, np.repeat(np.arange(len(bounds) - 1), per_text)


def class_counts(data: np.ndarray, classes: list[np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of each class (a mask over all 256 values) every span holds; one column per class."""
    out = np.empty((len(starts), len(classes)))
    total = np.zeros(len(data) + 1, np.int64)
    for k, members in enumerate(classes):
        np.cumsum(members[data], out=total[1:])
        out[:, k] = total[ends] - total[starts]
    return out


def byte_class(members: str) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[[ord(c) for c in members]] = True
    return mask
