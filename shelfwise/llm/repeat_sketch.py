"""Count-min sketches that tell which hashes may occur more than once.

Each partition sketches its own hashes, the sketches are merged, and the
merged sketch names every hash whose estimated count is two or more.
Estimates are never too low, so no repeated hash is missed; a unique hash is
named now and then, which only costs the exact pass that follows some work.

Counters stop at two, since more is never asked.  A sketch is cut into blocks,
each merged by its own task.  The merged sketch has ``2 ** bits`` bits per row
whatever the size of the corpus, which bounds what is sent to the workers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

BLOCK_BITS = 20
ROWS = 2
#: Odd multipliers that spread a hash over the cells of each row.
SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MERGED = pa.schema([("row", pa.int32()), ("block", pa.int32()), ("twice", pa.binary())])
BLOCKS = "row int, block int, once binary, twice binary, n_once int, n_twice int"
PARTS = pa.schema(
    [*zip(("row", "block", "once", "twice", "n_once", "n_twice"), (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.int32()))]
)


def _pack(bits: np.ndarray) -> bytes:
    """A mostly empty bit array as the gaps between its set bits, which compress well."""
    gaps = np.diff(np.flatnonzero(np.unpackbits(bits, bitorder="little")), prepend=-1).astype("<u4")
    # The bytes of each place stand together; all but the first are nearly always 0.
    return pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) if len(gaps) else b""


def _unpack(packed: bytes, set_bits: int, size: int) -> np.ndarray:
    """The ``size`` bytes that :func:`_pack` was given, of which so many bits are set."""
    bits = np.zeros(8 * size, dtype=bool)
    if set_bits:
        places = np.frombuffer(pa.decompress(packed, 4 * set_bits, "zstd"), np.uint8).reshape(4, -1)
        bits[np.cumsum(np.ascontiguousarray(places.T).view("<u4").ravel(), dtype=np.int64) - 1] = True
    return np.packbits(bits, bitorder="little")


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (hashes * np.uint64(SPREAD[row])) >> np.uint64(64 - bits)


class _Counters:
    """Two bits per cell: seen at least once, seen at least twice."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once = np.zeros((ROWS, 1 << (bits - 3)), dtype=np.uint8)
        self.twice = np.zeros_like(self.once)

    def add(self, hashes: np.ndarray) -> None:
        for row in range(ROWS):
            cells = np.sort(_cells(hashes, row, self.bits))
            again = cells[1:][cells[1:] == cells[:-1]]
            cells = cells[np.concatenate(([True], cells[1:] != cells[:-1]))] if len(cells) else cells
            byte, bit = cells >> np.uint64(3), np.left_shift(1, cells & np.uint64(7), dtype=np.uint8, casting="unsafe")
            known = self.once[row][byte] & bit > 0
            np.bitwise_or.at(self.twice[row], byte[known], bit[known])
            np.bitwise_or.at(self.once[row], byte, bit)
            np.bitwise_or.at(
                self.twice[row], again >> np.uint64(3), np.left_shift(1, again & np.uint64(7), dtype=np.uint8, casting="unsafe")
            )

    def blocks(self) -> Iterator[pa.RecordBatch]:
        size = 1 << (BLOCK_BITS - 3)
        for row in range(ROWS):
            for at in range(0, self.once.shape[1], size):
                once = self.once[row, at : at + size]
                if once.any():
                    twice = self.twice[row, at : at + size]
                    counts = [int(np.bitwise_count(c).sum(dtype=np.int64)) for c in (once, twice)]
                    packed = {"row": row, "block": at // size, "once": _pack(once), "twice": _pack(twice)}
                    yield pa.RecordBatch.from_pylist([packed | {"n_once": counts[0], "n_twice": counts[1]}], PARTS)


def _merge(parts: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Merge the blocks of one partition, each of ``size`` bytes when unpacked."""
    merged: dict[tuple[int, int], list[np.ndarray]] = {}
    for part in parts:
        for row in part.to_pylist():
            once, twice = (_unpack(row[c], row[f"n_{c}"], size) for c in ("once", "twice"))
            if (key := (row["row"], row["block"])) in merged:
                seen = merged[key]
                seen[1] |= twice | (seen[0] & once)
                seen[0] |= once
            else:
                merged[key] = [once.copy(), twice.copy()]
    for (row, block), (_, twice) in merged.items():
        if twice.any():
            yield pa.RecordBatch.from_pylist([{"row": row, "block": block, "twice": twice.tobytes()}], MERGED)


class RepeatSketch:
    """The merged sketch, usable inside tasks."""

    def __init__(self, bits: int, cells: Broadcast):
        self.bits, self.cells = bits, cells

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes may occur twice or more in the corpus."""
        found = np.ones(len(hashes), dtype=bool)
        for row in range(ROWS):
            cells = _cells(hashes, row, self.bits)
            found &= (self.cells.value[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return found

    def discard(self) -> None:
        """Free the memory and disk of the driver and all workers, once what needs the sketch is stored."""
        self.cells.destroy()


def fitting_bits(hashes: int, most: int) -> int:
    """Bits for about four cells per hash, but at most ``most``."""
    return max(10, min(most, (4 * hashes).bit_length()))


def sketch_repeats(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> RepeatSketch:
    """Sketch the unsigned 64-bit hashes that ``hashes_of`` yields for each batch of ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = _Counters(bits)
        for batch in batches:
            for hashes in hashes_of(batch):
                counters.add(hashes)
        yield from counters.blocks()

    size, cells_bytes = 1 << (BLOCK_BITS - 3), 1 << (bits - 3)
    merged = (
        rows.mapInArrow(count, BLOCKS)
        .repartition("row", "block")
        .mapInArrow(lambda parts: _merge(parts, min(size, cells_bytes)), "row int, block int, twice binary")
    )
    cells = np.zeros((ROWS, cells_bytes), dtype=np.uint8)
    for block in merged.toLocalIterator():
        part = np.frombuffer(block.twice, np.uint8)
        cells[block.row, block.block * size : block.block * size + len(part)] = part
    return RepeatSketch(bits, rows.sparkSession.sparkContext.broadcast(cells))
