"""Removal of byte strings that occur more than once, with suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else in the corpus is removed, first occurrence included.

The corpus is cut so that equal strings meet: each window of ``length`` bytes
belongs to the anchor at its smallest hashed k-gram, which depends on nothing
but the window's bytes.  Anchors whose hash occurs once cannot have repeats
and are dropped with the help of a sketch.  The stretches of text around the
others are segments.  Equal segments are counted by a digest of their bytes
and are repeats as a whole, however many there are.  One of each is compared
with the others of its anchor by a two-stage suffix array: only suffixes
smaller than their successors are sorted directly, the rest follow by scanning
the buckets of first bytes.  Neighbours in that order with a common prefix of
``length`` bytes are repeats.  An anchor with too much different text for one
sort is compared by window hashes instead, spread over all tasks: a second
sketch drops its unique windows, the others are cut into pieces at windows
chosen by their hash, and equal pieces are again counted as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.repeat_sketch import RepeatSketch, sketch_repeats
from shelfwise.workspace import new_folder

LENGTH = 400
SKETCH_BITS = 24
#: Long texts are anchored in parts of this many bytes; positions within one take POSITION_BITS.
POSITION_BITS = 22
#: Text sorted at once; an anchor with more different text is compared by window hashes.
BYTES_PER_SORT = 400_000
BASE = 0x9E3779B97F4A7C15
#: No UTF-8 text has this byte, so no match crosses it.
SEPARATOR = b"\xff"
#: A task sends a segment's text again after this many others.
SEGMENTS_REMEMBERED = 200_000
SEGMENTS_AT_ONCE = 1000
SEGMENTS = "anchor long, digest binary, doc_id long, start long, windows int, segment binary"
#: Pieces of segments have about this many windows.
PIECE_WINDOWS = 64
RUNS = "doc_id long, start long, stop long"

_powers = np.ones((2, 1), dtype=np.uint64)


def _rolling(raw: np.ndarray, k: int) -> np.ndarray:
    """64-bit hashes of all k-byte strings, from prefix sums of a polynomial."""
    global _powers
    if _powers.shape[1] < len(raw) + 1:
        bases = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], dtype=np.uint64)
        steps = np.repeat(bases, 2 * len(raw) + 1, axis=1)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + 1) * _powers[0, : len(raw)], dtype=np.uint64)))
    hashes = (sums[k:] - sums[:-k]) * _powers[1, : len(raw) - k + 1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:count], upto[width - 1 : width - 1 + count])


def anchored_windows(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run that shares an anchor."""
    k, part = max(1, length // 6), 1 << POSITION_BITS
    found = []
    for at in range(0, len(text) - length + 1, part - length):
        raw = np.frombuffer(text, np.uint8)[at : at + part - 1]
        if len(raw) < length:
            break
        hashes = _rolling(raw, k)
        keys = (hashes >> np.uint64(POSITION_BITS)) << np.uint64(POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
        lowest = _sliding_min(keys, length - k + 1)[: part - length]
        starts = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
        anchors = hashes[(lowest[starts] & np.uint64(part - 1)).astype(np.int64)]
        found.append((anchors, starts + at, np.diff(starts, append=len(lowest))))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.uint64),) * 3


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes, by two-stage sorting."""
    raw = np.frombuffer(text, np.uint8).astype(np.int16)
    size = len(raw)
    turn = np.append(np.sign(np.diff(raw)), -1)
    deciding = np.where(turn != 0, np.arange(size), size)
    rises = turn[np.minimum.accumulate(deciding[::-1])[::-1]] > 0

    direct = np.array(sorted(np.flatnonzero(rises).tolist(), key=lambda i: text[i : i + depth]), dtype=np.int64)
    falling = np.flatnonzero(~rises)
    # Those that fall to a smaller byte start each bucket; equal bytes before them follow in the same order.
    lower = falling[np.append(raw, -1)[falling + 1] < raw[falling]]
    by_byte = np.argsort(raw[lower], kind="stable")
    lower, edges = lower[by_byte], np.searchsorted(raw[lower][by_byte], np.arange(257))
    direct_edges = np.searchsorted(raw[direct], np.arange(257))
    rank = np.full(size + 1, -1, dtype=np.int64)
    order, placed = [], 0
    for byte in np.unique(raw):
        level = lower[edges[byte] : edges[byte + 1]]
        level = level[np.argsort(rank[level + 1], kind="stable")]
        bucket = []
        while len(level):
            bucket.append(level)
            level = level[level > 0] - 1
            level = level[raw[level] == byte]
        bucket.append(direct[direct_edges[byte] : direct_edges[byte + 1]])
        joined = np.concatenate(bucket)
        rank[joined] = placed + np.arange(len(joined))
        placed += len(joined)
        order.append(joined)
    return np.concatenate(order)


def common_prefixes(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix, up to ``depth``, of each start and the next one."""
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), depth)
    found = [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(starts) - 1, 2000):
        a, b = starts[at : at + 2000], starts[at + 1 : at + 2001]
        differ = windows[a[: len(b)]] != windows[b]
        found.append(np.where(differ.any(axis=1), differ.argmax(axis=1), depth))
    return np.concatenate(found)


def _repeated_by_sorting(segments: list[bytes], windows: np.ndarray, length: int) -> np.ndarray:
    """Whether each window of the segments, in order, occurs twice or more among them."""
    text = SEPARATOR.join(segments)
    firsts = np.cumsum([0, *(len(s) + 1 for s in segments[:-1])])
    number = np.full(len(text) + 1, -1, dtype=np.int64)
    starts = np.repeat(firsts - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    number[starts] = np.arange(len(starts))
    order = suffix_array(text, length)
    order = order[number[order] >= 0]
    equal = common_prefixes(text, order, length) >= length
    repeated = np.zeros(len(starts), dtype=bool)
    repeated[number[order[:-1][equal]]] = True
    repeated[number[order[1:][equal]]] = True
    return repeated


def _runs(doc_ids: list[int], starts: list[int], windows: np.ndarray, repeated: np.ndarray, length: int) -> pa.RecordBatch:
    """Covered byte ranges of each segment's repeated windows."""
    ends = np.cumsum(windows)
    edge = repeated[1:] != repeated[:-1]
    cuts = np.union1d(np.flatnonzero(edge) + 1, np.concatenate(([0], ends[:-1])))
    first = cuts[repeated[cuts]] if len(repeated) else cuts[:0]
    last = np.append(cuts, len(repeated))[np.searchsorted(cuts, first, side="right")]
    of = np.searchsorted(ends, first, side="right")
    base = np.array(starts, dtype=np.int64)[of] - (ends - windows)[of]
    columns = [np.array(doc_ids, dtype=np.int64)[of], base + first, base + last - 1 + length]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "stop"])


def _segments(texts: DataFrame, sketch: RepeatSketch, length: int) -> DataFrame:
    """The segment around every anchor whose hash may be repeated; equal ones of a task come with their text once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                text, rows = value.as_py() or b"", []
                anchors, starts, windows = anchored_windows(text, length)
                chosen = np.flatnonzero(sketch.repeated(anchors)) if len(anchors) else []
                for k in chosen:
                    segment = text[starts[k] : starts[k] + windows[k] + length - 1]
                    digest = hashlib.blake2b(segment, digest_size=16).digest()
                    new = digest not in sent
                    if new:
                        if len(sent) >= SEGMENTS_REMEMBERED:
                            sent.clear()
                        sent.add(digest)
                    rows.append((anchors[k].astype(np.int64), digest, doc_id, starts[k], windows[k], segment if new else None))
                if rows:
                    types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                    arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays(arrays, ["anchor", "digest", "doc_id", "start", "windows", "segment"])

    return texts.mapInArrow(cut, SEGMENTS)


def distinct_segments(segments: DataFrame) -> DataFrame:
    """One row per different segment: its text, the number of copies and the place of the first."""
    distinct = segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "start", "windows")).alias("place"),
        F.first("segment", ignorenulls=True).alias("segment"),
    )
    return distinct.select("anchor", "digest", "copies", "place.*", "segment")


def _copied(segments: DataFrame, distinct: DataFrame, length: int) -> DataFrame:
    """Ranges of the segments that have copies.  Both sides are stored, so that the join can split a common one."""
    copied = segments.select("digest", "doc_id", "start", "windows").join(distinct.where("copies > 1").select("digest"), "digest")
    return copied.select("doc_id", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("stop"))


def _repeated_by_anchor(distinct: DataFrame, length: int) -> DataFrame:
    """Ranges that a segment shares with a different one of the same anchor, by sorting."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        group: list[tuple] = []
        size = 0

        def solve() -> pa.RecordBatch:
            windows = np.array([r[2] for r in waiting], dtype=np.int64)
            repeated = _repeated_by_sorting([r[3] for r in waiting], windows, length)
            return _runs([r[0] for r in waiting], [r[1] for r in waiting], windows, repeated, length)

        anchor = None
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != anchor:
                    if len(group) > 1:
                        waiting += group
                        size += sum(len(r[3]) for r in group)
                    if size > BYTES_PER_SORT:
                        yield solve()
                        waiting, size = [], 0
                    anchor, group = key, []
                group.append(row)
        if len(group) > 1:
            waiting += group
        if waiting:
            yield solve()

    rows = distinct.select("anchor", "doc_id", "start", "windows", "segment")
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(find, RUNS)


def _pieces(distinct: DataFrame, length: int, sketch_bits: int) -> DataFrame:
    """Runs of possibly repeated windows in the segments, shaped like segments but with window hashes for text."""

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for first in range(0, batch.num_rows, SEGMENTS_AT_ONCE):
            texts = batch.column(0).slice(first, SEGMENTS_AT_ONCE).to_pylist()
            yield np.concatenate([_rolling(np.frombuffer(t, np.uint8), length) for t in texts])

    sketch = sketch_repeats(distinct.select("segment"), hashes_of, sketch_bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, doc_id, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = _rolling(np.frombuffer(text, np.uint8), length)
                at = np.flatnonzero(sketch.repeated(hashes))
                opens = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (hashes[at] % np.uint64(PIECE_WINDOWS) == 0))
                for first, windows in zip(at[opens].tolist(), np.diff(opens, append=len(at)).tolist()):
                    piece = hashes[first : first + windows].tobytes()
                    rows.append((anchor, hashlib.blake2b(piece, digest_size=16).digest(), doc_id, start + first, windows, piece))
            if rows:
                types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "digest", "doc_id", "start", "windows", "segment"])

    return distinct.select("anchor", "doc_id", "start", "segment").mapInArrow(cut, SEGMENTS)


def _windows(distinct: DataFrame) -> DataFrame:
    """The hash and place of every window of the pieces."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = np.frombuffer(piece, np.int64)
                columns = [hashes, np.full(len(hashes), doc_id), start + np.arange(len(hashes))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "doc_id", "start"])

    return distinct.select("doc_id", "start", "segment").mapInArrow(split, "hash long, doc_id long, start long")


def repeated_ranges(docs: DataFrame, length: int = LENGTH, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """doc_id, start and stop of byte ranges covered by repeated strings; ranges may overlap."""

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        held, size = [], 0
        for value in batch.column(0).cast(pa.binary()):
            held.append(anchored_windows(value.as_py() or b"", length)[0].astype(np.uint64))
            size += len(held[-1])
            if size > 1_000_000:
                yield np.concatenate(held)
                held, size = [], 0
        if held:
            yield np.concatenate(held)

    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "strings")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketch = sketch_repeats(docs.select("text"), hashes_of, sketch_bits)
    segments = stored(_segments(docs.select("doc_id", "text"), sketch, length), "segments")
    distinct = stored(distinct_segments(segments), "distinct")
    text_size = F.sum(F.col("windows") + (length - 1))
    crowded = distinct.groupBy("anchor").agg(text_size.alias("size"), F.count("*").alias("segments"))
    crowded = stored(crowded.where((F.col("size") > BYTES_PER_SORT) & (F.col("segments") > 1)).select("anchor"), "crowded")

    by_anchor = _repeated_by_anchor(distinct.join(crowded, "anchor", "left_anti"), length)
    pieces = stored(_pieces(distinct.join(crowded, "anchor", "left_semi"), length, sketch_bits), "pieces")
    distinct_pieces = stored(distinct_segments(pieces), "distinct-pieces")
    windows = _windows(distinct_pieces)
    common = stored(windows.groupBy("hash").count().where("count > 1").select("hash"), "windows")
    by_window = windows.join(common, "hash").select("doc_id", "start", (F.col("start") + length).alias("stop"))
    found = [_copied(segments, distinct, length), by_anchor, _copied(pieces, distinct_pieces, length), by_window]
    return reduce(DataFrame.unionByName, found)


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes, one row per document.

    A null text counts as empty.  Texts shorter than ``length`` stay whole.
    doc_id is taken to be unique.  What is left may be invalid UTF-8, since a
    repeat can start or end inside a character.
    """
    ranges = repeated_ranges(docs, length, sketch_bits)
    by_doc = ranges.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("ranges"))
    marked = docs.select("doc_id", "text").join(by_doc, "doc_id", "left").select("doc_id", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value, ranges in zip(
                batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()
            ):
                text, kept, at, spans = value.as_py() or b"", [], 0, 0
                for r in ranges or ():
                    if r["start"] > at or not spans:
                        kept.append(text[at : r["start"]])
                        spans += 1
                    at = max(at, r["stop"])
                left = b"".join([*kept, text[at:]])
                rows.append((doc_id, len(text), len(text) - len(left), spans, left))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
