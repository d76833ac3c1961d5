"""Removal of word passages that an earlier document already has.

A window is a run of consecutive words of one document.  Every word covered
by a window that also starts in a document with a smaller doc_id is removed.

Count-min sketches come first.  They count anchors: the lowest hash of the
half as long windows in each window.  Equal windows have equal anchors, and
neighbours share theirs, so there are about four times fewer anchors than
windows.  Sketches overestimate counts, so windows whose anchor they hold to be
unique are unique.  The second sketch counts only what the first one lets pass,
which leaves few unique windows among the repeated.
These lie in stretches, which are cut at windows chosen by their hash, so that
copies of a passage fall into equal segments wherever they stand.  A segment
that an earlier document has is a repeat as a whole.  Only the first copy of
each segment is grouped exactly, and of its windows only those that another
segment may have as well; no repeat is lost, and a passage that a million
documents share is grouped once.  Segments are told apart by 128 bits of hash, windows by
96.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.repeat_sketch import RepeatSketch, fitting_bits, sketch_repeats
from shelfwise.plans.incremental import remove_own_folder
from shelfwise.workspace import new_folder

WINDOW_WORDS = 13
#: Sketches grow with the text up to this size.  Far beyond 15 GB of text they fill up and let more and more pass.
SKETCH_BITS = 29
#: Texts are hashed about this many bytes at a time, which bounds memory.
BYTES_AT_ONCE = 2_000_000
BYTES_PER_WORD = 6
WINDOWS_PER_ANCHOR = 4
#: Segments have about this many windows.
SEGMENT_WINDOWS = 16
#: Odd constants that mix word hashes into a window hash.
MIX = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(0xD6E8FEB86659FD93)
SEGMENTS = "segment long, check long, doc_id long, start int, windows int, hashes array<long>, checks array<int>"
WINDOWS = "segment long, check long, first long, at int, hash long, hash_check int"


def _word_codes(texts: list[bytes], salt: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and the number of words per text.

    Words are hashed eight bytes at a time over the joined texts, without a
    Python object per word.
    """
    joined = b" ".join(texts) + b" "
    raw = np.frombuffer(joined, np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.diff(blank.astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    padded = np.frombuffer(joined + b"\0" * 8, np.uint8)
    eights = np.lib.stride_tricks.as_strided(padded[: len(padded) - 7].view(), (len(padded) - 7, 8), (1, 1))
    length = ends - starts
    codes = (length.astype(np.uint64) ^ np.uint64(salt)) * FOLD
    at, left, words = starts.copy(), length.copy(), np.arange(len(starts))
    keep = (np.uint64(1) << (np.arange(8, dtype=np.uint64) * np.uint64(8))) - np.uint64(1)
    while len(words):
        chunk = np.ascontiguousarray(eights[at]).view("<u8").ravel()
        chunk = np.where(left < 8, chunk & keep[np.minimum(left, 7)], chunk)
        mixed = (codes[words] ^ chunk) * MIX
        codes[words] = (mixed ^ (mixed >> np.uint64(32))) * FOLD
        more = left > 8
        at, left, words = at[more] + 8, left[more] - 8, words[more]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return codes, counts


def window_hashes(texts: list[bytes], n: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows of the texts in order, and the number per text."""
    codes, counts = _word_codes(texts, salt)
    total = max(0, len(codes) - n + 1)
    hashes = np.zeros(total, dtype=np.uint64)
    for k in range(n):
        hashes = (hashes ^ codes[k : k + total]) * MIX
        hashes ^= hashes >> np.uint64(29)
    return _inside(hashes, counts, n)


def _inside(values: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The values of runs of ``n`` items that lie within one text, and their number per text of so many items."""
    runs = np.maximum(counts - n + 1, 0)
    firsts = np.cumsum(counts) - counts
    inside = np.repeat(firsts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    return values[inside], runs


def window_anchors(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest hash of the half as long windows in each ``n``-word window, and the number of windows per text.

    Equal windows have equal anchors, and neighbours mostly share theirs.
    """
    half = (n + 1) // 2
    hashes, counts = window_hashes(texts, half)
    within = n - half + 1
    total = max(0, len(hashes) - within + 1)
    lowest = hashes[:total].copy()
    for k in range(1, within):
        np.minimum(lowest, hashes[k : k + total], out=lowest)
    return _inside(lowest, counts, within)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[bytes]]]:
    """doc_ids and texts of a batch, part by part."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
        ids.append(doc_id)
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size > BYTES_AT_ONCE:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _segment_edges(hashes: np.ndarray, windows: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of each segment of possibly repeated windows."""
    at = np.flatnonzero(repeated)
    opens = hashes[at] % np.uint64(SEGMENT_WINDOWS) == 0
    opens |= np.diff(at, prepend=-2) != 1
    opens |= np.isin(at, np.cumsum(windows) - windows)
    first = np.flatnonzero(opens)
    return at[first], np.diff(first, append=len(at))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _remixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes that fall together in a sketch independently of the given ones."""
    return (hashes ^ (hashes >> np.uint64(31))) * FOLD


def _sketch(texts: DataFrame, n: int, bits: int) -> RepeatSketch:
    """A sketch of the remixed anchors that a first sketch over all anchors holds to be repeated."""

    def all_anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, part in _slices(batch):
            anchors, windows = window_anchors(part, n)
            opens = np.diff(anchors, prepend=np.uint64(0)) != 0
            opens[(np.cumsum(windows) - windows)[windows > 0]] = True
            yield anchors[opens]

    first = sketch_repeats(texts, all_anchors, bits)

    def repeated(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for anchors in all_anchors(batch):
            yield _remixed(anchors[first.repeated(anchors)])

    second = sketch_repeats(texts, repeated, bits)
    first.discard()
    return second


def _segments(texts: DataFrame, sketch: RepeatSketch, n: int) -> DataFrame:
    """Segments of possibly repeated windows: two hashes of the content, place and size, and the hashes of all windows.

    A segment that the same task has had before comes without its windows.
    """

    def content(hashes: np.ndarray, within: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (within.astype(np.uint64) * FOLD)) * MIX
        return np.add.reduceat((mixed ^ (mixed >> np.uint64(32))) * FOLD, firsts).view(np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[tuple[int, int]] = set()
        for batch in batches:
            for ids, part in _slices(batch):
                hashes, windows = window_hashes(part, n)
                firsts, sizes = _segment_edges(hashes, windows, sketch.repeated(_remixed(window_anchors(part, n)[0])))
                if not len(firsts):
                    continue
                ends = np.cumsum(sizes)
                within = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
                inside = np.repeat(firsts, sizes) + within
                both = [hashes[inside], window_hashes(part, n, salt=1)[0][inside]]
                keys = [content(h, within, ends - sizes) for h in both]
                of = np.searchsorted(np.cumsum(windows), firsts, side="right")
                starts = firsts - (np.cumsum(windows) - windows)[of]
                columns = [*keys, np.array(ids, dtype=np.int64)[of], starts.astype(np.int32), sizes.astype(np.int32)]
                new = np.array([not (key in known or known.add(key)) for key in zip(*(k.tolist() for k in keys))])
                offsets = pa.array(np.concatenate(([0], np.cumsum(np.where(new, sizes, 0)))).astype(np.int32))
                kept = np.repeat(new, sizes)
                short = (both[1][kept] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                values = [both[0][kept].view(np.int64), short]
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v), mask=pa.array(~new)) for v in values]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *lists], _names(SEGMENTS))

    return texts.mapInArrow(find, SEGMENTS)


def repeated_windows(docs: DataFrame, n: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """doc_id and ``repeats``, where a smaller doc_id has the same windows.

    A repeat has the start and number of windows of a segment, and the offsets
    in it of the repeated windows, or null if all are.  Only documents with a
    repeat are listed.  doc_id is taken to be unique.
    """
    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    # Stored, so that texts are cut once and joins can split what very many documents share.
    # The lists of hashes are large, and removed as soon as nothing reads them any more.
    folder = new_folder(spark, "passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    sketch = _sketch(texts, n, fitting_bits(size // (BYTES_PER_WORD * WINDOWS_PER_ANCHOR), sketch_bits))
    segments = stored(_segments(texts, sketch, n), "segments")
    sketch.discard()
    content = ["segment", "check"]
    hashes = [F.first(c, ignorenulls=True).alias(c) for c in ("hashes", "checks")]
    distinct = stored(segments.groupBy(*content).agg(F.min("doc_id").alias("first"), *hashes), "distinct")
    places = stored(segments.select(*content, "doc_id", "start", "windows"), "places")
    remove_own_folder(spark, f"{folder}/segments")

    def window_lists(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column(0).flatten().to_numpy().view(np.uint64)

    windows = distinct.agg(F.coalesce(F.sum(F.size("hashes")), F.lit(0))).first()[0]
    shared = sketch_repeats(distinct.select("hashes"), window_lists, fitting_bits(windows, sketch_bits))

    def shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, checks = (batch.column(c).flatten() for c in ("hashes", "checks"))
            found = np.flatnonzero(shared.repeated(hashes.to_numpy().view(np.uint64)))
            ends = np.cumsum(batch.column("hashes").value_lengths().to_numpy())
            of = np.searchsorted(ends, found, side="right")
            at = found - np.concatenate(([0], ends))[of]
            rows = [batch.column(c).take(pa.array(of)) for c in ("segment", "check", "first")]
            rows += [pa.array(at.astype(np.int32)), hashes.take(pa.array(found)), checks.take(pa.array(found))]
            yield pa.RecordBatch.from_arrays(rows, _names(WINDOWS))

    single = stored(distinct.mapInArrow(shared_windows, WINDOWS), "windows")
    firsts = stored(distinct.select(*content, "first"), "firsts")
    shared.discard()
    remove_own_folder(spark, f"{folder}/distinct")
    lowest = single.groupBy("hash", "hash_check").agg(F.min("first").alias("lowest"), F.max("first").alias("highest"))
    single = single.join(lowest.where("lowest < highest"), ["hash", "hash_check"]).where("first > lowest")
    partly = single.groupBy(*content, F.col("first").alias("doc_id")).agg(F.collect_list("at").alias("offsets"))

    whole = places.join(firsts, content).where("doc_id > first")
    repeats = whole.select("doc_id", "start", "windows", F.lit(None).cast("array<int>").alias("offsets")).unionByName(
        places.join(partly, [*content, "doc_id"]).select("doc_id", "start", "windows", "offsets")
    )
    return repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "offsets")).alias("repeats"))


def _without(text: bytes, repeats: list[dict], n: int) -> tuple[int, int, bytes]:
    """Number of words, number of removed words, and the kept words joined."""
    words = text.split()
    if not repeats:
        return len(words), 0, b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int32)
    for r in repeats:
        if r["offsets"] is None:
            edges[r["start"]] += 1
            edges[r["start"] + r["windows"] - 1 + n] -= 1
        else:
            at = r["start"] + np.array(r["offsets"])
            edges[at] += 1
            np.subtract.at(edges, at + n, 1)
    covered = np.cumsum(edges[:-1]) > 0
    kept = [word for word, gone in zip(words, covered.tolist()) if not gone]
    return len(words), int(covered.sum()), b" ".join(kept)


def drop_repeated_passages(docs: DataFrame, n: int = WINDOW_WORDS, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """doc_id, n_words, n_removed and the text of the kept words joined by one space.

    One row per document; an empty table gives none.  A null text has no
    words.  Texts shorter than a window are kept whole, apart from their white
    space.
    """
    marked = docs.select("doc_id", "text").join(repeated_windows(docs, n, sketch_bits), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            rows = [
                (doc_id, *_without(text.as_py() or b"", repeats.as_py(), n))
                for doc_id, text, repeats in zip(batch.column("doc_id").to_pylist(), texts, batch.column("repeats"))
            ]
            columns = list(zip(*rows)) or [[], [], [], []]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            arrays[3] = arrays[3].cast(pa.string())
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "text"])

    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
