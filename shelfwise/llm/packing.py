"""Packing of token sequences of fixed length with few gaps.

Documents are cut only if they are longer than a sequence.  At most two pieces
above a third of a sequence fit into one, so these are matched first: the
longest with the longest partner that fits.  All smaller pieces, longest
first, then go where the smallest gap that holds them is.

Pieces of one length are alike, so the plan is made for lengths and counts.
Its size depends on the length of a sequence alone, however many pieces there
are: a run of equal sequences is split at most a few times for each length,
and halves its gap at least whenever it takes pieces.  Each piece then finds
its place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from shelfwise.llm.secret_scan import load_vocabulary
from shelfwise.workspace import new_folder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: A table of distinct words covers about this much text, which bounds memory.
BYTES_AT_ONCE = 8_000_000
#: Pieces of one length are numbered in groups of about this many.
PIECES_PER_GROUP = 200_000
#: The vocabulary never joins a visible character to a space behind it, so texts may be cut there.
WORD_START = re.compile(r"(?<=\S)(?= )")
WIDE_SPACE = r"[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}] "


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of each text, all but the first without the space before them, and the texts' order in that list."""
    wide = pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)
    words = pc.split_pattern(texts.filter(pa.array(~wide)), " ")
    rest = [WORD_START.split(text) for text in texts.filter(pa.array(wide)).to_pylist()]
    rest = pa.array([[first, *(word[1:] for word in others)] for first, *others in rest], words.type)
    return pa.concat_arrays([words, rest]), np.argsort(wide, kind="stable")


def document_ids(texts: pa.Array, vocabulary: Encoding, end: int = END_OF_DOCUMENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts joined, each with the end id behind it, their number per text, and the texts' order."""
    words, order = _split_words(pc.fill_null(texts, ""))
    sizes = pc.list_value_length(words).to_numpy()
    lasts = np.cumsum(sizes)
    coded = words.flatten().dictionary_encode()
    at = coded.indices.to_numpy().copy()
    firsts = words.flatten().take(pa.array(lasts - sizes)).dictionary_encode()
    at[lasts - sizes] = len(coded.dictionary) + firsts.indices.to_numpy()
    distinct = [" " + word for word in coded.dictionary.to_pylist()] + firsts.dictionary.to_pylist()
    found = [*map(vocabulary.encode_ordinary, distinct), [end]]
    at = np.insert(at, lasts, len(distinct))
    length = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    flat = np.fromiter(chain.from_iterable(found), dtype="<u4", count=int(length.sum()))
    ends = np.cumsum(length[at])
    source = np.repeat((np.cumsum(length) - length)[at] - ends + length[at], length[at]) + np.arange(ends[-1] if len(ends) else 0)
    of_text = np.diff(ends[lasts + np.arange(len(lasts))], prepend=0)
    return flat[source], of_text, order


def encode_pieces(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every text: doc_id, piece from 0, start, length and ids.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    Of a text that is too long for one sequence, only the first piece may be
    shorter than a sequence.  A null text counts as empty and has the end id
    alone.  ``ranks_path`` holds the byte-pair vocabulary as base64 tokens and
    ranks, and must be readable on every executor.  Names of special tokens in
    a text are plain text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(ranks_path)
        for batch in batches:
            bytes_before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(bytes_before // BYTES_AT_ONCE)) + 1):
                if len(part):
                    ids, length, order = document_ids(batch.column(1)[part[0] : part[-1] + 1], vocabulary)
                    yield pieces_of(batch.column(0)[part[0] : part[-1] + 1].take(pa.array(order)), ids, length)

    def pieces_of(doc_ids: pa.Array, ids: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
        pieces = -(-length // capacity)
        document = np.repeat(np.arange(len(length)), pieces)
        piece = np.arange(len(document)) - (np.cumsum(pieces) - pieces)[document]
        first = (length - (pieces - 1) * capacity)[document]
        start = np.where(piece > 0, first + (piece - 1) * capacity, 0)
        size = np.where(piece > 0, capacity, first)
        offsets = pa.py_buffer(np.concatenate(([0], 4 * np.cumsum(size))).astype(np.int32))
        packed = pa.Array.from_buffers(pa.binary(), len(size), [None, offsets, pa.py_buffer(ids)])
        columns = [doc_ids.take(pa.array(document)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), packed]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    Each row says that the pieces of a length, from a number on, lie in
    sequences from another number on, so many in each and at this offset.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    left, numbered, sequences = dict(counts), defaultdict(int), 0
    #: Gap -> runs of sequences with it: the first one and how many.
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(length: int, each: int, first: int, run: int, gap: int) -> int:
        """Put ``each`` pieces into every sequence of a run; returns the gap that remains."""
        rows.append((length, numbered[length], first, each, capacity - gap))
        numbered[length] += each * run
        left[length] -= each * run
        return gap - each * length

    large = sorted((length for length in counts if 3 * length > capacity), reverse=True)
    for k, length in enumerate(large):
        for partner in large[k:]:
            each = 2 if partner == length else 1
            run = left[length] // 2 if partner == length else min(left[length], left[partner])
            if run and length + partner <= capacity:
                gap = put(length, each, sequences, run, capacity)
                gap = gap if each == 2 else put(partner, 1, sequences, run, gap)
                gaps[gap].append((sequences, run))
                sequences += run
        if run := left[length]:
            gaps[put(length, 1, sequences, run, capacity)].append((sequences, run))
            sequences += run

    for length in sorted(counts.keys() - set(large), reverse=True):
        for gap in range(length, capacity):
            while left[length] and gaps[gap]:
                first, run = gaps[gap].pop()
                each = min(gap // length, left[length])
                taken = min(run, left[length] // each)
                if taken < run:
                    gaps[gap].append((first + taken, run - taken))
                gaps[put(length, each, first, taken, gap)].append((first, taken))
        while left[length]:
            each = min(capacity // length, left[length])
            run = left[length] // each
            gaps[put(length, each, sequences, run, capacity)].append((sequences, run))
            sequences += run
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each.

    ``pieces`` has doc_id, piece and length, from 1 to ``capacity``; all other
    columns are kept.  Every sequence is filled from offset 0 without gaps
    between its pieces.  Repeated rows are pieces of their own.
    """
    spark, folder = pieces.sparkSession, new_folder(pieces.sparkSession, "pieces")
    pieces.drop("sequence_id", "offset").write.parquet(folder)
    stored = spark.read.parquet(folder)
    counts = {row.length: row["count"] for row in stored.groupBy("length").count().collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))

    # A length that very many pieces have is numbered by several tasks.
    many = {length: -(-n // PIECES_PER_GROUP) for length, n in counts.items() if n > PIECES_PER_GROUP}
    groups = F.element_at(F.create_map(*[F.lit(x) for pair in many.items() for x in pair]), F.col("length")) if many else F.lit(1)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.coalesce(groups, F.lit(1)))
    grouped = stored.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("length").orderBy("_group")) - F.col("_size")
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    numbered = grouped.withColumn("_number", number).join(
        sizes.select("length", "_group", before.alias("_before")), ["length", "_group"]
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, since, sequence, each, offset = plan.value.T
        for batch in batches:
            own, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            row = np.searchsorted((length << 48) + since, (own.astype(np.int64) << 48) + number, side="right") - 1
            after = number - since[row]
            kept = [*batch.columns[:-1], pa.array(sequence[row] + after // each[row]), pa.array(offset[row] + after % each[row] * own)]
            yield pa.RecordBatch.from_arrays(kept, [*batch.schema.names[:-1], "sequence_id", "offset"])

    wanted = numbered.select(*stored.columns, (F.col("_number") + F.col("_before")).cast("long").alias("_number"))
    return wanted.mapInArrow(place, stored.schema.add("sequence_id", "long").add("offset", "long"))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id, its ids, and the doc_id and length of each piece in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))
    return grouped.select("sequence_id", ids.alias("ids"), F.transform("parts", lambda p: F.struct(p["doc_id"], p["length"])).alias("pieces"))
