"""SentencePiece encoding and decoding with a table of distinct words.

SentencePiece writes a space as the marker ``▁``.  No piece of a model
trained on split words holds a marker after another character, so a merge
never crosses from one marked word into the next.  Each part of an Arrow batch
therefore splits its texts into marked words, segments every distinct word once with
the library, and puts the ids back by position.  No shuffle is needed.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")
#: A table of distinct words covers about this much text, which bounds memory.
BYTES_AT_ONCE = 2_000_000


@lru_cache(maxsize=4)
def load_model(path: str) -> SentencePieceProcessor:
    """The model of this file, read once per worker.

    Raises ValueError if a piece crosses a marker, since words could then not
    be segmented apart.
    """
    model = SentencePieceProcessor(model_file=path)
    if any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(model.vocab_size())):
        raise ValueError(f"{path} has pieces that cross a word boundary")
    return model


def _marked_words(text: str) -> list[str]:
    """The marked words of a text with repeated or outer spaces, each without its first marker."""
    return [word[1:] for word in MARKED_WORD.findall(MARKER + text.replace(" ", MARKER))] if text else []


def encode_texts(model: SentencePieceProcessor, texts: pa.Array) -> pa.Array:
    """The ids of each text as a list array.

    The library puts a marker before every text, so a word is segmented
    without its first one.  Most texts have single spaces between words and
    are split in Arrow.
    """
    texts = pc.fill_null(texts, "")
    uneven = pc.match_substring_regex(texts, f"^$|^ |  | $|{MARKER}").to_numpy(zero_copy_only=False)
    even = pc.split_pattern(texts.filter(pa.array(~uneven)), " ")
    rest = pa.array(map(_marked_words, texts.filter(pa.array(uneven)).to_pylist()), even.type)
    words = pa.concat_arrays([even, rest])
    place = np.argsort(np.argsort(uneven, kind="stable"), kind="stable")

    coded = words.flatten().dictionary_encode()
    ids = [found or [model.piece_to_id(MARKER)] for found in model.encode(coded.dictionary.to_numpy(False).tolist(), num_threads=1)]
    size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
    flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(size.sum()))
    at = coded.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(size[at])))
    first = np.cumsum(size) - size
    joined = flat[np.repeat(first[at] - ends[:-1], size[at]) + np.arange(ends[-1])]
    last = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
    offsets = np.concatenate(([0], ends[last])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(joined)).take(pa.array(place))


def encode_in_parts(model: SentencePieceProcessor, texts: pa.Array) -> pa.Array:
    """The ids of each text, with a table of distinct words for every ``BYTES_AT_ONCE`` of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    cuts = np.searchsorted(ends, np.arange(BYTES_AT_ONCE, ends[-1] + 1, BYTES_AT_ONCE)) + 1 if len(ends) else []
    edges = sorted({0, *map(int, cuts), len(texts)})
    parts = [encode_texts(model, texts[a:b]) for a, b in zip(edges, edges[1:])]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def piece_ids(text: str | Column, model_path: str) -> Column:
    """Ids of a text as an array; an empty or null text has none.

    ``model_path`` must be readable on every executor.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return encode_in_parts(load_model(model_path), texts)

    return encode(text)


def pieces_text(ids: str | Column, model_path: str) -> Column:
    """The text that an array of ids stands for, null for a null array."""

    @F.arrow_udf(StringType())
    def decode(arrays: pa.Array) -> pa.Array:
        model = load_model(model_path)
        ids = arrays.flatten().to_numpy()
        sizes = pc.list_value_length(arrays).to_pylist()
        ends = accumulate(size or 0 for size in sizes)
        texts = (n and model.decode(ids[end - n : end].tolist()) for n, end in zip(sizes, ends))
        return pa.array(["" if text == 0 else text for text in texts], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and the ids of its whole text, one row per input row.

    A null text counts as empty.  Repeated rows stay repeated.
    """
    return docs.select("doc_id", piece_ids("text", model_path).alias("ids"))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text its ids stand for."""
    return encoded.select("doc_id", "ids", pieces_text("ids", model_path).alias("decoded"))
