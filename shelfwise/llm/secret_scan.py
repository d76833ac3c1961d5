"""Secret scanning by known formats and by token efficiency.

Three patterns find assigned credentials, access keys and long hex strings.
A fourth test finds secrets of no known format: a byte-pair vocabulary writes
ordinary words in few tokens, but a random string in nearly one token for
every one or two characters.  Long strings with few characters per token are
therefore reported, unless they are digests or identifiers made of ordinary words.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Kinds in the order in which spans with one start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Hex digests of 128 to 512 bits, and UUIDs.
DIGEST = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    re.ASCII | re.IGNORECASE,
)
#: Numbers, and words in one case, capitalised or joined in camel case, with separators between them.
IDENTIFIER = re.compile(r"(?:[+/_=-]*(?:[0-9]+|[A-Z]+|[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*)(?![A-Za-z0-9]))+[+/_=-]*")
#: The words of an identifier that are long enough to tell ordinary from random ones.
WORD = re.compile(r"[A-Z]{3,}|[A-Z]?[a-z]{2,}(?<=[A-Za-z]{3})")
MAX_CHARS_PER_TOKEN = 2.0

#: How the vocabulary's texts are cut before they are merged into tokens.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A byte-pair encoding from a file of base64 tokens and ranks, read once per worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _is_identifier(text: str, vocabulary: tiktoken.Encoding, max_chars_per_token: float) -> bool:
    """Whether a text has the form of an identifier and its words are ordinary ones, or it has none."""
    if not IDENTIFIER.fullmatch(text):
        return False
    words = WORD.findall(text)
    return sum(map(len, words)) >= max_chars_per_token * sum(len(vocabulary.encode_ordinary(w)) for w in words)


def find_secrets(text: str, vocabulary: tiktoken.Encoding, max_chars_per_token: float) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in code points, by start and then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in LONG_STRING.finditer(text):
        if DIGEST.fullmatch(m[0]) or _is_identifier(m[0], vocabulary, max_chars_per_token):
            continue
        if len(m[0]) < max_chars_per_token * len(vocabulary.encode_ordinary(m[0])):
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: str | Column, vocabulary_path: str, max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> Column:
    """The secrets of a text as an array of kind, start and end; none for a null text.

    ``vocabulary_path`` must be readable on every executor.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(vocabulary_path)
        found = (find_secrets(t, vocabulary, max_chars_per_token) if t else [] for t in texts.to_pylist())
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], SPANS_ARROW)

    return scan(text)


def scan_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id and the spans of all secrets in its whole text, one row per input row."""
    return docs.select("doc_id", secret_spans("text", vocabulary_path).alias("spans"))


def _without(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, vocabulary_path: str, mark: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; overlapping secrets get one.

    Every row and column stays.  A text without secrets, a null one included, is unchanged.
    """

    @F.arrow_udf(StringType())
    def redact(texts: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(vocabulary_path)
        return pa.array(
            [t and _without(t, find_secrets(t, vocabulary, MAX_CHARS_PER_TOKEN), mark) for t in texts.to_pylist()],
            pa.string(),
        )

    return docs.withColumn("text", redact("text"))
