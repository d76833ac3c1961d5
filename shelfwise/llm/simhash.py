"""SimHash near-duplicate detection with pigeonring filtering.

Every document gets a 64-bit fingerprint of its word shingles.  Two documents
are linked if their fingerprints differ in at most ``max_bits`` bits, and each
document reports the smallest doc_id it reaches over such links.

Pairs are searched among distinct fingerprints only.  The 64 bits form a ring
of segments.  If two fingerprints differ in at most ``max_bits`` bits, some
segment starts a chain in which every prefix of ``n`` segments differs in at
most ``n * max_bits / segments`` bits.  The leading segments of the chain must
then be equal, which gives an equi-join key, and the longer prefixes discard
most partners before the full comparison.

A key shared by more than ``max_bucket`` fingerprints would pair them
quadratically.  Those fingerprints are linked through midpoints instead: two
differ in at most ``2 r`` bits exactly if some value is within ``r`` bits of
both, so grouping by that value finds the same links at linear cost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfwise.llm.components import connected_components
from shelfwise.workspace import ensure_checkpoint_dir

HASH_SEED = 42
#: Shingles are counted in blocks of this many, which bounds memory.
SHINGLES_AT_ONCE = 100_000


def text_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text.

    A-Z are lower-cased, words are separated by ASCII white space.  A bit is
    set if it is set in over half the shingles' hashes.  A text with fewer
    words than a shingle has one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed long; a null text counts as empty."""

    @F.arrow_udf(LongType())
    def of_texts(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return of_texts(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _chains(max_bits: int, segments: int) -> list[list[tuple[int, int]]]:
    """For each starting segment: the bits of every chain prefix, as a mask,
    and how many of them may differ."""
    edges = [64 * k // segments for k in range(segments + 1)]
    masks = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(segments)]
    chains = []
    for start in range(segments):
        prefix, chain = 0, []
        for n in range(1, segments + 1):
            prefix |= masks[(start + n - 1) % segments]
            chain.append((prefix, n * max_bits // segments))
        chains.append(chain)
    return chains


def _pairs_in_buckets(keyed: DataFrame, chains: list, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a key; each pair is compared once per key."""
    left = keyed.select("chain", "key", F.col("id").alias("a"), F.col("print").alias("print_a"))
    right = keyed.select("chain", "key", F.col("id").alias("b"), F.col("print").alias("print_b"))
    differing = F.col("print_a").bitwiseXOR(F.col("print_b"))
    close = F.bit_count(differing) <= max_bits
    for n in range(len(chains[0]) - 1):
        budget = chains[0][n][1]
        if budget and budget < max_bits:
            mask = F.element_at(F.array(*[F.lit(_signed(c[n][0])) for c in chains]), F.col("chain") + 1)
            close = (F.bit_count(differing.bitwiseAND(mask)) <= budget) & close
    return left.join(right, ["chain", "key"]).where((F.col("a") < F.col("b")) & close).select("a", "b")


def _links_by_midpoint(prints: DataFrame, max_bits: int) -> DataFrame:
    """The same links for fingerprints of crowded keys, each to the smallest id at a midpoint."""
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    near = prints.select(
        "id", F.explode(F.array(*[F.lit(_signed(f)) for f in flips])).alias("flip"), "print"
    ).select("id", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"))
    smallest = near.groupBy("middle").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return near.join(smallest, "middle").where("a < id").select("a", F.col("id").alias("b")).distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = 2, segments: int = 5, max_bucket: int = 64) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` has a unique ``id`` and its ``print``.  Crowded keys yield
    links to one common neighbour instead of every pair, which leaves the
    connected groups the same.
    """
    if max_bits < 2 or max_bits % 2 or segments <= max_bits:
        raise ValueError("max_bits must be even and at least 2, and segments must exceed it")
    chains = _chains(max_bits, segments)
    equal = [max(mask for mask, budget in chain if not budget) for chain in chains]
    keyed = prints.select(
        "id",
        "print",
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(_signed(m))) for m in equal])).alias("chain", "key"),
    )
    shared = keyed.groupBy("chain", "key").agg(F.count("*").alias("members")).where("members > 1")
    keyed = keyed.join(shared, ["chain", "key"])
    crowded = keyed.where(F.col("members") > max_bucket).select("id", "print").distinct()
    pairs = _pairs_in_buckets(keyed.where(F.col("members") <= max_bucket), chains, max_bits)
    return pairs.unionByName(_links_by_midpoint(crowded, max_bits)).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, its fingerprint (16 hex digits) and component_id, one row per input row.

    component_id is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included.  Texts without
    words, null ones included, have fingerprint 0 and link like any other.  An
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    printed = docs.select("doc_id", fingerprint("text", shingle_words).alias("print")).checkpoint()
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, max_bits))
    owners = distinct.join(groups, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id")
    )
    return printed.join(owners, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents whose doc_id is the smallest of their group, all columns kept."""
    groups = simhash_groups(docs, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")
