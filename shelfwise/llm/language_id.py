"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, and a
linear softmax over that average gives the language.  The model is trained by
stochastic gradient descent in numpy on a bounded sample of labelled texts.
Part of the sample is held back to calibrate the scores with a temperature and
to find the score below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
NGRAMS = (3, 4)
DIMENSIONS = 16
#: The model is trained on at most this many texts of each language.
TEXTS_PER_LANGUAGE = 400
EPOCHS = 12
BATCH = 32
RATE = 2.0
#: Accepted predictions should be right at least this often.
WANTED_PRECISION = 0.99
BYTES_AT_ONCE = 4_000_000


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed n-grams occurs in a lower-cased text."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.float32)
    for at in range(0, len(raw), BYTES_AT_ONCE):
        part = raw[at : at + BYTES_AT_ONCE + max(NGRAMS) - 1].astype(np.uint32)
        for n in NGRAMS:
            size = min(BYTES_AT_ONCE, len(part) - n + 1)
            if size > 0:
                grams = sum(part[k : k + size] << np.uint32(8 * k) for k in range(n))
                hashed = (grams ^ np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
                counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    min_score: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        counts = subword_counts(text)
        chances = _softmax((counts @ self.weights / counts.sum() + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(counts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit a model to sparse n-gram counts (buckets, shares) and their languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    target = np.array([languages.index(x) for x in labels])
    random = np.random.default_rng(seed)
    held = np.arange(len(labels)) % 5 == 4
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS), dtype=np.float32)
        for k, row in enumerate(rows):
            x[k, counts[row][0]] = counts[row][1]
        return x

    rows = np.flatnonzero(~held)
    for epoch in range(EPOCHS):
        for batch in np.array_split(random.permutation(rows), max(1, len(rows) // BATCH)):
            x = dense(batch)
            hidden = x @ embeddings
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error *= RATE * (1 - epoch / EPOCHS) / len(batch)
            # Averages over thousands of n-grams are small, so embeddings take larger steps.
            embeddings -= 50 * (x.T @ (error @ output.T))
            output -= hidden.T @ error * 5
            bias -= error.sum(axis=0) * 0.1
    weights = embeddings @ output

    rows = np.flatnonzero(held) if held.any() else rows
    scores = np.concatenate([dense(part) @ weights + bias for part in np.array_split(rows, len(rows) // 256 + 1)])
    own = np.arange(len(rows)), target[rows]
    losses = {t: -np.log(_softmax(scores / t)[own] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    temperature = float(min(losses, key=losses.get))
    chances = _softmax(scores / temperature)
    order = np.argsort(-chances.max(axis=1), kind="stable")
    right = (chances.argmax(axis=1) == target[rows])[order]
    precise = np.flatnonzero(np.cumsum(right) >= WANTED_PRECISION * np.arange(1, len(right) + 1))
    min_score = float(chances.max(axis=1)[order][precise[-1]]) if len(precise) else 1.0
    return LanguageModel(languages, weights, bias, temperature, min_score)


def train_on(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on a sample of ``labelled`` (doc_id, text, lang), the same at every run.

    The n-grams are counted in Spark; at most ``per_language`` histograms of
    bounded length per language come to the driver.
    """

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                counts = subword_counts(text)
                found = np.flatnonzero(counts)
                rows.append({"lang": lang, "at": found, "share": counts[found] / counts.sum()})
            schema = pa.schema([("lang", pa.string()), ("at", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))])
            yield pa.RecordBatch.from_pylist(rows, schema)

    usable = labelled.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        usable.select("doc_id", "lang", F.row_number().over(order).alias("place")).where(F.col("place") <= per_language)
    )
    sample = usable.join(F.broadcast(chosen.select("doc_id", "place")), "doc_id")
    found = sample.select("lang", "text").mapInArrow(histograms, "lang string, at array<int>, share array<float>").toArrow()
    rows = sorted(
        ((row["lang"], np.array(row["at"]), np.array(row["share"], dtype=np.float32)) for row in found.to_pylist()),
        key=lambda r: (r[1].sum(), r[0]),
    )
    return train([(at, share) for _, at, share in rows], [lang for lang, _, _ in rows])


def in_fold(doc_id: str | Column, folds: int = 5) -> Column:
    """Whether a document is held out: one in ``folds``, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and accepted, one row per input row.

    A null text or one without a letter is ``und`` with score 0; digits,
    fractions and number forms are no letters.  Texts are counted whole,
    however long, and only the text counts.  An empty table gives no rows.  ``accepted`` is false where the calibrated score is too low to rely on.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        names, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    found = docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")
    return found.withColumn("accepted", (F.col("score") >= model.min_score) & (F.col("lang_pred") != UNKNOWN))
