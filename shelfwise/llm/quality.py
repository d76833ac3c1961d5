"""Quality rules for documents by distribution divergence.

Ordinary prose of a language has a stable mix of character classes and of
function words.  Menus, shouting, symbol noise and word lists do not.  Each
text's two histograms are compared with those of every language in the corpus
by Jensen-Shannon distance; a text that is far from all of them is rejected.
Short texts have unreliable histograms, so a histogram only counts from a
minimum length on.  Simple rules on length and repetition come first.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANK = r"\x20\x09-\x0D"
MARKS = r".,;:!?'\"()\-"
MIN_WORDS = 10
#: Most words, in percent, that may lie in repeated five-word windows.
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

#: A function word has letters only, and at most this many.
FUNCTION_WORD_LETTERS = 5
FUNCTION_WORDS_PER_LANGUAGE = 20
#: Histograms of shorter texts are not judged.
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_FUNCTION_WORDS = 50
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.325


@dataclass(frozen=True)
class LanguageReferences:
    """Histograms of each language: a few numbers per language tag."""

    function_words: list[str]
    classes: list[list[float]]
    words: list[list[float]]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count(text: Column, characters: str) -> Column:
    """Characters of a text that are in the class ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def text_words(text: Column) -> Column:
    """Words separated by ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANK}]+"), "")


def class_counts(text: Column, solid: Column, rest: Column) -> Column:
    """Counts of other letters, capitals, digits, blanks, punctuation and symbols.

    ``solid`` is the text without blanks and ``rest`` that without letters, so
    few passes read the whole text.
    """
    counts = F.struct(
        _count(solid, r"\p{Lu}").alias("capitals"), _count(rest, r"\p{Nd}").alias("digits"), _count(rest, MARKS).alias("marks")
    )
    return _let(
        counts,
        lambda n: F.array(
            F.length(solid) - F.length(rest) - n["capitals"],
            n["capitals"],
            n["digits"],
            F.length(text) - F.length(solid),
            n["marks"],
            F.length(rest) - n["digits"] - n["marks"],
        ),
    )


def _with_parts(docs: DataFrame) -> DataFrame:
    """The documents with a struct ``quality`` of the text, its words, and the text without blanks and without letters."""
    text = F.coalesce("text", F.lit(""))
    parts = docs.withColumn("quality", F.struct(text.alias("text"), text_words(F.col("text")).alias("words")))
    for name, part in (
        ("solid", F.array_join("quality.words", "")),
        ("rest", F.regexp_replace("quality.solid", r"\p{L}+", "")),
    ):
        parts = parts.withColumn("quality", F.col("quality").withField(name, part))
    return parts


def repeated_window_words(words: Column, n: int = WINDOW_WORDS) -> Column:
    """Words covered by ``n``-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash.
    """

    def covered(ordered: Column) -> Column:
        neighbours = F.zip_with(
            ordered,
            F.slice(ordered, F.lit(2), F.size(ordered)),
            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])),
        )
        starts = F.array_sort(F.array_distinct(F.flatten(F.filter(neighbours, lambda x: x.isNotNull()))))
        return _let(
            starts,
            lambda s: F.aggregate(
                F.zip_with(s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.least(F.coalesce(b - a, F.lit(n)), F.lit(n))),
                F.lit(0),
                lambda total, more: total + more,
            ),
        )

    def of_hashes(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(ordered, covered))

    def of_words(w: Column) -> Column:
        """``w`` holds a hash per word."""
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - (n - 1)), lambda i: F.xxhash64(F.slice(w, i, F.lit(n))))
        return F.when(F.size(w) <= n, F.lit(0)).otherwise(_let(windows, of_hashes))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def language_references(docs: DataFrame) -> LanguageReferences:
    """The histograms of every language tag, over all documents that have one.

    What comes to the driver is a row per language and function word, however
    large the corpus is.
    """
    tagged = docs.where("lang is not null and text is not null").select("lang", "text")
    function_word = rf"^\p{{L}}{{1,{FUNCTION_WORD_LETTERS}}}$"
    counts = (
        tagged.select("lang", F.explode(text_words(F.lower("text"))).alias("word"))
        .groupBy("lang", F.when(F.col("word").rlike(function_word), F.col("word")).alias("word"))
        .agg(F.count("*").alias("n"))
        .persist()
    )
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "word")
    frequent = counts.where("word is not null").withColumn("rank", F.row_number().over(order))
    words = sorted({r.word for r in frequent.where(F.col("rank") <= FUNCTION_WORDS_PER_LANGUAGE).collect()})
    kept = F.when(F.col("word").isin(words), F.col("word"))
    found = counts.groupBy("lang", kept.alias("word")).agg(F.sum("n").alias("n")).collect()
    counts.unpersist()
    by_word = {(r.lang, r.word): r.n for r in found}
    classes = (
        _with_parts(tagged)
        .select("lang", F.posexplode(class_counts(*[F.col(f"quality.{c}") for c in ("text", "solid", "rest")])).alias("at", "n"))
        .groupBy("lang", "at")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    by_class = {(r.lang, r["at"]): r.n for r in classes}
    languages = sorted({r.lang for r in classes})
    return LanguageReferences(
        words,
        [_shares([by_class[language, k] for k in range(6)]) for language in languages],
        [_shares([by_word.get((language, w), 0) for w in [*words, None]]) for language in languages],
    )


def _shares(counts: list[int]) -> list[float]:
    total = sum(counts) or 1
    return [n / total for n in counts]


def _nearest(entries: Column, languages: int) -> Column:
    """Jensen-Shannon distance, 0 to 1, to the nearest language; null without languages.

    Each entry of a histogram has ``p``, its share in the text, and ``q``, its
    share in each language.  Entries that the text lacks add half of their
    ``q``; so they may be left out, and the sum starts from the half of all.
    """

    def part(p: Column, q: Column) -> Column:
        added = p * F.log2(2 * p / (p + q)) + q * F.log2(2 * q / (p + q)) - q
        return F.when(p <= 0, F.lit(0.0)).when(q > 0, added).otherwise(p)

    def distance(language: Column) -> Column:
        return F.aggregate(entries, F.lit(1.0), lambda total, e: total + part(e["p"], e["q"][language]))

    if not languages:
        return F.lit(None).cast("double")
    divergences = F.transform(F.array(*[F.lit(k) for k in range(languages)]), distance)
    return F.sqrt(F.greatest(F.array_min(divergences) / 2, F.lit(0.0)))


def _by_language(shares: list[list[float]]) -> list[Column]:
    """For each entry of the histograms, its share in every language."""
    return [F.array(*[F.lit(float(x)) for x in of_entry]) for of_entry in zip(*shares)]


def class_distance(counts: Column, shares: list[list[float]]) -> Column:
    """Distance of a text's character classes to the nearest language."""
    if not shares:
        return F.lit(None).cast("double")

    def entries(n: Column) -> Column:
        total = F.greatest(F.aggregate(n, F.lit(0), lambda a, x: a + x), F.lit(1))
        return _let(total, lambda t: F.zip_with(n, F.array(*_by_language(shares)), lambda x, q: F.struct((x / t).alias("p"), q.alias("q"))))

    return _let(_let(counts, entries), lambda e: _nearest(e, len(shares)))


def word_distance(words: Column, function_words: list[str], shares: list[list[float]]) -> Column:
    """Distance of a text's function words, and the share of all others, to the nearest language."""
    if not shares:
        return F.lit(None).cast("double")
    *of_words, of_others = _by_language(shares)

    def entry(n: Column, q: Column) -> Column:
        return F.struct((n / F.greatest(F.size(words), F.lit(1))).alias("p"), q.alias("q"))

    def entries(known: Column) -> Column:
        others = F.array(entry(F.size(words) - F.size(known), of_others))
        if not function_words:
            return others
        shares_of = F.create_map(*[c for word, q in zip(function_words, of_words) for c in (F.lit(word), q)])
        found = F.transform(
            F.array_distinct(known),
            lambda w: entry(F.size(known) - F.size(F.array_remove(known, w)), F.element_at(shares_of, w)),
        )
        return F.concat(found, others)

    known = F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: w.isin(function_words))
    return _let(_let(known, entries), lambda e: _nearest(e, len(shares)))


def judge_documents(docs: DataFrame, references: LanguageReferences | None = None) -> DataFrame:
    """The documents with a struct column ``quality``: counts, distances and the verdict.

    Its fields are n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words, the distances to the nearest language (null for texts too
    short to judge), base_failed and kept.  ``references`` default to those of
    ``docs`` itself.  A null or empty text has no words and fails.  Without
    any tagged document only the base rules apply.  A column named
    ``quality`` is replaced.
    """
    references = references or language_references(docs)

    def measures(parts: Column) -> Column:
        text, words, solid, rest = (parts[c] for c in ("text", "words", "solid", "rest"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(solid).cast("long").alias("word_chars"),
            _count(rest, "#*$%&|<>").cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.when(
                F.length(text) >= MIN_CHARS_FOR_CLASSES, class_distance(class_counts(text, solid, rest), references.classes)
            ).alias("class_distance"),
            F.when(
                F.size(words) >= MIN_WORDS_FOR_FUNCTION_WORDS,
                word_distance(words, references.function_words, references.words),
            ).alias("word_distance"),
        )

    def judged(q: Column) -> Column:
        failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
        far = (F.coalesce(q["class_distance"], F.lit(0.0)) > MAX_CLASS_DISTANCE) | (
            F.coalesce(q["word_distance"], F.lit(0.0)) > MAX_WORD_DISTANCE
        )
        return q.withField("base_failed", failed).withField("kept", ~failed & ~far)

    # Bound once, so that a filter on the verdict does not split and measure the text again for each rule.
    return _with_parts(docs).withColumn("quality", _let(_let(F.col("quality"), measures), judged))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = judge_documents(docs.select(row, "text", "lang"))
    return judged.where("quality.kept").select("row.*")
