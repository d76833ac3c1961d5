"""Mixing sources to target weights by entropy balancing.

Every source gets a target in words.  Documents then get rates, the expected
number of copies between 0 and ``max_copies``, that stay as close as possible
in entropy to one copy each while every source's words add up to its target.
The solution tilts each document's odds exponentially in its size, with one
multiplier per source, found by Newton's method on the convex dual.  Rates are
rounded to whole copies so that the totals stay near the targets.

Sums over documents only ever need the number of documents per source and
size, so the iterations run on that histogram and never reread the corpus.
A source that holds most documents is thus reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.workspace import ensure_checkpoint_dir

WEIGHTS = (3.0, 1.0, 2.0)
MAX_ROUNDS = 60
#: Newton stops once every source's expected words are this close to its target; rounding meets the rest.
TOLERANCE = 1e-3
#: Steps per pass when the rounding threshold of a source is narrowed down.
STEPS = 1000


def word_count(text: str | Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    blanks = F.translate(text, "\t\n\x0b\f\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(blanks, " "), "")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """source, source_size and target, one row per source.

    Sources in code-point order, null last, take the weights in turn.  They
    share ``total_share`` of all words by weight; a target stops at
    ``max_copies`` times its source's words and the excess is shared again by
    weight among the others.  ``sizes`` has source and size; sources are few
    compared with documents, and only their sums are ordered here.
    """
    if not 0 <= total_share <= max_copies:
        raise ValueError("total_share must lie between 0 and max_copies")
    every = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(every) - 1) % len(weights) + 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * float(max_copies))
    )
    # Sources reach their caps in the order of cap per weight; the others share what these leave.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = total_share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    share = left / F.sum("weight").over(onward)
    # The share grows as sources reach their caps and shrinks if others are counted as capped too.
    level = F.max("share").over(whole)
    return (
        sources.withColumn("share", share)
        .withColumn("target", F.least("cap", F.col("weight") * level))
        .select("source", "source_size", "weight", "target")
    )


def _rate(size: Column, tilt: Column, max_copies: int) -> Column:
    """Copies expected of a document: 1 at tilt 0, towards max_copies as it grows."""
    odds = F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), tilt * size)))
    return F.lit(float(max_copies)) / (1 + (max_copies - 1) * odds)


def balance(histogram: DataFrame, targets: DataFrame, max_copies: int = 2) -> DataFrame:
    """``targets`` with the multiplier ``tilt`` of each source, by Newton's method.

    ``histogram`` has source, size and docs, the number of documents of that
    size.  Spark sums the expected words and their slope over the histogram;
    the driver holds one multiplier per source and moves it.  The expected
    words rise with the tilt, so each source also keeps the interval that
    holds its solution, and a step that leaves it is replaced by the middle.
    A source at its cap needs no tilt: all its documents are taken
    ``max_copies`` times.
    """
    spark = histogram.sparkSession
    source = targets.schema["source"].dataType.simpleString()
    rows = targets.collect()
    full = {r.source: r.target >= r.source_size * max_copies * (1 - 1e-12) for r in rows}
    goal = {r.source: r.target for r in rows if not full[r.source]}
    tilt = dict.fromkeys(full, 0.0)
    low, high = dict.fromkeys(goal, float("-inf")), dict.fromkeys(goal, float("inf"))
    rate = _rate(F.col("size"), F.col("tilt"), max_copies)
    moving = set(goal)
    for _ in range(MAX_ROUNDS if goal else 0):
        now = spark.createDataFrame([(s, tilt[s]) for s in moving], f"source {source}, tilt double").alias("s")
        sums = (
            histogram.alias("h")
            .join(now, F.expr("h.source <=> s.source"))
            .groupBy("h.source")
            .agg(
                F.sum(rate * F.col("size") * F.col("docs")).alias("words"),
                F.sum(rate * (1 - rate / max_copies) * F.col("size") * F.col("size") * F.col("docs")).alias("slope"),
            )
        )
        moving = set()
        for r in sums.collect():
            s, gap = r.source, r.words - goal[r.source]
            if abs(gap) <= TOLERANCE * goal[s]:
                continue
            moving.add(s)
            low[s], high[s] = (tilt[s], high[s]) if gap < 0 else (low[s], tilt[s])
            step = -gap / max(r.slope, 1e-300)
            # A side without a bound yet is left at most twice as far from 0 as before.
            reach = 2 * abs(tilt[s]) + abs(step if not tilt[s] else 0)
            floor, ceiling = max(low[s], tilt[s] - reach), min(high[s], tilt[s] + reach)
            inside = floor <= tilt[s] + step <= ceiling
            bounded = high[s] - low[s] < float("inf")
            tilt[s] = tilt[s] + step if inside else (low[s] + high[s]) / 2 if bounded else ceiling if gap < 0 else floor
        if not moving:
            break
    found = spark.createDataFrame([(s, tilt[s], full[s]) for s in full], f"of {source}, tilt double, full boolean")
    return targets.join(F.broadcast(found), F.expr("source <=> of")).drop("of")


def _narrow(flips: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the rank up to which documents change a copy, so that the words changed meet ``wanted``.

    ``flips`` has source, rank (0 to 1) and size.  Two passes of STEPS each
    find the rank to one part in STEPS squared.
    """
    found = wanted.withColumn("rank_from", F.lit(0.0)).withColumn("words", F.lit(0.0))
    for depth in (1, 2):
        width = float(STEPS) ** -depth
        step = F.floor((F.col("rank") - F.col("rank_from")) / width)
        steps = (
            flips.alias("f")
            .join(F.broadcast(found).alias("w"), F.expr("f.source <=> w.source"))
            .where(step.between(0, STEPS - 1))
            .groupBy("f.source", step.alias("step"))
            .agg(F.sum("size").alias("size"))
        )
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("step"))
        passed = steps.withColumn("upto", upto).alias("p")
        taken = (
            passed.join(found.alias("w"), F.expr("p.source <=> w.source"))
            .where(F.col("w.words") + F.col("upto") <= F.col("wanted"))
            .groupBy("p.source")
            .agg(F.max("step").alias("last"), F.max("upto").alias("more"))
        )
        found = (
            found.alias("w")
            .join(taken.alias("t"), F.expr("w.source <=> t.source"), "left")
            .select(
                "w.source",
                "wanted",
                (F.col("rank_from") + F.coalesce(F.col("last") + 1, F.lit(0)) * width).alias("rank_from"),
                (F.col("words") + F.coalesce("more", F.lit(0))).alias("words"),
            )
            .checkpoint()
        )
    return found.select("source", F.col("rank_from").alias("upto_rank"))


def mix_copies(docs: DataFrame, max_copies: int = 2, total_share: float = 1.5) -> DataFrame:
    """doc_id, size, source, source_size, target and copies, one row per input row.

    A document's share of a copy is rounded by a hash of its doc_id, so reruns
    agree.  What this leaves of a source's target is then met by changing the
    copies of further documents, small ones first.  A null text has size 0
    and stays once.  A null source is a source of its own.  Tables with one row
    for each source are broadcast; the driver has held as many rows before.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    histogram = sized.groupBy("source", "size").agg(F.count("*").alias("docs")).where("size > 0").checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"))
    targets = source_targets(totals, total_share=total_share, max_copies=max_copies).checkpoint()
    tilts = balance(histogram, targets, max_copies)

    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    rate = F.when(F.col("full"), F.lit(float(max_copies))).otherwise(_rate(F.col("size"), F.col("tilt"), max_copies))
    rounded = (
        sized.alias("d")
        .join(F.broadcast(tilts).alias("t"), F.expr("d.source <=> t.source"))
        .select("doc_id", "size", "d.source", "source_size", "target", rate.alias("rate"), chance.alias("chance"))
        .withColumn("copies", F.when(F.col("size") > 0, F.floor(F.col("rate") + F.col("chance"))).otherwise(F.lit(1)))
        .withColumn("copies", F.least("copies", F.lit(max_copies)))
        .checkpoint()
    )
    missing = rounded.groupBy("source", "target").agg(
        (F.col("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")
    )
    # One copy more or less; large documents come last, so the final one matters little.
    step = F.signum("missing")
    room = F.when(step > 0, F.col("copies") < max_copies).otherwise(F.col("copies") > 0)
    rank = 1 - 1 / (1 + F.col("size") * (0.5 + F.col("chance")) / 100)
    movable = (
        rounded.alias("r")
        .join(F.broadcast(missing).alias("m"), F.expr("r.source <=> m.source"))
        .where(room & (F.col("size") > 0) & (step != 0))
        .select("r.source", "size", rank.alias("rank"))
    )
    upto = _narrow(movable, missing.select("source", F.abs("missing").alias("wanted")))
    limits = missing.alias("m").join(upto.alias("u"), F.expr("m.source <=> u.source")).select(
        F.col("m.source").alias("of"), "missing", "upto_rank"
    )
    change = F.when(room & (F.col("size") > 0) & (rank < F.col("upto_rank")), step).otherwise(F.lit(0.0))
    return rounded.join(F.broadcast(limits), F.expr("source <=> of")).select(
        "doc_id", "size", "source", "source_size", "target", (F.col("copies") + change).cast("int").alias("copies")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents repeated as often as the mix takes them, all columns kept.

    doc_id must be unique; it links each document to its number of copies.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    taken = docs.select("doc_id", row).join(mix_copies(docs).select("doc_id", "copies"), "doc_id")
    return taken.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
