"""The cheapest repair of conversations with damaged turns.

A sound conversation has an optional system turn and then user and assistant
turns in pairs.  Each turn can be kept (K), given the role user or assistant
(R) or deleted (D), and empty turns can be inserted (I) anywhere.  Blank turns
and repeats of an earlier turn must go; a turn that breaks off costs extra
unless it goes.

Each conversation becomes a string with one symbol per turn, for its role and
fault.  Such strings repeat a great deal, so pairs of symbols that occur often
are replaced by new symbols, round by round, in a grammar that all
conversations share.  Every symbol has one transfer matrix: the cheapest edits
that lead from each state of a conversation to each other one, with the edits
kept as a rope over the ropes of its two parts.  The matrices are computed
once, bottom-up, and a conversation is then a short product of them.

A null role or text counts as one space.  Rows with equal turns are taken in
the order of their role and text.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise.workspace import new_folder

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
#: States: nothing yet, after a system, a user and an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
#: More rules make products shorter and change no result.
ROUNDS = 6
PAIRS_PER_ROUND = 16
FIRST_RULE = 0xE000
TURNS_PER_BLOCK = 4096
ROWS_AT_ONCE = 20_000

#: Edits are a string, or a pair of edits.
Rope = str | tuple
#: The cost and edits of the cheapest way between two states.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(edits: Rope) -> Iterator[str]:
    """The letters of a rope from left to right."""
    parts = [edits]
    while parts:
        part = parts.pop()
        if isinstance(part, str):
            yield from part
        else:
            parts += (part[1], part[0])


def _offer(matrix: Matrix, way: tuple[int, int], cost: int, edits: Rope) -> None:
    """Keep the cheaper of two ways; of equal ones, the one whose letters come first.

    Ways over the same turns that cost the same are never the start of one
    another, since each further letter would be a paid insertion.  So the
    choice stays right whatever follows.
    """
    best = matrix.get(way)
    if best and best[0] == cost:
        pairs = zip_longest(letters(edits), letters(best[1]), fillvalue="")
        better = next((a < b for a, b in pairs if a != b), False)
    else:
        better = not best or cost < best[0]
    if better:
        matrix[way] = (cost, edits)


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest ways that lead through ``first`` and then ``second``."""
    found: Matrix = {}
    for (start, middle), (cost, edits) in first.items():
        for (begin, end), (more, later) in second.items():
            if begin == middle:
                _offer(found, (start, end), cost + more, (edits, later) if edits and later else edits or later)
    return found


def _insertions() -> Matrix:
    """Any number of insertions; more than three only return to a state at a price."""
    stay: Matrix = {(state, state): (0, "") for state in range(4)}
    step = dict(stay)
    for (state, role), after in NEXT.items():
        if role in NAMES:
            _offer(step, (state, after), INSERT, "I")
    return product(product(step, step), step)


INSERTIONS = _insertions()


def turn_matrix(symbol: str) -> Matrix:
    """The ways over one turn, insertions before it included.

    The symbol is the role's initial, a capital if the turn breaks off, or
    ``-`` if it must be deleted.
    """
    ways: Matrix = {(state, state): (DELETE, "D") for state in range(4)}
    extra = BROKEN_OFF if symbol.isupper() else 0
    for (state, role), after in NEXT.items() if symbol != "-" else ():
        if role == symbol.lower():
            _offer(ways, (state, after), extra, "K")
        elif role in NAMES:
            _offer(ways, (state, after), REROLE + extra, "R")
    return product(INSERTIONS, ways)


def shorten(symbols: str, rules: list[str]) -> str:
    """Replace the pair of each rule, in order, by the rule's own symbol."""
    for k, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(FIRST_RULE + k))
    return symbols


def learn_rules(sequences: DataFrame, rounds: int = ROUNDS, per_round: int = PAIRS_PER_ROUND) -> list[str]:
    """Pairs of symbols that occur most often, counted over all ``symbols`` strings.

    Each round takes the most frequent pairs that share no symbol, so that
    their order does not matter.  It ends early if no pair occurs twice.
    """
    rules: list[str] = []
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter = Counter()
            for batch in batches:
                text = shorten("\n".join(batch.column(0).to_pylist()), rules)
                found.update(map("".join, zip(text, text[1:])))
            pairs = [(pair, n) for pair, n in found.items() if "\n" not in pair]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], t) for k, t in enumerate((pa.string(), pa.int64()))], ["pair", "n"])

        counts = sequences.select("symbols").mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        frequent = counts.where("n > 1").orderBy(F.col("n").desc(), "pair").limit(4 * per_round).collect()
        used: set[str] = set()
        before = len(rules)
        for row in frequent:
            if len(rules) < before + per_round and used.isdisjoint(row.pair):
                used.update(row.pair)
                rules.append(row.pair)
        if len(rules) == before:
            break
    return rules


def rule_matrices(rules: list[str]) -> dict[str, Matrix]:
    """The transfer matrix of every symbol, each rule's from those of its two parts."""
    matrices = {symbol: turn_matrix(symbol) for symbol in "suaxSUAX-"}
    for k, (left, right) in enumerate(rules):
        matrices[chr(FIRST_RULE + k)] = product(matrices[left], matrices[right])
    return matrices


def cheapest_edits(symbols: str, rules: list[str], matrices: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the ASCII-least of equal ones."""
    parts = [*(matrices[symbol] for symbol in shorten(symbols, rules)), INSERTIONS]
    # Neighbours first, so that letters are compared over short stretches.
    while len(parts) > 1:
        joined = [product(a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = joined + parts[2 * len(joined) :]
    best: Matrix = {}
    for (start, end), (cost, edits) in parts[0].items():
        if start == 0 and end in COMPLETE:
            _offer(best, (0, 0), cost, edits)
    cost, edits = best[0, 0]
    return cost, "".join(letters(edits))


def mark_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, position in the conversation, fault and symbol of every row.

    The first fault that holds counts: ``blank``, ``duplicate`` of an earlier
    role and text, or ``truncated`` when the last visible character ends no
    sentence.
    """
    spoken = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (
        spoken.repartition("conv_id")
        .withColumn("position", F.row_number().over(in_order))
        .withColumn("illegal", ~F.concat(F.lag(initial).over(in_order), initial).isin("su", "ua", "au"))
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order)))
        .withColumn("fault", fault)
        .withColumn("symbol", F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), "-").otherwise(known))
    )


def _summaries(marked: DataFrame) -> DataFrame:
    """One row per conversation: its faults and its symbols, joined block by block."""
    sums = {fault: F.count_if(F.col("fault") == fault) for fault in ("blank", "duplicate", "truncated")}
    sums |= {"illegal": F.count_if("illegal"), "turns": F.count_if("new_turn")}
    block = F.floor((F.col("position") - 1) / TURNS_PER_BLOCK).alias("block")
    ordered = F.sort_array(F.collect_list(F.struct("position", "symbol")))
    blocks = marked.groupBy("conv_id", block).agg(
        F.array_join(ordered["symbol"], "").alias("part"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        *[total.alias(name) for name, total in sums.items()],
    )
    parts = F.sort_array(F.collect_list(F.struct("block", "part")))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps")
    totals = [F.sum(name).alias(name) for name in sums if name != "turns"]
    return blocks.groupBy("conv_id").agg(gaps, *totals, F.array_join(parts["part"], "").alias("symbols"))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, counts of faults, the cost of its repair, and its edits as ``audit``."""
    spark, folder = marked.sparkSession, new_folder(marked.sparkSession, "conversations")
    _summaries(marked).write.parquet(folder)
    found = spark.read.parquet(folder)
    rules = learn_rules(found.select("symbols").distinct())
    matrices = rule_matrices(rules)

    @F.arrow_udf("cost long, audit string")
    def repair(symbols: pa.Array) -> pa.Array:
        coded = symbols.dictionary_encode()
        edits = [cheapest_edits(s, rules, matrices) for s in coded.dictionary.to_pylist()]
        columns = [pa.array([e[k] for e in edits], t) for k, t in enumerate((pa.int64(), pa.string()))]
        return pa.StructArray.from_arrays(columns, ["cost", "audit"]).take(coded.indices)

    return found.withColumn("r", repair("symbols")).select("*", "r.*").drop("r")


def repaired_turns(marked: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, place, edit, role and text.

    Deleted turns are left out, and ``place`` rises in order.
    """
    types = [to_arrow_type(marked.schema["conv_id"].dataType), pa.int32(), pa.string(), pa.int32(), pa.string()]

    def rows(conv_id: object, audit: str, symbols: str) -> Iterator[tuple]:
        position, last = 0, ""
        for place, edit in enumerate(audit, 1):
            position += edit != "I"
            if edit != "D":
                last = symbols[position - 1].lower() if edit == "K" else "a" if last == "u" else "u"
                yield conv_id, place, edit, None if edit == "I" else position, None if edit == "K" else NAMES[last]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = chain.from_iterable(map(rows, *(column.to_pylist() for column in batch.columns)))
            while part := list(islice(found, ROWS_AT_ONCE)):
                columns = [pa.array(values, t) for values, t in zip(zip(*part), types)]
                yield pa.RecordBatch.from_arrays(columns, ["to_conv", "place", "edit", "at", "new_role"])

    key = marked.schema["conv_id"].dataType.simpleString()
    edits = repairs.select("conv_id", "audit", "symbols").mapInArrow(
        spell, f"to_conv {key}, place int, edit string, at int, new_role string"
    )
    same_turn = F.col("to_conv").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("position"))
    return edits.join(marked.select("conv_id", "position", "role", "text"), same_turn, "left").select(
        F.col("to_conv").alias("conv_id"),
        "place",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def text_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its lines ``role:text``, in order and joined by newlines.

    Turns stream through the hash, so a long conversation takes no more memory.
    """
    schema = turns.select("conv_id").schema.add("repaired_sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], key), pa.array([state.hexdigest()])], schema.names)

        current, state = None, None
        for batch in batches:
            key = batch.schema.field("conv_id").type
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or conv_id != current:
                    if state is not None:
                        yield finished()
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
        if state is not None:
            yield finished()

    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: its faults, the cheapest repair and a digest of the result.

    gaps counts the turn numbers missing between the first and the last one;
    illegal counts neighbouring turns whose roles cannot follow one another.
    A conversation without turns has zeros, no edits and the digest of an
    empty text.  An empty ``conversations`` gives no rows.
    """
    folder = new_folder(turns.sparkSession, "turns")
    mark_faults(turns).write.parquet(folder)
    marked = turns.sparkSession.read.parquet(folder)
    repairs = plan_repairs(marked).withColumnRenamed("conv_id", "of_conv")
    digests = text_digests(repaired_turns(marked, repairs.withColumnRenamed("of_conv", "conv_id"))).withColumnRenamed("conv_id", "for_conv")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (
        conversations.select("conv_id")
        .distinct()
        .join(repairs, F.col("conv_id").eqNullSafe(F.col("of_conv")), "left")
        .join(digests, F.col("conv_id").eqNullSafe(F.col("for_conv")), "left")
        .select(
            "conv_id",
            *counts,
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
        )
    )
