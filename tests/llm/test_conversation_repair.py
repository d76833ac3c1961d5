"""Conversation repair against a plain shortest-path search."""

import hashlib
import heapq
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from shelfwise.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, illegal int, symbols string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        fault = "duplicate" if (role, text) in seen else "" if visible[-1:] in tuple(".!?") else "truncated"
        faults.append(fault if visible else "blank")
        seen.add((role, text))
    return faults


def _shortest(turns, faults):
    """Cost, edits and lines of the first path that a search by cost and then letters completes."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(5, "I", at, r, f"{ROLES[r]}:") for r in ROLES if r in FOLLOWS[last]]
        if at < len(turns):
            (role, text), extra = turns[at], 5 * (faults[at] == "truncated")
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last, lines))
            if faults[at] not in ("blank", "duplicate"):
                steps += [(extra, "K", at + 1, role[0], f"{role}:{text}")] * (role[0] in FOLLOWS[last])
                steps += [(1 + extra, "R", at + 1, r, f"{ROLES[r]}:{text}") for r in ROLES if r in FOLLOWS[last]]
        for price, letter, after, role, line in steps:
            heapq.heappush(heap, (cost + price, edits + letter, after, role, (*lines, line)))


@pytest.fixture(scope="module")
def turns():
    """Invented chat turns, many of them faulty on purpose."""
    random, rows = np.random.default_rng(3), []
    roles, texts = ["system", "user", "assistant", "tool", None], ["Yes.", "No!", "Why", " \n", "", None, "é? \t", " "]
    for conv_id in range(80):
        n = 300 if conv_id == 7 else int(random.integers(1, 12))
        for k in range(n):
            turn = None if random.random() < 0.05 else int(k + random.integers(0, 3))
            text = texts[random.integers(8)] if random.random() < 0.5 else f"Line {k}."
            rows.append((conv_id, turn, roles[random.choice(5, p=[0.1, 0.4, 0.4, 0.05, 0.05])], text))
    return rows + rows[:5] + [(None, 0, "user", "Lost."), (None, 1, "assistant", "Found.")]


def test_repairs_are_the_cheapest(spark, turns):
    rows = spark.createDataFrame([(*t, 9, "x") for t in turns], SCHEMA)
    named = rows.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(rows, named).collect()}
    talks = defaultdict(list)
    for conv_id, turn, role, text in turns:
        talks[conv_id].append((turn is not None, turn or 0, role or " ", " " if text is None else text))
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found.keys() == talks.keys()
    for conv_id, talk in talks.items():
        talk.sort()
        said, numbers = [t[2:] for t in talk], {t[1] for t in talk if t[0]}
        faults = _faults(said)
        cost, edits, text = _shortest(said, faults)
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in pairwise(said))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[conv_id] == (gaps, *counts, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())


def test_rules_change_no_result():
    random = np.random.default_rng(4)
    for _ in range(50):
        symbols = "".join(random.choice(list("suaxSUA-"), 40))
        plain = conversation_repair.cheapest_edits(symbols, [], conversation_repair.rule_matrices([]))
        first, second = (chr(conversation_repair.FIRST_RULE + k) for k in range(2))
        rules = ["ua", "-s", first + second, first + "u"]
        assert conversation_repair.cheapest_edits(symbols, rules, conversation_repair.rule_matrices(rules)) == plain


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(none, none).isEmpty()
