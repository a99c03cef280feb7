"""Repaired conversations against a search through all edits. All turns are made up for the test."""

import hashlib
import re
from collections import defaultdict
from itertools import product

import numpy as np

from logweave.llm import conversations
from logweave.llm.conversations import repair_conversations, repair_report


def brute_force(turns):
    """(cost, audit, lines) over all edits of each turn with up to two insertions in every gap."""
    seen, faults = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    ways = []
    for (_, role, text), fault in zip(turns, faults):
        extra = 5 if fault == "truncated" else 0
        ways.append([(2, "D", [])])
        if fault not in ("blank", "duplicate"):
            ways[-1] += [(extra, "K", [(role, text)]), (1 + extra, "R", [("user", text)]), (1 + extra, "R", [("assistant", text)])]
    gap = [(0, "", [])] + [(5, "I", [(r, "")]) for r in ("user", "assistant")] + [(10, "II", [("user", ""), ("assistant", "")]), (10, "II", [("assistant", ""), ("user", "")])]
    best = None
    for choice in product(gap, *[x for way in ways for x in (way, gap)]):
        cost = sum(c for c, _, _ in choice)
        if best and cost > best[0]:
            continue
        lines = [line for _, _, made in choice for line in made]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
            found = (cost, "".join(a for _, a, _ in choice), lines)
            best = min(best or found, found, key=lambda x: x[:2])
    return faults, best


def made_up(rng, n):
    texts = ["One.", "Two?", "Cut off", "", " \n", "One.", "Three! ", "Ende。"]
    return [(int(t), ["user", "assistant", "system", "tool", ""][min(4, rng.zipf(1.6) - 1)], texts[rng.integers(len(texts))]) for t in sorted(rng.integers(0, 9, n))]


def test_repairs_are_the_cheapest(spark, monkeypatch):
    rng = np.random.default_rng(5)
    talks = {i: made_up(rng, i % 5) for i in range(120)}
    rows = [(i, *turn) for i, talk in talks.items() for turn in talk]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as place")
    for waiting in (1, 64):
        monkeypatch.setattr(conversations, "WAITING", waiting)
        found = {r.conv_id: r for r in repair_report(frame).collect()}
        assert set(found) == {i for i, talk in talks.items() if talk}
        for i, row in found.items():
            talk = sorted(talks[i])
            faults, (cost, audit, lines) = brute_force(talk)
            initials = [role[:1] for _, role, _ in talk]
            numbers = {t for t, _, _ in talk}
            assert (row.cost, row.audit) == (cost, audit), talk
            assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
            assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            assert row.gaps == max(numbers) - min(numbers) + 1 - len(numbers)


def test_odd_turns_and_long_conversations(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hello."), (1, 3, "assistant", "Yes."), (None, 0, "user", "Lost."), (2, 0, "user", "")]
    rows += [(3, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)] + [(3, 70, "user", "Turn 70.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = defaultdict(list)
    for r in repair_conversations(frame).orderBy("place").collect():
        found[r.conv_id].append(r)
    audit = {i: "".join(r.edit for r in turns) for i, turns in found.items()}
    assert audit == {1: "DKK", None: "D", 2: "D", 3: "K" * 71 + "D" + "K" * 4929}
    assert [r.text for r in found[3] if r.edit == "K"] == [f"Turn {i}." for i in range(5000)]
    assert repair_conversations(frame.limit(0)).count() == repair_report(frame.limit(0)).count() == 0
