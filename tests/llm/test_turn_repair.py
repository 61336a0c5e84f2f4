"""Conversation repair against the shortest path over all edits. All turns are made up for the test."""

import heapq
import random
import re

import pytest

from feira.llm.turn_repair import classify_turns, conversation_faults, repair_turns

SCHEMA = "conv_id long, turn int, role string, text string"


def least_edits(rows):
    """Cheapest edits of (role, text, fault) rows by Dijkstra's search; of equally cheap ones the least string."""
    queue = [(0, "", 0, "")]
    done = set()
    while queue:
        cost, audit, i, roles = heapq.heappop(queue)
        state = (i, roles if roles in ("", "s") else roles[-1])
        if state in done:
            continue
        done.add(state)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        wanted = "a" if roles.endswith("u") else "u"
        heapq.heappush(queue, (cost + 2, audit + "I", i, roles + wanted))
        if i < len(rows):
            role, _, fault = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, roles))
            if fault not in ("blank", "duplicate"):
                cut = int(fault == "truncated")
                if role[:1] == wanted or (role[:1] == "s" and not roles):
                    heapq.heappush(queue, (cost + cut, audit + "K", i + 1, roles + role[:1]))
                heapq.heappush(queue, (cost + 2 + cut, audit + "R", i + 1, roles + wanted))


def by_hand(turns):
    seen, rows = set(), []
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")):
        role, text = role or "", text or ""
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    return rows


def made_up(rng, size):
    roles = ["user", "assistant"] * 3 + ["system", "tool", None, "Assistant"]
    texts = ["Yes.", "No!", "Why?  \n", "cut off", " \t", "", None] + [f"Text {k}." for k in range(30)]
    return [(rng.choice([None, k, k, k, k // 2]), ("user", "assistant")[k % 2] if rng.random() < 0.6 else rng.choice(roles), rng.choice(texts))
            for k in range(size)]


@pytest.mark.parametrize("block", [1, 3, 32])
def test_equals_shortest_path(spark, block):
    rng = random.Random(block)
    convs = {k: made_up(rng, rng.choice([1, 1, 2, 3, 4, 5, 8, 14])) for k in range(150)}
    convs[900] = [(k, "user", f"Again {k}") for k in range(70)]
    convs[901] = [(1, "user", "Same."), *[(2, "assistant", "Same.")] * 40]
    convs[902] = [(0, "system", "Rules."), (1, "system", "More."), (2, "assistant", "Hello.")]
    classified = classify_turns(spark.createDataFrame([(c, *t) for c, turns in convs.items() for t in turns], SCHEMA)).persist()
    edits = {}
    for r in sorted(repair_turns(classified, block).collect()):
        edits.setdefault(r.conv_id, []).append(r)
    faults = {r.conv_id: r for r in conversation_faults(classified).collect()}
    assert edits.keys() == faults.keys() == convs.keys()
    for conv, turns in convs.items():
        rows = by_hand(turns)
        assert (sum(e.cost for e in edits[conv]), "".join(e.edit for e in edits[conv])) == least_edits(rows), rows
        kept = [e for e in edits[conv] if e.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in kept))
        own = [e for e in edits[conv] if e.edit != "I"]
        assert [e.text for e in own] == [None if e.edit == "D" else text for e, (_, text, _) in zip(own, rows, strict=True)]
        numbers = [t[0] for t in turns if t[0] is not None]
        assert faults[conv].gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [faults[conv][f] for f in ("blank", "duplicate", "truncated")] == [
            sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
        assert faults[conv].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_empty_table_and_clashing_columns(spark):
    turns = spark.createDataFrame([], SCHEMA + ", position int, fault string, block int")
    assert repair_turns(classify_turns(turns)).count() == 0
    turns = spark.createDataFrame([(1, 1, "user", "Hi.", 7, "x", 7)], turns.schema)
    assert "".join(r.edit for r in repair_turns(classify_turns(turns)).orderBy("step").collect()) == "KI"
