"""Repair conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation has role initials ``(s?(ua)+)?``: perhaps a system turn, then pairs of user and assistant
turns. Its turns are aligned to such target strings by edit distance. Every target length that can still beat the
cheapest alignment so far is tried, and cells that are too far off the diagonal for that are skipped. Of equally cheap
alignments, the one with the least audit counts.

Edits and their costs: Keep 0, Rerole (to user or assistant) 2, Delete 3, Insert (an empty user or assistant turn) 2. Blank and
repeated turns must be deleted. A turn that looks cut off costs 1 unless it is deleted.

Long conversations are aligned in blocks, for every state in which a block can begin and end. A small table of costs per
block then decides which of these alignments follow each other, so that the whole is the cheapest as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.operators.sequence import sequence_number
from feira.session import cut_lineage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1
ROLES = {"u": "user", "a": "assistant"}
BLOCK_TURNS = 32

SPACE = r"[\x20\x09-\x0D]"
BLANK, REPEATED, CUT = "blank", "duplicate", "truncated"

# What the conversation has so far: nothing, whole pairs, a pair's user turn, or only a system turn.
EMPTY, PAIRS, ASKED, SYSTEM = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (PAIRS, "u"): ASKED, (ASKED, "a"): PAIRS, (SYSTEM, "u"): ASKED}
CLOSING = {EMPTY: "", PAIRS: "", ASKED: "a", SYSTEM: "ua"}     # turns that are missing at the end
NEVER = 1 << 40


def _align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``target``, if they cost at most ``limit``; ties go to the least audit.

    A turn is its role initial, in upper case if it looks cut off; ``-`` must be deleted. The edits end with the last turn:
    turns missing there are inserted before the next one.
    """
    n, m = len(turns), len(target)
    if not n:
        return (0, "") if not m else None
    # costs[i][j]: from turn i and target place j to the end.
    after = [NEVER] * m + [0]
    rows = [after]
    for i in range(n - 1, -1, -1):
        turn, left = turns[i], n - i
        row = [NEVER] * (m + 1)
        for j in range(m, -1, -1):
            # Off the diagonal, the difference in length has to be inserted or deleted before and after this cell.
            shift, rest = j - i, (m - j) - left
            if max(shift * COST[INSERT], -shift * COST[DELETE]) + max(rest * COST[INSERT], -rest * COST[DELETE]) > limit:
                continue
            best = after[j] + COST[DELETE]
            if j < m:
                if target[j] in ROLES:
                    best = min(best, row[j + 1] + COST[INSERT])
                if turn != "-":
                    best = min(best, after[j + 1] + _match(turn, target[j]))
            row[j] = best
        rows.append(row)
        after = row
    rows.reverse()
    if rows[0][0] > limit:
        return None
    i = j = 0
    audit = []
    while i < n:
        here, turn = rows[i][j], turns[i]
        if here == rows[i + 1][j] + COST[DELETE]:
            audit.append(DELETE)
            i += 1
        elif j < m and target[j] in ROLES and here == rows[i][j + 1] + COST[INSERT]:
            audit.append(INSERT)
            j += 1
        else:
            audit.append(KEEP if turn.lower() == target[j] else REROLE)
            i, j = i + 1, j + 1
    return rows[0][0], "".join(audit)


def _match(turn: str, wanted: str) -> int:
    cut_off = CUT_OFF if turn.isupper() else 0
    if turn.lower() == wanted:
        return cut_off
    return COST[REROLE] + cut_off if wanted in ROLES else NEVER


@lru_cache(maxsize=None)
def _targets(start: int, length: int) -> tuple[tuple[str, int], ...]:
    """The strings of this length that can follow a state, with the state that each leads to."""
    if not length:
        return (("", start),)
    return tuple((s + role, NEXT[state, role]) for s, state in _targets(start, length - 1) for role in "sua" if (state, role) in NEXT)


@lru_cache(maxsize=10_000)
def _paths(turns: str, first: bool) -> tuple[bytes, list[str | None]]:
    """The best alignment of a block for each pair of start and end state: a table of costs and ranks, and the audits."""
    audits: list[str | None] = [None] * 16
    table = np.full((2, 4, 4), NEVER, np.int64)
    forced = turns.count("-")
    size = len(turns) - forced
    for start in (EMPTY,) if first else (EMPTY, PAIRS, ASKED, SYSTEM):
        best: dict[int, tuple[int, str]] = {}
        for length in sorted(range(2 * len(turns) + 2), key=lambda m: abs(m - size)):
            least = forced * COST[DELETE] + max((length - size) * COST[INSERT], (size - length) * COST[DELETE])
            for target, end in _targets(start, length):
                limit = best[end][0] if end in best else NEVER - 1
                if least <= limit and (option := _align(turns, target, limit)) and (end not in best or option < best[end]):
                    best[end] = option
        for end, (cost, audit) in best.items():
            table[0, start, end], audits[4 * start + end] = cost, audit
    # One audit never begins with another, as all end with the last turn. So their order within the block decides.
    for rank, audit in enumerate(sorted({a for a in audits if a})):
        table[1].flat[[k for k in range(16) if audits[k] == audit]] = rank
    return table.tobytes(), audits


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _written(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, 2000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_PATHS = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("costs", pa.binary()), ("audits", pa.list_(pa.string()))])
_CHOSEN = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("path", pa.int32()), ("closing", pa.int32())])
_EDITS = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                    ("text", pa.string()), ("cost", pa.int64())])


def _align_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv, block), turns in groupby(rows, itemgetter(0, 1)):
        yield conv, block, *_paths("".join(turn for _, _, turn in turns), block == 0)


def _chain(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Per block, the alignment that is part of the best whole one. Holds 300 bytes per block of one conversation."""
    for conv, blocks in groupby(rows, itemgetter(0)):
        tables = [costs for _, _, costs in blocks]
        to_go = np.full((len(tables) + 1, 4), NEVER, np.int64)
        to_go[-1] = [COST[INSERT] * len(CLOSING[state]) for state in range(4)]
        for k in range(len(tables) - 1, -1, -1):
            to_go[k] = (np.frombuffer(tables[k], np.int64).reshape(2, 4, 4)[0] + to_go[k + 1]).min(axis=1)
        state = EMPTY
        for k, data in enumerate(tables):
            costs, ranks = np.frombuffer(data, np.int64).reshape(2, 4, 4)[:, state]
            end = int(np.where(costs + to_go[k + 1] == to_go[k, state], ranks, NEVER).argmin())
            yield conv, k, 4 * state + end, len(CLOSING[end]) if k == len(tables) - 1 else 0
            state = end


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv, block, audit, start), turns in groupby(rows, itemgetter(0, 1, 2, 3)):
        state = start
        for place, edit in enumerate(audit):
            role = text = None
            cost = COST[edit]
            if edit != INSERT:
                *_, role, text, cut = next(turns)
                cost += CUT_OFF if cut and edit != DELETE else 0
            if edit == DELETE:
                role = text = None
            elif edit != KEEP:
                role, text = ROLES["a" if state == ASKED else "u"], text or ""
            if role:
                state = NEXT[state, role[0]]
            yield conv, (block << 32) + place, edit, role, text, cost


def classify_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Faults: ``blank`` without a character other than white space, ``duplicate`` if the role and text occurred earlier in the
    conversation, ``truncated`` if the last such character is not one of ``. ! ?``; null for none. Returns ``conv_id``, ``turn``,
    ``role``, ``text``, ``position`` (from 1) and ``fault``. Turns go by number, nulls first, then role and text. Null roles and
    texts are empty.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = cut_lineage(sequence_number(rows, ["conv_id"], [F.asc_nulls_first("turn"), "role", "text"], "position"))
    # Positions are unique, so that neither a long conversation nor a text that it repeats meets in one task.
    first = (numbered.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("position").alias("position"))
             .select("conv_id", "position", F.lit(True).alias("is_first")))
    last = F.regexp_extract("text", rf"([^\x20\x09-\x0D]){SPACE}*\z", 1)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(F.col("is_first").isNull(), REPEATED)
             .when(~last.isin(".", "!", "?"), CUT))
    return (numbered.join(first, ["conv_id", "position"], "left")
            .select("conv_id", "turn", "role", "text", "position", fault.alias("fault")))


def repair_turns(classified: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The edits of each conversation: one row per turn of :func:`classify_turns`, and one per inserted turn.

    Returns ``conv_id``, ``step`` (which orders the edits), ``edit`` (K, R, D or I), ``role`` and ``text`` after the edit (null if
    deleted) and ``cost``. An empty table has no edits. A conversation of any length is spread over many tasks.
    """
    initial = F.substring("role", 1, 1)
    turn = (F.when(F.col("fault").isin(BLANK, REPEATED), "-").when(~initial.isin("s", "u", "a"), F.lit("x")).otherwise(initial))
    coded = classified.select("*", F.floor((F.col("position") - 1) / block_turns).alias("block"),
                              F.when(F.col("fault") == CUT, F.upper(turn)).otherwise(turn).alias("code"))
    paths = cut_lineage(coded.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "position")
                        .select("conv_id", "block", "code")
                        .mapInArrow(lambda b: _written(_align_blocks(_rows(b)), _PATHS),
                                    "conv_id long, block long, costs binary, audits array<string>"))
    chosen = (paths.select("conv_id", "block", "costs").repartition("conv_id").sortWithinPartitions("conv_id", "block")
              .mapInArrow(lambda b: _written(_chain(_rows(b)), _CHOSEN), "conv_id long, block long, path int, closing int"))
    audit = F.concat(F.get("audits", F.col("path")), F.expr(f"repeat('{INSERT}', closing)"))
    audits = chosen.join(paths, ["conv_id", "block"]).select("conv_id", "block", audit.alias("audit"),
                                                             F.floor(F.col("path") / 4).cast("int").alias("start"))
    return (coded.join(audits, ["conv_id", "block"]).repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "position")
            .select("conv_id", "block", "audit", "start", "role", "text", F.coalesce(F.col("fault") == CUT, F.lit(False)).alias("cut"))
            .mapInArrow(lambda b: _written(_edits(_rows(b)), _EDITS),
                        "conv_id long, step long, edit string, role string, text string, cost long"))


def conversation_faults(classified: DataFrame) -> DataFrame:
    """Per conversation of :func:`classify_turns`: missing turn numbers, turns with each fault, and changes of role that are out of turn."""
    initial = F.substring("role", 1, 1)
    before = classified.select("conv_id", (F.col("position") + 1).alias("position"), initial.alias("before"))
    pair = F.concat("before", initial)
    return (classified.join(before, ["conv_id", "position"], "left").groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, REPEATED, CUT)],
        F.count_if(~pair.isin("su", "ua", "au")).alias("illegal")))
