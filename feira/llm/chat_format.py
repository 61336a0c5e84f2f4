"""Format conversations as training texts with a token budget and a loss mask.

Running sums of turn tokens cut a conversation into windows at turn boundaries. Each later window starts with
the system turn and the last turns before it, as far as they fit their share of the budget; these repeats
carry no loss, so every assistant turn is learned exactly once.

Control strings inside texts are escaped: the first character of each is followed by one backslash more
than it had, which reading takes away again.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.llm.packing import token_ids

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The template's own marks, and those of other common templates, which tokenizers may treat as special.
CONTROLS = (TURN, TEXT, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
WINDOWS = "conv_id long, window long, n_repeated int, n_tokens long, text string, loss array<struct<start:int,end:int>>"
_LOSS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield row


def _window(conv, number: int, repeated: list, fresh: list) -> tuple:
    text, loss = [], []
    at = 0
    for k, (role, body, _) in enumerate([*repeated, *fresh]):
        head = f"{TURN}{role}{TEXT}"
        if role == "assistant" and k >= len(repeated):
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        text.append(head + body + END)
        at += len(text[-1])
    return conv, number, len(repeated), sum(t[2] for t in [*repeated, *fresh]), "".join(text), loss


def _windows(turns: Iterator[tuple], budget: int, history: int) -> Iterator[tuple]:
    """Windows of turns that arrive by conversation and turn; holds one window and its history."""
    nobody = object()
    conv, number, system, repeated, fresh, recent, used = nobody, 0, None, [], [], deque(), 0
    for own, role, text, tokens in turns:
        turn = (escape(role or ""), escape(text or ""), tokens)
        if own != conv:
            if fresh:
                yield _window(conv, number, repeated, fresh)
            conv, number, repeated, fresh, recent, used = own, 0, [], [], deque(), 0
            system = turn if role == "system" else None
        elif fresh and used + tokens > budget:
            yield _window(conv, number, repeated, fresh)
            room = budget - tokens - (system[2] if system else 0)
            while recent and sum(t[2] for t in recent) > min(history, room):
                recent.popleft()
            repeated = ([system] if system and room >= 0 else []) + list(recent)
            number, fresh, used = number + 1, [], sum(t[2] for t in repeated)
        fresh.append(turn)
        used += tokens
        if turn is not system:
            recent.append(turn)
            while len(recent) > 1 and sum(t[2] for t in recent) > history:
                recent.popleft()
    if fresh:
        yield _window(conv, number, repeated, fresh)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_WINDOW_SCHEMA = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("n_repeated", pa.int32()),
                            ("n_tokens", pa.int64()), ("text", pa.string()), ("loss", _LOSS)])
_TURN_SCHEMA = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                          ("learned", pa.string()), ("formatted_chars", pa.int64())])


def _count_tokens(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [len(token_ids(f"{TURN}{escape(role or '')}{TEXT}{escape(text or '')}{END}", vocabulary))
                  for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, "tokens"])


def format_conversations(turns: DataFrame, vocabulary: str, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of ``turns(conv_id, turn, role, text)``: formatted text, loss spans in code points, repeated turns.

    Tokens are those of the formatted turns in ``vocabulary``, a file that every executor can read. A turn above the budget has a
    window of its own. Null texts and roles are empty; turns with equal numbers are ordered by role and text, null numbers come
    first, and repeated rows stay repeated. One conversation streams through one task, so its length is not limited by memory.
    Other columns are left out, and an empty table has no windows.
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    counted = rows.mapInArrow(lambda b: _count_tokens(b, vocabulary), "conv_id long, turn long, role string, text string, tokens long")
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "tokens").mapInArrow(
        lambda b: _in_batches(_windows(_turns(b), budget, history), _WINDOW_SCHEMA), WINDOWS)


def _parsed(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv, window, n_repeated, text, loss in rows:
        at, starts = 0, {span["start"]: span["end"] for span in loss}
        for k, part in enumerate(text.split(END)[:-1]):
            role, body = part.removeprefix(TURN).split(TEXT)
            start = at + len(part) - len(body)
            learned = unescape(text[start:starts[start]]) if start in starts else None
            # A window's characters count once, with its first turn.
            if k >= n_repeated:
                yield conv, (window << 32) + k, unescape(role), unescape(body), learned, len(text) if k == n_repeated else 0
            at += len(part) + len(END)


def read_turns(windows: DataFrame) -> DataFrame:
    """The turns that formatted windows hold, each once and unescaped, with the text under the loss mask.

    ``turn`` orders the turns of a conversation; ``formatted_chars`` sums to the length of its windows.
    """
    return windows.select("conv_id", "window", "n_repeated", "text", "loss").mapInArrow(
        lambda b: _in_batches(_parsed(_turns(b)), _TURN_SCHEMA),
        "conv_id long, turn long, role string, text string, learned string, formatted_chars long")


def _digests(turns: Iterator[tuple]) -> Iterator[tuple]:
    conv, state = None, None
    for own, role, text, learned, chars in turns:
        if state is None or own != conv:
            if state:
                yield conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
            conv, state = own, [0, sha256(), 0, sha256(), 0]
        state[0] += 1
        state[1].update(f"{role}\n{text}\n".encode())
        state[2] += len(learned or "")
        state[3].update((learned or "").encode())
        state[4] += chars
    if state:
        yield conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]


_DIGEST_SCHEMA = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold when read back: turns, learned text, and digests of both."""
    turns = read_turns(windows).repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return turns.select("conv_id", "role", "text", "learned", "formatted_chars").mapInArrow(
        lambda b: _in_batches(_digests(_turns(b)), _DIGEST_SCHEMA),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
