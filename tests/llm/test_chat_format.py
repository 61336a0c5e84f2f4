"""All conversations below are made up for the tests."""

import os
import random
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feira.llm import packing
from feira.llm.chat_format import CONTROLS, conversation_digests, escape, format_conversations, unescape

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
SCHEMA = "conv_id long, turn long, role string, text string"


@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", "|", ">", "a", "</", "INST]", "s>"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROLS)


def conversations():
    rng, rows = random.Random(6), []
    for conv in range(25):
        turns = rng.choice((1, 2, 9, 60))
        for turn in range(turns):
            role = "system" if turn == 0 and conv % 3 == 0 else ("user", "assistant")[turn % 2]
            text = " ".join(rng.choice((*CONTROLS, "hello", "ünï", "\\", "\n", "日本語の文")) for _ in range(rng.choice((0, 3, 20, 400))))
            rows.append((conv, turn, role, text))
    rows += [(90, 0, None, None), (90, 1, "assistant", None), (None, None, "user", "x"), (91, 1, "assistant", "b"), (91, 1, "assistant", "b")]
    rng.shuffle(rows)
    return rows


def test_windows_keep_the_budget_and_read_back(spark):
    rows = conversations()
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA), VOCABULARY, budget=300, history=80)
    reference = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))
    for w in windows.collect():
        assert len(reference.encode(w.text, add_special_tokens=False).ids) <= w.n_tokens
        assert w.n_tokens <= 300 or w.text.count("<|turn|>") == 1
        if w.window and w.conv_id % 3 == 0 and w.n_repeated:
            assert w.text.startswith("<|turn|>system")
    found = {r.conv_id: r for r in conversation_digests(windows).collect()}
    by_conv = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: tuple((v is not None, v) for v in r)):
        by_conv.setdefault(conv, []).append((role or "", text or ""))
    assert found.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        r = found[conv]
        assert r.n_turns == len(turns) and r.loss_chars == len(learned)
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == sha256(learned.encode()).hexdigest()
    assert format_conversations(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
