import itertools
import os
import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feira.llm.packing import VOCABULARY, closest_fill, load_tokenizer, pack_documents, token_ids

FOLDER = os.environ["TOKENIZER_DIR"]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(1, 60))
def test_closest_fill_equals_all_subsets(lengths, capacity):
    counts = {n: lengths.count(n) for n in lengths}
    chosen = closest_fill(counts, capacity)
    best = max(sum(s) for k in range(len(lengths) + 1) for s in itertools.combinations(lengths, k) if sum(s) <= capacity)
    assert sum(chosen) == best and all(chosen.count(n) <= counts[n] for n in chosen)


def test_pieces_rebuild_every_document(spark, documents):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "<|endoftext|> it's", "a  <|endoftext|><|endoftext|>\n b <|endoftext", "ß é 漢字 🙂" * 40, "a" * 3000]
    texts += [" ".join(rng.choice(("the", "Haus", "niño", "42", "x,y")) for _ in range(rng.randint(1, 4000))) for _ in range(60)]
    docs = documents(list(enumerate(texts))).repartition(3)
    rows = pack_documents(docs, os.path.join(FOLDER, VOCABULARY)).collect()
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    documents_, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length > 0
        documents_[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        pieces = sorted(documents_[i], key=lambda p: p[0])
        ids = np.concatenate([p[1] for p in pieces]).tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p[2] == len(ids) for p in pieces)
        assert [p[0] for p in pieces] == np.cumsum([0] + [len(p[1]) for p in pieces])[:-1].tolist()
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist()
        length = sum(n for _, n in pieces)
        assert length <= 2048 and length & (length - 1) == 0


def test_empty_table_and_long_text(spark, documents):
    path = os.path.join(FOLDER, VOCABULARY)
    assert pack_documents(documents([]), path).count() == 0
    assert len(load_tokenizer(path).encode_ordinary("word " * 200_000)) == 200_001


def test_very_long_white_space():
    text = "a" + " " * 2_000_000 + "b"
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_ids(text, os.path.join(FOLDER, VOCABULARY)) == reference.encode(text, add_special_tokens=False).ids
