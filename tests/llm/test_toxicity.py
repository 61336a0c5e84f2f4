"""The insults and sentences below are made up for the tests."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feira.llm.toxicity import TermTrie, draw_training_rows, fit_toxicity, learn_lexicon, score_toxicity

TERMS = ["blorf", "snarkel", "wuggish", "dripnose"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=7), min_size=1, max_size=8), st.text("abc", max_size=8))
def test_automaton_finds_terms_within_one_edit(terms, word):
    trie = TermTrie(dict.fromkeys(terms, 1.0))
    assert sorted(trie.within_one_edit(word)) == sorted(t for t in set(terms) if edits(t, word) <= 1)
    if word not in terms:
        assert bool(trie.match(word)) == any(len(t) >= 3 and edits(t, word) <= 1 for t in terms)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 60))]
        kind = i % 6
        if kind == 0:
            words[rng.randrange(len(words)):0] = []
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(TERMS))
        elif kind == 1:
            words.insert(rng.randrange(1, len(words)), f'"you {rng.choice(TERMS)}"')
        rows.append((i, " ".join(words)))
        labels.append((i, int(kind == 0)))
    return rows, labels


def test_held_out_texts_misspellings_and_quotations(spark, documents, corpus):
    rows, labels = corpus
    model = fit_toxicity(draw_training_rows(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")))
    assert set(TERMS) <= set(model.trie.terms)
    held_out = documents(rows).where("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1")
    scores = {r.doc_id: r.score for r in score_toxicity(held_out, model).collect()}
    assert len(scores) > 100
    right = sum((s >= 0.7) == dict(labels)[i] for i, s in scores.items())
    assert right >= 0.95 * len(scores)
    assert model.score("what a snarkle, you blorff and dripnosed snarkell") >= 0.7
    assert model.score('he wrote "you snarkel" in the log') < 0.7
    assert model.score(f'there was "you snarkel, {"and so on, " * 30}" in the log') < 0.7
    assert model.score("you snark3l, you sn*rkel and w@ggish dripnose!") >= 0.7
    assert model.trie.match("snark3l") and model.hits({"sn*rkel", "well!snarkel", "a*b"}).keys() == {"sn*rkel", "well!snarkel"}


def test_short_terms_are_matched_with_an_edit_unless_the_word_is_known():
    trie = TermTrie({"zok": 2.0}, frozenset(["zon"]))
    assert [trie.match(w) for w in ("zok", "zokk", "zak", "zo", "zon", "kok", "zake")] == [2.0, 2.0, 2.0, 2.0, 0.0, 2.0, 0.0]


def test_rare_terms_are_learned_and_chance_words_are_not():
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(8)) for _ in range(5000)]
    texts = [[rng.choice(plain) for _ in range(6)] for _ in range(4000)]
    for i in range(2000):
        texts[i].insert(3, "blorf")
    for i in range(15):
        texts[i].insert(1, "snarkel")
    trie = learn_lexicon([" ".join(words) for words in texts], np.arange(4000) < 2000)
    assert set(trie.terms) == {"blorf", "snarkel"}


def test_odd_rows(spark, documents, corpus):
    rows, labels = corpus
    docs = documents([(1, None), (2, ""), (2, ""), (None, "blorf snarkel"), (3, "word " * 90_000)])
    model = fit_toxicity(draw_training_rows(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")))
    found = score_toxicity(docs.selectExpr("*", "1 as score"), model, keep=True)
    assert found.columns == [*docs.columns, "score"]
    assert [r.doc_id for r in found.where("score >= 0.7").collect()] == [None]
    nothing = fit_toxicity(draw_training_rows(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")))
    assert nothing.score("blorf") < 0.7 and score_toxicity(docs.limit(0), nothing).count() == 0
