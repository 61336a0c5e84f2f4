import random

import numpy as np
import pytest

from feira.llm.repeated_passages import remove_repeated_passages
from feira.llm.words import ngram_hashes, word_hashes


def brute_force(rows, phrase):
    first, split = {}, {i: (text or "").encode().split() for i, text in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - phrase + 1):
            first.setdefault(tuple(split[i][k:k + phrase]), i)
    out = []
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - phrase + 1):
            if first[tuple(words[k:k + phrase])] < i:
                gone |= set(range(k, k + phrase))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("phrase", [3, 13])
def test_kept_words_equal_brute_force(spark, documents, phrase):
    rng = random.Random(phrase)
    passages = [[rng.choice("abcdefg") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = [(1, None), (2, ""), (3, "one"), (4, "x " * 300), (5, "x " * 40), (6, "é ü " * 20)]
    for i in range(7, 130):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choice(passages)
            begin = rng.randrange(len(part))
            words += part[begin:begin + rng.randint(1, 40)] + [str(rng.random())] * rng.randint(0, 2)
        rows.append((i, "\t ".join(words)))
    rng.shuffle(rows)
    found = remove_repeated_passages(documents(rows), phrase=phrase)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, phrase)


def test_one_anchor_over_many_batches(spark, documents):
    rows = [(i, "x " * (10 + i % 9)) for i in range(300)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = sorted(map(tuple, remove_repeated_passages(documents(rows)).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == brute_force(rows, 13)


def test_missing_ids_repeated_rows_and_empty_table(spark, documents):
    text = " ".join(map(str, range(20)))
    found = remove_repeated_passages(documents([(None, text), (1, text), (1, text), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 20)]
    assert remove_repeated_passages(documents([])).count() == 0


def test_word_hashes_do_not_depend_on_blocks():
    long = ("w" * 700_000 + " " + "ab cd\n" * 200_000).encode()
    assert len(word_hashes(long)) == 400_001
    assert set(word_hashes(long)) == {word_hashes(w)[0] for w in (b"w" * 700_000, b"ab", b"cd")}
    assert np.array_equal(word_hashes(b" a\x0bb "), np.concatenate([word_hashes(b"a"), word_hashes(b"b")]))


def test_phrases_that_agree_in_half_their_hash_are_told_apart(spark, documents):
    # Made-up words: both phrases begin with the run that anchors them, and the low 32 bits of their hashes are equal.
    anchor = "w533 w1200 w102 w1367 w1891 "
    texts = [anchor + "w1246 w1599 w1140 w310 w1138 w1075 w1777 w412", anchor + "w1309 w1881 w767 w1701 w952 w110 w1488 w874"]
    one, other = (int(ngram_hashes(word_hashes(text.encode()), 13)[0]) for text in texts)
    assert one != other and one % 2**32 == other % 2**32
    assert [r.n_removed for r in remove_repeated_passages(documents(list(enumerate(texts)))).collect()] == [0, 0]
