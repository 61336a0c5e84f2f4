import random
import re

import pytest

from feira.llm import near_dedup
from feira.llm.near_dedup import near_duplicates


def brute_force(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    name = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((name[i], name[j]))
                name = {k: low if v == high else v for k, v in name.items()}
    return sorted((i, len(sets[i]), name[i], name[i] == i) for i in ids)


def corpus():
    """Invented texts: chains of edits, whose ends are only linked through the middle, and unrelated ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    texts = [None, "", "\n ", "one", "ONE", "one two", "Ünlike ünlike"]
    for length in (12, 40, 90):
        base = [word() for _ in range(length)]
        for _ in range(45):
            texts.append(" ".join(base))
            if rng.random() < .3:
                texts.append("  ".join(base).upper())
            for _ in range(rng.choice((1, 1, 2, 6))):
                base[rng.randrange(length)] = word()
    texts += [" ".join(word() for _ in range(30)) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("tile,sizes", [(near_dedup.TILE_SHINGLES, (2, 5)), (300, (2,))])
def test_components_equal_brute_force(spark, documents, monkeypatch, tile, sizes):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", tile)      # small tiles cut the groups into many parts
    rows = corpus()
    for n in sizes:
        found = near_duplicates(documents(rows), words=n)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, n, 80)


def test_repeated_rows_missing_ids_and_empty_table(spark, documents):
    text = "a small text that is given twice"
    found = near_duplicates(documents([(4, text), (4, text), (2, text + " "), (None, text), (None, None)])).collect()
    assert sorted((r.doc_id or -1, r.kept) for r in found) == [(-1, True), (-1, True), (2, True), (4, False), (4, False)]
    assert near_duplicates(documents([])).count() == 0
