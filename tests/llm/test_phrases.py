"""Phrase mining in shards against plain counting of all phrases."""

import re
from collections import Counter

import pytest

from feira.llm import phrases
from feira.llm.phrases import collocations, frequent_phrases


def by_hand(rows, least, most, percent=50):
    uses, words = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            own = re.findall(r"[^ \t]+", piece)
            words[lang] += len(own)
            uses.update((lang, tuple(own[i:i + n])) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    found = {}
    for (lang, p), a in uses.items():
        if len(p) == 1 or a < least:
            continue
        if len(p) == 2 and any(100 * uses[lang, q] >= percent * a for l, q in uses
                               if l == lang and len(q) == 3 and uses[l, q] >= least and p in (q[:2], q[1:])):
            continue
        cuts = [(10**6 * a * a // (uses[lang, p[:k]] * uses[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), uses[lang, p[:k]], uses[lang, p[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, words[lang], -score) for lang, own in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(own)[:most], 1))


ODD = [(None, None), ("", "en"), ("  \t ", "en"), ("...,,;", "de"), ("one", None), ("A" * 70_000 + " tail end", "en"),
       ("x\x0by\x0cz\rx y", "en"), ("é É ß ß é É", "fr"), ("the  cat\tsat. The cat, sat the cat sat" * 3, "en")]


@pytest.mark.parametrize("least,shard", [(2, 1 << 23), (10, 1 << 23), (10, 400), (3, 60)])
def test_equals_plain_counting(spark, monkeypatch, least, shard):
    # Shards of most sizes: few that lower the support to several uses, and many that lower it to one.
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    monkeypatch.setattr(phrases, "_BLOCK", 512)
    rows = ODD + ODD[-1:] * 3
    rows += [(" ".join("abcdefg"[(i * k + k * k) % 7] for k in range(30 + i)) + ". Big red dog", "en" if i % 3 else "de") for i in range(40)]
    docs = spark.createDataFrame([(i, t, lang, 1) for i, (t, lang) in enumerate(rows)], "phrase long, text string, lang string, uses int")
    found = collocations(frequent_phrases(docs.repartition(3), least), most=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, least, 40)


def test_large_products_stay_exact(spark):
    big = 3_000_000_019
    rows = [("en", None, 0, 9 * big), ("en", "a", 1, big), ("en", "b", 1, big + 2), ("en", "a b", 2, big - 6)]
    found = collocations(spark.createDataFrame(rows, "lang string, phrase string, n_words int, uses long")).first()
    assert found.score == 10**6 * (big - 6) ** 2 // (big * (big + 2))


def test_empty_table(spark, documents):
    assert collocations(frequent_phrases(documents([]))).count() == 0
