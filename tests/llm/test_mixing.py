import re
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feira.llm.mixing import mix_sources, repeat_taken, word_count


def water_fill(sizes, share=1.5, most=2.0):
    """Share out by weight; what passes a limit is shared again among the others. Exact, so that a target of half a word stays one."""
    share, most = Fraction(share), Fraction(most)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, active = dict.fromkeys(names, Fraction(0)), share * sum(sizes.values()), set(names)
    while left > 0 and active:
        per, left = left / sum(weight[s] for s in active), Fraction(0)
        for s in list(active):
            target[s] += per * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                active.discard(s)
    return target


def test_sources_meet_their_targets(spark, documents):
    sources = ["a", "b", "c", "d", None, "é"]
    rows = [(i, " ".join(["w"] * (i % 17)), sources[min(i % 11, 5)]) for i in range(400)]
    rows += [(1000, None, "empty"), (1001, "x y\tz", None)]
    docs = documents(rows)
    mixed = mix_sources(docs, word_count(F.col("text")))
    found = mixed.collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += n
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * n
    target = water_fill(sizes)
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    again = mix_sources(docs.repartition(5), word_count(F.col("text")))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, found))
    copies = repeat_taken(mixed, word_count(F.col("text")))
    assert copies.select(F.sum(word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_empty_table(spark, documents):
    assert mix_sources(documents([]), word_count(F.col("text"))).count() == 0
    assert [r.taken for r in mix_sources(documents([(1, None), (2, " ")]), word_count(F.col("text"))).collect()] == [0, 0]
