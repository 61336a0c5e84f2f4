import random

from feira.llm.fingerprints import BLOCK, add_fingerprints, fingerprint, likeness
from pyspark.sql import functions as F


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def test_likeness_follows_edits(spark):
    rng, rows = random.Random(4), []
    for i in range(40):
        text = words(rng, rng.choice((60, 300, 2000)))
        third = len(text) // 3
        rows.append((i, text, text, text[:third] + " some new words " + text[third:], text + words(rng, 60 * len(text) // 360),
                     words(rng, len(text) // 6)))
    rows += [(100, None, "", "", "", "x"), (101, "a", "a", "a", "a", "🙂" * 20), (102, "a" * 90_000, "a" * 90_000, "a" * 90_000, "a" * 180_000, "")]
    texts = ("text", "same", "edited", "doubled", "other")
    docs = spark.createDataFrame(rows, "id long, text string, same string, edited string, doubled string, other string")
    found = add_fingerprints(docs, "id", *texts).select("id", *[likeness(F.col("text"), F.col(c)).alias(c) for c in texts[1:]]).collect()
    assert len(found) == len(rows)
    assert all(r.same == 1.0 for r in found) and all(0 <= v <= 1 for r in found for v in r[1:])
    usual = [r for r in found if r.id < 100]
    assert all(r.edited > 0.8 and r.other < 0.35 for r in usual)
    assert sum(r.doubled > 0.3 for r in usual) > 30     # compared at the piece size that both have


def test_blocks_do_not_show():
    rng = random.Random(1)
    long = words(rng, BLOCK // 6 + 5000).encode()
    tail = fingerprint(long).split(":")[1]
    assert tail[5:] in fingerprint(b"x" + long).split(":")[1]
    assert fingerprint(b"") == "4::"


def test_repetitive_texts_that_differ_in_half(spark):
    rng = random.Random(9)
    one, two, three = (words(rng, 40) + " " for _ in range(3))
    rows = [(one * 600 + two * 600, one * 600 + three * 600, one * 500 + two * 700)]
    docs = spark.createDataFrame(rows, "a string, b string, c string").selectExpr("1 as id", "*")
    found = add_fingerprints(docs, "id", "a", "b", "c").select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert found[0] < 0.75 < 0.9 < found[1]
    assert all(len(part) <= 128 for part in fingerprint((one + two).encode() * 5000).split(":")[1:])
    assert add_fingerprints(docs.limit(0), "id", "a").count() == 0
