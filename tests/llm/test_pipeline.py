"""The documents below are made up for the test."""

import random

import corpus_pipeline


def test_stages_drop_copies_and_fill_sequences(spark, documents, tmp_path):
    rng = random.Random(9)
    sentence = lambda n: " ".join("".join(rng.choice("aeinrst") for _ in range(4)) for _ in range(n))
    base = sentence(120)
    rows = [(0, base, "a"), (1, base + " ", "a"), (2, base + " end", "b"), (3, None, "b"), (4, "", None)]
    rows += [(i, sentence(80), "ab"[i % 2]) for i in range(5, 40)]
    rows += [(i, sentence(40) + " snarkel " + sentence(9) + " snarkel", "a") for i in range(40, 70)]
    docs = documents(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 40)) for i in range(5, 70)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        before, docs = docs.columns, spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == before
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert left["toxicity"] == set(range(40))
    assert left["exact dedup"] == set(range(40)) - {0, 4}
    assert left["near dedup"] == left["exact dedup"] - {2}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
