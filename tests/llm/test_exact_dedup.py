import random
import re

from feira.llm.exact_dedup import mark_exact_duplicates


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    return sorted(((i, min(groups[k])[3], len(groups[k])) for i, text in rows
                   for k in [re.sub(r"[\x20\x09-\x0D]+", "", text or "")]), key=repr)


def test_groups_equal_brute_force(spark, documents):
    rng = random.Random(5)
    long = "".join(rng.choice("abc é") for _ in range(9000))
    rows = [(i, text) for i, text in enumerate(
        [None, "", " \t\n", "a b", "ab", "a b", long, long[:4500] + " " + long[4500:], long[:-1] + "z",
         long[:300], long[:300] + "x", "ab", "AB"] + ["".join(rng.choice("ab ") for _ in range(6)) for _ in range(80)])]
    found = mark_exact_duplicates(documents(rows)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=repr) == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_repeated_rows_clashing_columns_and_empty_table(spark, documents):
    docs = documents([(1, "same"), (1, "same"), (None, "same"), (2, "other")]).selectExpr("*", "0 as kept", "'x' as digest")
    found = mark_exact_duplicates(docs)
    assert set(found.columns) == {*docs.columns, "keep_id", "group_size"}
    kept = [r.doc_id for r in found.where("kept").collect()]
    assert sorted(kept) == [1, 2]
    assert mark_exact_duplicates(documents([])).count() == 0
