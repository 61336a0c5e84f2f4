"""Suffix-rule stemming of token arrays, driven by a rule table.

A rule is (step, position, suffix, min_stem, replacement, exceptions). It applies to a
word that ends with the suffix, keeps at least ``min_stem`` characters before it and is
not one of the exceptions; applying it swaps the suffix for the replacement. A step
applies its first applicable rule by position. Per token the steps run as: plural (0)
if the word ends in 's'; feminine (1) if it then ends in 'a'; augmentative (3); adverb
(2); noun (4); verb (5) only if the noun step changed nothing; vowel (6) only if the
noun and verb steps both changed nothing.

The rules become one ``CASE`` expression per step inside ``transform`` over the token
array: the work is a narrow, per-row map with no shuffle, however large the corpus.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from feira.functions.text import sql_string

PLURAL, FEMININE, ADVERB, AUGMENTATIVE, NOUN, VERB, VOWEL = range(7)


def load_rules(rules: DataFrame) -> dict[int, list[tuple]]:
    """Fetch the rule table, which is compiled into the expression, grouped by step in position order."""
    rows = rules.select("step", "position", "suffix", "min_stem", "replacement", "exceptions") \
        .distinct().collect()
    by_step: dict[int, list[tuple]] = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.step, r.position)):
        by_step[int(r.step)].append((r.suffix, int(r.min_stem), r.replacement, list(r.exceptions or [])))
    return dict(by_step)


def _step_case(var: str, rules: list[tuple]) -> str:
    if not rules:
        return var
    branches = []
    for suffix, min_stem, replacement, exceptions in rules:
        cond = [f"endswith({var}, {sql_string(suffix)})",
                f"char_length({var}) - {len(suffix)} >= {min_stem}"]
        if exceptions:
            cond.append(f"NOT array_contains(array({', '.join(sql_string(e) for e in exceptions)}), {var})")
        new = f"concat(substring({var}, 1, char_length({var}) - {len(suffix)}), {sql_string(replacement)})"
        branches.append(f"WHEN {' AND '.join(cond)} THEN {new}")
    return f"CASE {' '.join(branches)} ELSE {var} END"


def stem_tokens_sql(tokens_expr: str, rules: dict[int, list[tuple]]) -> str:
    """SQL expression mapping a token array to its stems, one per token, order kept."""
    def step(arr: str, body: str) -> str:
        return f"transform({arr}, w -> {body})"

    a = step(tokens_expr, f"CASE WHEN endswith(w, 's') THEN {_step_case('w', rules.get(PLURAL, []))} ELSE w END")
    a = step(a, f"CASE WHEN endswith(w, 'a') THEN {_step_case('w', rules.get(FEMININE, []))} ELSE w END")
    a = step(a, _step_case("w", rules.get(AUGMENTATIVE, [])))
    a = step(a, _step_case("w", rules.get(ADVERB, [])))
    noun = _step_case("w", rules.get(NOUN, []))
    verb = _step_case("w", rules.get(VERB, []))
    vowel = _step_case("w", rules.get(VOWEL, []))
    return step(a, f"CASE WHEN ({noun}) != w THEN ({noun}) WHEN ({verb}) != w THEN ({verb}) ELSE ({vowel}) END")
