"""Portuguese review-text preparation as Spark SQL expressions.

Every step is written as SQL expression text, so the same code serves DataFrame jobs
(through ``F.expr``) and a saved model, whose ``SQLTransformer`` stage carries the
text preparation with it. All steps are JVM-side regex and higher-order functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning steps applied in order, each to the previous result: name, pattern, replacement.
# Patterns are Java regular expressions; \p{L}, \p{N} and \p{Nd} are Unicode classes.
CLEANING_STEPS = (
    ("line_breaks", r"[\n\r]", " "),
    ("links", r"https?://[!$-_a-z]+", " link "),
    ("dates", r"(?:[0-2][0-9]|3[01])[/.](?:0[0-9]|1[0-2])[/.]\p{Nd}{2,4}", " data "),
    ("money", r"R?\$ *\p{Nd}+[,.]\p{Nd}+", " dinheiro "),
    ("numbers", r"[0-9]+", " numero "),
    ("negation", r"[nN][ãÃaA][oO]|[ñÑ]|[ ][nN][ ]", " negação "),
    ("symbols", r"[^\p{L}\p{N}_]", " "),
    ("whitespace", r"\s+", " "),
)

# Default Portuguese stop words removed from cleaned review tokens.
STOP_WORDS = tuple("""
a à ao aos as até com como da das de do dos e é ela ele em entre era eu foi isso já lhe mais mas me meu
minha na nas no nos o os ou para pela pelo por que se sem seu sua só também um uma
""".split())

# A vectoriser term: a maximal run of two or more letters, digits or underscores.
TERM_PATTERN = r"([\p{L}\p{N}_]{2,})"


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _raw(pattern: str) -> str:
    # Raw literal: backslashes reach the regex engine untouched.
    if "'" in pattern:
        return sql_string(pattern)
    return "r'" + pattern + "'"


def clean_text_sql(expr: str, steps: Sequence[tuple[str, str, str]] = CLEANING_STEPS) -> str:
    """Nested ``regexp_replace`` calls for ``steps``, then trailing spaces removed."""
    out = expr
    for _, pattern, repl in steps:
        out = f"regexp_replace({out}, {_raw(pattern)}, {sql_string(repl)})"
    return f"rtrim({out})"


def _word_list(words: Iterable[str]) -> str:
    return "array(" + ", ".join(sql_string(w) for w in words) + ")"


def tokens_sql(expr: str, stop_words: Iterable[str] = STOP_WORDS) -> str:
    """Lower-cased whitespace tokens of a text, empty pieces and stop words removed, order kept."""
    stop = _word_list(stop_words)
    return (f"filter(split(lower({expr}), r'\\s+'), t -> t != '' AND NOT array_contains({stop}, t))")


def terms_sql(tokens_expr: str, stop_words: Iterable[str] = STOP_WORDS) -> str:
    """Vectoriser terms of stemmed tokens: runs of 2+ word characters of the joined text,
    stop words removed again."""
    stop = _word_list(stop_words)
    return (f"filter(regexp_extract_all(array_join({tokens_expr}, ' '), {_raw(TERM_PATTERN)}, 1), "
            f"t -> NOT array_contains({stop}, t))")


def clean_text(c: str | Column, steps=CLEANING_STEPS) -> Column:
    """Column form of :func:`clean_text_sql`."""
    return F.expr(clean_text_sql(_sql_ref(c), steps))


def tokens(c: str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    return F.expr(tokens_sql(_sql_ref(c), stop_words))


def clean_text_stages(c: str, steps=CLEANING_STEPS) -> list[Column]:
    """Every intermediate stage of the cleaning, one column per step, for inspection."""
    out, expr = [], _sql_ref(c)
    for name, pattern, repl in steps:
        expr = f"regexp_replace({expr}, {_raw(pattern)}, {sql_string(repl)})"
        out.append(F.expr(expr if name != steps[-1][0] else f"rtrim({expr})").alias(f"after_{name}"))
    return out


def _sql_ref(c) -> str:
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    raise TypeError("pass the column name")
