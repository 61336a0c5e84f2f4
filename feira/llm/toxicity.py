"""Toxicity scores from a learned lexicon that also catches misspelled terms.

A word is matched by running its Levenshtein automaton over the trie of the lexicon, so all terms within
one edit are found in a single walk. Hits add up within a window of words. Mentions inside quotation
marks or after reporting words are summed apart from direct abuse, and a logistic model that is fitted on both
sums decides how much each counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.sources.tables import table_path

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W_]+(?:[*@$!#+|][^\W_]+)*")      # a word in which digits or symbols may stand for letters
LEAST_EDITABLE = 3          # letters; shorter words must match exactly
WINDOW_WORDS = 60
REJECT = 0.7
FIT_ROWS = 3000             # texts of each label that the lexicon and the weights are fitted on
LEAST_USE = 4               # a term must be used this often in toxic texts,
LEAST_RATIO = 20.0          # be this much more frequent there than in others,
MOST_CHANCE = 1e-4          # and be spread like that by chance with at most this probability
REPORTING = frozenset("said says wrote called quote quoted dijo llamó dit écrit sagte schrieb".split())
QUOTED = re.compile(r"""["“„«][^"“”„«»\n]+["“”»]""")
CACHED_WORDS = 200_000


class TermTrie:
    """A lexicon that finds its terms within one edit of a word."""

    def __init__(self, terms: dict[str, float], known: frozenset[str] = frozenset()):
        self.terms, self.known, self.root = terms, known, {}
        self.longest = max(map(len, terms), default=0)
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        # One edit leaves the first or the second half of a term as it is, so few words need the walk.
        editable = [t for t in terms if len(t) >= LEAST_EDITABLE]
        self.halves = {(len(t), t[:len(t) // 2]) for t in editable} | {(-len(t), t[len(t) // 2:]) for t in editable}

    def match(self, word: str) -> float:
        """The weight of the term that the word spells, exactly or with one edit; 0 for none.

        Words that are known from clean texts only match exactly.
        """
        if word in self.terms:
            return self.terms[word]
        size = len(word)
        if size < LEAST_EDITABLE - 1 or size > self.longest + 1 or word in self.known:
            return 0.0
        sizes = (size - 1, size, size + 1)
        if any((-n, word[n // 2 - n:]) in self.halves for n in sizes):
            found = self.within_one_edit(word)
        elif any((n, word[:n // 2]) in self.halves for n in sizes):
            found = self.within_one_edit(word, (size - 1) // 2)
        else:
            return 0.0
        return max((self.terms[t] for t in found if len(t) >= LEAST_EDITABLE), default=0.0)

    def within_one_edit(self, word: str, exact_letters: int = 0) -> list[str]:
        """Walk the trie with the word's automaton: bit i of a state stands for i letters of the word read.

        The first ``exact_letters`` are taken as they are.
        """
        start = self.root
        for letter in word[:exact_letters]:
            start = start.get(letter)
            if start is None:
                return []
        places, accept, found = defaultdict(int), 1 << len(word), []
        for i, letter in enumerate(word):
            places[letter] |= 1 << i
        # States without an edit, and with at most one, which may have skipped a letter.
        stack = [(start, 1 << exact_letters, 3 << exact_letters)]
        while stack:
            node, exact, edited = stack.pop()
            for letter, below in node.items():
                if not letter:
                    if (exact | edited) & accept:
                        found.append(below)
                    continue
                same = places.get(letter, 0)
                next_exact = (exact & same) << 1
                next_edited = (edited & same) << 1 | exact | exact << 1 | next_exact << 1
                if (next_exact | next_edited) & (2 * accept - 1):
                    stack.append((below, next_exact, next_edited & (2 * accept - 1)))
        return found


@dataclass
class ToxicityModel:
    """A lexicon and the weights of (constant, direct abuse, quoted mentions)."""

    trie: TermTrie
    weights: np.ndarray
    seen: dict[str, float] = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "seen": {}}

    def hits(self, words: set[str]) -> dict[str, float]:
        """The words that match a term. Results are remembered, up to a limit, for the words to come."""
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
        for word in words.difference(self.seen):
            self.seen[word] = max(map(self.trie.match, {word, *WORD.findall(word)}))
        return {w: weight for w in words if (weight := self.seen[w])}

    def features(self, text: str) -> tuple[float, float, float]:
        """1, and the highest sums of direct and of quoted hits within a window, on a logarithmic scale."""
        lower = text.lower()
        hits = self.hits(set(DISGUISED.findall(lower)))
        if not hits:
            return 1.0, 0.0, 0.0
        quoted = [m.span() for m in QUOTED.finditer(lower)]
        found = {False: [], True: []}
        previous = ["", "", ""]
        for place, m in enumerate(DISGUISED.finditer(lower)):
            if m[0] in hits:
                mention = not REPORTING.isdisjoint(previous) or any(a < m.start() < b for a, b in quoted)
                found[mention].append((place, hits[m[0]]))
            previous = [*previous[1:], m[0]]
        return 1.0, *(float(np.log1p(_densest(found[mention]))) for mention in (False, True))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.weights, self.features(text)))))


def _densest(hits: list[tuple[int, float]]) -> float:
    """The largest sum of weights within one window of words."""
    best = total = 0.0
    first = 0
    for place, weight in hits:
        total += weight
        while hits[first][0] <= place - WINDOW_WORDS:
            total -= hits[first][1]
            first += 1
        best = max(best, total)
    return best


def _chance(use: int, clean: int, toxic_texts: int, clean_texts: int) -> float:
    """Chernoff's bound on the probability that a word which both kinds of text use alike falls at least as often on toxic ones."""
    evenly = (use + clean) / (toxic_texts + clean_texts)
    surprise = sum(n * np.log(n / (evenly * texts)) for n, texts in ((use, toxic_texts), (clean, clean_texts)) if n)
    return float(np.exp(-surprise)) if use > evenly * toxic_texts else 1.0


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> TermTrie:
    """Terms that toxic texts use much more than others, weighted by their log ratio.

    A term's use is the number of texts that have it, or of different words before it if those are
    fewer, so that copies of one text and repetition within a text count once. Quoted passages don't count.
    Rare terms are learned as well, if their use is too one-sided for chance.
    """
    texts = [QUOTED.sub(" ", text.lower()) for text in texts]
    number = Counter(w for text, label in zip(texts, toxic) if label for w in set(WORD.findall(text)))
    number = {w: n for w, n in number.items() if n >= LEAST_USE and len(w) > 2}
    before, clean = defaultdict(set), Counter()
    for text, label in zip(texts, toxic):
        words = WORD.findall(text)
        if label:
            for previous, word in zip(["", *words], words):
                if word in number:
                    before[word].add(previous)
        else:
            clean.update(number.keys() & set(words))
    shares = [max(1, int((toxic == k).sum())) for k in (0, 1)]
    terms = {}
    for word, n in number.items():
        use = min(n, len(before[word]))
        ratio = (use / shares[1]) / ((clean[word] + 0.1) / shares[0])
        if use >= LEAST_USE and ratio >= LEAST_RATIO and _chance(use, clean[word], shares[1], shares[0]) <= MOST_CHANCE:
            terms[word] = float(np.log(ratio))
    trie = TermTrie(terms)
    known = {w for text, label in zip(texts, toxic) if not label
             for w in set(WORD.findall(text)) if w not in terms and trie.match(w)}
    return TermTrie(terms, frozenset(known))


def draw_training_rows(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """About ``fit_rows`` texts of each label (all, if there are fewer), with the rows that each stands for.

    Rows are drawn by a hash of their id. A third of all ids is held out, and rows without a label are left out.
    """
    learn = labels.where((F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1) & F.col("toxic").isin(0, 1))
    counts = {r.toxic: r["count"] for r in learn.groupBy("toxic").count().collect()}
    stands_for = F.when(F.col("toxic") == 1, max(1.0, counts.get(1, 0) / fit_rows)).otherwise(max(1.0, counts.get(0, 0) / fit_rows))
    drawn = (learn.select("doc_id", "toxic", stands_for.alias("stands_for"))
             .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 / F.col("stands_for")))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")      # bounded by fit_rows


def fit_toxicity(rows: DataFrame) -> ToxicityModel:
    """Fit on a bounded table of (text, toxic, stands_for). Null texts are empty; without both labels every score is low."""
    sample = sorted(rows.select(F.coalesce("text", F.lit("")), F.col("toxic").cast("int"), "stands_for").collect())
    texts, toxic = [r[0] for r in sample], np.array([r[1] for r in sample], int)
    model = ToxicityModel(learn_lexicon(texts, toxic), np.array([-4.0, 0.0, 0.0]))
    if len(set(toxic)) == 2:
        model.weights = _logistic(np.array([model.features(t) for t in texts]), toxic, np.array([r[2] for r in sample]))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Weights of a logistic model with a small quadratic penalty, by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), penalty * np.diag([0.01, *[1.0] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (importance * (p - y)) + ridge @ w
        step = np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + ridge, slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array([model.score(text.as_py() or "") for text in batch.column(0)], pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], names=[*batch.schema.names[1:], "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   keep: bool = False) -> DataFrame:
    """One row per input row: its id (or with ``keep`` all its columns) and ``score`` from 0 to 1.

    Null and empty texts score like texts without any hit. An input column named score is replaced.
    """
    rows = (docs if keep else docs.select(id_col, text_col)).drop("score")
    rows = rows.select(F.col(text_col).cast("string").alias("_scored"), *(rows.columns if keep else [id_col]))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[1:])
    return rows.mapInArrow(lambda b: _score(b, model), f"{kinds}, score double")


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the rows marked that the model never saw."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_toxicity(draw_training_rows(docs, spark.read.parquet(table_path(data_dir, "labels"))))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= REJECT).cast("int").alias("predicted"))
