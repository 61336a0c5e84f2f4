"""Context-triggered piecewise hashes: fingerprints that stay similar when a text is edited.

A rolling hash over seven bytes decides where pieces end, so an edit moves no boundary but its own.
Each piece gives one character. Piece sizes come in powers of two, and a fingerprint holds the
signatures for its own size and the next, so texts of different length can be compared where a size is
common to both. Likeness is one minus the edit distance of two signatures per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.words import mix

SIGNATURE_LENGTH = 64
MOST_PIECES = 2 * SIGNATURE_LENGTH
SMALLEST_PIECE = 4
WINDOW = 7
BLOCK = 1 << 20
DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the last seven bytes at each place (fewer at the start)."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint32), data.astype(np.uint32) + np.uint32(1)])
    h = np.zeros(len(data), np.uint32)
    for k in range(WINDOW):
        h = h * np.uint32(0x01000193) + padded[k:k + len(data)]
    return h ^ (h >> np.uint32(15))


def _pieces(h: np.ndarray, mixed: np.ndarray, width: int) -> np.ndarray:
    """One value per piece. Of a series of pieces that repeats, only the first counts, so that copies leave room for the rest."""
    if not len(h):
        return np.empty(0, np.uint64)
    starts = np.concatenate([[0], np.flatnonzero(h & np.uint32(width - 1) == width - 1) + 1])
    pieces = mix(np.add.reduceat(mixed, starts[starts < len(h)]))
    pairs = pieces + np.concatenate([[np.uint64(0)], pieces[:-1]]) * np.uint64(0x9E3779B97F4A7C15)
    return pieces[np.sort(np.unique(pairs, return_index=True)[1])]


def fingerprint(text: bytes) -> str:
    """``size:signature:signature at twice the size``; an empty text has empty signatures."""
    size = SMALLEST_PIECE
    while size * SIGNATURE_LENGTH < len(text):
        size *= 2
    data = np.frombuffer(text, np.uint8)
    hashes = [_rolling(data[max(0, at - WINDOW + 1):at + BLOCK])[min(at, WINDOW - 1):] for at in range(0, len(data), BLOCK)]
    h = np.concatenate(hashes) if hashes else np.empty(0, np.uint32)
    mixed = mix(h.astype(np.uint64))
    pieces = _pieces(h, mixed, size)
    while len(pieces) < SIGNATURE_LENGTH // 2 and size > SMALLEST_PIECE:        # a text with few boundaries gets smaller pieces
        size //= 2
        pieces = _pieces(h, mixed, size)
    while len(pieces) > MOST_PIECES:
        size *= 2
        pieces = _pieces(h, mixed, size)
    signatures = [DIGITS[(p >> np.uint64(58)).astype(np.int64)].tobytes().decode() for p in (pieces, _pieces(h, mixed, 2 * size))]
    return f"{size}:{signatures[0]}:{signatures[1]}"


def _fingerprints(batches: Iterator[pa.RecordBatch], texts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [pa.array([fingerprint(t.as_py() or b"") for t in column], pa.string()) for column in batch.columns[:texts]]
        yield pa.RecordBatch.from_arrays([*prints, *batch.columns[texts:]], names=batch.schema.names)


def add_fingerprints(docs: DataFrame, id_col: str, *text_cols: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: its id, the columns to ``keep``, and each text column's fingerprint in its place.

    A null text counts as empty; equal texts have equal fingerprints. Texts are read whole, however long. An empty table stays empty.
    """
    rows = docs.select(*[F.col(c).cast("binary") for c in text_cols], id_col, *keep)
    kinds = {**dict(rows.dtypes), **dict.fromkeys(text_cols, "string")}
    return rows.mapInArrow(lambda b: _fingerprints(b, len(text_cols)), ", ".join(f"`{c}` {kinds[c]}" for c in rows.columns))


def likeness(left: Column, right: Column) -> Column:
    """From 0 to 1: the best likeness of two fingerprints at a piece size that both have; 0 without one."""
    a, b = F.split(left, ":"), F.split(right, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def like(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (F.when(left == right, 1.0).when(size_a == size_b, F.greatest(like(a[1], b[1]), like(a[2], b[2])))
            .when(size_a == 2 * size_b, like(a[1], b[2])).when(size_b == 2 * size_a, like(a[2], b[1])).otherwise(0.0))
