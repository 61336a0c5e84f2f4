"""Remove passages that an earlier document already has, by looking its phrases up in a reference index.

All documents together are the reference. A phrase is a run of 13 words, and the index tells for
each phrase the smallest document id that has it. Every phrase of a document is looked up, and
neighbouring ones that occur in earlier documents are joined into factors, the runs to remove.

The index is dealt out by anchors: the smallest hash among the short word runs in a phrase. Equal
phrases have equal anchors, and neighbouring phrases mostly share theirs, so one row carries a
whole stretch of phrases to the block of the index that decides them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.words import ngram_hashes, word_hashes
from feira.sources.tables import table_path

PHRASE_WORDS = 13
ANCHOR_WORDS = 5
HASH_BYTES = 6          # of each phrase, next to its anchor

STRETCHES = "anchor int, id long, start long, phrases binary"
FACTORS = "id long, start long, words long"


def _anchors(words: np.ndarray, phrase: int) -> np.ndarray:
    """Per phrase, the smallest hash of its short word runs."""
    runs, width = ngram_hashes(words, min(ANCHOR_WORDS, phrase)), phrase - min(ANCHOR_WORDS, phrase) + 1
    covered = 1
    while covered < width:      # minima over twice as many runs each time
        step = min(covered, width - covered)
        runs = np.minimum(runs[:-step], runs[step:])
        covered += step
    return runs


def _stretches(batches: Iterator[pa.RecordBatch], phrase: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            parts = []
            for doc, text in zip(batch.column(0)[at:at + 256], batch.column(1)[at:at + 256]):
                words = word_hashes(text.as_py() or b"")
                if len(words) < phrase or not doc.is_valid:
                    continue
                anchors, phrases = _anchors(words, phrase), ngram_hashes(words, phrase)
                starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                parts.append((anchors[starts], np.full(len(starts), doc.as_py()), starts, np.diff(starts, append=len(anchors)), phrases))
            if parts:
                anchors, docs, starts, counts, phrases = map(np.concatenate, zip(*parts))
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * HASH_BYTES
                hashes = np.ascontiguousarray(phrases.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
                blobs = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])
                # Phrases of one anchor are told apart by their own hashes, so half of the anchor is enough to deal them out.
                yield pa.RecordBatch.from_arrays([pa.array(anchors.astype(np.uint32).view(np.int32)), pa.array(docs, pa.int64()),
                                                  pa.array(starts, pa.int64()), blobs], names=["anchor", "id", "start", "phrases"])


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look stretches up, sorted by anchor and id; report runs of phrases that a smaller id has as well.

    Of earlier batches only the phrases of the anchor that continues are kept, each with its first id.
    """
    open_anchor, seen_keys, seen_ids = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, ids, starts = (batch.column(k).to_numpy() for k in range(3))
        blobs = batch.column(3)
        offsets = np.frombuffer(blobs.buffers()[1], np.int32)[blobs.offset:blobs.offset + len(blobs) + 1] // HASH_BYTES
        hashes = np.frombuffer(blobs.buffers()[2], np.uint8)[offsets[0] * HASH_BYTES:offsets[-1] * HASH_BYTES]
        keys = np.pad(hashes.reshape(-1, HASH_BYTES), ((0, 0), (0, 8 - HASH_BYTES))).view("<u8").ravel()
        row = np.repeat(np.arange(len(anchors)), np.diff(offsets))
        if anchors[0] != open_anchor:
            seen_keys, seen_ids = seen_keys[:0], seen_ids[:0]
        every_key, every_id = np.concatenate([seen_keys, keys]), np.concatenate([seen_ids, ids[row]])
        distinct, first, inverse = np.unique(every_key, return_index=True, return_inverse=True)
        earlier = every_id[first][inverse[len(seen_keys):]] < ids[row]
        open_anchor = anchors[-1]
        # The phrases of the last anchor, with the first id that has each.
        tail = np.flatnonzero(anchors[row] == open_anchor)
        if anchors[0] == open_anchor:
            seen_keys, seen_ids = distinct, every_id[first]
        else:
            seen_keys, at = np.unique(keys[tail], return_index=True)
            seen_ids = ids[row][tail][at]
        edge = np.diff(np.concatenate([[False], earlier, [False]]).astype(np.int8))
        new_row = np.flatnonzero(np.diff(row)) + 1
        cut = new_row[earlier[new_row] & earlier[new_row - 1]]      # a run never passes from one stretch into the next
        begin = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
        end = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut]))
        if len(begin):
            at = row[begin]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at]), pa.array(starts[at] + begin - (offsets[at] - offsets[0])), pa.array(end - begin)],
                names=["id", "start", "words"])


def _remove(batches: Iterator[pa.RecordBatch], phrase: int) -> Iterator[pa.RecordBatch]:
    """Drop the words that factors cover."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, factors in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or b"").split()
            keep = words
            if factors.is_valid:
                covered = np.zeros(len(words) + 1, np.int64)
                for factor in factors.as_py():
                    covered[factor["start"]] += 1
                    covered[factor["start"] + factor["words"] + phrase - 1] -= 1
                keep = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
            counts.append(len(words))
            removed.append(len(words) - len(keep))
            kept.append(b" ".join(keep))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.binary())], names=["id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             phrase: int = PHRASE_WORDS) -> DataFrame:
    """One row per input row: integer id, ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by spaces.

    A word goes if some run of ``phrase`` words around it also stands in a document with a smaller id.
    This is judged on the input, not on what is left. Null texts have no words. Rows without an id neither lose
    words nor take them from others, and rows that repeat an id count as one document. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    factors = (texts.mapInArrow(lambda b: _stretches(b, phrase), STRETCHES)
               .repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(_factors, FACTORS)
               .groupBy("id").agg(F.collect_list(F.struct("start", "words")).alias("factors")))
    return (texts.join(factors, "id", "left").select("id", "text", "factors")
            .mapInArrow(lambda b: _remove(b, phrase), "id long, n_words long, n_removed long, kept binary")
            .select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text")))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the passages of 13 words that earlier documents have."""
    return (remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
