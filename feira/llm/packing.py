"""Pack tokenised documents into training sequences of fixed length with next to no padding.

Documents are tokenised and cut where a whole sequence is full. What remains of each is packed by
minimum bin slack: subset sums over the lengths at hand, held as the bits of one integer, find the
pieces that fill a sequence closest to its capacity. Any slack takes the head of another piece.

Each task packs its own share of the documents as it reads them, so nothing is shuffled, and holds only
a pool of remainders of limited size. Rerun tasks give the same sequences.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feira.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
POOL_SEQUENCES = 64     # remainders worth this many sequences are gathered before half of them are packed

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}       # not in the vocabulary's file
# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """A byte-pair encoding from a file of base64 tokens and ranks."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def _thorough_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary.removesuffix(".tiktoken") + ".json")


def token_ids(text: str, vocabulary: str) -> list[int]:
    """The text's ids. The fast tokenizer gives up on very long runs of white space; a slower one takes these texts."""
    try:
        return load_tokenizer(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return _thorough_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def closest_fill(counts: dict[int, int], capacity: int) -> list[int]:
    """The lengths, each at most as often as counted, whose sum comes closest to the capacity from below."""
    reached, steps, full = 1, [], 1 << capacity
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            more = reached | (reached << length) & (2 * full - 1)
            if more == reached:
                break
            steps.append((length, reached))
            reached = more
        if reached & full:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class _Packer:
    """Deals pieces (document, start, document tokens, ids) out to numbered sequences."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.pool, self.waiting, self.rows = defaultdict(list), 0, []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            self._put([(doc, at, len(ids), ids[at:at + self.size])])
        if whole < len(ids):
            self._keep((doc, whole, len(ids), ids[whole:].copy()))
        if self.waiting >= POOL_SEQUENCES * self.size:
            self.pack(POOL_SEQUENCES * self.size // 2)

    def pack(self, leave: int) -> None:
        while self.waiting >= max(leave, self.size):
            self._fill(self.size)

    def finish(self) -> None:
        """Cut the last, incomplete sequence into powers of two, which need no padding."""
        self.pack(0)
        while self.waiting:
            self._fill(1 << self.waiting.bit_length() - 1)

    def _keep(self, piece) -> None:
        self.pool[len(piece[3])].append(piece)
        self.waiting += len(piece[3])

    def _take(self, length: int):
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= length
        return piece

    def _fill(self, capacity: int) -> None:
        pieces = [self._take(n) for n in closest_fill({n: len(p) for n, p in self.pool.items()}, capacity)]
        slack = capacity - sum(len(p[3]) for p in pieces)
        if slack:       # every piece left is longer than the slack
            doc, start, tokens, ids = self._take(min(self.pool))
            pieces.append((doc, start, tokens, ids[:slack]))
            self._keep((doc, start + slack, tokens, ids[slack:]))
        self._put(pieces)

    def _put(self, pieces: list) -> None:
        offset = 0
        for doc, start, tokens, ids in pieces:
            self.rows.append((doc, start, len(ids), tokens, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def drain(self) -> pa.RecordBatch:
        names = [field.split()[0] for field in PIECES.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: str, size: int) -> Iterator[pa.RecordBatch]:
    packer = _Packer(size, TaskContext.get().partitionId() << 36)
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            ids = token_ids(text.as_py() or "", vocabulary)
            packer.add(doc.as_py(), np.array([*ids, END_OF_DOCUMENT], "<u4"))
            if len(packer.rows) >= 1000:
                yield packer.drain()
    packer.finish()
    yield packer.drain()


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence, with its token ids as little-endian 32-bit numbers.

    ``start`` is the piece's place in its document, ``offset`` that in its sequence, ``doc_tokens`` the document's length.
    Each document ends with an end token, so null and empty texts have one token. Every sequence has ``size`` tokens but for
    the last ones of a task, whose lengths are powers of two. ``vocabulary`` is a file that every
    executor can read, with the same vocabulary as ``.json`` beside it. ``<|endoftext|>`` in a text is one special token. Repeated rows are packed each by itself; an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return texts.mapInArrow(lambda b: _pack(b, vocabulary, size), PIECES).withColumnRenamed("doc_id", id_col)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return (pack_documents(spark.read.parquet(table_path(data_dir, "documents")), vocabulary)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
