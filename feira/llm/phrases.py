"""Mine the word pairs and triples that belong together, per language, in two passes over the texts.

1. Every shard of texts is mined completely at a local support lowered in proportion to its size. A phrase with
   enough uses overall reaches that support in at least one shard. Shards report hashes with their counts, and
   what all of them report for a hash, plus what they may have left out, bounds its uses from above.
2. Phrases whose bound reaches the support are counted again, exactly and by their words.

Between the passes, the candidates are kept as a bitmap of fixed size. Where hashes collide, a rare phrase is
counted in vain; no frequent one is ever missed. With more shards than the support has units, the local support is 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feira.llm.words import mix
from feira.session import cut_lineage
from feira.sources.tables import table_path

LEAST_USES = 10
MOST_WORDS = 3
PHRASES_PER_LANGUAGE = 2000
CONTAINED_PERCENT = 50      # a phrase is dropped if a longer one has at least this share of its uses

SHARD_BYTES = 1 << 22       # text that a task mines at once
BUCKET_BYTES = 1 << 22      # text per bucket of hashes, which bounds what a task merges at once
HASH_BITS, FILTER_BITS = 48, 28
LEAST_BUCKET_BITS, MOST_BUCKET_BITS = 8, 25
UNKNOWN = "und"

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAPS = _BREAKS.copy()
_GAPS[list(b" \t")] = True
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_VALUES = np.random.default_rng(20240302).integers(0, 1 << 62, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 20            # bytes whose words are hashed at once


def _words(text: bytes) -> tuple[np.ndarray, ...]:
    """Start, end, hash and piece of each word; words of the same piece have no break between them."""
    data = np.frombuffer(text, np.uint8)
    found, at, piece = [], 0, 0
    while at < len(data):
        size = _BLOCK
        while at + size < len(data):
            gaps = np.flatnonzero(_GAPS[data[at:at + size]])
            if len(gaps):
                size = int(gaps[-1]) + 1
                break
            size *= 2       # one word longer than a block
        block = data[at:at + size]
        inside = ~_GAPS[block]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        pieces = np.cumsum(_BREAKS[block]) + piece
        if len(starts):
            lengths = ends - starts
            offsets = np.cumsum(lengths) - lengths
            places = np.arange(int(lengths.sum())) - np.repeat(offsets, lengths)
            sums = np.add.reduceat(_BYTE_VALUES[block[inside]] * _PLACE_VALUES[places % len(_PLACE_VALUES)], offsets)
            found.append((starts + at, ends + at, mix(sums), pieces[starts]))
        piece = int(pieces[-1])
        at += size
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, bytes]]:
    """Lower-case texts by language, a shard at a time. A line break keeps documents apart."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            held.setdefault(lang.as_py(), []).append(data.lower().replace(b"\t", b" "))
            size += len(data) + 1
            if size >= SHARD_BYTES:
                yield {lang: b"\n".join(texts) for lang, texts in held.items()}
                held, size = {}, 0
    if held:
        yield {lang: b"\n".join(texts) for lang, texts in held.items()}


class _Phrases:
    """All phrases of one language's texts: for each length, the first words of the phrases and their hashes."""

    def __init__(self, lang: str, text: bytes):
        self.text = text
        self.starts, self.ends, words, pieces = _words(text)
        seed = np.uint64(int.from_bytes(lang.encode(), "little") % ((1 << 61) - 1))
        self.firsts, self.hashes = [], []
        running = np.full(len(words), seed, np.uint64)
        for n in range(1, MOST_WORDS + 1):
            count = max(len(words) - n + 1, 0)
            running = (running[:count] ^ words[n - 1:]) * np.uint64(0xD6E8FEB86659FD93)
            running ^= running >> np.uint64(32)
            inside = np.flatnonzero(pieces[:count] == pieces[n - 1:]) if n > 1 else np.arange(count)
            self.firsts.append(inside)
            self.hashes.append(running[inside] * np.uint64(0x9E3779B97F4A7C15))

    def words(self, firsts: np.ndarray, n: int) -> list[bytes]:
        """The phrases of n words that begin at these words, joined by single spaces."""
        starts, ends = self.starts[firsts], self.ends[firsts + n - 1]
        found = [self.text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        letters = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        for k in np.flatnonzero(ends - starts != letters[firsts + n] - letters[firsts] + n - 1).tolist():
            found[k] = b" ".join(found[k].split())
        return found


def _pack(values: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted hashes as gaps, one byte position after another, then the counts: mostly zeros and ones, which compress."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BITS // 8]
    return gaps.T.tobytes() + counts.astype(np.uint8).tobytes()


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(HASH_BITS // 8 + 1, -1)
    gaps = np.zeros((planes.shape[1], 8), np.uint8)
    gaps[:, :HASH_BITS // 8] = planes[:-1].T
    return np.cumsum(gaps.view("<u8").ravel().astype(np.uint64)), planes[-1].astype(np.int64)


_REPORT = pa.schema([("bucket", pa.int64()), ("left_out", pa.int64()), ("packed", pa.binary())])


def _mine(batches: Iterator[pa.RecordBatch], least: int, total: int, bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """Per shard and bucket of hashes: the locally frequent phrases, and the most uses that one left out can have."""
    for shard in _shards(batches):
        size = sum(len(text) + 1 for text in shard.values())
        support = max(1, -(-least * size // total))
        found = np.concatenate([h for lang, text in shard.items() for h in _Phrases(lang, text).hashes])
        values, counts = np.unique(found >> np.uint64(64 - HASH_BITS), return_counts=True)
        buckets = (values >> np.uint64(HASH_BITS - bucket_bits)).astype(np.int64)
        edges = np.flatnonzero(np.diff(buckets, prepend=-1, append=1 << bucket_bits))
        kept = counts >= support
        rows = []
        for a, b in zip(edges[:-1], edges[1:]):
            own = kept[a:b]
            rows.append((int(buckets[a]), support - 1, _pack(values[a:b][own], np.minimum(counts[a:b][own], min(least, 255)))))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _REPORT)], schema=_REPORT)


def _candidate_bits(batches: Iterator[pa.RecordBatch], least: int, bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """The part of the candidate bitmap that each bucket covers. Rows arrive by bucket."""
    def segment(bucket, parts, left_out):
        hashes, counts = (np.concatenate(c) for c in zip(*map(_unpack, parts)))
        values, place = np.unique(hashes, return_inverse=True)
        values = values[np.bincount(place, counts, len(values)) + left_out >= min(least, 255)]
        bits = np.zeros(1 << (FILTER_BITS - bucket_bits), bool)
        bits[((values >> np.uint64(HASH_BITS - FILTER_BITS)) & np.uint64(len(bits) - 1)).astype(np.int64)] = True
        return pa.RecordBatch.from_pydict({"bucket": [bucket], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    current, parts, left_out = None, [], 0
    for batch in batches:
        for bucket, out, packed in zip(*(column.to_pylist() for column in batch.columns)):
            if bucket != current and parts:
                yield segment(current, parts, left_out)
                parts, left_out = [], 0
            current = bucket
            parts.append(packed)
            left_out += out
    if parts:
        yield segment(current, parts, left_out)


_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n_words", pa.int32()), ("uses", pa.int64())])


def _count(batches: Iterator[pa.RecordBatch], bitmap) -> Iterator[pa.RecordBatch]:
    """Exact local counts of the candidates, by their words; a null phrase stands for all words of the language."""
    bits = bitmap.value
    for shard in _shards(batches):
        for lang, text in shard.items():
            phrases = _Phrases(lang, text)
            yield _counted(lang, [None], 0, [len(phrases.starts)])
            for n, (firsts, hashes) in enumerate(zip(phrases.firsts, phrases.hashes), 1):
                place = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                passing = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                _, first, counts = np.unique(hashes[passing], return_index=True, return_counts=True)
                words = firsts[passing[first]]
                for at in range(0, len(words), 50_000):
                    yield _counted(lang, phrases.words(words[at:at + 50_000], n), n, counts[at:at + 50_000])


def _counted(lang: str, names: list[bytes | None], n: int, uses) -> pa.RecordBatch:
    size = len(names)
    return pa.RecordBatch.from_arrays([pa.repeat(lang, size), pa.array(names, pa.binary()).cast(pa.string()),
                                       pa.repeat(pa.scalar(n, pa.int32()), size), pa.array(uses, pa.int64())], schema=_COUNTED)


def frequent_phrases(docs: DataFrame, least: int = LEAST_USES) -> DataFrame:
    """``(lang, phrase, n_words, uses)`` of all phrases of one to three words with at least ``least`` uses.

    The row of each language with a null phrase holds its number of words. Words end at spaces and tabs; letters A-Z are
    read in lower case, and phrases don't cross ``. , ; : ! ?`` or line breaks. Null texts are empty, a null language is
    ``und``, and repeated rows count each time. Texts are read whole. An empty table has no phrases.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    total = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 1
    bucket_bits = min(MOST_BUCKET_BITS, max(LEAST_BUCKET_BITS, (total // BUCKET_BYTES).bit_length()))
    reports = texts.mapInArrow(lambda b: _mine(b, least, total, bucket_bits), "bucket long, left_out long, packed binary")
    segments = (reports.repartition("bucket").sortWithinPartitions("bucket")
                .mapInArrow(lambda b: _candidate_bits(b, least, bucket_bits), "bucket long, bits binary"))
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)      # of fixed size, however many texts there are
    width = len(bitmap) >> bucket_bits
    for bucket, bits in segments.collect():
        bitmap[bucket * width:(bucket + 1) * width] = np.frombuffer(bits, np.uint8)
    shared = spark.sparkContext.broadcast(bitmap)
    counted = texts.mapInArrow(lambda b: _count(b, shared), "lang string, phrase string, n_words int, uses long")
    return (counted.groupBy("lang", "phrase", "n_words").agg(F.sum("uses").alias("uses"))
            .where((F.col("uses") >= least) | F.col("phrase").isNull()))


def _part(first: int, n: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")


def collocations(frequent: DataFrame, most: int = PHRASES_PER_LANGUAGE, contained_percent: int = CONTAINED_PERCENT) -> DataFrame:
    """The phrases of each language that are used together most consistently, with their rank.

    A phrase is cut in two where its parts fit least: ``a * a / (l * r)`` in millionths, for ``a`` uses of the phrase and ``l``
    and ``r`` of its parts; of equal cuts the first counts. Phrases that mostly occur inside a longer one are left out. Ties in
    score and uses go by phrase. The arithmetic is exact.
    """
    candidates = frequent.where("n_words > 1")
    parts = frequent.where("phrase IS NOT NULL").select("lang", F.col("phrase").alias("part"), F.col("uses").alias("part_uses"))
    cuts = F.explode(F.transform(F.sequence(F.lit(1), F.col("n_words") - 1), lambda k: F.struct(
        k.alias("k"), _part(1, k).alias("left"), F.array_join(F.slice(F.split("phrase", " "), k + 1, 9), " ").alias("right"))))
    cut = candidates.select("lang", "phrase", "n_words", F.col("uses").alias("a"), cuts.alias("cut")).select("*", "cut.*").drop("cut")
    for side, name in (("left", "l"), ("right", "r")):
        own = parts.withColumnsRenamed({"part": side, "part_uses": name})
        cut = cut.join(own, ["lang", side])
    exact = "CAST({} AS DECIMAL(15, 0))".format
    scored = cut.withColumn("score", F.expr(f"(1000000BD * {exact('a')} * {exact('a')}) DIV ({exact('l')} * {exact('r')})"))
    worst = scored.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("n_words") - n + 1), lambda at: F.array_join(F.slice(F.split("phrase", " "), at, n), " ")))))
    longer = (candidates.where("n_words > 2").select("lang", inner.alias("phrase"), "uses")
              .groupBy("lang", "phrase").agg(F.max("uses").alias("longer")))
    kept = (worst.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    words = frequent.where("phrase IS NULL").select("lang", F.col("uses").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents table."""
    return collocations(cut_lineage(frequent_phrases(spark.read.parquet(table_path(data_dir, "documents")))))
