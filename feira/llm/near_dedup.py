"""Near duplicates: circulant MinHash finds candidates, full word-shingle sets confirm them.

Two fixed permutations produce a whole signature: the first scatters a set over a ring, the second
assigns each place a random rank, and coordinate k reads the ranks k places further on. Signatures
are cut into bands; documents that agree on a band are candidates.

Only links that can join two components are confirmed. First every document is compared with
one member of each of its bands. Most groups are then connected, and only bands that still hold several
components are searched in full, in tiles of bounded size whose sets are compared exactly. So a
group of thousands of near copies neither emits its pairs nor meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm.graphs import components
from feira.llm.words import shingles
from feira.session import cut_lineage
from feira.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = 80         # percent
BANDS, ROWS = 40, 5     # misses a pair at 80 % with a chance of 1 in 7 million
PLACES = 1 << 20      # of the ring; a table of their ranks stays in memory
TILE_SHINGLES = 1 << 20

RESULT = ("n_shingles", "component_id", "kept")


@lru_cache(maxsize=2)
def _ranks(coordinates: int) -> np.ndarray:
    """Windows of the second permutation: row p holds the ranks of places p, p + 1, ... on the ring."""
    ranks = np.random.default_rng(1811).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:coordinates - 1]]), coordinates)


def signature(hashes: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of a set of 64-bit hashes that is not empty."""
    ranks, places = _ranks(coordinates), (hashes >> np.uint64(44)).astype(np.int64)
    least = ranks[places[:4096]].min(axis=0)
    for at in range(4096, len(places), 4096):
        least = np.minimum(least, ranks[places[at:at + 4096]].min(axis=0))
    return least


def band_hashes(hashes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit value per band of the signature; the band's number is part of it."""
    cells = signature(hashes, bands * rows).reshape(bands, rows).astype(np.uint64)
    value = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        value = (value ^ cells[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value.view(np.int64)


def _features(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, found = [], [], []
        for text in batch.column(1):
            own = shingles(text.as_py() or b"", words)
            sizes.append(len(own))
            sets.append(_digest(own) if len(own) else None)
            found.append(band_hashes(own, bands, rows) if len(own) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                                          pa.array(found, pa.list_(pa.int64()))], names=["id", "n", "digest", "bands"])


def _digest(hashes: np.ndarray) -> bytes:
    return blake2b(hashes.tobytes(), digest_size=16).digest()


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Full shingle sets of the rows whose text has the wanted digest (an id may have several texts)."""
    for batch in batches:
        sets = [shingles(text.as_py() or b"", words) for text in batch.column(1)]
        wanted = pa.array([_digest(own) == digest.as_py() for own, digest in zip(sets, batch.column(2))], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([own.tobytes() for own in sets], pa.binary())],
                                         names=["node", "hashes"]).filter(wanted)


def _similar(common, size, other, percent: int):
    return 100 * common >= percent * (size + other - common)


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Of candidate pairs with both sets, those that are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(side.as_py(), np.uint64) for side in (left, right))
            keep.append(bool(_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def join_components(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the components met among ``members(node, component, hashes)``.

    Compares each member outside the largest component with all others at once, through an inverted
    index of the members' shingles, and reports one link per pair of components that it joins.
    """
    sets = [np.frombuffer(h, np.uint64) for h in members["hashes"]]
    nodes = members["node"].to_numpy()
    component = np.unique(members["component"], return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes))
    begins, last = ends - np.bincount(codes), np.cumsum(sizes)
    links = []
    for i in np.flatnonzero(component != np.bincount(component).argmax()):
        own = codes[last[i] - sizes[i]:last[i]]
        common = np.bincount(np.concatenate([holders[b:e] for b, e in zip(begins[own], ends[own])]), minlength=len(sets))
        for j in np.flatnonzero(_similar(common, sizes[i], sizes, percent) & (component != component[i])):
            if component[j] != component[i]:
                links.append((nodes[i], nodes[j]))
                component[component == component[j]] = component[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per input row: its integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``words``-word shingles share at least ``percent``
    of their union; a component is named by its smallest id, and that document is kept. A text with fewer words
    is one shingle. Null and empty texts, and rows without an id, are linked with nothing and kept.
    Repeated rows get the same result; an empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    features = cut_lineage(texts.mapInArrow(lambda b: _features(b, words, bands, rows),
                                            "id long, n long, digest binary, bands array<long>"))
    # Documents with equal sets are one node, named by their smallest id.
    sets = (features.where("digest is not null and id is not null").groupBy("digest")
            .agg(F.min(F.struct("id", "n", "bands")).alias("first"))
            .select("digest", F.col("first.id").alias("node"), F.col("first.n").alias("n"), F.col("first.bands").alias("bands")))
    sets = cut_lineage(sets)
    members = sets.select("node", "n", "digest", F.explode("bands").alias("band"))
    shared = (members.groupBy("band").agg(F.min(F.struct("node", "n")).alias("centre"), F.max("node").alias("last"))
              .where("centre.node < last").drop("last"))
    members = cut_lineage(members.join(shared, "band"))

    candidates = members.select(F.col("node").alias("id"), "digest").distinct()
    hashes = cut_lineage(texts.join(candidates, "id").mapInArrow(lambda b: _sets(b, words), "node long, hashes binary"))
    stars = (members.where("node > centre.node")
             .where(100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n"))
             .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct())
    left, right = (hashes.select(F.col("node").alias(c), F.col("hashes").alias(f"{c}_hashes")) for c in ("a", "b"))
    links = (stars.join(right, "b").join(left, "a").select("a", "b", "a_hashes", "b_hashes")
             .mapInArrow(lambda b: _confirmed(b, percent), "a long, b long"))
    known = components(links)

    members = members.join(known, "node", "left").select("band", "node", "n", F.coalesce("component", "node").alias("component"))
    # Bands with the same members are searched once.
    open_bands = (members.groupBy("band")
                  .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n").alias("size"),
                       F.count(F.lit(1)).alias("count"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("sum"))
                  .where("low < high").groupBy("low", "high", "size", "count", "sum").agg(F.min("band").alias("band")))
    # The members of a band's largest component only have to meet the others, so they are sent once if the others fit in one part.
    sizes = (members.join(open_bands.select("band"), "band").groupBy("band", "component").agg(F.sum("n").alias("size"))
             .groupBy("band").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size")))
    parts = [F.greatest(F.ceil(n / TILE_SHINGLES), F.lit(1)).cast("int") for n in (F.col("main.size"), F.col("size") - F.col("main.size"))]
    sizes = sizes.select("band", F.col("main.component").alias("main"), parts[0].alias("main_parts"), parts[1].alias("other_parts"))
    in_main = F.col("component") == F.col("main")
    part = F.pmod(F.xxhash64("node", F.lit(3)), F.when(in_main, F.col("main_parts")).otherwise(F.col("other_parts"))).cast("int")

    def tile(x, y):
        return F.struct(x.cast("int").alias("x"), y.cast("int").alias("y"))

    others = F.sequence(F.lit(0), F.col("other_parts") - 1)
    meets_main = F.transform(F.sequence(F.lit(0), F.col("main_parts") - 1), lambda p: tile(F.col("part"), -1 - p))
    meets_others = F.transform(F.filter(others, lambda q: q != F.col("part")), lambda q: tile(F.least("part", q), F.greatest("part", q)))
    places = F.when(in_main, F.transform(others, lambda q: tile(q, -1 - F.col("part")))).otherwise(F.concat(meets_main, meets_others))
    tiles = (members.join(sizes, "band").withColumn("part", part).withColumn("tile", F.explode(places))
             .select("node", "component", "band", "tile.x", "tile.y"))
    bridges = (tiles.join(hashes, "node").groupBy("band", "x", "y")
               .applyInPandas(lambda m: join_components(m, percent), "a long, b long"))
    names = [known.select(F.col("node").alias(c), F.col("component").alias(f"_{c}")) for c in ("a", "b")]
    merged = components(bridges.join(names[0], "a", "left").join(names[1], "b", "left")
                        .select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")))
    found = (sets.select("digest", "node").join(known, "node", "left")
             .withColumn("node", F.coalesce("component", "node")).drop("component").join(merged, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component_id")))
    return (features.select("id", "n", "digest").join(found, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, for all documents."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), words=2)
