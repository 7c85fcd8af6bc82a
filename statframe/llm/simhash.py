"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint. All pairs of distinct fingerprints that
differ in at most ``radius`` bits are found exactly: fingerprints are sorted
into tiles by the population counts of their four 16-bit quarters, and two
tiles are compared only if their counts differ by no more than the radius in
all, since each differing bit moves one count by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, local_union
from .storage import save

QUARTERS = range(4)
BASE = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as an unsigned integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(65_535, len(hashes), 65_535)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprints as signed longs; a null text counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist())
        return pa.array(np.fromiter(found, dtype=np.uint64, count=len(texts)).view(np.int64))

    return prints.asNondeterministic()(text)


def _close(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) with a[i] and b[j] within ``radius`` bits, a block of rows at a time."""
    rows = max(1, 2_000_000 // max(1, len(b)))
    for start in range(0, len(a), rows):
        i, j = np.nonzero(np.bitwise_count((a[start : start + rows, None] ^ b[None, :]).view(np.uint64)) <= radius)
        yield from zip((i + start).tolist(), j.tolist())


def _compare_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each tile, and between a tile and its visitors, as a spanning forest.

    Rows come sorted by tile, the tile's own fingerprints first. Only those
    are held; visitors stream past them.
    """
    tile, own, parent = None, np.empty(0, dtype=np.int64), {}
    for batch in batches:
        tiles, visits, prints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tile", "visits", "fp"))
        found = []
        edges = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if tiles[start] != tile:
                tile, own, parent = tiles[start], np.empty(0, dtype=np.int64), {}
            split = start + int(np.count_nonzero(~visits[start:end]))
            new, guests = prints[start:split], prints[split:end]
            held = len(own)
            own = np.concatenate([own, new])
            for some, shift in ((new, held), (guests, None)):
                for i, j in _close(some, own, radius):
                    if (shift is None or j < i + shift) and local_union(parent, int(some[i]), int(own[j])):
                        found.append((int(some[i]), int(own[j])))
        a, b = zip(*found) if found else ((), ())
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_fingerprints(prints: DataFrame, radius: int = 2, tile_rows: int = 32_768) -> DataFrame:
    """Links (a, b) that connect the distinct longs ``fp`` within ``radius`` bits of each other.

    Pairs within the radius are all compared, but of the links inside a tile
    only a spanning forest is returned: enough to connect what they connect.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fp", 16 * q).bitwiseAND(F.lit(65_535))) for q in QUARTERS]
    cells = prints.select("fp", sum((c.cast("long") * BASE**q for q, c in enumerate(counts)), F.lit(0)).alias("cell"))
    # at most 17 ** 4 cells, however many fingerprints there are
    sizes = F.broadcast(cells.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("tiles")))
    own = cells.join(sizes, "cell").withColumn("nth", F.expr("pmod(xxhash64(fp), tiles)"))
    moves = [sum(d * BASE**q for q, d in enumerate(step)) for step in product(range(-radius, radius + 1), repeat=len(QUARTERS)) if sum(map(abs, step)) <= radius]
    ahead = F.explode(F.array(*[F.lit(m).cast("long") for m in sorted(moves) if m > 0])).alias("move")
    visitors = cells.select("fp", "cell", ahead).select("fp", (F.col("cell") + F.col("move")).alias("cell")).join(sizes, "cell")
    visitors = visitors.select("fp", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("nth"))
    siblings = own.where("nth + 1 < tiles").select("fp", "cell", F.explode(F.sequence(F.col("nth") + 1, F.col("tiles") - 1)).alias("nth"))
    place = F.xxhash64("cell", "nth").alias("tile")
    rows = own.select(place, F.lit(False).alias("visits"), "fp").unionByName(visitors.unionByName(siblings).select(place, F.lit(True).alias("visits"), "fp"))
    return rows.repartition("tile").sortWithinPartitions("tile", "visits").mapInArrow(lambda batches: _compare_tiles(batches, radius), "a long, b long")


def with_components(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Every row of ``documents`` (doc_id, text and others) without its text, with ``fp``, ``component`` and ``component_id``.

    ``component`` is the smallest fingerprint reachable over links between
    fingerprints that differ in at most ``radius`` bits, the row's own
    included, and ``component_id`` the smallest doc_id with one of these.
    """
    prints = save(documents.withColumn("fp", fingerprint_column(F.col("text"), shingle_words)).drop("text"), "fingerprints")
    first = save(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected_components(near_fingerprints(first.select("fp"), radius)).withColumnRenamed("node", "fp")
    linked = save(linked, "components")
    smallest = linked.join(first, "fp").groupBy("component").agg(F.min("first").alias("smallest"))
    classes = first.join(linked.join(smallest, "component"), "fp", "left")
    classes = classes.select("fp", F.coalesce("component", "fp").alias("component"), F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(classes, "fp")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. A null or empty text has fingerprint zero and is
    linked like any other. Repeated rows and ids stay as they are. A row
    without an id gets the smallest id of its component, null if there is none.
    """
    rows = with_components(documents.select("doc_id", "text"), shingle_words, radius)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_component(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``documents`` for each near-duplicate component: the one with the smallest doc_id, rows without an id last.

    Ids may be missing or repeat, so a row is known by its id and a digest of its text.
    """
    digest = F.md5("text")
    rows = with_components(documents.select("doc_id", "text", digest.alias("digest")), shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "digest")
    kept = rows.groupBy("component").agg(F.min(order).alias("kept")).select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.digest").alias("kept_digest"))
    found = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), digest.alias("digest"))
    found = found.join(kept, F.expr("id <=> kept_id and digest <=> kept_digest"), "left_semi")
    return found.groupBy("id", "digest").agg(F.min("row").alias("row")).select("row.*")
