"""Removing lines that repeat, exactly or nearly, across all documents.

Lines become MinHash signatures of their character shingles. Lines that agree
in a band of the signature are candidates, candidates are verified by the exact
Jaccard similarity of their shingles, and connected components of similar lines
keep one line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, joined, local_union
from .storage import save

SHINGLE, THRESHOLD = 5, 0.8
#: Lines of similarity 0.8 share a band with probability 0.99, those of 0.3 with 0.03.
BANDS, ROWS = 12, 5
BINS = BANDS * ROWS
#: For each bin, the order in which it looks at the others for a value to borrow.
LENDERS = np.stack([np.random.default_rng(b).permutation(BINS) for b in range(BINS)])
PRIME = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint32(2**32 - 1)
SPACES = " \t\n\v\f\r"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * PRIME
    return x ^ (x >> np.uint64(32))


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all lines, and how many each line has. A line shorter than a shingle is one."""
    counts = np.array([max(1, len(line) - SHINGLE + 1) for line in lines], dtype=np.int64)
    text = np.frombuffer("".join(line.ljust(SHINGLE, "\0") for line in lines).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    code = np.zeros(max(0, len(text) - SHINGLE + 1), dtype=np.uint64)
    for k in range(SHINGLE):
        code = code * PRIME + text[k : len(text) - SHINGLE + 1 + k]
    # leave out the shingles that run over into the next line
    skipped = np.repeat(np.arange(len(lines)) * (SHINGLE - 1), counts)
    return _mixed(code[np.arange(counts.sum()) + skipped]), counts


def signatures(lines: list[str]) -> np.ndarray:
    """MinHash signatures, one row of ``BINS`` values per line.

    One hash per shingle is dealt to a bin, and the bin keeps the smallest. A
    bin without shingles borrows from another, in an order that is the same
    for every line, so places agree as often as the lines' shingles do.
    """
    hashes, counts = shingle_hashes(lines)
    place = np.repeat(np.arange(len(lines)) * BINS, counts) + (hashes >> np.uint64(40)).astype(np.int64) % BINS
    table = np.full(len(lines) * BINS, EMPTY, dtype=np.uint32)
    np.minimum.at(table, place, hashes.astype(np.uint32))
    own = table.reshape(-1, BINS)
    table = own.copy()
    row, column = np.nonzero(own == EMPTY)
    for turn in range(BINS):
        table[row, column] = own[row, LENDERS[column, turn]]
        still = table[row, column] == EMPTY
        row, column = row[still], column[still]
    return table


class Lines:
    """Texts of lines, ready for exact comparison.

    Each line has a bitmap of its hashed shingles. Two bitmaps differ in no
    more bits than the shingle sets differ in members, so most pairs below the
    threshold are ruled out without looking at the sets.
    """

    def __init__(self, texts: list[str]):
        self.texts, self.sets = texts, {}
        self.counts = np.empty(len(texts), dtype=np.int64)
        self.bits = np.empty((len(texts), 16), dtype=np.uint64)
        for start in range(0, len(texts), 1024):
            hashes, counts = shingle_hashes(texts[start : start + 1024])
            flags = np.zeros((len(counts), 1024), dtype=bool)
            flags[np.repeat(np.arange(len(counts)), counts), (hashes >> np.uint64(50)).astype(np.int64) % 1024] = True
            self.counts[start : start + 1024] = counts
            self.bits[start : start + 1024] = np.packbits(flags, axis=1).view(np.uint64)

    def likely(self, i, j) -> np.ndarray:
        """Whether lines ``i`` and ``j`` can reach the threshold at all."""
        differing = np.bitwise_count(self.bits[i] ^ self.bits[j]).sum(axis=-1, dtype=np.int64)
        return differing * (1 + THRESHOLD) <= (1 - THRESHOLD) * (self.counts[i] + self.counts[j]) + 1e-6

    def prepare(self, wanted: list[int]) -> None:
        """Build the shingle sets of lines, as sorted hashes; several lines at once are cheaper than each alone."""
        for start in range(0, len(wanted), 256):
            some = wanted[start : start + 256]
            hashes, counts = shingle_hashes([self.texts[i] for i in some])
            for i, own in zip(some, np.split(hashes, np.cumsum(counts)[:-1])):
                own.sort()
                self.sets[i] = own[np.diff(own, append=~own[-1:]) != 0]

    def _set(self, i: int) -> np.ndarray:
        if i not in self.sets:
            self.prepare([i])
        return self.sets[i]

    def similar(self, i: int, j: int) -> bool:
        """Whether the Jaccard similarity of the shingle sets, held as 64-bit hashes, reaches the threshold."""
        a, b = self._set(i), self._set(j)
        if min(len(a), len(b)) < THRESHOLD * max(len(a), len(b)):
            return False  # too unlike in size
        common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
        return bool(common >= THRESHOLD * (len(a) + len(b) - common))


def band_keys(table: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(table), 1))
    for row in range(ROWS):
        keys = _mixed(keys * PRIME + table[:, row::ROWS])
    return keys.view(np.int64)


def line_key(line: str) -> int:
    """The same name for a line as ``xxhash64`` gives in Spark."""
    return (xxhash.xxh64_intdigest(line.encode(), 42) + 2**63) % 2**64 - 2**63


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, line) for the lines of a task. A common line comes once from each task, not from each document."""
    seen: set[int] = set()
    for batch in batches:
        new = {}
        for text in batch.column(0).to_pylist():
            for raw in (text or "").split("\n"):
                if (line := raw.strip(SPACES)) and (key := line_key(line)) not in seen:
                    seen.add(key)
                    new[key] = line
        keys, lines = np.array(list(new), dtype=np.int64), list(new.values())
        for start in range(0, len(lines), 1024):
            bands = band_keys(signatures(lines[start : start + 1024]))
            yield pa.record_batch({"band": pa.array(bands.ravel()), "line": pa.array(np.repeat(keys[start : start + 1024], BANDS))})


def similar_column(a: Column, b: Column) -> Column:
    """Whether two lines are similar."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        both = pa.concat_arrays([left, right]).dictionary_encode()  # many pairs share a line
        lines, at = Lines(both.dictionary.to_pylist()), both.indices.to_numpy()
        a, b = at[: len(left)], at[len(left) :]
        out = lines.likely(a, b)
        lines.prepare(np.union1d(a[out], b[out]).tolist())
        for i in np.flatnonzero(out).tolist():
            out[i] = lines.similar(int(a[i]), int(b[i]))
        return pa.array(out)

    return similar(a, b)


def _link_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join the classes in each tile; rows come sorted by tile.

    All lines of different classes in a tile are compared, except where links
    found before have joined their classes already.
    """

    def compare(table: pa.Table) -> pa.RecordBatch:
        tiles, keys, classes = (table[c].to_numpy() for c in ("tile", "line", "class"))
        lines, found = Lines(table["content"].to_pylist()), []
        edges = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]
        for start, end in zip(edges, edges[1:]):
            parent: dict[int, int] = {}
            for i in range(start + 1, end):
                others = np.flatnonzero((classes[start:i] != classes[i]) & lines.likely(slice(start, i), i)) + start
                for j in others.tolist():
                    if not joined(parent, int(classes[i]), int(classes[j])) and lines.similar(i, j):
                        local_union(parent, int(classes[i]), int(classes[j]))
                        found.append((int(keys[i]), int(keys[j])))
        a, b = zip(*found) if found else ((), ())
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        tiles = held["tile"].to_numpy()
        whole = int(np.argmax(tiles == tiles[-1])) if len(tiles) else 0
        if whole:
            yield compare(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None and len(held):
        yield compare(held)


def line_table(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, nth, line, content) for every line that isn't blank, trimmed; ``nth`` counts from 0."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("nth", "raw"))
    lines = lines.select("doc_id", "text_key", "nth", F.btrim("raw", F.lit(SPACES)).alias("content")).where("content <> ''")
    return lines.withColumn("line", F.xxhash64("content"))


def shared_buckets(bands: DataFrame) -> DataFrame:
    """(band, line, first) for the lines of ``bands`` (band, line) that share a band with others; ``first`` is the smallest of them.

    A bucket can hold a large part of all lines, so its ends are partial
    aggregates and come back by a join, which Spark splits where one is large.
    """
    bands = save(bands, "line-bands")
    ends = bands.groupBy("band").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    return bands.join(save(ends.where("first <> last").drop("last"), "bucket-ends"), "band")


def similar_lines(documents: DataFrame, tile_rows: int = 4096) -> DataFrame:
    """(node, component) for all lines that have a near-duplicate of other wording.

    Each line is first held against the smallest one of each of its buckets,
    which joins most of them. Where a bucket still holds several classes, their
    lines are compared with each other, in tiles of a bounded size. Only links
    that join classes are returned from there, so a large bucket gives few rows.
    """
    buckets = save(shared_buckets(documents.select("text").mapInArrow(_banded, "band long, line long")), "line-buckets")
    # once written its size is known, and as long as it is small the texts of other lines are dropped without a shuffle
    wanted = save(buckets.select("line").distinct(), "wanted-lines")
    texts = line_table(documents).select("line", "content").join(wanted, "line", "left_semi").groupBy("line").agg(F.first("content").alias("content"))
    texts = save(texts, "line-texts")

    left, right = (texts.select(F.col("line").alias(c), F.col("content").alias(f"text_{c}")) for c in ("a", "b"))
    pairs = buckets.where("line <> first").select(F.col("line").alias("a"), F.col("first").alias("b")).distinct()
    links = save(pairs.join(left, "a").join(right, "b").where(similar_column(F.col("text_a"), F.col("text_b"))).select("a", "b"), "similar-lines")
    classes = connected_components(links)

    # a bucket of two lines, or of one class, has been compared in full
    known = buckets.join(classes.withColumnRenamed("node", "line"), "line", "left").select("band", "line", F.coalesce("component", "line").alias("class")).distinct()
    sizes = known.groupBy("band").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("n > 2 and low <> high")
    mixed = known.join(sizes.select("band", F.ceil(F.col("n") / tile_rows).alias("tiles")), "band")
    own, other = F.expr("pmod(xxhash64(line), tiles)"), F.explode(F.expr("sequence(0L, tiles - 1)")).alias("other")
    mixed = mixed.select("band", "line", "class", own.alias("own"), other)
    mixed = mixed.select("line", "class", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    rows = mixed.join(texts, "line").repartition("tile").sortWithinPartitions("tile")
    more = save(rows.mapInArrow(_link_classes, "a long, b long"), "similar-lines")
    return classes if more.isEmpty() else connected_components(links.unionByName(more))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, removed) for each document with lines to remove; ``removed`` lists their places from 0 on.

    Of each component of similar lines the one with the smallest (doc_id,
    place) stays. ``text_key`` is the text's ``xxhash64``.
    """
    lines = line_table(documents).drop("content")
    lines = lines.join(similar_lines(documents).withColumnRenamed("node", "line"), "line", "left")
    lines = save(lines.select(F.coalesce("component", "line").alias("class"), F.struct("doc_id", "text_key", "nth").alias("at")), "line-places")
    kept = lines.groupBy("class").agg(F.min("at").alias("kept"), F.count("*").alias("n")).where("n > 1")
    gone = lines.join(kept, "class").where("at <> kept")
    return gone.groupBy("at.doc_id", "at.text_key").agg(F.array_sort(F.collect_set("at.nth")).alias("removed"))


def mark_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` as struct ``row``, with the places of its repeated lines in ``removed``."""
    gone = repeated_lines(documents).select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "removed")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    joined = rows.join(gone, F.expr("id <=> d and key = k"), "left")
    return joined.select("row", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without lines that repeat others, exactly or nearly.

    Lines are compared trimmed, across and within documents, and one of each
    component stays. Blank lines stay where they are. All columns keep their
    names and types; only ``text`` changes. A null text stays null. Rows that
    repeat id and text are one document and keep the same lines.
    """
    marked = mark_repeated_lines(documents)
    lines = F.filter(F.split("row.text", "\n"), lambda _, nth: ~F.array_contains("removed", nth))
    text = F.when(F.size("removed") > 0, F.array_join(lines, "\n")).otherwise(F.col("row.text"))
    return marked.select(F.col("row").withField("text", text).alias("row")).select("row.*")
