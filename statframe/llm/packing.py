"""Packing tokenized documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters to the packing, and there are
at most ``capacity`` lengths. So Spark counts the lengths, the driver packs the
counts by a linear grouping scheme (work and memory bounded by the capacity,
not by the corpus), and Spark deals the actual documents to the planned places.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .storage import save

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long"
PLACES = "length long, first long, last long, copies long, sequence long, offset long"
#: Latin letters that stay one letter in lower case, and a mark at their end.
LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([,.;:!?]?)")
#: Byte-level tokenizers write bytes that don't print as the letters from U+0100 on.
UNPRINTED = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(UNPRINTED)}


class WordTokens:
    """Token ids of texts, by a memory of the chunks between blanks.

    For byte-level tokenizers that lower-case text and split at white space,
    and letters from punctuation: the ids of a text are those of its chunks,
    and the ids of "word," those of "word" and ",". Latin words go straight to
    the tokenizer's model, and all else that is new in a text through the whole
    tokenizer in one call. A memory of over ``limit`` chunks starts anew.
    """

    def __init__(self, tokenizer_file: str, limit: int = 800_000):
        with open(tokenizer_file, encoding="utf-8") as f:
            self.tokenizer, self.limit, self.known = Tokenizer.from_str(f.read()), limit, {}
        self.model = self.tokenizer.model

    def learn(self, chunks: set[str]) -> None:
        rest = []
        for chunk in chunks:
            if found := LATIN_WORD.fullmatch(chunk):
                word, mark = found.groups()
                ids = self.part(word.lower())
                self.known[chunk] = ids + self.part(mark) if mark else ids
            else:
                rest.append(chunk)
        if rest:
            self.tokenize(rest)

    def part(self, text: str) -> bytes:
        """The ids of a lower-case Latin word or of one mark."""
        if text not in self.known:
            letters = text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_LETTERS)
            self.known[text] = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return self.known[text]

    def tokenize(self, chunks: list[str]) -> None:
        found = self.tokenizer.encode(" ".join(chunks), add_special_tokens=False)
        begins = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
        ends = np.cumsum([len(chunk) + 1 for chunk in chunks])
        cuts = [0, *(4 * np.searchsorted(begins, ends)).tolist()]
        ids = np.array(found.ids, dtype="<u4").tobytes()
        self.known.update((chunk, ids[start:end]) for chunk, start, end in zip(chunks, cuts, cuts[1:]))

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers."""
        if len(self.known) > self.limit:
            self.known = {}
        chunks = text.replace("\n", " ").split(" ")
        if new := set(chunks).difference(self.known):
            self.learn(new)
        return b"".join(map(self.known.__getitem__, chunks))


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """One row per piece of a document of ``capacity`` tokens at most, numbered within its task and length."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = WordTokens(tokenizer_file), defaultdict(int), TaskContext.get().partitionId()
        end = np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = words.ids(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            names = [field.split()[0] for field in PIECES.split(", ")]
            kinds = [pa.int32() if name == "piece" else pa.int64() for name in names]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    return documents.select("doc_id", "text").mapInArrow(pieces, PIECES)


@dataclass(frozen=True)
class Slot:
    """``copies`` places for pieces of one length in each sequence of a run, dealt from rank ``first`` on."""

    length: int
    first: int
    copies: int


@dataclass(frozen=True)
class Run:
    """``count`` sequences of the same make-up, with ``room`` tokens left in each."""

    count: int
    room: int
    slots: tuple[Slot, ...] = ()

    def split(self, count: int) -> tuple[Run, Run]:
        """The first ``count`` sequences and the rest."""
        rest = tuple(replace(s, first=s.first + count * s.copies) for s in self.slots)
        return replace(self, count=count), Run(self.count - count, self.room, rest)

    def add(self, length: int, first: int, copies: int) -> Run:
        return Run(self.count, self.room - length * copies, (*self.slots, Slot(length, first, copies)))


def linear_groups(counts: dict[int, int], groups: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Lengths, largest first, in groups of equal cardinality: (rounded length, its (length, first rank, count)s)."""
    quota, out, room = max(1, -(-sum(counts.values()) // groups)), [], 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            if not room:
                out.append((length, []))
                room = quota
            take = min(left, room)
            out[-1][1].append((length, first, take))
            first, left, room = first + take, left - take, room - take
    return out


def fill(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """How many of each size fill ``capacity`` best, of those ``left`` (a bounded subset sum)."""
    reached: dict[int, tuple[int, int]] = {0: (-1, 0)}
    for k, size in enumerate(sizes):
        if left[k] and size <= capacity:
            for total in sorted(reached):
                for n in range(1, min(left[k], (capacity - total) // size) + 1):
                    reached.setdefault(total + n * size, (k, n))
        if capacity in reached:
            break
    used, total = [0] * len(sizes), max(reached)
    while total:
        k, n = reached[total]
        used[k] += n
        total -= n * sizes[k]
    return used


def configurations(sizes: list[int], left: list[int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Make-ups of sequences (how many of each size) and how often to use each, until nothing is left.

    Each takes the largest size left and fills up as well as the others allow.
    """
    left = list(left)
    for k, size in enumerate(sizes):
        while left[k]:
            left[k] -= 1
            use = fill(sizes, left, capacity - size)
            left[k] += 1
            use[k] += 1
            times = min(left[i] // n for i, n in enumerate(use) if n)
            left = [have - times * n for have, n in zip(left, use)]
            yield use, times


def plan(counts: dict[int, int], capacity: int, groups: int = 1000, small: float = 0.1) -> list[Run]:
    """Pack ``counts[length]`` pieces of each length into runs of equal sequences.

    Lengths above ``small * capacity`` are rounded up within ``groups`` groups
    of equal cardinality, and make-ups are chosen for the few rounded sizes.
    Then the actual lengths take their places, and shorter pieces go, longest
    first, where they fit best.
    """
    large = {n: c for n, c in counts.items() if n > small * capacity}
    grouped = linear_groups(large, groups)
    merged: dict[int, list[tuple[int, int, int]]] = {}
    for size, members in grouped:
        merged.setdefault(size, []).extend(members)
    sizes = sorted(merged, reverse=True)
    stock = {size: list(reversed(members)) for size, members in merged.items()}
    by_room: dict[int, list[Run]] = defaultdict(list)
    for use, times in configurations(sizes, [sum(m[2] for m in merged[s]) for s in sizes], capacity):
        wanted = [size for size, n in zip(sizes, use) for _ in range(n)]
        runs = [Run(times, capacity)]
        for size in wanted:
            filled = []
            for run in runs:
                while run.count:
                    length, first, have = stock[size].pop()
                    part, run = run.split(min(run.count, have))
                    filled.append(part.add(length, first, 1))
                    if have > part.count:
                        stock[size].append((length, first + part.count, have - part.count))
            runs = filled
        for run in runs:
            by_room[run.room].append(run)
    rooms = np.zeros(capacity + 1, dtype=bool)
    rooms[[r for r, runs in by_room.items() if runs]] = True
    for length in sorted((n for n in counts if n not in large), reverse=True):
        first, left = 0, counts[length]
        while left:
            fits = np.flatnonzero(rooms[length:])
            room = int(fits[0]) + length if len(fits) else capacity
            run = by_room[room].pop() if len(fits) else Run(-(-left // (capacity // length)), capacity)
            rooms[room] = bool(by_room[room])
            copies = min(run.room // length, left)
            part, rest = run.split(min(run.count, left // copies))
            part = part.add(length, first, copies)
            first, left = first + part.count * copies, left - part.count * copies
            for r in (part, rest):
                if r.count:
                    by_room[r.room].append(r)
                    rooms[r.room] = True
    return [run for runs in by_room.values() for run in runs]


def places(runs: list[Run]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of ``PLACES``: which ranks of a length go to which sequences, and where in them."""
    rows, sequence = [], 0
    for run in runs:
        offset = 0
        for s in run.slots:
            rows.append((s.length, s.first, s.first + run.count * s.copies, s.copies, sequence, offset))
            offset += s.length * s.copies
        sequence += run.count
    return rows


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, groups: int = 1000) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of ``documents``.

    A document is its token ids and one id 0. Only documents longer than
    ``capacity`` are cut, into pieces of that length and a last one. Pieces
    lie in their sequence from 0 on without gaps. A null or empty text is a
    document of one token; repeated rows are packed as often as they occur;
    an empty table gives no rows. ``tokenizer_file`` must be readable on every
    machine and keep text apart at white space.
    """
    spark = documents.sparkSession
    pieces = save(tokenized_pieces(documents, os.path.abspath(tokenizer_file), capacity), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = per_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # a table of places for at most ``capacity`` lengths, whatever the corpus
    planned = spark.createDataFrame(places(plan(counts, capacity, groups)), PLACES)
    planned = planned.groupBy("length").agg(F.collect_list(F.struct("first", "last", "copies", "sequence", "offset")).alias("places"))
    rank = F.col("nth") + F.col("before")
    ranked = pieces.join(starts, ["length", "task"]).withColumn("rank", rank).join(F.broadcast(planned), "length")
    place = F.filter("places", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["last"]))[0]
    return ranked.withColumn("place", place).selectExpr(
        "doc_id", "piece", "start", "length", "ids_crc32",
        "place.sequence + (rank - place.first) div place.copies as sequence_id",
        "place.offset + (rank - place.first) % place.copies * length as offset",
    )
