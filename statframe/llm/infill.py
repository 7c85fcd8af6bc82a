"""Fill-in-the-middle examples: texts cut in two places and put in another order.

Where a text may be cut is a question of ranks. Each byte of a text has a
character class: it lies inside a character, or starts a character, a word or
a line. A wavelet matrix over these classes tells how many bytes of a class lie
before any place. The boundaries before a place are a sum of such ranks, and
bisection on that sum finds where the nth of them is. One matrix serves all
texts of a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes of bytes: inside a character, or the start of a character, of a word, of a line, or of a line and a word.
INSIDE, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
#: Classes of the bytes that start a unit.
UNITS = {"character": (CHARACTER, WORD, LINE, LINE_AND_WORD), "word": (WORD, LINE_AND_WORD), "line": (LINE, LINE_AND_WORD)}
EXAMPLE = "n long, form string, prefix_units long, middle_units long, output string"
#: Texts share a matrix up to so many bytes.
BLOCK_BYTES = 8 * 1024 * 1024


class WaveletMatrix:
    """Ranks in a sequence of symbols below 8: how many of a symbol lie before a place."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for shift in (2, 1, 0):
            ones = (symbols >> shift & 1).astype(bool)
            bits = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, dtype="<u8")
            words.view(np.uint8)[: len(bits)] = bits
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((shift, words, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many of ``symbol`` lie before each place."""
        at = np.concatenate([[0], places])  # the symbol's range starts where that of place 0 ends
        for shift, words, before, zeros in self.levels:
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            at = zeros + ones if symbol >> shift & 1 else at - ones
        return at[1:] - at[0]


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts that begin at ``starts``."""
    first = np.zeros(len(data) + 1, dtype=bool)
    first[starts] = True
    first = first[:-1]
    blank = (data == 32) | (data >= 9) & (data <= 13)
    after = lambda marked: first | np.concatenate([[False], marked[:-1]])
    line, word = after(data == 10), after(blank) & ~blank
    return np.where(data & 0xC0 == 0x80, INSIDE, CHARACTER + word + 2 * line).astype(np.uint8)


class Boundaries:
    """Unit boundaries of joined texts, of which each begins at ``starts`` and stops at ``ends``."""

    def __init__(self, texts: list[bytes], unit: str):
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.matrix = WaveletMatrix(byte_classes(np.frombuffer(b"".join(texts), dtype=np.uint8), self.starts))
        self.classes = UNITS[unit]
        self.before = self.count(self.starts)

    def count(self, places: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, places) for c in self.classes)

    def units(self) -> np.ndarray:
        """How many units each text has."""
        return self.count(self.ends) - self.before

    def after(self, n: np.ndarray) -> np.ndarray:
        """The place, in its text, behind the first ``n`` units of each."""
        low, high = self.starts.copy(), self.ends.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            enough = self.count(np.minimum(middle + 1, self.ends)) - self.before > n
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return np.where(n > 0, low, self.starts) - self.starts


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of ``BLOCK_BYTES`` together, or of one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2**32 that depend on ``seed`` and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, seed: int = 1, unit: str = "character", percent: int = 90, spm_percent: int = 20, markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> DataFrame:
    """(doc_id, n, form, prefix_units, middle_units, output) for every row of ``documents`` (doc_id, text).

    ``n`` counts the text's units: characters, words or lines. Two cuts are
    drawn from 0 to ``n`` units. ``percent`` of the documents are turned, of
    these ``spm_percent`` into the form "spm" (suffix, prefix, middle) and the
    others into "psm" (prefix, suffix, middle), each part behind its marker.
    The rest stay "plain": their text as it is, and null in place of units.
    Plain are also empty and null texts and those that hold a marker, so that
    ``restored_text`` always finds the parts.

    Draws depend on the id: repeated rows are turned alike, and rows without an
    id share one draw. An empty table gives no rows.
    """
    p, s, m = (marker.encode() for marker in markers)

    @F.arrow_udf(EXAMPLE)
    def example(text: pa.Array, one: pa.Array, two: pa.Array, turn: pa.Array, order: pa.Array) -> pa.Array:
        texts = text.fill_null("").cast(pa.binary()).to_pylist()
        one, two, turn, order = (x.to_numpy(zero_copy_only=False) for x in (one, two, turn, order))
        n, first, second = (np.zeros(len(texts), dtype=np.int64) for _ in range(3))
        forms, outputs = [], []
        for start, end in blocks(texts):
            bounds, own = Boundaries(texts[start:end], unit), slice(start, end)
            n[own] = bounds.units()
            a, b = one[own] % (n[own] + 1), two[own] % (n[own] + 1)
            first[own], second[own] = np.minimum(a, b), np.maximum(a, b)
            cuts = zip(texts[own], bounds.after(first[own]).tolist(), bounds.after(second[own]).tolist(), turn[own] % 100 < percent, order[own] % 100 < spm_percent)
            for t, i, j, turned, suffix_first in cuts:
                if not t or not turned or p in t or s in t or m in t:
                    forms.append("plain")
                    outputs.append(t)
                elif suffix_first:
                    forms.append("spm")
                    outputs.append(b"".join((s, t[j:], p, t[:i], m, t[i:j])))
                else:
                    forms.append("psm")
                    outputs.append(b"".join((p, t[:i], s, t[j:], m, t[i:j])))
        plain = np.array([f == "plain" for f in forms], dtype=bool)
        columns = [pa.array(n), pa.array(forms, pa.string()), pa.array(first, mask=plain), pa.array(second - first, mask=plain), pa.array(outputs, pa.binary()).view(pa.string())]
        return pa.StructArray.from_arrays(columns, names=[field.split()[0] for field in EXAMPLE.split(", ")])

    return documents.select("doc_id", example.asNondeterministic()(F.col("text"), *draws(F.col("doc_id"), seed)).alias("x")).select("doc_id", "x.*")


def restored_text(form: Column, output: Column, markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, "|".join(re.escape(marker) for marker in markers), 4)  # nothing, then the three parts
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
