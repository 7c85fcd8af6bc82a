"""Token ids of a corpus in compact binary files.

A file is a sequence of blocks, and a block holds some consecutive documents.
Within a block, ids are replaced by their rank in order of frequency, and a rank
takes one to four bytes. How many is written apart from the bytes themselves,
two bits a rank, in control bytes. So a table with one row per control byte
tells where the next four ranks are, and numpy decodes a block without a loop.

Documents lie in the order of their ids over all files. An index names every
block, so that a selection can be read without the rest.
"""

from __future__ import annotations

import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .packing import BYTE_LETTERS
from .storage import save
from .warc import file_system

BLOCKS = "file string, task long, offset long, length long, n_documents long, n_ids long"
DOCUMENTS = "doc_id long, start long, ids binary"
#: Mark, documents, ids, different ids and bytes of ranks.
HEADER = struct.Struct("<4s4Q")
MARK = b"IDS1"
BLOCK_IDS = 2_000_000
#: Bytes of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
TASK_BYTES = 128 * 1024 * 1024
#: Characters whose ids are looked up at a time.
SHARE = 8_000_000
#: How byte-level tokenizers write a blank.
BLANK_LETTER = chr(BYTE_LETTERS[32])
#: Kinds of bytes in UTF-8. BOUND is never white space, but may go with its neighbours; 0 may be anything.
WHITE, BLANK, BOUND, LETTER, DIGIT, SIGN = range(1, 7)
#: What the pattern leaves whole: Latin letters or ASCII marks but for the apostrophe.
WHOLE = re.compile(" ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[!-&(-/:-@]+)")


def kind(byte: int) -> int:
    letter = chr(byte)
    if byte > 127:  # white space beyond ASCII begins with C2, E1, E2 or E3
        return BOUND if byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3) else 0
    if letter.isalnum():
        return LETTER if letter.isalpha() else DIGIT
    if letter in " \t\n\v\f\r":
        return BLANK if letter == " " else WHITE
    return 0 if not letter.isprintable() else BOUND if letter == "'" else SIGN


KINDS = bytes(map(kind, range(256)))


def cut(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All pieces of the texts in order, and how many of them lie before each text and before the end.

    Cuts only where byte-level tokenizers with the usual pattern always do: where
    ASCII letters, digits or marks end, before a blank that belongs to what
    follows, and behind a single line end or tab.
    """
    parts = [text.encode() for text in texts]
    data, ends = b"".join(parts), np.cumsum([0, *map(len, parts)])
    kinds = np.frombuffer(data.translate(KINDS), dtype=np.uint8)
    cuts = np.zeros(len(data) + 1, dtype=bool)
    here, after = kinds[:-1], kinds[1:]
    cuts[:-2] = (here == BLANK) & (after > BLANK)
    cuts[ends - 1] = False  # a blank at the end of a text does not belong to the next text
    cuts[1:-1] |= (here > BOUND) & (after != here) & (after != BOUND) & (after != 0)
    cuts[2:-1] |= (here[:-1] > BLANK) & (here[1:] == WHITE) & (after[1:] > BLANK)
    cuts[ends] = True
    offsets = np.flatnonzero(cuts).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    return pieces, np.searchsorted(offsets, ends).astype(np.int32)


class PieceIds:
    """Token ids of texts, by a memory of their pieces.

    For byte-level tokenizers that split text by the usual pattern, in which a
    blank belongs to the word behind it. Arrow finds the different pieces of
    many texts at once, so only these are looked up. New words and marks go to
    the tokenizer's model, other pieces through the whole tokenizer. Texts that
    hold a special token are tokenized whole. When the memory takes more than
    ``limit`` bytes, only the pieces of the latest texts are kept.
    """

    def __init__(self, tokenizer_file: str, limit: int = 48_000_000):
        with open(tokenizer_file, encoding="utf-8") as f:
            self.tokenizer = Tokenizer.from_str(f.read())
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.limit = self.tokenizer.model, limit
        self.pieces, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def model_ids(self, text: str) -> bytes:
        """The ids of what the pattern leaves whole, perhaps with a blank before it."""
        if text.isascii() and text[1:].isalpha() and text[0] == " ":
            letters = BLANK_LETTER + text[1:]
        else:
            letters = text.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids by the whole tokenizer, in small lots, for its results take far more memory than the ids."""
        lots = (texts[i : i + 200] for i in range(0, len(texts), 200))
        return [np.array(e.ids, dtype="<u4").tobytes() for lot in lots for e in self.tokenizer.encode_batch_fast(lot, add_special_tokens=False)]

    def learn(self, pieces: pa.Array) -> None:
        texts = pieces.to_pylist()
        ids = [self.model_ids(text) if WHOLE.fullmatch(text) else None for text in texts]
        rest = [i for i, known in enumerate(ids) if known is None]
        for i, found in zip(rest, self.encode([texts[i] for i in rest])):
            ids[i] = found
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.ids = pa.concat_arrays([self.ids, pa.array(ids, pa.binary())])

    def of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        whole = {i: t for i, t in enumerate(texts) if any(s in t for s in self.special)}
        pieces, firsts = cut(["" if i in whole else t for i, t in enumerate(texts)])
        found = pieces.dictionary_encode()
        places = pc.index_in(found.dictionary, value_set=self.pieces)
        new, known = places.is_null(), len(self.pieces)
        self.learn(found.dictionary.filter(new))
        places = pc.replace_with_mask(places, new, pa.array(range(known, len(self.pieces)), pa.int32()))
        ids = self.ids.take(places.take(found.indices))
        out = pc.binary_join(pa.ListArray.from_arrays(firsts, ids), b"").to_pylist()
        for i, own in zip(whole, self.encode(list(whole.values()))):
            out[i] = own
        if self.pieces.nbytes + self.ids.nbytes > self.limit:
            self.pieces, self.ids = found.dictionary, self.ids.take(places)
        return out


@cache
def piece_ids(tokenizer_file: str) -> PieceIds:
    """One memory for all tasks that a Python process runs."""
    return PieceIds(tokenizer_file)


def encode_block(doc_ids: list[int | None], documents: list[bytes]) -> bytes:
    """One block of documents, each given by its ids as little-endian unsigned 32-bit numbers."""
    ids = np.frombuffer(b"".join(documents), dtype="<u4")
    times = np.bincount(ids)
    ranked = np.argsort(-times, kind="stable")[: np.count_nonzero(times)].astype("<u4")
    rank = np.zeros(len(times), dtype="<u4")
    rank[ranked] = np.arange(len(ranked))
    ranks = rank[ids]
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    fours = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    fours[: len(ids)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= extra[:, None]]
    parts = (
        np.array([i is not None for i in doc_ids], dtype=np.uint8),
        np.array([i or 0 for i in doc_ids], dtype="<i8"),
        np.array([len(d) // 4 for d in documents], dtype="<u8"),
        ranked, control, data,
    )
    return HEADER.pack(MARK, len(doc_ids), len(ids), len(ranked), len(data)) + b"".join(p.tobytes() for p in parts)


def decode_block(block: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The documents' ids, their lengths, and the token ids of all of them."""
    mark, n, n_ids, n_ranked, n_data = HEADER.unpack_from(block)
    if mark != MARK:
        raise ValueError("not a block of token ids")
    at, parts = HEADER.size, []
    for kind, count in (("u1", n), ("<i8", n), ("<u8", n), ("<u4", n_ranked), ("u1", -(-n_ids // 4)), ("u1", n_data)):
        parts.append(np.frombuffer(block, dtype=kind, count=count, offset=at))
        at += parts[-1].nbytes
    known, doc_ids, lengths, ranked, control, data = parts
    sizes = LENGTHS[control].ravel()[:n_ids]
    ends = np.cumsum(sizes, dtype=np.int64)
    starts = ends - sizes
    ranks = data[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return [i if k else None for i, k in zip(doc_ids.tolist(), known.tolist())], lengths.astype(np.int64), ranked[ranks]


def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """The rows of all batches, in lists of about ``SHARE`` characters. A row counts as 100 more, so empty texts don't pile up."""
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            doc_ids.append(doc_id)
            texts.append(text or "")
            size += len(texts[-1]) + 100
            if size >= SHARE:
                yield doc_ids, texts
                doc_ids, texts, size = [], [], 0
    if doc_ids:
        yield doc_ids, texts


def write_ids(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) into files in ``folder``.

    Returns the index: the columns of ``BLOCKS`` and ``start``, the number of
    ids before the block over all files in order.

    Every document ends with ``end_id``. A null or empty text is that id alone.
    Documents without an id come first; rows that share an id follow each
    other. An empty table gives an empty index.

    Each task writes one file with a range of the ids. A task that is repeated
    after a failure writes another; the index names only those that count.
    ``tokenizer_file`` must be readable on every machine.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, task = piece_ids(tokenizer_file), TaskContext.get().partitionId()
        store, root = file_system(folder)
        store.create_dir(root)
        name, at, out = f"{uuid.uuid4().hex}.ids", 0, None
        end = np.uint32(end_id).astype("<u4").tobytes()
        held, n_bytes = ([], []), 0

        def block() -> tuple:
            nonlocal at, out, held, n_bytes
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            data = encode_block(*held)
            out.write(data)
            row = (f"{folder}/{name}", task, at, len(data), len(held[0]), n_bytes // 4)
            at, held, n_bytes = at + len(data), ([], []), 0
            return row

        for doc_ids, texts in shares(batches):
            for doc_id, ids in zip(doc_ids, pieces.of(texts)):
                held[0].append(doc_id)
                held[1].append(ids + end)
                n_bytes += len(held[1][-1])
                if n_bytes >= 4 * BLOCK_IDS:
                    yield block_rows([block()])
        if held[0]:
            yield block_rows([block()])
        if out:
            out.close()

    order = ["doc_id", F.xxhash64("text")]
    rows = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = save(rows.mapInArrow(write, BLOCKS), "token-blocks")
    # both windows hold index rows only: one per file, and the blocks of one file
    before = lambda w, n: F.coalesce(F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = blocks.groupBy("task", "file").agg(F.sum("n_ids").alias("n")).select("file", before(Window.orderBy("task"), "n").alias("earlier_files"))
    placed = blocks.withColumn("earlier_blocks", before(Window.partitionBy("file").orderBy("offset"), "n_ids")).join(files, "file")
    return save(placed.select(*blocks.columns, (F.col("earlier_files") + F.col("earlier_blocks")).alias("start")), "token-index")


def block_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in BLOCKS.split(", ")]
    return pa.record_batch([pa.array(c) for c in zip(*rows)], names=names)


def read_ids(index: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the blocks that ``index`` (or a selection from it) names.

    ``start`` is the number of ids before the document's, over all files in
    order. ``ids`` are little-endian unsigned 32-bit numbers.
    """
    total = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for file, offset, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    store, path = file_system(file)
                    name, source = file, store.open_input_file(path)
                doc_ids, lengths, ids = decode_block(source.read_at(length, offset))
                ends = np.cumsum(lengths)
                raw, cuts = ids.astype("<u4").tobytes(), [0, *(4 * ends).tolist()]
                for first in range(0, len(doc_ids), 5000):
                    own = slice(first, first + 5000)
                    parts = [raw[i:j] for i, j in zip(cuts[own], cuts[first + 1 : first + 5001])]
                    columns = [pa.array(doc_ids[own], pa.int64()), pa.array(start + ends[own] - lengths[own], pa.int64()), pa.array(parts, pa.binary())]
                    yield pa.record_batch(columns, names=["doc_id", "start", "ids"])

    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return index.select("file", "offset", "length", "start").repartition(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, DOCUMENTS)
