import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statframe.llm import token_files

from .rows import documents, texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts with a control string of the tokenizer, runs of blanks and contractions.
ODD = ["a<|endoftext|>  b", "  two  blanks ", "a \n\n b\t c   d e\x1c f\x85 g", " 's it's  's", "x\n y \n", "1 2  ٣ ½ é é \U0001f600", "a" * 3000, " ", "   ", "\x1f \x1f"]


def little(ids):
    return np.array(ids, dtype="<u4").tobytes()


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.none() | st.integers(-(2**63), 2**63 - 1), st.lists(st.integers(0, 300) | st.integers(0, 70_000))), max_size=12))
def test_a_block_gives_back_its_documents(rows):
    doc_ids, lengths, ids = token_files.decode_block(token_files.encode_block([r[0] for r in rows], [little(r[1]) for r in rows]))
    assert doc_ids == [r[0] for r in rows]
    assert lengths.tolist() == [len(r[1]) for r in rows]
    assert ids.tolist() == [i for r in rows for i in r[1]]


def test_frequent_ids_take_one_byte_and_rare_ones_more():
    ids = [5] * 1000 + list(range(70_000))
    block = token_files.encode_block([1], [little(ids)])
    data = token_files.HEADER.unpack_from(block)[-1]
    assert data == 1000 + 256 + 2 * (65536 - 256) + 3 * (70_000 - 65536)
    assert token_files.decode_block(block)[2].tolist() == ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab' sé1.,\n\t  \x1c\x85½")))
def test_pieces_tokenize_as_in_the_whole_text(text):
    assert PIECES.of([text, text]) == [little(PIECES.tokenizer.encode(text, add_special_tokens=False).ids)] * 2


def test_words_and_marks_tokenize_as_in_the_whole_tokenizer():
    for code in [*range(1, 0x260), 0x1C0]:
        c = chr(code)
        text = f" {c} a{c}b, {c}{c}.\n{c}a{c}! b.,{c}"
        assert PIECES.of([text]) == [little(PIECES.tokenizer.encode(text, add_special_tokens=False).ids)], text


def test_equal_words_are_one_piece_whatever_stands_beside_them():
    pieces, firsts = token_files.cut(["a word, a word.\nWord  ", "", " word's  word\n\nWord1"])
    assert pieces.to_pylist() == ["a", " word", ",", " a", " word", ".", "\n", "Word", "  ", " word's", " ", " word", "\n\nWord", "1"]
    assert firsts.tolist() == [0, 9, 9, 14]


def test_memory_of_pieces_is_bounded_in_bytes():
    small = token_files.PieceIds(FILE, limit=20_000)
    for first in range(0, 5000, 100):
        given = [f"number {i} again {'é' * i}" for i in range(first, first + 100, 20)]
        assert small.of(given) == small.encode(given)
        assert small.pieces.nbytes + small.ids.nbytes <= 20_000 + 12 * sum(map(len, given))


def test_rows_are_shared_out_by_the_length_of_their_texts(monkeypatch):
    monkeypatch.setattr(token_files, "SHARE", 210)
    batch = lambda *rows: pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.string()))], names=["doc_id", "text"])
    batches = [batch((1, "four"), (None, None)), batch((3, "sixsix"), (4, "x" * 200), (5, ""))]
    assert list(token_files.shares(iter(batches))) == [([1, None, 3], ["four", "", "sixsix"]), ([4], ["x" * 200]), ([5], [""])]


PIECES = token_files.PieceIds(FILE)


def test_files_hold_every_document_in_order(spark, scratch_dir, monkeypatch):
    given = [*texts(), *ODD]
    table = documents(spark, given).repartition(5).unionByName(documents(spark, ["again", "one more"]))
    table = table.unionByName(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    index = token_files.write_ids(table, f"{scratch_dir}/ids", FILE, end_id=2)
    rows = sorted(token_files.read_ids(index).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(FILE)
    digest = lambda text: zlib.crc32(little([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]))
    wanted = [(None, "no id"), (0, "again"), (1, "one more"), *enumerate(given)]
    assert sorted((r.doc_id or -1, zlib.crc32(r.ids)) for r in rows) == sorted((i or -1, digest(t)) for i, t in wanted)
    assert [r.doc_id for r in rows] == [None, *sorted([0, 1, *range(len(given))])]
    assert [r.start for r in rows] == [sum(len(q.ids) // 4 for q in rows[:i]) for i in range(len(rows))]
    last = index.orderBy(F.desc("start")).limit(1)
    assert sorted(token_files.read_ids(last).collect(), key=lambda r: r.start) == rows[-last.first().n_documents :]


def test_empty_table(spark, scratch_dir):
    index = token_files.write_ids(documents(spark, []), f"{scratch_dir}/ids", FILE, end_id=2)
    assert index.count() == 0 and token_files.read_ids(index).count() == 0
