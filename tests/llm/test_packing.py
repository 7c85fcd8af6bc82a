import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statframe.llm.packing import WordTokens, pack_documents, plan

from .rows import documents, texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [(r, i) for i, r in enumerate(rooms) if r >= n]
        if fits:
            rooms[min(fits)[1]] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_plan_holds_every_piece_in_few_sequences(lengths):
    runs = plan(dict(Counter(lengths)), 64)
    held = Counter()
    for run in runs:
        assert run.count > 0 and run.room == 64 - sum(s.length * s.copies for s in run.slots) >= 0
        for s in run.slots:
            held[s.length] += s.copies * run.count
    assert held == Counter(lengths)
    assert sum(r.count for r in runs) <= 1.06 * best_fit_decreasing(lengths, 64) + 1


@pytest.mark.parametrize("capacity", [64, 2048])
def test_pieces_match_whole_text_tokenization_and_fill_sequences(spark, capacity):
    # made-up texts with control strings of the tokenizer, odd blanks and joined accents
    given = [*texts(), "a<|endoftext|>b  c\u00a0d\u2003e\x0bf", "e\u0301 \u0301x ΑΣ ΑΣ's don't", "word, word. word., İ, क़, ΑΣ. don't! 7, e\u0301; , . x:\u0301", "x" * 5000]
    rows = pack_documents(documents(spark, given), FILE, capacity).collect()
    tokenizer, pieces = Tokenizer.from_file(FILE), defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    for doc_id, text in enumerate(given):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert sorted(pieces[doc_id]) == list(range(-(-len(ids) // capacity)))
        for n, r in pieces[doc_id].items():
            part = ids[n * capacity : (n + 1) * capacity]
            assert (r.start, r.length, r.ids_crc32) == (n * capacity, len(part), zlib.crc32(part.tobytes()))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(q[1] for q in places[:i]) for i in range(len(places))]
        assert sum(places[-1]) <= capacity
    assert len(sequences) <= 1.06 * best_fit_decreasing([r.length for r in rows], capacity) + 1


def test_all_latin_letters_tokenize_as_in_the_whole_tokenizer():
    tokenizer, words = Tokenizer.from_file(FILE), WordTokens(FILE)
    for code in range(33, 0x260):
        text = f"{chr(code)} a{chr(code)}b, {chr(code)}{chr(code)}. {chr(code)}\u0301!"
        assert np.frombuffer(words.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_repeated_rows_and_empty_table(spark):
    twice = documents(spark, ["a b", None]).unionByName(documents(spark, ["a b"]))
    assert sorted((r.doc_id, r.offset, r.sequence_id) for r in pack_documents(twice, FILE, 8).collect())[0][0] == 0
    assert pack_documents(twice, FILE, 8).count() == 3
    assert pack_documents(documents(spark, []), FILE, 8).count() == 0
