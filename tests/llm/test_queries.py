"""The corpus queries over whole tables, against plain Python over the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from statframe.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, tables):
    return os.path.join(tables, request.param)


def rows(base, table):
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def test_filter_interactions(spark, base):
    labels, earliest, failing = {r["doc_id"]: r for r in rows(base, "labels")}, {}, {}
    for d in sorted(rows(base, "documents"), key=lambda r: r["doc_id"]):
        text = d["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), earliest.setdefault(text, d["doc_id"]) != d["doc_id"],
        ]
        label = labels.get(d["doc_id"], {})
        failing.setdefault(d["source"] or "", []).append(({n for n, f in zip("ABCDE", fails) if f}, label.get("quality") == 1, label.get("toxic") == 1))
    found = queries.filter_interactions(spark, base).collect()
    assert len(found) == 600 * len(failing)
    removed = Counter()
    for r in found:
        own, before, name = failing[r.part], set(r.filter_order[: r.step - 1]), r.filter_order[r.step - 1]
        gone = [x for x in own if name in x[0] and not x[0] & before]
        assert r.removed == len(gone) and r.good_lost == sum(x[1] for x in gone) and r.toxic_lost == sum(x[2] for x in gone)
        assert r.kept == sum(not x[0] & {*before, name} for x in own)
        assert r.redundant == sum(name in x[0] and bool(x[0] & before) for x in own)
        assert r.unique_fails == sum(x[0] == {name} for x in own)
        removed[r.part, name] += r.removed
    assert all(r.shapley == removed[r.part, r.filter_order[r.step - 1]] for r in found)


def test_token_archive(spark, base):
    tokenizer, start = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")), 0
    wanted = {}
    for d in sorted(rows(base, "documents"), key=lambda r: r["doc_id"]):
        ids = [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 2]
        wanted[d["doc_id"]] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_archive(spark, base).collect()} == wanted


def test_infilling_examples_restore_every_text(spark, base):
    wanted = {d["doc_id"]: (len(d["text"] or ""), hashlib.sha256((d["text"] or "").encode()).hexdigest()) for d in rows(base, "documents")}
    found = queries.infilling_examples(spark, base).collect()
    assert {r.doc_id: (r.n, r.restored_sha256) for r in found} == wanted
    assert all((r.output_sha256 == r.restored_sha256) == (r.form == "plain") for r in found)
