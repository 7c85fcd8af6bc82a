import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from statframe.llm import infill

from .rows import documents, texts

#: Made-up texts with the format's own markers, odd blanks, joined accents and wide characters.
ODD = ["<P>", "a<M>b", "<S", "é́ \U0001f600\n\n x", "\n", " ", "a", " b\tc\r\nd", "ß<<P", "M>" * 40]
STARTS = {"character": r"(?s).", "word": r"[^\x20\x09-\x0D]+", "line": r"[^\n]*\n|[^\n]+"}


@pytest.mark.parametrize("unit", list(infill.UNITS))
def test_boundaries_are_those_of_a_plain_scan(unit):
    given = [*ODD, *(t or "" for t in texts()[:12]), ""]
    bounds = infill.Boundaries([t.encode() for t in given], unit)
    found = [[m.start() for m in re.finditer(STARTS[unit], t)] for t in given]
    assert bounds.units().tolist() == [len(f) for f in found]
    rng = random.Random(3)
    for _ in range(20):
        n = np.array([rng.randint(0, len(f)) for f in found])
        wanted = [0 if k == 0 else len(t.encode()) if k == len(f) else len(t[: f[k]].encode()) for t, f, k in zip(given, found, n)]
        assert bounds.after(n).tolist() == wanted


def example(doc_id, text):
    """The same example by slicing the text."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    i, j = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:i], text[i:j], text[j:]
    if h[3] % 100 < 20:
        return n, "spm", i, j - i, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", i, j - i, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_slices_and_can_be_undone(spark):
    given = [*texts(), *ODD, *texts(2), *texts(3)]
    table = documents(spark, given).unionByName(documents(spark, ["again"]))
    table = table.unionByName(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    made = infill.fill_in_middle(table)
    rows = made.withColumn("restored", infill.restored_text(F.col("form"), F.col("output"))).collect()
    wanted = [(i, t or "") for i, t in enumerate(given)] + [(0, "again"), (None, "no id")]
    key = lambda x: (x[0] is None, x[0] or 0, x[-1])
    assert sorted(((r.doc_id, *r[1:6], r.restored) for r in rows), key=key) == sorted(((i, *example(i, t), t) for i, t in wanted), key=key)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(table.limit(0)).count() == 0


def test_long_batches_are_cut_into_blocks(monkeypatch):
    monkeypatch.setattr(infill, "BLOCK_BYTES", 10)
    given = [b"", b"abcd", b"x" * 30, b"ab", b"abcdefgh", b"c"]
    assert list(infill.blocks(given)) == [(0, 2), (2, 3), (3, 5), (5, 6)]
    assert list(infill.blocks([])) == []
